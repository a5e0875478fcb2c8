"""Periodic runs against a direct search, on rows made up for these tests."""

import random

import numpy as np
import pytest

from chargewise.llm import runs
from chargewise.llm.words import mix

from .test_documents import SCHEMA, odd_rows


def direct_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_words(rng):
    words = rng.choices(range(rng.choice([1, 2, 5, 50])), k=rng.randint(0, 40))
    for _ in range(rng.randint(0, 3)):
        unit = rng.choices(range(rng.choice([1, 3, 50])), k=rng.randint(1, 30))
        words += (unit * 9)[:rng.randint(1, 9 * len(unit))] + rng.choices(range(3), k=rng.randint(0, 4))
    return words


def test_runs_match_a_direct_search():
    rng = random.Random(1)
    for _ in range(300):
        rows = [repetitive_words(rng) for _ in range(rng.randint(0, 5))]
        first = np.cumsum([0, *map(len, rows)])
        hashes = mix(np.array([w for row in rows for w in row], np.uint64) + np.uint64(99))
        expected = [(first[k] + s, length, p) for k, row in enumerate(rows) for s, length, p in direct_runs(row)]
        assert [tuple(run) for run in runs.find_runs(hashes, first)] == sorted(expected, key=lambda r: (r[0], r[2]))


def test_texts_collapse_to_the_first_period(spark):
    rng = random.Random(2)
    rows = [(k, "  ".join(f"w{w}" for w in repetitive_words(rng)) + " \n") for k in range(60)]
    found = {r["doc_id"]: r for r in runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, text in rows:
        words = text.split()
        expected = direct_runs(words)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + length for s, length, p in expected)]
        assert [tuple(run) for run in found[k]["runs"]] == expected
        assert found[k]["collapsed"] == " ".join(kept)


def test_odd_and_empty_tables(spark):
    odd = spark.createDataFrame(odd_rows(), SCHEMA).withColumnRenamed("row", "runs")
    found = runs.run_digests(odd).collect()
    assert len(found) == len(odd_rows())
    blank = [r for r in found if r["doc_id"] in (0, 1, 2)]
    assert all(r["n_runs"] == 0 and r["start"] is None for r in blank) and len({r["collapsed_sha256"] for r in blank}) == 1
    assert runs.run_digests(odd.limit(0)).count() == 0


@pytest.mark.parametrize("period", [1, 3, 700, 5000])
def test_one_long_run(spark, period):
    text = " ".join(f"w{k % period}" for k in range(30_000))
    run = runs.run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (run["n_runs"], run["start"], run["length"], run["period"]) == (1, 0, 30_000, period)
