"""Quality rules: text measures and a likelihood ratio between trusted and raw text.

Every document's byte n-grams are hashed into a fixed number of buckets. Two
multinomials are counted over the buckets, one from trusted documents and one
from the whole corpus. A document's score is the mean log ratio of the two over
its n-grams, so long and short documents compare. Documents scoring below a
threshold learnt from labelled documents are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import labelled, map_batches, read_table, stored, with_flag
from .words import (FIRST_BYTE, SPACE, Texts, by_row, find_lines, find_words, mix, row_sums, shingles, span_hashes,
                    text_slices)

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
WINDOW_WORDS = 8
GRAM_BYTES = 4
BUCKETS = 1 << 16
SCORE_STEP = 0.001

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row, the words that lie in a window of 8 words found twice or more in the row."""
    if not len(hashes):
        return np.zeros(len(first) - 1, np.int64)
    windows, offsets = shingles(hashes, first, WINDOW_WORDS)
    keys = by_row(windows, offsets)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    edges = np.zeros(len(hashes) + WINDOW_WORDS + 1, np.int32)
    if len(twice):
        found = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys)
        row = np.searchsorted(offsets, found, "right") - 1
        at = found - offsets[row] + first[row]
        edges[at] += 1
        edges[at + WINDOW_WORDS] -= 1
    return row_sums(np.cumsum(edges[:len(hashes)]) > 0, first)


def duplicate_lines(texts: Texts, word_starts: np.ndarray) -> np.ndarray:
    """Per row, the lines holding a word that equal an earlier line of the row."""
    starts, ends, row = find_lines(texts)
    full = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    starts, ends, row = starts[full], ends[full], row[full]
    offsets = np.searchsorted(row, np.arange(texts.rows + 1))
    _, first = np.unique(by_row(span_hashes(texts.data, starts, ends), offsets), return_index=True)
    return np.diff(offsets) - np.bincount(row[first], minlength=texts.rows)


def measure(texts: Texts) -> dict[str, np.ndarray]:
    words = find_words(texts)
    return {
        "n_words": np.diff(words.first),
        "word_chars": row_sums((FIRST_BYTE & ~SPACE)[texts.data], texts.offsets),
        "n_symbols": row_sums(SYMBOLS[texts.data], texts.offsets),
        "n_dup_lines": duplicate_lines(texts, words.starts),
        "n_repeat_words": repeated_words(span_hashes(texts.data, words.starts, words.ends), words.first),
    }


def gram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each byte n-gram that lies within a row, and the row offsets in them."""
    counts = np.maximum(np.diff(texts.offsets) - GRAM_BYTES + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    if not offsets[-1]:
        return np.zeros(0, np.int64), offsets
    grams = np.zeros(len(texts.data) - GRAM_BYTES + 1, np.uint64)
    for k in range(GRAM_BYTES):
        grams = grams << np.uint64(8) | texts.data[k:len(grams) + k]
    buckets = (mix(grams) % np.uint64(BUCKETS)).astype(np.int64)
    inside = np.ones(len(buckets), bool)
    for k in range(1, GRAM_BYTES):
        cut = texts.offsets[1:-1] - k
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return buckets[inside], offsets


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Per bucket, log of trusted over raw probability; ``docs`` has ``text`` and ``trusted``.

    Each task sends one row per bucket it met, and the result has a fixed size.
    Without trusted text every ratio is 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            for texts in text_slices(batch["text"]):
                buckets, offsets = gram_buckets(texts)
                raw += np.bincount(buckets, minlength=BUCKETS)
                chosen = np.repeat(trusted[texts.row:texts.row + texts.rows], np.diff(offsets))
                target += np.bincount(buckets[chosen], minlength=BUCKETS)
        met = np.flatnonzero(raw)
        yield pa.RecordBatch.from_pydict({"bucket": met, "raw": raw[met], "target": target[met]})

    counts = (docs.select("text", "trusted").mapInArrow(count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[counts["bucket"]] += counts["raw"]
    target[counts["bucket"]] += counts["target"]
    if not len(counts) or not counts["target"].sum():
        return np.zeros(BUCKETS)
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def best_threshold(scored: DataFrame, good: DataFrame, bad: DataFrame) -> float:
    """The score that separates good from bad labelled documents with the highest balanced accuracy.

    Scores are counted per step of 0.001, so the counts stay small. Without
    labelled documents of both kinds nothing is below the threshold.
    """
    flagged = with_flag(with_flag(scored, good, "good"), bad, "bad").filter("good != bad")
    counts = (flagged.groupBy(F.floor(F.col("score") / SCORE_STEP).alias("step"))
              .agg(F.sum(F.col("good").cast("long")).alias("good"), F.sum(F.col("bad").cast("long")).alias("bad"))
              .toPandas().sort_values("step"))
    if not counts["good"].sum() or not counts["bad"].sum():
        return float("-inf")
    caught = counts["bad"].cumsum() / counts["bad"].sum() - counts["good"].cumsum() / counts["good"].sum()
    return float((counts["step"].iloc[int(np.argmax(caught))] + 1) * SCORE_STEP) if caught.max() > 0 else float("-inf")


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``score``, ``threshold`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text has no words. Texts under 4 bytes score 0. ``labels`` has ``doc_id``
    and ``quality`` (1 good, 0 bad); all are used, and repeated ids count once.
    """
    docs = docs.select("doc_id", "text")
    good, bad = stored(labelled(labels, "quality", 1)), stored(labelled(labels, "quality", 0))
    ratios = log_ratios(with_flag(docs, good, "trusted"))

    def score(batch: pa.RecordBatch) -> dict:
        parts: dict[str, list] = {name: [] for name in (*MEASURES, "score")}
        for texts in text_slices(batch["text"]):
            for name, values in measure(texts).items():
                parts[name].append(values)
            buckets, offsets = gram_buckets(texts)
            parts["score"].append(row_sums(ratios[buckets], offsets) / np.maximum(np.diff(offsets), 1))
        return {"doc_id": batch["doc_id"]} | {name: np.concatenate(values) for name, values in parts.items()}

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(map_batches(docs, score, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES)
                                + ", score double").withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))
    threshold = best_threshold(scored.filter("NOT base_failed"), good, bad)
    return (scored.withColumn("threshold", F.lit(threshold))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))


def quality_rule_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the measures they rest on."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
