"""Ranked search against scores of all documents, on rows made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest

from chargewise.llm import search

from .test_documents import SCHEMA, odd_rows, sentence

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return Counter(re.findall(TERM, re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def direct_search(docs, queries, k):
    found = [(doc_id, terms(text)) for doc_id, text in docs]
    documents, total = sum(1 for _, own in found if own), sum(sum(own.values()) for _, own in found)
    holders = Counter(term for _, own in found for term in own)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, own in found:
            norm = 10 + 90 * sum(own.values()) * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * own[t] // (1000 * own[t] + 8 * norm)) for t in terms(text) if t in own)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=lambda row: row[:2])


@pytest.mark.parametrize("segment_bytes, query_terms", [(16 << 20, 1 << 20), (3000, 40)])
def test_search_matches_scores_of_all_documents(spark, monkeypatch, segment_bytes, query_terms):
    monkeypatch.setattr(search, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(search, "QUERY_TERMS", query_terms)
    rng = random.Random(1)
    docs = [(k, sentence(rng, rng.randint(1, 90))) for k in range(600)]
    docs += [(600 + k, docs[k][1]) for k in range(30)] + [(k, None) for k in range(700, 705)] + [(None, docs[0][1])]
    rng.shuffle(docs)
    queries = [(k, sentence(rng, rng.randint(1, 30)).title()) for k in range(20)] + [(20, None), (21, "!?"), (None, "ka lo mi")]
    index = search.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    found = search.search(index, spark.createDataFrame(queries, "item_id long, text string"), 7).collect()
    known = sorted((tuple(r) for r in found if r["item_id"] is not None), key=lambda row: row[:2])
    assert known == direct_search(docs, queries[:-1], 7)
    assert len(found) == len(known) + 7


def test_odd_and_empty_tables(spark):
    odd = spark.createDataFrame(odd_rows(), SCHEMA).withColumnRenamed("row", "terms")
    queries = odd.withColumnRenamed("doc_id", "item_id")
    best = {r["item_id"]: r for r in search.search(search.build_index(odd), queries).filter("rank = 1").collect()}
    assert best[3]["doc_id"] == 3 and best[8]["doc_id"] == 8 and 0 not in best
    assert search.search(search.build_index(odd.limit(0)), queries).count() == 0
    assert search.search(search.build_index(odd), queries.limit(0)).count() == 0
