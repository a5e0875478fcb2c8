"""Backoff scores against a direct computation, on texts made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chargewise.llm import backoff

from .test_documents import SCHEMA, odd_rows

WORDS = [a + b for a in ["", *"abcdefghijklmnop"] for b in "abcdefghijklmnop"]


def made_up_texts():
    rng = random.Random(5)

    def text(words):
        return " ".join(WORDS[min(int(rng.expovariate(0.05)), 270)].upper() for _ in range(words))
    rows = [(k, text(rng.randint(0, 60)), rng.random() < 0.8) for k in range(250)]
    return rows + [(300, None, True), (301, "", False), (302, "never seen here", False), (303, "a b", None)]


def discounts(counts):
    seen = [sum(c == r for c in counts.values()) for r in range(1, 7)]
    for top in range(5, 0, -1):
        if all(seen[:top + 1]):
            lost = (top + 1) * seen[top] / seen[0]
            turing = [(r + 1) * seen[r] / (r * seen[r - 1]) for r in range(1, top + 1)]
            if lost < 1 and all(lost < t < 1 for t in turing):
                return {r: (t - lost) / (1 - lost) for r, t in enumerate(turing, 1)}
    return {}


class DirectModel:
    """Katz backoff over words and pairs, kept in dictionaries."""

    def __init__(self, texts, vocabulary):
        self.words = Counter(w for text in texts for w in self.tokens(text))
        steps = Counter(math.floor(8 * math.log2(c)) for c in self.words.values())
        lowest, kept = math.inf, 0
        for step in sorted(steps, reverse=True):
            kept += steps[step]
            if kept > vocabulary:
                break
            lowest = step
        self.known = {w for w, c in self.words.items() if math.floor(8 * math.log2(c)) >= lowest}
        total, cut = sum(self.words.values()), discounts(self.words)
        spared = sum((1 - cut.get(c, 1)) * c for c in self.words.values())
        size = total if spared else total + 1
        self.own = {w: cut.get(c, 1) * c / size for w, c in self.words.items()}
        self.unseen = (spared or 1) / size
        self.classes = {w: self.own[w] for w in self.known}
        self.classes["<rest>"] = 1 - sum(self.classes.values())
        self.pairs = Counter(p for text in texts for p in self.pairs_of(text))
        self.cut = discounts(self.pairs)

    @staticmethod
    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), "</s>"]

    def pairs_of(self, text):
        classes = [w if w in self.known else "<rest>" for w in self.tokens(text)]
        return list(zip(["<s>", *classes], classes))

    def pair(self, before, word):
        after = {w: c for (u, w), c in self.pairs.items() if u == before}
        if not after:
            return self.classes[word]
        spared = sum((1 - self.cut.get(c, 1)) * c for c in after.values())
        size = sum(after.values()) + (0 if spared else 1)
        spare, covered = (spared or 1) / size, sum(self.classes[w] for w in after)
        if 1 - covered < 1e-9:
            size *= 1 - spare
        if word in after:
            return self.cut.get(after[word], 1) * after[word] / size
        return spare / (1 - covered) * self.classes[word]

    def score(self, text):
        total = 0
        for word, (before, own) in zip(self.tokens(text), self.pairs_of(text)):
            total += math.log10(self.pair(before, own))
            if own == "<rest>":
                total += math.log10(self.own.get(word, self.unseen) / self.classes[own])
        return total


@pytest.mark.parametrize("vocabulary, shard_tokens", [(1 << 20, 4_000_000), (60, 300)])
def test_scores_match_a_direct_model(spark, monkeypatch, vocabulary, shard_tokens):
    monkeypatch.setattr(backoff, "SHARD_TOKENS", shard_tokens)
    rows = made_up_texts()
    found = {r["doc_id"]: r for r in backoff.backoff_scores(
        spark.createDataFrame(rows, "doc_id long, text string, training boolean"), vocabulary).collect()}
    model = DirectModel([text for _, text, training in rows if training], vocabulary)
    for before in [*list(model.known)[:20], "<rest>", "<s>"]:
        assert sum(model.pair(before, w) for w in model.classes) == pytest.approx(1)
    total = sum(model.words.values())
    for doc_id, text, _ in rows:
        words = model.tokens(text)
        base = sum(math.log10((model.words[w] + 1) / (total + len(model.words) + 1)) for w in words)
        own = found[doc_id]
        assert (own["n_tokens"], own["n_known"], own["train_tokens"]) == (
            len(words), sum(w in model.words for w in words), total)
        assert (own["base_score"], own["score"]) == pytest.approx((base, model.score(text)), rel=1e-6)


def test_odd_and_empty_tables(spark):
    odd = spark.createDataFrame(odd_rows(), SCHEMA).withColumnRenamed("row", "unit")
    for training in (F.lit(True), F.lit(False), F.col("doc_id") > 4):
        rows = backoff.backoff_scores(odd.withColumn("training", training)).collect()
        assert len(rows) == len(odd_rows()) and all(math.isfinite(r["score"]) and r["score"] <= 0 for r in rows)
    assert backoff.backoff_scores(odd.limit(0).withColumn("training", F.lit(True))).count() == 0
