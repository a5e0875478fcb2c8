"""Language-model scores of whole texts by Katz backoff over words.

A word's probability after another one is its discounted count if the pair was seen in
training, and otherwise the word's own probability times the backoff weight of the word
before it. Discounts follow Good and Turing; backoff weights make the probabilities
after every word sum to exactly 1. Up to ``vocabulary`` most frequent words take part
in pairs one by one. All others share one class there and keep their own probability
within the class, so every word of every text counts.

Counts of pairs are kept in shards. Documents are encoded once, in units of bounded
size. Each unit asks every shard for the counts of its distinct pairs; the shard adds up
what all units report and answers with the totals. A shard holds the pairs of some first
words, and those of very frequent first words are spread over several.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .fluency import FrequentGrams
from .tables import fold, if_small, read_table, written
from .words import LOWER, Texts, find_words, mix, row_sums, span_hashes, text_slices

VOCABULARY = 1 << 20
RELIABLE = 5  # counts above this are not discounted
UNIT_BYTES = 8 << 20
SHARD_TOKENS = 2_000_000
END = int(np.uint64(0xE4D0F7E87).view(np.int64))  # stands for the end of a text
REST = 0  # code of all words outside the vocabulary
BITS = 21


def squeeze(values: np.ndarray) -> bytes:
    """Integers as compressed bytes: all lowest bytes first, then the next ones."""
    return zstandard.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unsqueezed(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's words and its end, ASCII letters in lower case, and the row offsets in them."""
    found = find_words(texts)
    words = span_hashes(LOWER[texts.data], found.starts, found.ends).view(np.int64)
    offsets = found.first + np.arange(texts.rows + 1)
    return np.insert(words, found.first[1:], END), offsets


def word_counts(docs: DataFrame) -> DataFrame:
    """``c``, the count of each ``word`` in rows flagged ``training``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], UNIT_BYTES):
                word, c = np.unique(tokens(texts)[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": word, "c": c})

    counted = docs.filter("training").select("text").mapInArrow(count, "word long, c long")
    return written(counted.groupBy("word").agg(F.sum("c").alias("c")), "word-counts")


def good_turing(seen: list[int]) -> np.ndarray:
    """Discount factors of counts 0 to ``RELIABLE`` + 1, from the numbers of items seen once, twice …

    Small or odd collections have no valid discounts up to ``RELIABLE``; then they reach up
    to the highest count for which all lie between 0 and 1, if there is any.
    """
    out = np.ones(RELIABLE + 2)
    for top in range(RELIABLE, 0, -1):
        if min(seen[:top + 1]) == 0:
            continue
        lost = (top + 1) * seen[top] / seen[0]
        ratio = np.array([(r + 1) * seen[r] / (r * seen[r - 1]) for r in range(1, top + 1)])
        if lost < 1 and ((ratio > lost) & (ratio < 1)).all():
            out[1:top + 1] = (ratio - lost) / (1 - lost)
            break
    return out


class Unigrams(NamedTuple):
    """Word model: totals, discounts, what all unseen words share, and count and probability by code."""
    total: int
    distinct: int
    divisor: int
    discount: np.ndarray
    unseen: float
    counts: np.ndarray
    probability: np.ndarray


def fit_words(counts: DataFrame, vocabulary: int) -> tuple[Unigrams, FrequentGrams]:
    """The word model, and the codes from 1 on of the most frequent words."""
    sums = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*"),
                      *(F.count_if(F.col("c") == r) for r in range(1, RELIABLE + 2))).first()
    total, distinct, *seen = sums
    discount = good_turing(seen)
    spared = sum((1 - discount[r]) * r * seen[r - 1] for r in range(1, RELIABLE + 1))
    divisor = total if spared else total + 1  # without spare mass, one more token makes some
    step = F.floor(8 * F.log2("c"))
    kept, lowest = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        kept += row["count"]
        if kept > vocabulary:
            break
        lowest = row["step"]
    chosen = counts.filter(step >= lowest) if lowest is not None else counts.limit(0)
    table = chosen.toArrow()
    word, c = table["word"].to_numpy(), table["c"].to_numpy()
    own = discount[np.minimum(c, RELIABLE + 1)] * c / divisor
    unseen = (spared or 1) / divisor
    rest = unseen if len(c) == distinct else 1 - own.sum()
    return (Unigrams(total, distinct, divisor, discount, unseen, np.append(total - c.sum(), c), np.append(rest, own)),
            FrequentGrams(word, np.arange(1, len(word) + 1, dtype=np.float32)))


def encoded(docs: DataFrame, codes: FrequentGrams) -> DataFrame:
    """One row per unit of documents: token codes, and the words that have none.

    ``docs`` has ``row``, ``doc_id``, ``training`` and ``text``.
    """
    table = docs.sparkSession.sparkContext.broadcast(codes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], UNIT_BYTES):
                words, offsets = tokens(texts)
                found, missing = table.value.find(words)
                place = np.searchsorted(offsets, missing, "right") - 1
                own = batch.slice(texts.row, texts.rows)
                columns = {"rows": own["row"], "doc_ids": own["doc_id"], "training": own["training"],
                           "lengths": pa.array(np.diff(offsets)), "others": pa.array(words[missing]),
                           "other_rows": own["row"].take(pa.array(place))}
                yield pa.RecordBatch.from_pydict(
                    {"unit": own["row"].slice(0, 1), "codes": [squeeze(found)]}
                    | {name: pa.ListArray.from_arrays([0, len(values)], values) for name, values in columns.items()})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return written(docs.mapInArrow(run, f"unit long, codes binary, rows array<long>, doc_ids array<{kind}>, "
                                        "training array<boolean>, lengths array<long>, others array<long>, "
                                        "other_rows array<long>"), "encoded-texts")


class Pairs:
    """Distinct pairs of neighbouring codes of a unit, ordered by shard and code.

    The first token of a text follows the code after the vocabulary's last one.
    """

    def __init__(self, codes: np.ndarray, lengths: np.ndarray, splits: np.ndarray, shards: int):
        before = np.empty_like(codes)
        before[1:] = codes[:-1]
        before[np.cumsum(lengths) - lengths] = len(splits) - 1
        self.before = before
        keys, self.token_pair = np.unique(before << BITS | codes, return_inverse=True)
        first, second = keys >> BITS, keys & (1 << BITS) - 1
        shard = (mix(first.astype(np.uint64)) + mix(~second.astype(np.uint64)) % splits[first]) % np.uint64(shards)
        order = np.argsort(shard.astype(np.int64), kind="stable")
        self.keys, shard = keys[order], shard[order].astype(np.int64)
        self.token_pair = np.argsort(order)[self.token_pair]
        self.edges = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
        self.shards = shard[self.edges]
        self.edges = np.append(self.edges, len(shard))


class Backoff(NamedTuple):
    """Pair model: discounts, and log divisor and log backoff weight by first code."""
    discount: np.ndarray
    divisor: np.ndarray
    weight: np.ndarray


def fit_pairs(discount: np.ndarray, spared: np.ndarray, covered: np.ndarray, totals: np.ndarray) -> Backoff:
    """Backoff weights of all first codes.

    By first code, ``spared`` is what the discounts take from its followers' counts,
    ``covered`` the word probability of all its followers and ``totals`` its own count.
    """
    divisor = np.where(spared > 0, totals, totals + 1).astype(float)  # without spare mass, one more token makes some
    spare = np.where(spared > 0, spared, 1) / divisor
    open_ = 1 - covered
    complete = open_ < 1e-9  # every word was seen here, so nothing is left to back off to
    divisor = np.where(complete, divisor * (1 - spare), divisor)
    weight = np.where(complete, 1, spare / np.where(complete, 1, open_))
    return Backoff(discount, np.log10(divisor), np.log10(weight))


def backoff_scores(docs: DataFrame, vocabulary: int = VOCABULARY) -> DataFrame:
    """Token counts and log10 probabilities of every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``training``, which tells whether the model learns
    from the row; other columns are ignored. Tokens are words between ASCII white space, A-Z in lower case, and
    the end of the text; a null or empty text has only the end. ``n_known`` tokens occur
    in training. ``base_score`` is the log10 probability with every word on its own and 1
    added to its count; ``score`` is the backoff model's. An unseen word has the probability
    that all unseen words share. Without training rows the only word is the unseen one.
    """
    docs = docs.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"),
                       F.monotonically_increasing_id().alias("row"))
    counts = word_counts(docs)
    words, codes = fit_words(counts, vocabulary)
    units = encoded(docs, codes)
    spark = docs.sparkSession
    starts = units.select(F.sum(F.size(F.filter("training", lambda t: t)))).first()[0] or 0
    totals = np.append(words.counts, starts)
    shards = 1 + words.total // SHARD_TOKENS
    splits = (1 + totals * shards // max(words.total, 1)).astype(np.uint64)
    known = spark.sparkContext.broadcast((words, splits))

    def pairs_of(row: dict) -> tuple[np.ndarray, np.ndarray, Pairs]:
        own, lengths = unsqueezed(row["codes"]), np.array(row["lengths"])
        return own, lengths, Pairs(own, lengths, known.value[1], shards)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch[name][k].as_py() for name in ("unit", "codes", "lengths", "training")}
                _, lengths, pairs = pairs_of(row)
                learnt = np.bincount(pairs.token_pair, np.repeat(np.array(row["training"], float), lengths))
                parts = list(zip(pairs.edges[:-1], pairs.edges[1:]))
                yield pa.RecordBatch.from_pydict({
                    "unit": [row["unit"]] * len(parts), "shard": pairs.shards,
                    "keys": [squeeze(np.diff(pairs.keys[a:b], prepend=0)) for a, b in parts],
                    "learnt": [squeeze(learnt[a:b]) for a, b in parts]})

    def answer(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(unsqueezed(k)) for k in asked["keys"].to_pylist()]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        learnt = np.concatenate([unsqueezed(c) for c in asked["learnt"].to_pylist()])
        totals = np.bincount(place, learnt).astype(np.int64)
        edges = np.cumsum([0, *map(len, keys)])
        answers = [squeeze(totals[place[a:b]]) for a, b in zip(edges[:-1], edges[1:])]
        distinct, totals = distinct[totals > 0], totals[totals > 0]
        first = distinct >> BITS
        heads = np.flatnonzero(np.append(True, first[1:] != first[:-1])[:len(first)])
        lists = {"code": first[heads]}
        values = {f"n{r}": (totals == r).astype(float) for r in range(1, RELIABLE + 2)}
        values["covered"] = known.value[0].probability[distinct & (1 << BITS) - 1]
        for name, own in values.items():
            lists[name] = np.add.reduceat(own, heads) if len(heads) else own
        none = [None] * len(answers)
        return pa.table({"unit": asked["unit"].to_pylist() + [None], "shard": asked["shard"].to_pylist() + [None],
                         "answer": pa.array(answers + [None], pa.binary())}
                        | {name: pa.array(none + [own], pa.list_(pa.int64() if name == "code" else pa.float64()))
                           for name, own in lists.items()})

    names = [f"n{r}" for r in range(1, RELIABLE + 2)] + ["covered"]
    asked = units.select("unit", "codes", "lengths", "training").mapInArrow(
        ask, "unit long, shard long, keys binary, learnt binary")
    answers = written(asked.groupBy("shard").applyInArrow(
        answer, "unit long, shard long, answer binary, code array<long>, "
                + ", ".join(f"{name} array<double>" for name in names)), "pair-counts")
    followers = (answers.filter("unit IS NULL").select(F.explode(F.arrays_zip("code", *names)).alias("s")).select("s.*")
                 .groupBy("code").agg(*(F.sum(name).alias(name) for name in names)))
    discount = good_turing([n or 0 for n in followers.agg(*map(F.sum, names[:-1])).first()])
    lost = sum((F.col(name) * float(r * (1 - discount[r])) for r, name in enumerate(names[:-1], 1)), F.lit(0.0))
    table = followers.select("code", lost.alias("spared"), "covered").toArrow()
    spared, covered = np.zeros(len(totals)), np.zeros(len(totals))
    for sums, name in ((spared, "spared"), (covered, "covered")):
        sums[table["code"].to_numpy()] = table[name].to_numpy()
    model = spark.sparkContext.broadcast(fit_pairs(discount, spared, covered, totals))
    floor = words.total + words.distinct + 1

    def evaluate(unit: pa.Table, answers: pa.Table) -> pa.Table:
        row = {name: unit[name][0].as_py() for name in ("codes", "lengths")}
        own, lengths, pairs = pairs_of(row)
        words, pair_model = known.value[0], model.value
        order = np.argsort(answers["shard"].to_numpy())
        replies = answers["answer"].to_pylist()
        seen = np.concatenate([unsqueezed(replies[k]) for k in order])[pairs.token_pair]
        direct = np.log10(np.maximum(pair_model.discount[np.minimum(seen, RELIABLE + 1)] * seen, 1e-300))
        score = np.where(seen > 0, direct - pair_model.divisor[pairs.before],
                         pair_model.weight[pairs.before] + np.log10(words.probability)[own])
        named = own != REST
        base = np.where(named, np.log10((words.counts[own] + 1) / floor), 0)
        edges = np.concatenate([[0], np.cumsum(lengths)])
        return pa.table({"row": unit["rows"][0].values, "doc_id": unit["doc_ids"][0].values,
                         "training": unit["training"][0].values, "n_tokens": lengths,
                         "n_known": row_sums(named, edges), "base_score": row_sums(base, edges),
                         "score": row_sums(score, edges)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = (units.drop("others", "other_rows").groupBy("unit")
              .cogroup(answers.filter("unit IS NOT NULL").select("unit", "shard", "answer").groupBy("unit"))
              .applyInArrow(evaluate, f"row long, doc_id {kind}, training boolean, n_tokens long, n_known long, "
                                      "base_score double, score double"))
    return with_other_words(scored, units, counts, words, floor).select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(words.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def with_other_words(scored: DataFrame, units: DataFrame, counts: DataFrame, words: Unigrams, floor: int) -> DataFrame:
    """Add to each row what its words outside the vocabulary contribute, each by its own count."""
    others = (units.select(F.explode(F.arrays_zip("other_rows", "others")).alias("o"))
              .groupBy(F.col("o.other_rows").alias("_row"), F.col("o.others").alias("word")).agg(F.count("*").alias("times")))
    c = F.coalesce("c", F.lit(0))
    discount = F.element_at(F.array(*map(F.lit, words.discount.tolist())), F.least(c, F.lit(RELIABLE + 1)).cast("int") + 1)
    own = F.when(c > 0, discount * c / words.divisor).otherwise(float(words.unseen))
    extra = (others.join(if_small(counts.join(others.select("word").distinct(), "word", "left_semi")), "word", "left")
             .groupBy("_row").agg(
                 F.sum(F.when(c > 0, F.col("times")).otherwise(0)).alias("_known"),
                 F.sum(F.col("times") * F.log10((c + 1) / F.lit(floor))).alias("_base"),
                 F.sum(F.col("times") * F.log10(own / float(words.probability[REST]))).alias("_score")))
    joined = scored.join(extra, F.col("row") == F.col("_row"), "left")
    for name, more in (("n_known", "_known"), ("base_score", "_base"), ("score", "_score")):
        joined = joined.withColumn(name, F.col(name) + F.coalesce(more, F.lit(0)))
    return joined


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; the model learns from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    scores = backoff_scores(docs.withColumn("training", fold(F.col("doc_id"), 7) != 2))
    return scores.withColumn("held_out", ~F.col("training")).drop("training")
