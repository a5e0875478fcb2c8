"""Language identification: a linear-chain conditional random field over words.

Every word gets a language. Its evidence is the sum of learnt weights of its
affixes and byte n-grams (windows of three bytes, word ends included) and of the
word itself; learnt transitions between neighbouring words make switches
within a text costly but possible. Forward and backward sums give each word's
probabilities, and a document's language is the one with the highest mean.
Scripts written without spaces, such as Chinese, Japanese and Thai, count every
character as a word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import fold, map_batches, read_table, stored, text_key, without
from .words import LOWER, SPACE, Texts, Words, row_sums, span_hashes, text_slices

UNKNOWN = "und"
BUCKETS = 1 << 16
TRAINING_ROWS, LEAST_ROWS = 4_000, 100
SPAN_CHARS = 400
SEGMENT_WORDS, SEGMENTS = 8, 4
STEPS, RATE = 60, 0.3
SLICE_BYTES = 1 << 20  # a slice takes about 50 times its size while it is judged
_PLAIN = np.where(SPACE, np.uint8(32), LOWER)
# Thai to Burmese, Khmer, Tai Le to New Tai Lue, Tai Tham, Chinese and Japanese with their full-width forms.
UNSPACED = ((0xE00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x2E80, 0x312F), (0x3190, 0x9FFF),
            (0xF900, 0xFAFF), (0xFF00, 0xFF9F), (0x20000, 0x3FFFF))
_UNSPACED = np.zeros(1 << 16, bool)  # by the first two bytes of a character
for _low, _high in UNSPACED:
    for _code in range(_low, _high + 1, 32):
        _UNSPACED[int.from_bytes(chr(_code).encode()[:2])] = True


class Features(NamedTuple):
    """Weight rows of every word: its windows (from ``starts``) and itself; ``first`` as in Words."""
    windows: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    first: np.ndarray


def find_units(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of rows that end in a space, and single characters where a script has no spaces."""
    word = data != 32
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    at = np.flatnonzero(data[:-1] >= 0xE0)
    at = at[_UNSPACED[data[at].astype(np.int64) << 8 | data[at + 1]]]
    begins[at] = True
    begins[np.minimum(at + 3 + (data[at] >= 0xF0), len(data) - 1)] = True
    begins &= word
    ends = word[:-1] & (begins[1:] | ~word[1:])
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def features(texts: Texts) -> Features:
    """Windows cover the byte before a word to the byte after it; rows are set apart by spaces."""
    gaps = np.repeat(np.arange(1, texts.rows + 1), np.diff(texts.offsets))
    data = np.full(len(texts.data) + texts.rows + 2, 32, np.uint8)
    data[np.arange(len(texts.data)) + gaps] = _PLAIN[texts.data]
    found = find_units(data, np.append(texts.offsets[:-1] + np.arange(texts.rows), len(data)))
    if not len(found.starts):
        return Features(*(np.zeros(0, np.int64),) * 3, found.first)
    grams = data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:]
    buckets = (grams * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64)
    lengths = found.ends - found.starts
    starts = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(found.starts - 1 - starts, lengths)
    hashes = span_hashes(data, found.starts, found.ends)
    return Features(buckets[at], starts, (hashes % np.uint64(BUCKETS)).astype(np.int64) + BUCKETS, found.first)


class Model(NamedTuple):
    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, found: Features) -> np.ndarray:
        """Log evidence of every word for every language."""
        if not len(found.words):
            return np.zeros((0, len(self.labels)), np.float32)
        columns = [np.add.reduceat(column[found.windows], found.starts) + column[found.words]
                   for column in self.weights.T]
        return np.stack(columns, 1)


def word_probabilities(evidence: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward over all rows at once: step ``t`` handles word ``t`` of every row that long."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begins, counts = first[:-1][order], counts[order]
    factors = np.exp(evidence - evidence.max(1, keepdims=True)) if len(evidence) else evidence
    moves = np.exp(transitions).astype(factors.dtype)
    forward, backward = np.empty_like(factors), np.ones_like(factors)
    steps = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(steps), "left")  # rows with more than t words
    for t in range(steps):
        at = begins[:active[t]] + t
        now = factors[at] if t == 0 else (now[:active[t]] @ moves) * factors[at]
        now /= now.sum(1, keepdims=True)
        forward[at] = now
    for t in range(steps - 2, -1, -1):
        at = begins[:active[t + 1]] + t
        now = (factors[at + 1] * backward[at + 1]) @ moves.T
        backward[at] = now / now.sum(1, keepdims=True)
    both = forward * backward
    return both / both.sum(1, keepdims=True) if len(both) else both


def train(texts: pa.Array, languages: list[str]) -> Model:
    """Fit weights and transitions by full-batch AdaGrad on code-switched sequences.

    The sequences are made of short runs of words from different texts, so that
    both staying in a language and switching occur. Every word of the texts is used.
    """
    labels = sorted(set(languages))
    weights = np.zeros((2 * BUCKETS, len(labels)), np.float32)
    model = Model(labels, weights, np.zeros((len(labels), len(labels)), np.float32))
    if len(labels) < 2:
        return model
    (rows,) = text_slices(texts, 1 << 40)
    found = features(rows)
    gold = np.repeat(np.searchsorted(labels, languages), np.diff(found.first))
    runs = [np.arange(start, min(start + SEGMENT_WORDS, b)) for a, b in zip(found.first[:-1], found.first[1:])
            for start in range(a, b, SEGMENT_WORDS)]
    if not runs:
        return model
    runs = [runs[k] for k in np.random.default_rng(5).permutation(len(runs))]
    order = np.concatenate(runs)
    ends = np.cumsum([len(run) for run in runs])
    first = np.unique(np.concatenate([[0], ends[SEGMENTS - 1::SEGMENTS], ends[-1:]]))
    truth = np.eye(len(labels), dtype=np.float32)[gold[order]]
    inner = np.ones(len(order), bool)
    inner[first[:-1]] = False
    observed = truth[np.flatnonzero(inner) - 1].T @ truth[inner]
    owner = np.repeat(np.arange(len(found.words)), np.diff(np.append(found.starts, len(found.windows))))
    squares, move_squares = np.full_like(weights, 1e-6), np.full_like(model.transitions, 1e-6)
    for _ in range(STEPS):
        guess = word_probabilities(model.evidence(found)[order], first, model.transitions)
        error = np.zeros((len(found.words), len(labels)), np.float32)
        error[order] = (truth - guess) / len(order)
        for k in range(len(labels)):
            step = (np.bincount(found.windows, error[owner, k], 2 * BUCKETS)
                    + np.bincount(found.words, error[:, k], 2 * BUCKETS) - 1e-7 * weights[:, k])
            squares[:, k] += (1e3 * step) ** 2
            weights[:, k] += RATE * 1e3 * step / np.sqrt(squares[:, k] + 1e-4)
        pairs = guess[np.flatnonzero(inner) - 1].T @ guess[inner]
        moves = (observed - pairs) / max(inner.sum(), 1)
        move_squares += moves ** 2
        model.transitions[...] += RATE * moves / np.sqrt(move_squares)
    return model


def fit(docs: DataFrame, rows: int = TRAINING_ROWS) -> Model | None:
    """Learn every ``lang`` from documents with a letter, a span of 400 characters of each.

    The languages share ``rows`` documents evenly, but each gives about 100 at
    least, or all it has. So a rare language is learnt however large the others are.
    """
    usable = (docs.select("text", "lang", F.xxhash64("doc_id", "text").alias("key"))
              .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")))
    sizes = stored(usable.groupBy("lang").agg(F.count("*").alias("n"), F.min("key").alias("lowest")))
    bound = max(LEAST_ROWS, rows // max(1, sizes.count()))
    chosen = (F.pmod("key", "n") < bound) | (F.col("key") == F.col("lowest"))
    room = F.greatest(F.length("text") - SPAN_CHARS, F.lit(0)) + 1
    sample = (usable.join(F.broadcast(sizes), "lang").filter(chosen)
              .select("key", F.substring("text", F.pmod(F.xxhash64("text"), room).cast("int") + 1, F.lit(SPAN_CHARS))
                      .alias("text"), "lang").dropDuplicates(["key", "lang"]).toArrow()
              .sort_by([("lang", "ascending"), ("key", "ascending")]).combine_chunks())
    return train(sample["text"].combine_chunks(), sample["lang"].to_pylist()) if sample.num_rows else None


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``lang_pred`` and ``score`` of every row, beside its other columns except the text.

    A text that is null, has no letter, or meets no model is ``und`` with score 0.
    """
    others = [f for f in docs.schema if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)

    def run(batch: pa.RecordBatch) -> dict:
        letters = batch["_letters"].to_numpy(zero_copy_only=False)
        names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
        if model:
            for texts in text_slices(batch["text"], SLICE_BYTES):
                found = features(texts)
                chances = word_probabilities(model.evidence(found), found.first, model.transitions)
                means = np.stack([row_sums(c, found.first) for c in chances.T], 1)
                means /= np.maximum(np.diff(found.first), 1)[:, None]
                rows = slice(texts.row, texts.row + texts.rows)
                names[rows] = np.array(model.labels, object)[means.argmax(1)]
                scores[rows] = np.clip(means.max(1), 0, 1)
        names[~letters], scores[~letters] = UNKNOWN, 0
        return {f.name: batch[f.name] for f in others} | {"lang_pred": pa.array(names, pa.string()), "score": scores}

    lettered = docs.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return map_batches(lettered, run, f"{schema}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit(docs.filter(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str, least: float = 0.5) -> DataFrame:
    """The documents with a language that most of their words speak for, with all their columns."""
    found = identify(docs.select("doc_id", text_key(), "text"), fit(docs))
    return without(docs, found.filter((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least)))
