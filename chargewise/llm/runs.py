"""Periodic runs: stretches of text in which the same few words come again and again.

Candidates come from string synchronising sets. At each dyadic scale the hashes of all
windows of ``scale`` words select positions in a locally consistent way: whether a
position is chosen depends only on the words just after it. A run whose period fits
the scale therefore has a chosen position in every period, and the next chosen position
with an equal context lies exactly one period on. Such pairs propose periods. Windows
of much smaller periods would all be chosen; they are left out and their runs, known
from smaller scales or found by direct comparison, are added to the result.

All texts of a batch are searched as one sequence, with a word of its own between any
two texts, so no run crosses texts and short texts cost no extra steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_batches
from .words import Texts, Words, find_words, mix, span_hashes, text_slices

MIN_PERIODS, MIN_WORDS = 4, 6
COMPARED = 3  # periods up to this one are found by comparing words directly
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:long,length:long,period:long>>"


def stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true values."""
    edges = np.diff(np.concatenate([[0], same.view(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every window of ``width`` values that lies within them."""
    padded = np.full(-(-len(values) // width) * width, NEVER)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def wider(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of windows twice as wide; those that pass the end equal no other."""
    beyond = mix(np.arange(width << 32, (width << 32) + min(width, len(hashes)), dtype=np.uint64) ^ _STEP)
    return mix(hashes * _STEP + np.concatenate([hashes[width:], beyond]))


def equal_ahead(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many words in a row, from ``at`` on in direction ``step``, equal the word one period later."""
    count, open_, block = np.zeros(len(at), np.int64), np.arange(len(at)), np.arange(64)
    while len(open_):
        left = at[open_, None] + step * (count[open_, None] + block)
        right = left + period[open_, None]
        inside = (left >= 0) & (right < len(words))
        same = inside & (words[np.where(inside, left, 0)] == words[np.where(inside, right, 0)])
        whole = same.all(axis=1)
        count[open_] += np.where(whole, len(block), same.argmin(axis=1))
        open_ = open_[whole]
    return count


def compared_runs(words: np.ndarray, period: int) -> np.ndarray:
    """Runs of a small period as rows of (start, length, period)."""
    starts, ends = stretches(words[:-period] == words[period:])
    length = ends - starts + period
    long_enough = length >= MIN_PERIODS * period
    starts, length = starts[long_enough], length[long_enough]
    one_word = np.all([words[starts] == words[starts + k] for k in range(period)], axis=0) & (period > 1)
    return np.column_stack([starts, length, np.full(len(starts), period)])[~one_word]


def synchronised_runs(words: np.ndarray, hashes: np.ndarray, contexts: np.ndarray, scale: int,
                      periodic: np.ndarray) -> np.ndarray:
    """Runs with periods from ``scale`` up to twice that, as rows of (start, length, period).

    ``hashes`` and ``contexts`` are those of windows of ``scale`` and twice ``scale`` words;
    ``periodic`` marks the windows left out.
    """
    ids = np.where(periodic, NEVER, hashes)
    least = window_minimum(ids, scale + 1)
    chosen = np.flatnonzero((least != NEVER) & ((least == ids[:len(least)]) | (least == ids[scale:])))
    order = chosen[np.argsort(contexts[chosen], kind="stable")]
    distance = np.diff(order)
    pair = (contexts[order[1:]] == contexts[order[:-1]]) & (distance >= scale) & (distance < 2 * scale)
    at, period = order[:-1][pair], distance[pair]
    if not len(at):
        return np.zeros((0, 3), np.int64)
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    first = np.append(True, (period[1:] != period[:-1]) | (at[1:] > at[:-1] + 2 * scale))
    start, period, end = at[first], period[first], at[np.append(first[1:], True)] + 2 * scale
    start = start - equal_ahead(words, start - 1, period, -1)
    length = end + equal_ahead(words, end, period, 1) - start + period
    found = np.column_stack([start, length, period])
    return np.unique(found[length >= MIN_PERIODS * period], axis=0)


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of every row as (start, length, period), by start, then period.

    ``words`` are word hashes and ``first`` the number of each row's first word.
    """
    rows = np.diff(first)
    total = len(words) + len(rows)
    place = np.arange(len(words)) + np.repeat(np.arange(len(rows)), rows)
    line = mix(np.arange(total, dtype=np.uint64) ^ _STEP)  # a word of its own after each row
    line[place] = words
    found = [compared_runs(line, period) for period in range(1, COMPARED + 1) if total > period + 1]
    scale = COMPARED + 1
    at, room = np.arange(total), np.repeat(rows, rows + 1)
    hashes, width = line, 1
    while rows.size and MIN_PERIODS * scale <= rows.max():
        kept = room >= MIN_PERIODS * scale
        at, room, hashes, own = at[kept], room[kept], hashes[kept], line[at[kept]]
        while width < scale:
            hashes, width = wider(hashes, width), 2 * width
        contexts = wider(hashes, width)
        known = np.concatenate(found)
        known = known[(known[:, 2] * MIN_PERIODS <= scale) & (known[:, 1] >= scale)]
        change = np.bincount(known[:, 0], minlength=total + 1) - np.bincount(
            known[:, 0] + known[:, 1] - scale + 1, minlength=total + 1)
        runs = synchronised_runs(own, hashes, contexts, scale, np.cumsum(change)[at] > 0)
        runs[:, 0] = at[runs[:, 0]]
        found.append(runs)
        hashes, width, scale = contexts, 2 * width, 2 * scale
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = runs[runs[:, 1] >= MIN_WORDS]
    runs[:, 0] = np.searchsorted(place, runs[:, 0])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(texts: Texts, words: Words, runs: np.ndarray) -> pa.Array:
    """Texts without the repeats of their runs: words joined by single spaces."""
    count = len(words.starts)
    change = np.bincount(runs[:, 0] + runs[:, 2], minlength=count + 1) - np.bincount(
        runs[:, 0] + runs[:, 1], minlength=count + 1)
    kept = np.flatnonzero(np.cumsum(change)[:count] == 0)
    row = np.searchsorted(words.first, kept, "right")
    more = np.append(row[1:] == row[:-1], False)[:len(kept)]  # another word of the row follows
    starts, ends = words.starts[kept], words.ends[kept]
    data = texts.data.copy()
    data[ends[more]] = 32
    change = np.zeros(len(data) + 2, np.int8)
    change[starts] += 1
    np.subtract.at(change, ends + more, 1)
    taken = np.cumsum(change[:len(data)], dtype=np.int8).astype(bool)
    offsets = np.concatenate([[0], np.cumsum(taken)])[texts.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(texts.rows, pa.py_buffer(offsets), pa.py_buffer(data[taken]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row of ``docs``.

    Words are separated by ASCII white space. A run is a stretch of at least four periods
    and six words that repeats with its smallest period and can't be extended; ``start``
    counts words from 0. ``collapsed`` keeps the first period of every run. Null and
    empty texts have no runs and an empty ``collapsed``. Columns other than ``doc_id`` and
    ``text`` are ignored, and repeated rows are reported each.
    """
    def search(batch: pa.RecordBatch) -> dict:
        lists, texts = [], []
        for part in text_slices(batch["text"]):
            words = find_words(part)
            runs = find_runs(span_hashes(part.data, words.starts, words.ends), words.first)
            row = np.searchsorted(words.first, runs[:, 0], "right") - 1
            edges = np.searchsorted(row, np.arange(part.rows + 1)).astype(np.int32)
            columns = [runs[:, 0] - words.first[row], runs[:, 1], runs[:, 2]]
            lists.append(pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])))
            texts.append(collapsed(part, words, runs))
        return {"doc_id": batch["doc_id"], "runs": pa.concat_arrays(lists), "collapsed": pa.concat_arrays(texts)}

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, search, f"doc_id {kind}, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of every document: their number, the longest one, and digests of all runs and of the collapsed text."""
    def largest(run):
        return F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))

    top = F.array_max(F.transform("runs", largest))
    lines = F.array_join(F.transform("runs", lambda run: F.concat_ws(
        ",", *(run[c].cast("string") for c in ("start", "length", "period")))), "\n")
    found = periodic_runs(docs).withColumn("top", top)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
