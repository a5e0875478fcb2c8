"""Ranked lexical search by Block-Max MaxScore over a sharded index.

The index is a table with one row per segment: the posting lists of some consecutive
documents, cut into blocks of up to 128 postings. A block keeps its largest term count
and its shortest document in the clear, which bound what any of its postings can score,
and packs the postings themselves into as few bytes as they need. The bounds don't
depend on the rest of the corpus, so segments can be added without touching others.

A query reads its lists in a segment from the highest bound down. As soon as the lists
left can't lift a new document into the best ones, no new document is taken up from
them; documents already found are dropped when the bound of their block shows that they
can't get there either, and only blocks that still matter are unpacked. Every task
keeps the best documents of its segments, and these are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import if_small, read_table, written
from .words import LOWER, Texts, find_words, span_hashes, text_slices

BLOCK_POSTINGS = 128
SEGMENT_BYTES = 16 << 20
QUERY_TERMS = 1 << 20  # terms that are sent to all tasks at a time
NO_ID = np.iinfo(np.int64).max
TERM_BYTES = np.where(np.array([b > 127 or chr(b).isalnum() for b in range(256)]), LOWER, 32).astype(np.uint8)
SEGMENT = {"doc_ids": "array<long>", "lengths": "array<int>", "terms": "array<long>", "counts": "array<int>",
           "first": "array<int>", "most": "array<int>", "shortest": "array<int>", "widths": "array<int>",
           "postings": "binary"}
ARROW = {"array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "binary": pa.binary()}


def pack(values: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The lowest ``widths`` bytes of each value, one after the other."""
    at = np.cumsum(widths) - widths
    out = np.zeros(int(widths.sum()), np.uint8)
    for k in range(int(widths.max(initial=0))):
        wide = widths > k
        out[at[wide] + k] = values[wide] >> (8 * k) & 255
    return out


def unpack(data: np.ndarray, at: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Values of ``widths`` bytes that start at ``at``."""
    out = np.zeros(len(at), np.int64)
    for k in range(int(widths.max(initial=0))):
        wide = widths > k
        out[wide] |= data[at[wide] + k].astype(np.int64) << (8 * k)
    return out


def byte_width(largest: np.ndarray) -> np.ndarray:
    return sum((largest >= 1 << 8 * k).astype(np.int64) for k in range(7))


def within(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 … for each of several groups of the given sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def segment_of(texts: Texts) -> dict:
    """Posting lists of some texts, as the index columns other than ``doc_ids``."""
    data = TERM_BYTES[texts.data]
    found = find_words(texts._replace(data=data))
    lengths = np.diff(found.first)
    terms = span_hashes(data, found.starts, found.ends).view(np.int64)
    order = np.argsort(terms, kind="stable")
    terms, doc = terms[order], np.repeat(np.arange(texts.rows), lengths)[order]
    start = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1]))[:len(terms)])
    times = np.diff(np.append(start, len(terms)))
    terms, doc = terms[start], doc[start]
    head = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[:len(terms)])
    counts = np.diff(np.append(head, len(terms)))
    block = np.flatnonzero(within(counts) % BLOCK_POSTINGS == 0)
    size = np.diff(np.append(block, len(terms)))
    if len(block):
        most, shortest = np.maximum.reduceat(times, block), np.minimum.reduceat(lengths[doc], block)
        step = doc - np.repeat(doc[block], size)
        widths = byte_width(np.maximum.reduceat(step, block)), byte_width(most - 1)
    else:
        most, shortest, step, widths = doc, doc, doc, (doc, doc)
    both = np.column_stack([step, times - 1]).ravel()
    packed = pack(both, np.column_stack([np.repeat(w, size) for w in widths]).ravel())
    return {"lengths": lengths, "terms": terms[head], "counts": counts, "first": doc[block], "most": most,
            "shortest": shortest, "widths": widths[0] << 4 | widths[1], "postings": packed.tobytes()}


def build_index(docs: DataFrame) -> DataFrame:
    """Index segments of all rows of ``docs``, stored in the cluster's shared folder.

    Terms are runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z
    in lower case. Null and empty texts have no terms but keep their place. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], SEGMENT_BYTES):
                columns = {"doc_ids": batch["doc_id"].slice(texts.row, texts.rows)} | segment_of(texts)
                yield pa.RecordBatch.from_pydict({
                    name: pa.array([columns[name]], ARROW[kind]) if kind == "binary" else pa.ListArray.from_arrays(
                        [0, len(columns[name])], pa.array(columns[name], ARROW[kind].value_type))
                    for name, kind in SEGMENT.items()})

    schema = ", ".join(f"{name} {kind}" for name, kind in SEGMENT.items())
    return written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema), "search-index")


class Corpus(NamedTuple):
    """Number of documents with a term, and of all terms."""
    documents: int
    terms: int

    def norm(self, lengths: np.ndarray) -> np.ndarray:
        return 10 + 90 * lengths * self.documents // max(self.terms, 1)


def impact(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight."""
    return 1_000_000_000 * times // (1000 * times + 8 * norm)


class Segment:
    """One row of the index, ready for queries."""

    def __init__(self, row: dict, corpus: Corpus):
        self.ids = row["doc_ids"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
        self.terms, counts, self.first, most, shortest, widths, lengths = (
            row[name].to_numpy(zero_copy_only=False).astype(np.int64)
            for name in ("terms", "counts", "first", "most", "shortest", "widths", "lengths"))
        self.data = np.frombuffer(row["postings"], np.uint8)
        self.norm = corpus.norm(lengths)
        self.bound = impact(most, corpus.norm(shortest))
        blocks = -(-counts // BLOCK_POSTINGS)
        self.block = np.concatenate([[0], np.cumsum(blocks)])
        self.top = np.maximum.reduceat(self.bound, self.block[:-1]) if len(counts) else self.bound
        self.size = np.minimum(np.repeat(counts, blocks) - BLOCK_POSTINGS * within(blocks), BLOCK_POSTINGS)
        self.step_width, self.times_width = widths >> 4, widths & 15
        width = self.size * (self.step_width + self.times_width)
        self.place = np.cumsum(width) - width

    def unpacked(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of the postings of some blocks."""
        size = self.size[blocks]
        step, times = (np.repeat(w[blocks], size) for w in (self.step_width, self.times_width))
        at = np.repeat(self.place[blocks], size) + within(size) * (step + times)
        doc = np.repeat(self.first[blocks], size) + unpack(self.data, at, step)
        return doc, impact(unpack(self.data, at + step, times) + 1, self.norm[doc])

    def search(self, terms: np.ndarray, weights: np.ndarray, best: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best, with their scores; below ``best`` none matters."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        here = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        at, weights = at[here], weights[here]
        order = np.argsort(-weights * self.top[at])
        at, weights = at[order], weights[order]
        left = np.append(np.cumsum((weights * self.top[at])[::-1])[::-1], 0)  # what the lists from here on can add
        scores = np.zeros(len(self.ids), np.int64)
        open_ = None  # the documents still in the running, once no new ones can be
        for turn, (weight, low, high) in enumerate(zip(weights, self.block[at], self.block[at + 1])):
            if open_ is None and left[turn] < best:
                open_ = np.flatnonzero(scores)
            if open_ is None:
                doc, value = self.unpacked(np.arange(low, high))
                scores[doc] += weight * value
            else:
                open_ = open_[scores[open_] + left[turn] >= best]
                block = low + np.searchsorted(self.first[low:high], open_, "right") - 1
                most = np.where(block >= low, weight * self.bound[block], 0)
                able = (scores[open_] + most + left[turn + 1] >= best)
                open_, block = open_[able], block[able]
                if not len(open_):
                    break
                doc, value = self.unpacked(np.unique(block[block >= low]))
                place = np.minimum(np.searchsorted(doc, open_), max(len(doc) - 1, 0))
                hit = doc[place] == open_ if len(doc) else np.zeros(len(open_), bool)
                scores[open_[hit]] += weight * value[place[hit]]
            known = scores if open_ is None else scores[open_]
            if len(known) >= k:
                best = max(best, int(np.partition(known, -k)[-k]))
        found = np.flatnonzero(scores) if open_ is None else open_
        found = found[scores[found] >= max(best, 1)]
        return self.ids[found], scores[found]


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` has ``item_id`` and ``text``; rows with the same id form one query, and
    queries without a known term find nothing. Only scores above 0 count; equal scores are ranked by ascending
    ``doc_id``, null last. Queries are sent to the index in parts of bounded size.
    """
    sums = index.select(F.size(F.filter("lengths", lambda n: n > 0)).alias("documents"),
                        F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("terms")).groupBy().sum()
    corpus = Corpus(*(value or 0 for value in sums.first()))

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                data = TERM_BYTES[texts.data]
                found = find_words(texts._replace(data=data))
                row = texts.row + np.repeat(np.arange(texts.rows), np.diff(found.first))
                yield pa.RecordBatch.from_pydict({
                    "item_id": batch["item_id"].take(pa.array(row)),
                    "term": span_hashes(data, found.starts, found.ends).view(np.int64)})

    kind = queries.schema["item_id"].dataType.simpleString()
    asked = queries.select("item_id", "text").mapInArrow(terms_of, f"item_id {kind}, term long").distinct()
    lists = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("list")).select("list.*")
    holders = (lists.join(if_small(asked.select(F.col("term").alias("terms")).distinct()), "terms")
               .groupBy(F.col("terms").alias("term")).agg(F.sum("counts").alias("df")))
    weight = F.floor(1000 * F.log((2 * F.lit(corpus.documents) + 2) / (2 * F.col("df") + 1)))
    weighted = written(asked.join(holders, "term").select("item_id", "term", weight.alias("weight")), "search-queries")
    parts = -(-weighted.count() // QUERY_TERMS)
    part = F.pmod(F.xxhash64("item_id"), F.lit(max(parts, 1)))
    found = [search_part(index, corpus, weighted.filter(part == n), k) for n in range(max(parts, 1))]
    merged = found[0]
    for more in found[1:]:
        merged = merged.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def search_part(index: DataFrame, corpus: Corpus, weighted: DataFrame, k: int) -> DataFrame:
    """The best documents of each task's segments, for queries that fit into memory."""
    table = weighted.orderBy("item_id").toArrow()
    item = table["item_id"].combine_chunks()
    codes = item.dictionary_encode(null_encoding="encode").indices.to_numpy()
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    queries = index.sparkSession.sparkContext.broadcast(
        (item.take(pa.array(starts)), np.append(starts, len(codes)), table["term"].to_numpy(), table["weight"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, edges, terms, weights = queries.value
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            for row in range(batch.num_rows):
                segment = Segment({name: batch[name][row].as_buffer() if name == "postings" else batch[name][row].values
                                   for name in batch.schema.names}, corpus)
                for q in range(len(items)):
                    ids, scores = tops[q]
                    own = slice(edges[q], edges[q + 1])
                    more = segment.search(terms[own], weights[own], int(scores[-1]) if len(scores) == k else 0, k)
                    if len(more[0]):
                        ids, scores = (np.concatenate(pair) for pair in zip(tops[q], more))
                        first = np.lexsort((ids, -scores))[:k]
                        tops[q] = ids[first], scores[first]
        sizes = np.array([len(ids) for ids, _ in tops], np.int64)
        if sizes.sum():
            ids, scores = (np.concatenate(column) for column in zip(*tops))
            yield pa.RecordBatch.from_pydict({"item_id": items.take(pa.array(np.repeat(np.arange(len(items)), sizes))),
                                              "doc_id": pa.array(ids, mask=ids == NO_ID), "score": scores})

    kind = weighted.schema["item_id"].dataType.simpleString()
    return index.mapInArrow(run, f"item_id {kind}, doc_id long, score long")


def matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each text of ``benchmark`` best."""
    return search(build_index(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))
