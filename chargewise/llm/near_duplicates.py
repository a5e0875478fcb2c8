"""Near duplicates: b-bit MinHash candidates, confirmed on whole shingle sets.

Rows with the same shingle set are one class from the start. Class
representatives that share a band of minima are candidates; the packed low bits
of their minima give a similarity estimate, corrected for chance matches, by
counting bits. Pairs with a high enough estimate are confirmed on their whole
sets.

A group of many near copies never forms all its pairs. In each round a class
meets one member of the largest group it shares a band with, and linked groups
merge. The classes still apart after a few rounds are then compared, in blocks,
with all members of the groups they share bands with, so no candidate is left
out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import if_small, map_batches, read_table, stored, text_key, without
from .words import LOWER, Texts, by_row, find_words, mix, shingles, span_hashes, text_slices

BANDS, BAND_ROWS = 25, 5
MINIMA = 256  # the first ones also form the bands
KEPT_BITS = 2
MARGIN = 0.09  # three standard errors of the estimate at a similarity of 0.8
HUB_ROUNDS = 2
QUERIES_PER_BLOCK = 500
MEMBERS_PER_PART = 5000
FEW_LINKS = 500_000
_SEEDS = np.random.default_rng(11).integers(1, 1 << 32, (2, MINIMA), np.uint32) | np.uint32(1)


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, ASCII letters in lower case, and the row offsets in them."""
    found = find_words(texts)
    hashes = span_hashes(LOWER[texts.data], found.starts, found.ends)
    grams, offsets = shingles(hashes, found.first, words)
    if not len(grams):
        return grams, offsets
    _, first = np.unique(by_row(grams, offsets), return_index=True)
    first.sort()
    return grams[first], np.searchsorted(first, offsets)


def sketch(sets: np.ndarray, offsets: np.ndarray) -> dict:
    """Size, digest, band keys and packed low bits of the minima of each row's set."""
    full = np.flatnonzero(np.diff(offsets))
    rows, starts = len(offsets) - 1, offsets[:-1][full]
    digests = np.zeros((2, rows), np.uint64)
    minima = np.zeros((MINIMA, rows), np.uint32)
    if len(full):
        for k in range(2):
            digests[k, full] = np.add.reduceat(mix(sets + np.uint64(k)), starts)
        low, values = sets.astype(np.uint32), np.empty(len(sets), np.uint32)
        for k in range(MINIMA):
            np.multiply(low, _SEEDS[0, k], out=values)
            np.add(values, _SEEDS[1, k], out=values)
            minima[k, full] = np.minimum.reduceat(values, starts)
    keys = np.zeros((rows, BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(rows, band, np.uint64)
        for minimum in minima[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
            key = mix(key + minimum)
        keys[:, band] = key
    per_word = 64 // KEPT_BITS
    packed = np.zeros((rows, -(-MINIMA // per_word)), np.uint64)
    for k in range(MINIMA):
        low_bits = mix(minima[k].astype(np.uint64)) % np.uint64(1 << KEPT_BITS)
        packed[:, k // per_word] |= low_bits << np.uint64(KEPT_BITS * (k % per_word))
    return {"n_shingles": np.diff(offsets), "d0": digests[0].view(np.int64), "d1": digests[1].view(np.int64),
            "bands": keys.view(np.int64), "bits": packed.view(np.int64)}


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """A sketch of every row's shingle set, beside its other columns except the text."""
    def run(batch: pa.RecordBatch) -> dict:
        parts: dict[str, list] = {}
        for texts in text_slices(batch["text"]):
            for name, values in sketch(*shingle_sets(texts, words)).items():
                parts.setdefault(name, []).append(values)
        out = {name: np.concatenate(values) for name, values in parts.items()}
        for name in ("bands", "bits"):
            width = out[name].shape[1]
            edges = np.arange(0, width * (batch.num_rows + 1), width, dtype=np.int32)
            out[name] = pa.ListArray.from_arrays(edges, out[name].ravel())
        return {c: batch[c] for c in batch.schema.names if c != "text"} | out

    others = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return map_batches(docs, run, f"{others}, n_shingles long, d0 long, d1 long, bands array<long>, bits array<long>")


def estimated_similarity(left: Column, right: Column) -> Column:
    """Similarity of two sets from the packed low bits of their minima, without chance matches."""
    differing = F.lit(0)
    for k in range(-(-MINIMA * KEPT_BITS // 64)):
        both = left[k].bitwiseXOR(right[k])
        either = both.bitwiseOR(F.shiftrightunsigned(both, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differing = differing + F.bit_count(either)
    chance = 2.0 ** -KEPT_BITS
    return (1 - differing / F.lit(MINIMA) - chance) / (1 - chance)


def may_match(a: str, b: str, percent: int) -> Column:
    """Whether two classes can be similar enough, by their sizes and their estimate."""
    sizes = 100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n")
    return sizes & (estimated_similarity(F.col(f"{a}.bits"), F.col(f"{b}.bits")) >= percent / 100 - MARGIN)


def confirmed(queries: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``hub``, ``row``) between the queries and members of each arena, checked on whole sets.

    ``queries`` and ``members`` have ``arena`` and ``row``, members also
    ``root``. An arena's queries form blocks and its members parts; each task
    keeps one block in memory and streams one part past it, so neither pairs
    nor large arenas ever gather. A query gets one link to each group in a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, own, index, linked = None, [], [], None, set()
        for batch in batches:
            cells = list(zip(*(batch[c].to_pylist() for c in ("arena", "block", "part"))))
            rows, roots = batch["row"].to_pylist(), batch["root"].to_pylist()
            edges, flat = batch["shingles"].offsets.to_numpy(), batch["shingles"].values.to_numpy()
            found: list[tuple[int, int]] = []
            for i, row in enumerate(rows):
                if cells[i] != cell:
                    cell, ids, own, index, linked = cells[i], [], [], None, set()
                shingle_set = flat[edges[i]:edges[i + 1]]
                if roots[i] is None:
                    ids.append(row)
                    own.append(shingle_set)
                    continue
                if index is None:
                    index = SetIndex(own)
                for k in np.flatnonzero(index.similar(shingle_set, percent)).tolist():
                    if ids[k] != row and (k, roots[i]) not in linked:
                        linked.add((k, roots[i]))
                        found.append((ids[k], row))
            hubs, others = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_pydict({"hub": pa.array(hubs, pa.int64()), "row": pa.array(others, pa.int64())})

    blocks = queries.groupBy("arena").agg(F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("blocks"))
    parts = members.groupBy("arena").agg(F.ceil(F.count("*") / MEMBERS_PER_PART).alias("parts"))
    shape = if_small(stored(blocks.join(parts, "arena")))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    asked = (queries.join(shape, "arena")
             .select("arena", F.pmod(F.xxhash64("row"), "blocks").alias("block"), every("parts").alias("part"), "row",
                     F.lit(None).cast("long").alias("root")))
    met = (members.join(shape, "arena")
           .select("arena", every("blocks").alias("block"), F.pmod(F.xxhash64("row"), "parts").alias("part"), "row",
                   "root"))
    return (sets.join(if_small(stored(asked.union(met))), "row")
            .select("arena", "block", "part", "row", "root", "shingles")
            .repartition("arena", "block", "part")
            .sortWithinPartitions("arena", "block", "part", F.asc_nulls_first("root"))
            .mapInArrow(run, "hub long, row long"))


class SetIndex:
    """Overlaps of one set with many, by the sets that hold each shingle."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingle = np.concatenate(sets)
        order = np.argsort(shingle, kind="stable")
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.shingles, starts = np.unique(shingle[order], return_index=True)
        self.starts = np.append(starts, len(shingle))

    def similar(self, shingles: np.ndarray, percent: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        at = at[self.shingles[at] == shingles]
        counts = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(counts)
        taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[at] - ends + counts, counts)
        shared = np.bincount(self.holders[taken], minlength=len(self.sizes))
        return (shared > 0) & (100 * shared >= percent * (self.sizes + len(shingles) - shared))


def connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest group that each group of the links (``a``, ``b``) is connected with."""
    links = [(batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches]
    if not links:
        return
    a, b = (np.concatenate(side) for side in zip(*links))
    groups, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(place, 2)
    root = np.arange(len(groups))
    while (root[left] != root[right]).any():
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root[root] != root).any():
            root = root[root]
    yield pa.RecordBatch.from_pydict({"old": groups, "new": groups[root]})


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``row``, ``root``) after merging those that ``links`` connect.

    Each step replaces every group by its smallest neighbour, which at least
    halves the groups still connected. Once at most ``FEW_LINKS`` links are left,
    one task follows them to the end.
    """
    known = if_small(groups)
    edges = (links.join(known, "row").select("hub", F.col("root").alias("a"))
             .join(known.withColumnRenamed("row", "hub"), "hub").select("a", F.col("root").alias("b")))
    while True:
        edges = stored(edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct())
        few = edges.count() <= FEW_LINKS
        if few:
            smallest = edges.coalesce(1).mapInArrow(connected, "old long, new long")
        else:
            both = edges.union(edges.select("b", "a"))
            smallest = both.groupBy(F.col("a").alias("old")).agg(F.least(F.min("b"), F.first("a")).alias("new"))
        smallest = if_small(stored(smallest))
        groups = (groups.join(smallest, F.col("root") == F.col("old"), "left")
                  .select("row", F.coalesce("new", "root").alias("root")))
        if few:
            return stored(groups)
        edges = (edges.join(smallest, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
                 .join(smallest, F.col("b") == F.col("old")).select("a", F.col("new").alias("b")))


def linked_groups(classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``row`` and ``root`` of every class that shares a band with another one.

    ``classes`` has ``row``, ``n``, ``bands`` and ``bits``, and ``doc_id`` and
    ``text_hash``, by which its text is found in ``docs``.
    """
    banded = classes.select("row", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1").select("key")
    banded = stored(banded.join(shared, "key"))
    groups = stored(banded.select("row").distinct().select("row", F.col("row").alias("root")))
    near = if_small(stored(classes.select("row", "n", "bits").join(if_small(groups).select("row"), "row", "left_semi")))

    def to_sets(batch: pa.RecordBatch) -> dict:
        parts = []
        for part in text_slices(batch["text"]):
            sets, offsets = shingle_sets(part, words)
            sets = sets.view(np.int64)[np.lexsort((sets.view(np.int64), np.repeat(np.arange(part.rows),
                                                                                  np.diff(offsets))))]
            parts.append(pa.ListArray.from_arrays(offsets.astype(np.int32), sets))
        return {"row": batch["row"], "shingles": pa.concat_arrays(parts)}

    wanted = if_small(classes.join(groups.select("row"), "row", "left_semi")
                      .select("row", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")))
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
    sets = stored(map_batches(texts.select("row", "text"), to_sets, "row long, shingles array<long>"))

    def open_bands(members: DataFrame, turn: int) -> DataFrame:
        """Bands with several groups: the largest group and one of its members, another in each round."""
        order = F.xxhash64(F.lit(turn), "row")
        first = F.min(F.struct(order.alias("order"), "row")).alias("first")
        sizes = members.groupBy("key", "root").agg(F.count("*").alias("size"), first)
        largest = F.max(F.struct("size", (-F.col("first.order")).alias("order"), F.col("root"), F.col("first.row")))
        return (sizes.groupBy("key").agg(largest.alias("top"), F.count("*").alias("groups")).filter("groups > 1")
                .select("key", F.col("top.root").alias("main"), F.col("top.row").alias("hub")))

    for turn in range(HUB_ROUNDS):
        members = banded.join(if_small(groups), "row")
        met = (members.join(open_bands(members, turn), "key").filter("root != main")
               .filter("row != hub").select("row", "hub").distinct())
        a, b = near.alias("a"), near.alias("b")
        scored = (met.join(a, F.col("a.row") == met["row"]).join(b, F.col("b.row") == met["hub"])
                  .filter(may_match("a", "b", percent))
                  .select(met["row"], "hub", estimated_similarity(F.col("a.bits"), F.col("b.bits")).alias("likeness")))
        best = stored(scored.groupBy("row").agg(F.max(F.struct("likeness", "hub")).alias("top"))
                      .select(F.col("top.hub").alias("hub"), "row"))
        links = stored(confirmed(best.select(F.col("hub").alias("arena"), F.col("hub").alias("row")).distinct(),
                                 best.join(if_small(groups), "row").select(F.col("hub").alias("arena"), "row", "root"),
                                 sets, percent))
        if links.isEmpty():
            break
        groups = merged(groups, links)

    members = banded.join(if_small(groups), "row")
    left = stored(members.join(open_bands(members, HUB_ROUNDS), "key")
                  .select(F.col("main").alias("arena"), "row", "root").distinct())
    links = stored(confirmed(left.filter("root != arena").select("arena", "row"), left, sets, percent))
    return merged(groups, links)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``n_shingles``, ``component_id`` and ``kept``.

    Rows are linked when their sets of ``words``-word shingles overlap by
    ``percent`` of their union or more; ``component_id`` is the smallest
    ``doc_id`` reachable over links, and one row of each component is kept, the
    one with that id (the first of several). Null and empty texts link with
    nothing and are kept. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    docs = docs.select("doc_id", "text", text_key())
    signed = stored(signatures(docs, words).withColumn("row", F.monotonically_increasing_id()))
    same = ["n_shingles", "d0", "d1"]
    classes = signed.filter("n_shingles > 0").groupBy(same).agg(F.min("row").alias("class"))
    heads = stored(signed.join(classes.select("class"), F.col("row") == F.col("class"), "left_semi"))
    groups = linked_groups(heads.withColumnRenamed("n_shingles", "n"), docs, words, percent)
    roots = (classes.join(groups, F.col("class") == F.col("row"), "left")
             .select(*same, F.coalesce("root", "class").alias("root")))
    placed = stored(signed.select("doc_id", "text_hash", "row", *same).join(roots, same, "left")
                    .withColumn("root", F.coalesce("root", "row")).drop("d0", "d1"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    heads = placed.groupBy("root").agg(first)
    return (placed.join(heads, "root")
            .select("doc_id", "text_hash", "n_shingles", F.col("first.doc_id").alias("component_id"),
                    (F.col("row") == F.col("first.row")).alias("kept")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by its word pairs, and the one document of each group to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=2).drop("text_hash")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group (five-word shingles), with all its columns.

    Rows repeated with the same ``doc_id`` and text are one document.
    """
    groups = stored(near_duplicate_groups(docs))
    if not groups.groupBy("doc_id", "text_hash").count().filter("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
        groups = groups.groupBy("doc_id", "text_hash").agg(F.max("kept").alias("kept"))
    return without(docs, groups.filter("NOT kept"))
