"""Quality classifier: perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model over bytes. An n-gram is
one integer holding its five bytes, so contexts and suffixes are shifts and
masks, and every order's counts, discounts and back-off weights are grouped
aggregations and joins sharded by n-gram. The model is evaluated once for each
distinct n-gram of the corpus. Documents then look their n-grams up: frequent
ones, of which there is a fixed number, in a table sent to all tasks, and all
others through a sharded join. So frequent n-grams never meet in one task and
no n-gram is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import if_small, labelled, map_batches, read_table, stored, text_key, with_flag, without
from .words import Texts, row_sums, text_slices

ORDER = 5
FREQUENT = 1 << 20
QUANTILE = 0.985
JUDGES = 100  # a language with fewer never gets a stricter threshold than all languages together
OWN_STYLE = 1000  # n-grams from which on texts differ by their style more than by chance


def byte_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All runs of five bytes within a row as integers, and the row offsets in them."""
    counts = np.maximum(np.diff(texts.offsets) - ORDER + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    if not offsets[-1]:
        return np.zeros(0, np.int64), offsets
    grams = np.zeros(len(texts.data) - ORDER + 1, np.int64)
    for k in range(ORDER):
        grams = grams << 8 | texts.data[k:len(grams) + k]
    at = np.arange(offsets[-1]) + np.repeat(texts.offsets[:-1] - offsets[:-1], counts)
    return grams[at], offsets


def count_grams(docs: DataFrame) -> DataFrame:
    """Distinct n-grams of ``text`` with ``n``, their count, and ``c``, their count in rows flagged ``training``."""
    def merged(parts: list[np.ndarray]) -> np.ndarray:
        grams = np.concatenate([p[0] for p in parts])
        order = np.argsort(grams, kind="stable")
        grams = grams[order]
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        return np.stack([grams[starts], *(np.add.reduceat(np.concatenate([p[k] for p in parts])[order], starts)
                                          for k in (1, 2))])

    def distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ordered = np.sort(grams)
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        return ordered[starts], np.diff(np.append(starts, len(ordered)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        for batch in batches:
            training = batch["training"].to_numpy(zero_copy_only=False)
            for texts in text_slices(batch["text"]):
                grams, offsets = byte_grams(texts)
                chosen = np.repeat(training[texts.row:texts.row + texts.rows], np.diff(offsets))
                for own, column in ((grams[~chosen], 0), (grams[chosen], 1)):
                    if len(own):
                        keys, counts = distinct(own)
                        parts.append(np.stack([keys, counts, counts * column]))
                if sum(p.shape[1] for p in parts) > 2_000_000:
                    parts = [merged(parts)]
                    if parts[0].shape[1] > 1_000_000:
                        yield pa.RecordBatch.from_pydict(dict(zip(("gram", "n", "c"), parts.pop())))
        if parts:
            yield pa.RecordBatch.from_pydict(dict(zip(("gram", "n", "c"), merged(parts))))

    return (docs.select("text", "training").mapInArrow(count, "gram long, n long, c long")
            .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("c").alias("c")))


def suffix(order: int) -> Column:
    """The last ``order - 1`` bytes of an n-gram."""
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))


def discounts(levels: dict[int, DataFrame]) -> dict[int, list[float]]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and 3 or more, by order."""
    counts = None
    for order, level in levels.items():
        own = level.filter("c BETWEEN 1 AND 4").groupBy(F.lit(order).alias("k"), "c").count()
        counts = own if counts is None else counts.union(own)
    seen = {(r["k"], r["c"]): r["count"] for r in counts.collect()}
    out = {}
    for order in levels:
        n = [seen.get((order, c), 0) for c in range(5)]
        if min(n[1:4]):
            y = n[1] / (n[1] + 2 * n[2])
            out[order] = [min(max(c - (c + 1) * y * n[c + 1] / n[c], 0.05), c - 0.05) for c in (1, 2, 3)]
        else:  # too little text to estimate them
            out[order] = [0.5, 1.0, 1.5]
    return out


def gram_log_probabilities(grams: DataFrame) -> DataFrame:
    """Log probability of each n-gram's last byte given the bytes before it, as ``logp``.

    Orders below the highest count distinct preceding bytes instead of
    occurrences. A context without training text passes its lower order on.
    """
    levels = {ORDER: grams.select("gram", "c")}
    for order in range(ORDER, 1, -1):
        levels[order - 1] = stored(levels[order].groupBy(suffix(order).alias("gram"))
                                   .agg(F.sum((F.col("c") > 0).cast("long")).alias("c")))
    cut = discounts(levels)
    lower = None
    for order in range(1, ORDER + 1):
        context = Window.partitionBy(F.shiftright("gram", 8))  # at most 256 rows each
        one, two, more = (F.lit(d) for d in cut[order])
        discount = F.when(F.col("c") == 0, 0.0).when(F.col("c") == 1, one).when(F.col("c") == 2, two).otherwise(more)
        level = (levels[order].withColumn("d", discount)
                 .withColumn("total", F.sum("c").over(context)).withColumn("rest", F.sum("d").over(context)))
        if lower is None:
            level = level.withColumn("p", F.lit(1 / 256))
        else:
            level = level.withColumn("low", suffix(order)).join(lower, "low")
        p = F.when(F.col("total") > 0, (F.col("c") - F.col("d") + F.col("rest") * F.col("p")) / F.col("total"))
        lower = level.select(F.col("gram").alias("low"), F.coalesce(p, "p").alias("p"))
    return lower.select(F.col("low").alias("gram"), F.log("p").alias("logp"))


class FrequentGrams:
    """Values of a fixed set of integer keys, looked up for whole arrays.

    Keys go to slots by hash; those that find their slot taken go to the next,
    smaller table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(keys):
            bits = max(4, int(len(keys)).bit_length() + 1)
            slots = self._slots(keys, bits)
            own_keys, own_values = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.float32)
            own_keys[slots], own_values[slots] = keys, values
            left = own_keys[slots] != keys
            own_values[slots[~left]] = values[~left]
            self.tables.append((bits, own_keys, own_values))
            keys, values = keys[left], values[left]

    @staticmethod
    def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * bits)
        return (spread >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value of each key, 0 if it has none, and the positions of those without."""
        out, open_ = np.zeros(len(keys), np.float32), None
        for bits, own_keys, own_values in self.tables:
            asked = keys if open_ is None else keys[open_]
            slots = self._slots(asked, bits)
            hit = own_keys[slots] == asked
            if open_ is None:
                out = np.where(hit, own_values[slots], np.float32(0))
                open_ = np.flatnonzero(~hit)
            else:
                out[open_[hit]] = own_values[slots[hit]]
                open_ = open_[~hit]
            if not len(open_):
                break
        return out, np.arange(len(keys)) if open_ is None else open_


def frequent_grams(grams: DataFrame, limit: int) -> FrequentGrams:
    """The n-grams at or above the lowest count that at most ``limit`` of them reach."""
    sizes = (grams.groupBy(F.floor(8 * F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect())
    total, lowest = 0, None
    for row in sizes:
        total += row["count"]
        if total > limit:
            break
        lowest = row["step"]
    if lowest is None:
        return FrequentGrams(np.zeros(0, np.int64), np.zeros(0, np.float32))
    chosen = grams.filter(F.floor(8 * F.log2("n")) >= lowest).select("gram", F.col("logp").cast("float")).toArrow()
    return FrequentGrams(chosen["gram"].to_numpy(), chosen["logp"].to_numpy())


def document_perplexity(docs: DataFrame, training_ids: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``n_grams`` and ``perplexity`` of every row's text, beside its other columns except the text.

    The model learns from the rows whose ``doc_id`` is in ``training_ids``.
    Texts under five bytes have no perplexity (null).
    """
    grams = stored(count_grams(with_flag(docs.select("doc_id", "text"), training_ids, "training")))
    model = stored(gram_log_probabilities(grams).join(grams.select("gram", "n"), "gram"))
    table = docs.sparkSession.sparkContext.broadcast(frequent_grams(model, frequent))

    def score(batch: pa.RecordBatch) -> dict:
        counts, sums, rare = [], [], []
        for texts in text_slices(batch["text"]):
            found, offsets = byte_grams(texts)
            logp, missing = table.value.find(found)
            counts.append(np.diff(offsets))
            sums.append(row_sums(logp, offsets))
            rare.append(pa.ListArray.from_arrays(np.searchsorted(missing, offsets).astype(np.int32), found[missing]))
        others = {c: batch[c] for c in batch.schema.names if c != "text"}
        return others | {"n_grams": np.concatenate(counts), "_sum": np.concatenate(sums),
                         "_rare": pa.concat_arrays(rare)}

    others = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    scored = stored(map_batches(docs, score, f"{others}, n_grams long, _sum double, _rare array<long>")
                    .withColumn("_row", F.monotonically_increasing_id()))
    table.destroy()
    rest = (scored.select("_row", F.explode("_rare").alias("gram")).join(model, "gram")
            .groupBy("_row").agg(F.sum("logp").alias("_rest")))
    total = F.col("_sum") + F.coalesce("_rest", F.lit(0.0))
    return (scored.join(rest, "_row", "left")
            .withColumn("perplexity", F.when(F.col("n_grams") > 0, F.exp(-total / F.col("n_grams"))))
            .drop("_row", "_sum", "_rare", "_rest"))


def typical_spread() -> Column:
    """How far a text's log perplexity strays from its language's, up to a factor: less the longer the text is."""
    return F.sqrt(1 / F.col("n_grams") + F.lit(1 / OWN_STYLE))


def language_thresholds(judges: DataFrame, quantile: float, value: str = "perplexity",
                        *kept: str) -> tuple[DataFrame, float | None]:
    """The ``quantile`` of ``value`` per language (as ``_lang`` and ``threshold``) and over all languages.

    Few documents say little about a high quantile. With fewer than ``JUDGES`` of them, a
    language takes the higher of the two. ``kept`` names columns that are the same for all rows of a language.
    """
    limit = F.percentile_approx(value, F.lit(quantile), F.lit(10_000)).alias("threshold")
    overall = judges.agg(limit).first()["threshold"]
    own = judges.groupBy(F.col("lang").alias("_lang"), *kept).agg(limit, F.count("*").alias("_judges"))
    higher = F.greatest("threshold", F.lit(overall).cast("double"))
    threshold = F.when(F.col("_judges") < JUDGES, higher).otherwise(F.col("threshold"))
    return own.select("_lang", *kept, threshold.alias("threshold")), overall


def language_limits(judges: DataFrame, quantile: float) -> tuple[DataFrame, float | None, float | None]:
    """What is usual per language (columns ``_lang``, ``centre`` and ``limit``), and centre and limit over all languages.

    ``centre`` is the median log perplexity and ``limit`` the given quantile of the distance
    from it in units of ``typical_spread``. Few documents say little about either. A language with fewer than
    ``JUDGES`` takes the limit of all documents' distances from their own languages' centres if that is higher, and
    one with fewer than a tenth of that also the centre over all languages.
    """
    level = F.log("perplexity")

    def at(value: Column, part: float) -> Column:
        return F.percentile_approx(value, F.lit(part), F.lit(10_000))

    middle = judges.agg(at(level, 0.5)).first()[0]
    overall = judges.agg(at((level - F.lit(middle).cast("double")) / typical_spread(), quantile)).first()[0]
    centres = judges.groupBy(F.col("lang").alias("_lang")).agg(at(level, 0.5).alias("_own"), F.count("*").alias("_judges"))
    centres = centres.select("_lang", "_judges", F.when(
        F.col("_judges") * 10 < JUDGES, F.greatest("_own", F.lit(middle).cast("double"))).otherwise(F.col("_own")).alias("centre"))
    placed = judges.join(if_small(centres), F.col("lang") == F.col("_lang")).drop("_lang")
    placed = placed.withColumn("distance", (level - F.col("centre")) / typical_spread())
    limits, _ = language_thresholds(placed, quantile, "distance", "centre")
    return limits.withColumnRenamed("threshold", "limit"), middle, overall


def classify_fluency(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """One row per document: ``perplexity``, the ``threshold`` for its language and length, and ``kept``.

    The model learns from four fifths of all trusted documents (``quality`` 1 in
    ``labels``). The others show what is usual in each language (see ``language_limits``). Short texts
    vary more than long ones, so their threshold is higher; a long text of a few repeated words
    stands out although each of its words is ordinary. Languages without trusted documents, null included,
    use the values over all languages; without trusted documents everything is kept. Null texts and those
    under five bytes are not kept. Of ``docs`` only ``doc_id``, ``lang`` and ``text`` are used.
    """
    docs = docs.select("doc_id", "lang", "text", text_key())
    trusted = stored(labelled(labels, "quality", 1))
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(5)) == 0
    scored = stored(document_perplexity(docs, trusted.filter(~held_out)))
    judges = with_flag(scored, trusted.filter(held_out), "judge").filter("judge AND perplexity IS NOT NULL")
    by_language, middle, overall = language_limits(judges, quantile)
    centre, limit = (F.coalesce(name, F.lit(value).cast("double")) for name, value in (("centre", middle), ("limit", overall)))
    return (scored.join(by_language, F.col("lang") == F.col("_lang"), "left")
            .withColumn("threshold", F.when(F.col("n_grams") > 0, F.exp(centre + limit * typical_spread())))
            .drop("_lang", "centre", "limit")
            .withColumn("kept", (F.col("n_grams") > 0)
                        & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))))


def fluency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under the model of trusted text, and whether it is kept."""
    return classify_fluency(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def keep_fluent(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps, with all their columns."""
    verdicts = classify_fluency(docs, read_table(spark, data_dir, "labels"))
    return without(docs, verdicts.filter("NOT kept"))
