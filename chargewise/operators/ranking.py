"""Global positions and exact quantiles without a single-partition window.

A global rank over a large table must not sort it in one task. The helpers
split the order into ranges, count each range (a table with one row per
range), turn those counts into offsets, and number rows within their range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewise.functions.stats import QUARTILES
from chargewise.session import shared_dir

HASH_BITS = 53


def ordered_positions(df: DataFrame, group: str, order: str, out: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """0-based position of each row within ``group`` by ascending ``order``.

    Rows are range-partitioned on ``(group, order)``; a partition id then
    identifies a contiguous range. The partitioned rows are checkpointed so
    that range counts and local positions see the same partitions (range
    bounds are sampled, and a recomputation could draw other bounds).
    ``order`` values must be unique per group.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, group, order).checkpoint(eager=True).withColumn(
        "_pid", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", group).orderBy(order)) - 1)
    counts = ranged.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        group, "_pid",
        F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_pid")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (local.join(offsets, [group, "_pid"])
            .withColumn(out, F.col("_off") + F.col("_local")).drop("_pid", "_local", "_off"))


def hash_positions(df: DataFrame, group: list[str], id_col: str, seed: int, out: str = "position",
                   buckets: int = 4096) -> DataFrame:
    """Position of each row within ``group`` in a seeded pseudo-random order.

    The order is that of ``xxhash64(seed, id)``, so it is the same on every run
    and for any partitioning. The hash is uniform, so its leading bits split
    each group into ``buckets`` ranges of similar size; the result also
    carries ``{out}_of``, the size of the row's group.
    """
    u = F.xxhash64(F.lit(seed), F.col(id_col)).bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    keyed = df.withColumn("_u", u).withColumn("_b", F.shiftright(F.col("_u"), HASH_BITS - buckets.bit_length() + 1))
    counts = keyed.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *group, "_b",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*group).orderBy("_b")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(*group)).alias(f"{out}_of"))
    local = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group, "_b").orderBy("_u", id_col)) - 1)
    return (local.join(offsets, [*group, "_b"])
            .withColumn(out, F.col("_off") + F.col("_local")).drop("_u", "_b", "_local", "_off"))


def group_quantiles(df: DataFrame, keys: list[str], value: str, probs=QUARTILES) -> DataFrame:
    """Exact quantiles ``q`` (an array) of ``value`` per group, interpolated at position ``p * (n - 1)``.

    Rows are first counted per distinct value. The values are then dealt to ranges,
    whose totals say how many rows lie below each range, so a group of any size is
    spread over many tasks. Rows with a NULL key or value are left out.
    """
    shared_dir(df.sparkSession)
    counts = (df.dropna(subset=[*keys, value]).groupBy(*keys, F.col(value).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")))
    ranged = counts.repartitionByRange(*keys, "_v").checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    group, earlier = Window.partitionBy(*keys), (Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*keys, "_pid").agg(F.sum("_n").alias("_size")).select(
        *keys, "_pid", F.sum("_size").over(group).alias("_total"),
        F.coalesce(F.sum("_size").over(group.orderBy("_pid").rowsBetween(*earlier)), F.lit(0)).alias("_off"))
    local = F.sum("_n").over(Window.partitionBy(*keys, "_pid").orderBy("_v").rowsBetween(*earlier))
    placed = (ranged.withColumn("_local", F.coalesce(local, F.lit(0))).join(offsets, [*keys, "_pid"])
              .withColumn("_first", F.col("_off") + F.col("_local")))

    def value_at(position):
        return F.max(F.when((position >= F.col("_first")) & (position < F.col("_first") + F.col("_n")), F.col("_v")))

    aggregates, results = [], []
    for i, p in enumerate(probs):
        at = F.lit(float(p)) * (F.col("_total") - 1)
        aggregates += [value_at(F.floor(at)).alias(f"_low{i}"), value_at(F.ceil(at)).alias(f"_high{i}"),
                       F.max(at - F.floor(at)).alias(f"_part{i}")]
        low, high, part = (F.col(f"_{side}{i}") for side in ("low", "high", "part"))
        results.append(F.when(low == high, low).otherwise((1 - part) * low + part * high))
    return placed.groupBy(*keys).agg(*aggregates).select(*keys, F.array(*results).alias("q"))


def sums_before(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """Add ``{column}_before``: the column's sum over the rows of the same ``key`` with a lower ``order``.

    ``order`` is unique within a key. Rows are dealt to ranges, so a key of any size is spread over many tasks.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(key, order).checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    earlier = (Window.unboundedPreceding, -1)
    ranges = Window.partitionBy(key).orderBy("_pid").rowsBetween(*earlier)
    offsets = ranged.groupBy(key, "_pid").agg(*[F.sum(c).alias(f"_{c}") for c in columns]).select(
        key, "_pid", *[F.coalesce(F.sum(f"_{c}").over(ranges), F.lit(0)).alias(f"_{c}") for c in columns])
    within = Window.partitionBy(key, "_pid").orderBy(order).rowsBetween(*earlier)
    local = ranged.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(within), F.lit(0)) for c in columns})
    return (local.join(offsets, [key, "_pid"])
            .withColumns({f"{c}_before": F.col(f"{c}_before") + F.col(f"_{c}") for c in columns})
            .drop("_pid", *[f"_{c}" for c in columns]))
