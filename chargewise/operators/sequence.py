"""Per-key sequence measures that never put a key's whole history in one task.

Rows of a key are ordered by time, then ``transaction_id``. A key may hold a
large share of all rows, so rows are partitioned by ``(key, time slice)``:
within a slice ordinary row windows apply, and what earlier slices contribute
(their last time, their running totals) comes from a per-key, per-slice table
with one row per slice, joined back on ``(key, slice)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewise.functions.columns import DAY_US

ORDER = ("us", "transaction_id")


def _slice(slice_us: int) -> Column:
    return F.floor(F.col("us") / F.lit(slice_us))


def sequence_measures(df: DataFrame, key: str, *, previous: bool = True,
                      running: dict[str, Column] | None = None, include_current: bool = True,
                      slice_us: int = DAY_US, prefix: str = "", order: tuple[str, ...] = ORDER,
                      running_max: dict[str, Column] | None = None) -> DataFrame:
    """Add, per ``key`` in (us, transaction_id) order:

    * ``{prefix}prev_us``: ``us`` of the previous row (NULL on the first), if
      ``previous``;
    * one column per ``running`` entry: the sum of that expression over the
      rows before this one, or up to and including it when
      ``include_current``; 0 when there are none;
    * one column per ``running_max`` entry: the largest value over the same
      rows, NULL when there is none.

    ``df`` needs ``key``, ``us`` (epoch microseconds) and the ``order``
    columns, which must start with ``us``.
    """
    running = running or {}
    running_max = running_max or {}
    sl = f"{prefix}_slice"
    data = df.withColumn(sl, _slice(slice_us))
    for name, expr in {**running, **running_max}.items():
        data = data.withColumn(f"_v_{name}", expr)

    within = Window.partitionBy(key, sl).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    cols = []
    if previous:
        cols.append(F.lag("us").over(within).alias(f"_lag_{prefix}"))
    for name in running:
        cols.append(F.sum(f"_v_{name}").over(upto).alias(f"_in_{name}"))
    for name in running_max:
        cols.append(F.max(f"_v_{name}").over(upto).alias(f"_in_{name}"))
    data = data.select("*", *cols)

    slice_aggs = []
    if previous:
        slice_aggs.append(F.max("us").alias("_last"))
    for name in running:
        slice_aggs.append(F.sum(f"_v_{name}").alias(f"_tot_{name}"))
    for name in running_max:
        slice_aggs.append(F.max(f"_v_{name}").alias(f"_tot_{name}"))
    per_slice = df.withColumn(sl, _slice(slice_us))
    for name, expr in {**running, **running_max}.items():
        per_slice = per_slice.withColumn(f"_v_{name}", expr)
    per_slice = per_slice.groupBy(key, sl).agg(*slice_aggs)
    earlier = Window.partitionBy(key).orderBy(sl)
    prior_frame = earlier.rowsBetween(Window.unboundedPreceding, -1)
    prior_cols = [key, sl]
    if previous:
        prior_cols.append(F.lag("_last").over(earlier).alias("_prev_slice_last"))
    for name in running:
        prior_cols.append(F.sum(f"_tot_{name}").over(prior_frame).alias(f"_pri_{name}"))
    for name in running_max:
        prior_cols.append(F.max(f"_tot_{name}").over(prior_frame).alias(f"_pri_{name}"))
    prior = per_slice.select(*prior_cols)

    out = data.join(prior, [key, sl], "left")
    adds = {}
    if previous:
        adds[f"{prefix}prev_us"] = F.coalesce(F.col(f"_lag_{prefix}"), F.col("_prev_slice_last"))
    for name in running:
        adds[name] = F.coalesce(F.col(f"_in_{name}"), F.lit(0)) + F.coalesce(F.col(f"_pri_{name}"), F.lit(0))
    for name in running_max:
        adds[name] = F.greatest(F.col(f"_in_{name}"), F.col(f"_pri_{name}"))
    out = out.withColumns(adds)
    drop = [sl, "_prev_slice_last", f"_lag_{prefix}"] + [c for n in [*running, *running_max] for c in
                                                         (f"_v_{n}", f"_in_{n}", f"_pri_{n}")]
    return out.drop(*[c for c in drop if c in out.columns])


def recent_count(df: DataFrame, key: str, lookback_us: int, out: str, slice_us: int = DAY_US) -> DataFrame:
    """Number of the key's earlier rows, in (us, id) order, with time at or after ``us - lookback``.

    Equal times with a smaller id count as earlier. Rows of the previous slice
    within the lookback of the slice start are copied into the slice, so each
    ``(key, slice)`` partition holds everything it needs.
    """
    if lookback_us > slice_us:
        raise ValueError("lookback must not exceed the slice")
    sl = F.floor(F.col("us") / F.lit(slice_us))
    base = df.select(key, "us", "transaction_id").withColumn("_s", sl)
    halo_cond = F.col("us") >= (F.col("_s") + 1) * slice_us - lookback_us
    both = base.select(key, "us", "transaction_id", F.explode(F.array_compact(F.array(
        F.struct(F.col("_s").alias("s"), F.lit(True).alias("own")),
        F.when(halo_cond, F.struct((F.col("_s") + 1).alias("s"), F.lit(False).alias("own"))),
    ))).alias("e")).select(key, "us", "transaction_id", "e.*")
    w = Window.partitionBy(key, "s").orderBy(*ORDER)
    older = Window.partitionBy(key, "s").orderBy("us").rangeBetween(Window.unboundedPreceding, -lookback_us - 1)
    counted = both.select(
        key, "transaction_id", "own",
        ((F.row_number().over(w) - 1) - F.count(F.lit(1)).over(older)).alias(out),
    ).where("own").drop("own")
    return df.join(counted, [key, "transaction_id"], "left")
