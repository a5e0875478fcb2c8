"""Behavioural features of accounts with too many payments for one task.

The definitions are those of :mod:`chargewise.operators.features`, and so are the
results. An account's payments are numbered in order and cut into blocks, and no step
gathers more than a block with what it needs from earlier ones:

* running totals come from one row per account and day;
* the last payments before a block are copied into it;
* payments in a time window that began before the block are counted at the window's start;
* a value's first use is found by aggregation;
* medians and percentiles come from a grid of blocks in time order and blocks in amount
  order: whole cells are counted, and only the cells at the edge are compared row by row.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewise.functions.columns import HOUR_US, minutes_between
from chargewise.operators import features as feat
from chargewise.operators.ranking import ordered_positions
from chargewise.operators.sequence import sequence_measures
from chargewise.session import shared_dir

BLOCK = 4096
TAIL = 9  # earlier payments that the amount trend looks back to
PARTS = 16  # tasks that share the payments of one amount block


def behavioural_features(tx: DataFrame, block: int = BLOCK, accounts: DataFrame | None = None) -> DataFrame:
    """Every training feature of every payment, with raw category columns.

    Accounts of up to ``block`` payments are handled whole, larger ones in blocks.
    Where ``tx`` is costly to derive, ``accounts`` gives the same payments in a cheaper form to find the large accounts.
    """
    if block <= TAIL:
        raise ValueError(f"a block must hold more than {TAIL} payments")
    shared_dir(tx.sparkSession)
    p = feat.prepare(tx)
    large = ((p if accounts is None else feat.prepare(accounts)).groupBy("user_id").agg(F.count("*").alias("_size"), F.avg("x").alias("_mid"))
             .where(F.col("_size") > block).checkpoint())
    if large.isEmpty():
        return feat.whole_account_features(p)
    whole = feat.whole_account_features(p.join(large, "user_id", "left_anti"))
    return whole.unionByName(block_features(p.join(large, "user_id"), block).select(whole.columns))


def block_features(p: DataFrame, block: int) -> DataFrame:
    """Features of prepared payments that carry their account's ``_size`` and mean amount ``_mid``."""
    x, label = F.col("x"), F.col("has_cbk")
    labelled = label.isNotNull().cast("long")
    distance = F.coalesce(x - F.col("_mid"), F.lit(0.0))  # sums of distances keep their digits
    seq = sequence_measures(
        p, "user_id", running={"_pos": F.lit(1), "_n": x.isNotNull().cast("long"), "_sum": distance,
                               "_squares": distance * distance, "_labels": labelled,
                               "_cbk": F.coalesce(label.cast("double"), F.lit(0.0))},
        running_max={"_high": x, "_low": -x}).checkpoint()

    own = seq.withColumns({"_block": F.expr(f"(_pos - 1) div {block}"), "_own": F.lit(True)})
    tail = own.where((F.col("_pos") - 1) % block >= block - TAIL).withColumns(
        {"_block": F.col("_block") + 1, "_own": F.lit(False)})
    whole = Window.partitionBy("user_id", "_block")

    def last(rows: int) -> Window:
        return whole.orderBy("_pos").rowsBetween(1 - rows, 0)

    def count(counted: Column, width: int) -> Column:
        return F.count(F.when(F.col("_own") & counted, 1)).over(whole.orderBy("us").rangeBetween(-width, -1))

    spread, n, mean = F.stddev_samp("x").over(last(5)), F.col("_n"), F.col("_mid") + F.try_divide("_sum", "_n")
    std = F.sqrt(F.greatest(F.try_divide(F.col("_squares") - F.try_divide(F.col("_sum") ** 2, n), n - 1), F.lit(0.0)))
    earlier_labels = F.col("_labels") - labelled
    windows = own.unionByName(tail).select(
        "*", F.avg("x").over(last(5)).alias("mean_amount_last5"), F.coalesce(spread, F.lit(0.0)).alias("std_amount_last5"),
        F.when(F.col("_pos") >= 10, F.regr_slope("x", F.col("_pos").cast("double")).over(last(10))).otherwise(0.0)
        .alias("user_amount_trend"),
        *[count(label.isNotNull() if name in feat.LABELLED_COUNTS else F.lit(True), width).alias(name)
          for name, width in feat.COUNT_WINDOWS.items()],
        F.min(F.when(F.col("_own"), F.col("us"))).over(whole).alias("_start"),
        F.min(F.when(F.col("_own"), earlier_labels)).over(whole).alias("_labels_before")).where("_own")
    out = windows.withColumns({
        "time_since_last_tx": F.coalesce(minutes_between(F.col("us"), F.col("prev_us")), F.lit(feat.FIRST_ROW_RECENCY)),
        "user_mean_amount": mean,
        "user_std_amount": F.when((n < 2) | (F.col("_high") == -F.col("_low")) | (std == 0), 1.0).otherwise(std),
        "user_cbk_rate": F.coalesce(F.try_divide(F.col("_cbk") - F.coalesce(label.cast("double"), F.lit(0.0)),
                                                 earlier_labels), F.lit(0.0))})
    out = with_first_uses(with_earlier_blocks(out, seq, block), seq)
    ranks = running_ranks(seq, block)
    before = n - x.isNotNull().cast("long")
    out = out.join(ranks, ["user_id", "_n"], "left").withColumn(
        "amount_percentile_user", F.when(before == 0, 0.5).when(x.isNull(), 0.0).otherwise(F.try_divide("_below", before)))
    return feat.relative_amounts(out)


def with_earlier_blocks(out: DataFrame, seq: DataFrame, block: int) -> DataFrame:
    """Add to the time-window counts the payments of earlier blocks.

    A window that starts before its payment's block asks how many of the account's
    payments lie before its start.
    """
    shifts = F.array(*[F.lit(width).cast("long") for width in (0, *feat.COUNT_WINDOWS.values())])
    asked = out.where("_block > 0").select(
        "user_id", "transaction_id", "us", F.explode(F.filter(shifts, lambda s: F.col("us") - s <= F.col("_start"))).alias("shift"))
    asked = asked.withColumns({"us": F.col("us") - F.col("shift"), "_row": F.lit(0), "_labelled": F.lit(0)})
    rows = seq.select("user_id", "transaction_id", "us", F.lit(None).cast("long").alias("shift"), F.lit(1).alias("_row"),
                      F.col("has_cbk").isNotNull().cast("int").alias("_labelled"))
    answers = sequence_measures(rows.unionByName(asked), "user_id", previous=False, include_current=False, slice_us=HOUR_US,
                                running={"_rows": F.col("_row"), "_known": F.col("_labelled")},
                                order=("us", "_row", "transaction_id")).where("shift IS NOT NULL")

    def at(shift: int, what: str) -> Column:
        return F.max(F.when(F.col("shift") == shift, F.col(what)))

    sources = {name: "_known" if name in feat.LABELLED_COUNTS else "_rows" for name in feat.COUNT_WINDOWS}
    table = answers.groupBy("transaction_id").agg(
        at(0, "_rows").alias("_upto_rows"), at(0, "_known").alias("_upto_known"),
        *[at(width, sources[name]).alias(f"_from_{name}") for name, width in feat.COUNT_WINDOWS.items()])
    upto = {"_rows": F.coalesce("_upto_rows", F.col("_block") * block), "_known": F.coalesce("_upto_known", "_labels_before")}
    return out.join(table, "transaction_id", "left").withColumns({
        name: F.col(name) + F.coalesce(upto[source] - F.col(f"_from_{name}"), F.lit(0)) for name, source in sources.items()})


def with_first_uses(out: DataFrame, seq: DataFrame) -> DataFrame:
    """Add the flags of payments that are the account's first with their device, merchant or card."""
    first = F.min_by("transaction_id", F.struct("us", "transaction_id")).alias("transaction_id")
    uses = reduce(DataFrame.unionByName, [seq.groupBy("user_id", column).agg(first).select("transaction_id", F.lit(flag).alias("_flag"))
                                          for column, flag in feat.NOVELTY.items()])
    flags = uses.groupBy("transaction_id").agg(*[F.max((F.col("_flag") == flag).cast("int")).alias(flag)
                                                 for flag in feat.NOVELTY.values()])
    return out.join(flags, "transaction_id", "left").withColumns(
        {flag: F.coalesce(flag, F.lit(0)) for flag in feat.NOVELTY.values()})


def earlier_smaller(values) -> list[int]:
    """For each value, how many before it are smaller."""
    seen, out = [], []
    for value in values:
        out.append(bisect_left(seen, value))
        insort(seen, value)
    return out


def running_ranks(seq: DataFrame, block: int) -> DataFrame:
    """``user_median_amount`` and ``_below`` (earlier smaller amounts) after each account's ``_n``-th known amount.

    Each known amount has a place in time order and one in amount order, equal amounts
    latest first. Blocks hold at least the square root of the account's size, so an
    account has no more pairs of blocks than payments.
    """
    place = F.col("_n") - 1
    known = seq.where(F.col("x").isNotNull()).select(
        "user_id", "x", "_n", F.greatest(F.lit(block), F.ceil(F.sqrt("_size"))).cast("long").alias("width"),
        F.struct("x", (-F.col("_n")).alias("later")).alias("_order"))
    placed = ordered_positions(known, "user_id", "_order", "rank").select(
        "user_id", "x", "_n", "width", "rank", F.floor(place / F.col("width")).alias("slice"),
        F.floor(F.col("rank") / F.col("width")).alias("range")).checkpoint()

    # Per pair: amounts of this range in earlier slices, and amounts of lower ranges in earlier slices.
    edges = placed.groupBy("user_id", "width").agg(F.max("slice").alias("last"))
    slices = edges.select("*", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("slice")).repartition("user_id", "slice")
    pairs = slices.select("*", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("range")).join(
        placed.groupBy("user_id", "slice", "range").agg(F.count("*").alias("held")), ["user_id", "slice", "range"], "left")
    before = (Window.unboundedPreceding, -1)
    grid = pairs.withColumn("earlier", F.coalesce(F.sum("held").over(
        Window.partitionBy("user_id", "range").orderBy("slice").rowsBetween(*before)), F.lit(0)))
    grid = grid.withColumn("lower", F.coalesce(F.sum("earlier").over(
        Window.partitionBy("user_id", "slice").orderBy("range").rowsBetween(*before)), F.lit(0))).checkpoint()

    # A slice moves the median by less than its own length, so only amounts that close to it can become the median.
    half, width = F.floor(F.col("slice") * F.col("width") / 2), F.col("width")
    near = grid.where((F.col("earlier") > 0) & (F.col("lower") <= half + width + 1)
                      & (F.col("lower") + F.col("earlier") >= half - width))
    near = near.select("user_id", "range", "lower", F.col("slice").alias("_slice"),
                       F.explode(F.array(*map(F.lit, range(PARTS)))).alias("part"))
    candidates = placed.withColumn("part", (F.col("_n") % PARTS).cast("int")).join(near, ["user_id", "range", "part"]).where(
        F.col("slice") < F.col("_slice")).select(
            F.col("user_id").alias("account"), F.col("_slice").alias("near"), F.col("x").alias("amount"), "lower")

    def in_slice(own: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("_n")
        values, skipped, medians = sorted(near["amount"]), int(near["lower"].min()) if len(near) else 0, []
        for n, x in zip(own["_n"].tolist(), own["x"].tolist()):
            insort(values, x)
            medians.append((values[(n + 1) // 2 - skipped - 1] + values[n // 2 - skipped]) / 2)
        return pd.DataFrame({"user_id": own["user_id"], "_n": own["_n"], "user_median_amount": medians,
                             "smaller": earlier_smaller(own["range"].tolist())})

    def in_range(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("_n")
        return pd.DataFrame({"user_id": own["user_id"], "_n": own["_n"], "slice": own["slice"], "range": own["range"],
                             "smaller_here": earlier_smaller(own["rank"].tolist())})

    by_slice = placed.select("user_id", "slice", "_n", "x", "range").groupBy("user_id", "slice").cogroup(
        candidates.groupBy("account", "near")).applyInPandas(
            in_slice, "user_id long, _n long, user_median_amount double, smaller long")
    by_range = placed.select("user_id", "slice", "_n", "range", "rank").groupBy("user_id", "range").applyInPandas(
        in_range, "user_id long, _n long, slice long, range long, smaller_here long")
    return (by_range.join(grid.select("user_id", "slice", "range", "lower"), ["user_id", "slice", "range"])
            .join(by_slice, ["user_id", "_n"])
            .select("user_id", "_n", "user_median_amount",
                    (F.col("lower") + F.col("smaller") + F.col("smaller_here")).alias("_below")))
