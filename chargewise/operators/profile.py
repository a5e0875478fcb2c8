"""Profiles of the payment export: data quality, distributions, volumes.

Every operator here is a grouped or global aggregation, planned as a partial
aggregation before the shuffle and a final one after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewise.functions.columns import hour_of_day, weekday_monday0, weekday_name
from chargewise.functions.stats import QUARTILES, approx_quantiles, quantiles
from chargewise.operators.ranking import group_quantiles


def _unpivot_columns(df: DataFrame, stats: DataFrame, distinct_prefix: str) -> DataFrame:
    rows = [F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                     F.col(f"nn_{i}").alias("non_null"),
                     (F.col("n_rows") - F.col(f"nn_{i}")).alias("nulls"),
                     F.col(f"{distinct_prefix}_{i}").alias("distinct_values"))
            for i, f in enumerate(df.schema.fields)]
    return stats.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type name, non-null, null and exact distinct non-null counts."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count(F.col(c)).alias(f"nn_{i}"), F.count_distinct(F.col(c)).alias(f"nd_{i}")]
    return _unpivot_columns(df, df.agg(*aggs), "nd")


def approx_profile_columns(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`profile_columns`, with distinct counts from HyperLogLog++ sketches.

    One pass and no per-column shuffle of distinct values; the relative error
    of each distinct count is about ``rsd``.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count(F.col(c)).alias(f"nn_{i}"), F.approx_count_distinct(F.col(c), rsd).alias(f"nd_{i}")]
    return _unpivot_columns(df, df.agg(*aggs), "nd")


def describe_numeric(df: DataFrame, value: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max; NULLs ignored."""
    keyed = df.select(F.lit(0).alias("_all"), value)
    totals = keyed.agg(
        F.lit(0).alias("_all"), F.count(value).alias("n"), F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"), F.min(value).cast("double").alias("min"),
        F.max(value).cast("double").alias("max"))
    q = group_quantiles(keyed, ["_all"], value)
    return totals.join(q, "_all", "left").select(
        "n", "mean", "std", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"), "max")


def class_balance(tx: DataFrame) -> DataFrame:
    """Payments and share per label value, NULL included."""
    counts = tx.groupBy("has_cbk").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def date_range(tx: DataFrame) -> DataFrame:
    return tx.agg(F.min("transaction_date").alias("first_time"), F.max("transaction_date").alias("last_time"),
                  F.count(F.lit(1)).alias("rows"))


def amount_by_label(tx: DataFrame) -> DataFrame:
    """Box-plot numbers per label: quartiles, 1.5 IQR whiskers and outlier count.

    The quartiles are one row per label, so they are broadcast back to the
    payments for the whisker pass.
    """
    rows = tx.where(F.col("has_cbk").isNotNull() & F.col("transaction_amount").isNotNull())
    q = rows.groupBy("has_cbk").agg(F.count(F.lit(1)).alias("n")).join(
        group_quantiles(rows, ["has_cbk"], "transaction_amount"), "has_cbk")
    q = q.select("has_cbk", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"))
    a = F.col("transaction_amount")
    lo, hi = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")), F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    whiskers = rows.join(F.broadcast(q), "has_cbk").groupBy("has_cbk").agg(
        F.min(F.when(a >= lo, a)).alias("lower_whisker"), F.max(F.when(a <= hi, a)).alias("upper_whisker"))
    outliers = rows.join(F.broadcast(whiskers), "has_cbk").groupBy("has_cbk").agg(
        F.count_if((a < F.col("lower_whisker")) | (a > F.col("upper_whisker"))).alias("outliers"))
    return (q.join(whiskers, "has_cbk").join(outliers, "has_cbk")
            .select("has_cbk", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"))


def approx_amount_quartiles_by_label(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = tx.where(F.col("has_cbk").isNotNull() & F.col("transaction_amount").isNotNull())
    q = rows.groupBy("has_cbk").agg(F.count(F.lit(1)).alias("n"),
                                    approx_quantiles("transaction_amount", QUARTILES, accuracy).alias("q"))
    return q.select("has_cbk", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3"))


def counts_by_hour(tx: DataFrame) -> DataFrame:
    return tx.groupBy(hour_of_day().alias("hour"), "has_cbk").agg(F.count(F.lit(1)).alias("rows"))


def counts_by_weekday(tx: DataFrame) -> DataFrame:
    return (tx.groupBy(weekday_monday0().alias("weekday"), weekday_name().alias("weekday_name"), "has_cbk")
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("weekday", "has_cbk"))


def missing_device_rate(tx: DataFrame) -> DataFrame:
    """Chargeback rate of payments without a device beside the overall rate."""
    label = F.col("has_cbk").cast("double")
    no_device = F.col("device_id").isNull()
    return tx.agg(
        F.count_if(no_device).alias("rows_without_device"),
        F.avg(F.when(no_device, label)).alias("cbk_rate_without_device"),
        F.avg(label).alias("overall_cbk_rate"),
    )


def shared_devices(tx: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` devices used by more than one account, most accounts first."""
    per_device = (tx.where(F.col("device_id").isNotNull()).groupBy("device_id")
                  .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows")))
    return per_device.where(F.col("users") > 1).orderBy(F.desc("users"), F.asc("device_id")).limit(top)


def merchant_label_counts(tx: DataFrame) -> DataFrame:
    return tx.groupBy("merchant_id").agg(
        F.count_if(~F.col("has_cbk")).alias("clean"),
        F.count_if(F.col("has_cbk")).alias("chargeback"),
        F.count_if(F.col("has_cbk").isNull()).alias("unlabelled"),
    )


def single_transaction_merchants(tx: DataFrame) -> DataFrame:
    """Merchants seen in exactly one payment, with that payment's id and label."""
    per_merchant = tx.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("transaction_id").alias("transaction_id"),
        F.max("has_cbk").alias("has_cbk"))
    return per_merchant.where(F.col("n") == 1).select("merchant_id", "transaction_id", "has_cbk")


def fraud_users_with_device(tx: DataFrame) -> DataFrame:
    return (tx.where(F.col("has_cbk") & F.col("device_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")))


def hourly_volume(tx: DataFrame) -> DataFrame:
    """Per date and hour: payments, total amount and chargeback count, largest total first."""
    return tx.groupBy(F.to_date("transaction_date").alias("date"), hour_of_day().alias("hour")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("total_amount"),
        F.count_if(F.col("has_cbk")).alias("chargeback_amount"),
    ).orderBy(F.desc("total_amount"), "date", "hour")


def describe_measures(df: DataFrame, measures: list[str]) -> DataFrame:
    """One :func:`describe_numeric` row per measure column, named in ``measure``."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures
    ])).alias("x")).select("x.*")
    q = quantiles("v")
    return long.groupBy("measure").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), q.alias("q"), F.max("v").alias("max"),
    ).select("measure", "n", "mean", "std", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
             F.col("q")[2].alias("q75"), "max")


def hourly_volume_summary(tx: DataFrame) -> DataFrame:
    return describe_measures(hourly_volume(tx), ["transaction_count", "total_amount", "chargeback_amount"])
