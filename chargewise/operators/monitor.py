"""Decision monitoring: per-minute counts by status, trend codes and totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATUSES = ["Approve", "DenyModel", "DenyRule"]
TREND_LABELS = {2: "Rising a lot", 1: "Rising", 0: "Stable", -1: "Falling", -2: "Falling a lot"}
MONITOR_SINCE = "2019-01-01 00:00:00"


def status() -> Column:
    """'Approve', 'DenyModel', 'DenyRule', or NULL for any other recommendation.

    Matching is exact: case and spaces matter, and a denial whose type is
    missing counts as a rule denial.
    """
    rec, kind = F.col("recommendation"), F.col("recommendation_type")
    return (F.when(rec == "approve", F.lit("Approve"))
            .when((rec == "deny") & (kind == "model_based"), F.lit("DenyModel"))
            .when(rec == "deny", F.lit("DenyRule")))


def with_status(ledger: DataFrame, since: str = MONITOR_SINCE) -> DataFrame:
    """Ledger rows since ``since`` with a known status."""
    return (ledger.where(F.col("transaction_date") >= F.lit(since).cast("timestamp_ntz"))
            .withColumn("status", status()).where(F.col("status").isNotNull()))


def status_per_minute(ledger: DataFrame, since: str = MONITOR_SINCE) -> DataFrame:
    """Rows per status and minute ('yyyy-MM-dd HH:mm'); empty minutes are absent."""
    return (with_status(ledger, since)
            .groupBy("status", F.date_format("transaction_date", "yyyy-MM-dd HH:mm").alias("minute"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy("status", "minute"))


def _all_statuses(df: DataFrame) -> DataFrame:
    """The three statuses as a tiny DataFrame of the same session."""
    return df.sparkSession.createDataFrame([(s,) for s in STATUSES], "status string")


def trend_code(curr: Column, prev: Column, points: Column, window: int = 5) -> Column:
    d = curr - prev
    return (F.when(points < 2 * window, F.lit(0))
            .when(d > prev / 2, F.lit(2)).when(d > 0, F.lit(1))
            .when(d < -prev / 2, F.lit(-2)).when(d < 0, F.lit(-1)).otherwise(F.lit(0))).cast("int")


def trend_label(code: Column) -> Column:
    expr = F.lit(None).cast("string")
    for k, v in TREND_LABELS.items():
        expr = F.when(code == k, F.lit(v)).otherwise(expr)
    return expr


def status_trend(per_minute: DataFrame, window: int = 5) -> DataFrame:
    """Trend per status from its last ``2 * window`` non-empty minutes; always three rows.

    ``curr`` sums the latest ``window`` points and ``prev`` the ``window``
    before; the code is 0 when a status has fewer than ``2 * window`` points.
    """
    latest = Window.partitionBy("status").orderBy(F.desc("minute"))
    ranked = per_minute.withColumn("rn", F.row_number().over(latest)).where(F.col("rn") <= 2 * window)
    sums = ranked.groupBy("status").agg(
        F.sum(F.when(F.col("rn") <= window, F.col("count"))).alias("curr"),
        F.sum(F.when(F.col("rn") > window, F.col("count"))).alias("prev"),
        F.max("rn").alias("points"))
    out = _all_statuses(per_minute).join(sums, "status", "left").select(
        "status", F.coalesce("curr", F.lit(0)).cast("long").alias("curr"),
        F.coalesce("prev", F.lit(0)).cast("long").alias("prev"), F.coalesce("points", F.lit(0)).alias("points"))
    code = trend_code(F.col("curr"), F.col("prev"), F.col("points"), window)
    return out.select("status", "curr", "prev", code.alias("code"), trend_label(code).alias("label"))


def status_totals(ledger: DataFrame, since: str = MONITOR_SINCE) -> DataFrame:
    """Count per status (zeros included) and a 'Total' row."""
    counts = with_status(ledger, since).groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    filled = _all_statuses(ledger).join(counts, "status", "left").select(
        "status", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    total = filled.agg(F.lit("Total").alias("status"), F.sum("count").cast("long").alias("count"))
    return filled.unionByName(total)


def monitoring_payload(ledger: DataFrame, since: str = MONITOR_SINCE, window: int = 5) -> DataFrame:
    """One row: three sorted minute series, trend codes and totals.

    Series length follows the number of distinct minutes, which is bounded by
    the monitored time span, not by the number of decisions.
    """
    per_minute = status_per_minute(ledger, since)
    series = per_minute.groupBy("status").agg(
        F.sort_array(F.collect_list(F.struct(F.col("minute").alias("minute"),
                                             F.col("count").alias("count")))).alias("series"))
    trend = status_trend(per_minute, window)
    totals = status_totals(ledger, since)
    by_status = (trend.join(series, "status", "left").join(totals, "status", "left")
                 .select("status", "series", "code", F.col("count").alias("total")))
    key = {"Approve": "approve", "DenyModel": "deny_model", "DenyRule": "deny_rule"}
    empty = F.array().cast("array<struct<minute:string,count:bigint>>")
    aggs = []
    for st, name in key.items():
        pick = F.col("status") == st
        aggs += [F.coalesce(F.first(F.when(pick, F.col("series")), ignorenulls=True), empty).alias(f"{name}_series"),
                 F.coalesce(F.max(F.when(pick, F.col("code"))), F.lit(0)).cast("int").alias(f"trend_{name}"),
                 F.coalesce(F.max(F.when(pick, F.col("total"))), F.lit(0)).cast("long").alias(f"total_{name}")]
    wide = by_status.agg(*aggs)
    ordered = ([f"{n}_series" for n in key.values()] + [f"trend_{n}" for n in key.values()]
               + [f"total_{n}" for n in key.values()])
    return wide.select(*ordered, (F.col("total_approve") + F.col("total_deny_model")
                                  + F.col("total_deny_rule")).alias("total"))
