"""Anomaly detectors for investigation.

Gap detectors look at each key's previous payment; amount detectors compare a
payment with its key's whole history, later payments included, so they suit
investigation rather than model features. Whole-key statistics are grouped
aggregations joined back to the rows, which keeps a hot key from becoming one
window task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.functions.columns import epoch_micros, hour_of_day, minutes_between
from chargewise.functions.stats import approx_quantiles
from chargewise.operators.ranking import group_quantiles
from chargewise.operators.sequence import sequence_measures
from chargewise.session import shared_dir


def with_gaps(tx: DataFrame, key: str, out_prefix: str, minutes: float = 60.0) -> DataFrame:
    """``{out_prefix}_gap_minutes`` since the key's previous payment and the fast-repeat flag."""
    with_us = tx.withColumn("us", epoch_micros("transaction_date")) if "us" not in tx.columns else tx
    seq = sequence_measures(with_us, key, prefix=f"{out_prefix}_")
    gap = minutes_between(F.col("us"), F.col(f"{out_prefix}_prev_us"))
    return seq.withColumn(f"{out_prefix}_gap_minutes", gap).withColumn(
        f"{out_prefix}_fast_repeat", F.coalesce(gap <= F.lit(minutes), F.lit(False))
    ).drop(f"{out_prefix}_prev_us")


def _narrow(tx: DataFrame, cols: list[str]) -> DataFrame:
    """The columns a per-key pass needs, with ``us``, checkpointed once.

    Each per-key pass reads its input twice (the rows and a per-slice table);
    reading a checkpoint avoids re-deriving the one-row-per-payment input.
    """
    shared_dir(tx.sparkSession)
    return tx.select("transaction_id", *cols, epoch_micros("transaction_date").alias("us")).checkpoint(eager=True)


def transaction_gaps(tx: DataFrame, minutes: float = 60.0) -> DataFrame:
    base = _narrow(tx, ["user_id", "card_number"])
    user = with_gaps(base.select("transaction_id", "user_id", "us"), "user_id", "user", minutes)
    card = with_gaps(base.select("transaction_id", "card_number", "us"), "card_number", "card", minutes)
    return user.join(card, "transaction_id").select(
        "transaction_id", "user_gap_minutes", "card_gap_minutes", "user_fast_repeat", "card_fast_repeat")


def fast_repeaters(tx: DataFrame, key: str, min_repeats: int = 2, minutes: float = 60.0) -> DataFrame:
    """Keys with at least ``min_repeats`` payments within ``minutes`` of their previous one."""
    g = with_gaps(_narrow(tx, [key]), key, "k", minutes)
    return (g.groupBy(key).agg(F.count_if("k_fast_repeat").alias("fast_repeats"))
            .where(F.col("fast_repeats") >= min_repeats))


def fast_repeaters_with_chargeback(tx: DataFrame, min_repeats: int = 2, minutes: float = 60.0) -> DataFrame:
    """Fast-repeating accounts and cards that also have chargebacks, with their number."""
    users = fast_repeaters(tx, "user_id", min_repeats, minutes)
    cards = fast_repeaters(tx, "card_number", min_repeats, minutes)
    cbk = tx.where(F.col("has_cbk"))
    user_cbk = cbk.groupBy("user_id").agg(F.count(F.lit(1)).alias("chargebacks"))
    card_cbk = cbk.groupBy("card_number").agg(F.count(F.lit(1)).alias("chargebacks"))
    u = users.join(user_cbk, "user_id").select(
        F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("key"), "fast_repeats", "chargebacks")
    c = cards.join(card_cbk, "card_number").select(
        F.lit("card").alias("kind"), F.col("card_number").alias("key"), "fast_repeats", "chargebacks")
    return u.unionByName(c)


def active_entities(tx: DataFrame, key: str, min_tx: int) -> DataFrame:
    """Rows whose ``key`` has at least ``min_tx`` rows (a semi join on a grouped count)."""
    active = tx.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_tx).select(key)
    return tx.join(active, key, "left_semi")


def with_key_amount_stats(tx: DataFrame, key: str) -> DataFrame:
    """Join each key's payment count, mean and sample std of amount (std 0 becomes 1e-6)."""
    stats = tx.groupBy(key).agg(
        F.count(F.lit(1)).alias("key_rows"), F.avg("transaction_amount").alias("key_mean"),
        F.stddev_samp("transaction_amount").alias("key_std_raw"))
    stats = stats.withColumn("key_std", F.when(F.col("key_std_raw") == 0, F.lit(1e-6)).otherwise(F.col("key_std_raw")))
    return tx.join(stats.drop("key_std_raw"), key, "left")


def amount_anomalies(tx: DataFrame, key: str, z: float, min_tx: int) -> DataFrame:
    """Payments whose amount z-score within their key exceeds ``z`` (one-sided)."""
    s = with_key_amount_stats(tx, key)
    zcol = (F.col("transaction_amount") - F.col("key_mean")) / F.col("key_std")
    return (s.where((F.col("key_rows") >= min_tx) & F.col("key_std").isNotNull()
                    & F.col("transaction_amount").isNotNull())
            .withColumn("z", zcol).where(F.col("z") > z)
            .select("transaction_id", key, "transaction_amount", "z"))


def user_amount_anomalies(tx: DataFrame, z: float = 1.0, min_tx: int = 6) -> DataFrame:
    return amount_anomalies(tx, "user_id", z, min_tx)


def merchant_amount_anomalies(tx: DataFrame, z: float = 1.2, min_tx: int = 3) -> DataFrame:
    return amount_anomalies(tx, "merchant_id", z, min_tx)


def unusual_hour_rows(tx: DataFrame, hours: float = 4.0, min_tx: int = 3) -> DataFrame:
    """Every payment of accounts with at least ``min_tx`` payments, with its
    circular distance from the account's mean hour and the ``unusual`` flag."""
    h = hour_of_day()
    angle = F.lit(2 * math.pi) * h / F.lit(24.0)
    per_user = tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.sin(angle)).alias("ms"), F.avg(F.cos(angle)).alias("mc"))
    mean_angle = F.when(F.hypot("ms", "mc") < 1e-9, F.lit(0.0)).otherwise(
        F.pmod(F.atan2(F.col("ms"), F.col("mc")), F.lit(2 * math.pi)))
    # Rounded to 1e-9 h so that means which are whole hours in exact arithmetic
    # stay whole, and a distance of exactly ``hours`` is not flagged by float noise.
    mean_hour = F.pmod(F.round(mean_angle * F.lit(24.0) / F.lit(2 * math.pi), 9), F.lit(24.0))
    per_user = per_user.where(F.col("n") >= min_tx).select("user_id", mean_hour.alias("mean_hour"))
    rows = tx.join(per_user, "user_id").withColumn("hour", h)
    d = F.abs(F.col("hour") - F.col("mean_hour"))
    return rows.withColumn("distance", F.least(d, F.lit(24.0) - d)).withColumn(
        "unusual", F.col("distance") > hours)


def unusual_hours(tx: DataFrame, hours: float = 4.0, min_tx: int = 3) -> DataFrame:
    return (unusual_hour_rows(tx, hours, min_tx).where("unusual")
            .select("transaction_id", "user_id", "hour", "mean_hour", "distance"))


def chargeback_rate_by_unusual_hours(tx: DataFrame, hours: float = 4.0, min_tx: int = 3) -> DataFrame:
    per_user = unusual_hour_rows(tx, hours, min_tx).groupBy("user_id").agg(
        F.bool_or("unusual").alias("has_unusual_hour"),
        F.coalesce(F.bool_or(F.col("has_cbk")), F.lit(False)).alias("any_cbk"))
    return per_user.groupBy("has_unusual_hour").agg(
        F.count(F.lit(1)).alias("users"), F.avg(F.col("any_cbk").cast("double")).alias("cbk_user_share"))


def device_amount_outliers(tx: DataFrame, factor: float = 1.0, approximate: bool = False,
                           accuracy: int = 1000) -> DataFrame:
    """Payments above their device's third quartile plus ``factor`` IQRs (upper side only)."""
    rows = tx.where(F.col("device_id").isNotNull() & F.col("transaction_amount").isNotNull())
    if approximate:
        # The approximate quantile takes the rank below where a rank is whole; the hair above 0.25 takes the next.
        q = rows.groupBy("device_id").agg(
            approx_quantiles("transaction_amount", (0.25 + 1e-9, 0.75), accuracy).alias("q"))
    else:
        q = group_quantiles(rows, ["device_id"], "transaction_amount", (0.25, 0.75))
    fences = q.select(
        "device_id", (F.col("q")[1] + F.lit(factor) * (F.col("q")[1] - F.col("q")[0])).alias("upper_fence"))
    return (rows.join(fences, "device_id").where(F.col("transaction_amount") > F.col("upper_fence"))
            .select("transaction_id", "device_id", "transaction_amount", "upper_fence"))


def flag_precision(flagged: DataFrame, tx: DataFrame, detector: str) -> DataFrame:
    """Flagged rows of one detector, chargebacks among them and their share."""
    labelled = flagged.select("transaction_id").join(tx.select("transaction_id", "has_cbk"), "transaction_id")
    return labelled.agg(
        F.count(F.lit(1)).alias("flagged"), F.count_if(F.col("has_cbk")).alias("chargebacks"),
    ).select(F.lit(detector).alias("detector"), "flagged", "chargebacks",
             F.try_divide(F.col("chargebacks").cast("double"), F.col("flagged")).alias("precision"))


def detector_precision(tx: DataFrame) -> DataFrame:
    return (flag_precision(user_amount_anomalies(tx), tx, "user_amount")
            .unionByName(flag_precision(merchant_amount_anomalies(tx), tx, "merchant_amount"))
            .unionByName(flag_precision(device_amount_outliers(tx), tx, "device_amount")))
