"""Accounts that share devices: alerts on devices with fraud, and rings of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.functions.columns import epoch_micros
from chargewise.operators.components import connected_components
from chargewise.operators.ranking import sums_before


def device_alerts(tx: DataFrame, delay_days: int = 7) -> DataFrame:
    """Payments from a device on which other accounts had a chargeback at least ``delay_days`` before.

    ``other_accounts`` counts those accounts, each once. An account counts on a device from its first
    chargeback there on, so these few events are counted along each device's payments in order of time, in
    ranges that spread a busy device over many tasks. A missing device matches nothing.
    """
    rows = tx.where("device_id IS NOT NULL AND transaction_date IS NOT NULL")
    victims = rows.where("has_cbk").groupBy("device_id", "user_id").agg(
        (F.min("transaction_date") + F.make_dt_interval(days=F.lit(delay_days))).alias("known")).checkpoint()

    def event(time: str, kind: int, key: str, hit: int):
        at = F.struct(F.col(time).alias("time"), F.lit(kind).alias("kind"), F.col(key).alias("id")).alias("at")
        return ["device_id", "user_id", at, F.lit(hit).cast("long").alias("hit")]

    affected = rows.join(victims.select("device_id").distinct(), "device_id", "left_semi")
    events = victims.select(*event("known", 0, "user_id", 1)).union(
        affected.select(*event("transaction_date", 1, "transaction_id", 0)))
    counted = sums_before(events, "device_id", "at", ["hit"]).where("at.kind = 1")
    own = F.coalesce((F.col("known") <= F.col("at.time")).cast("long"), F.lit(0))
    return (counted.join(victims, ["device_id", "user_id"], "left")
            .select(F.col("at.id").alias("transaction_id"), "user_id", "device_id",
                    (F.col("hit_before") - own).alias("other_accounts")).where("other_accounts > 0"))


def quick_succession_links(tx: DataFrame, minutes: int = 60) -> DataFrame:
    """Links ``(a, b)`` that connect all accounts with payments from one device at most ``minutes`` apart.

    Time is cut into slices of that length. All payments of a device within a slice are close
    enough, so its accounts are linked to the smallest one; two neighbouring slices are linked if the last
    payment of one is close enough to the first of the next. So no pairs of payments are formed.
    """
    width = minutes * 60_000_000
    at = epoch_micros("transaction_date")
    used = (tx.where("device_id <> 0 AND user_id IS NOT NULL AND transaction_date IS NOT NULL")
            .groupBy("device_id", F.floor(at / width).alias("slice"), F.col("user_id").alias("a"))
            .agg(F.min(at).alias("first"), F.max(at).alias("last")).checkpoint())
    slices = used.groupBy("device_id", "slice").agg(
        F.min("a").alias("b"), F.min("first").alias("first"), F.max("last").alias("last"))
    within = used.select("device_id", "slice", "a").join(slices, ["device_id", "slice"]).select("a", "b")
    following = slices.select("device_id", (F.col("slice") - 1).alias("slice"), F.col("b").alias("a"), F.col("first").alias("next"))
    across = (slices.join(following, ["device_id", "slice"]).where(F.col("next") - F.col("last") <= width).select("a", "b"))
    return within.union(across).where("a <> b").distinct()


def account_rings(tx: DataFrame, minutes: int = 60) -> DataFrame:
    """One row per account of each ring: accounts linked, directly or through others, by quick use of one device.

    ``ring_id`` is the ring's smallest account. ``devices``, ``payments`` and ``chargebacks`` count
    everything the ring's accounts did, summed per account before they meet.
    """
    rings = (connected_components(quick_succession_links(tx, minutes), "a", "b")
             .select(F.col("node").alias("user_id"), F.col("component").alias("ring_id")).checkpoint())
    done = tx.groupBy("user_id").agg(F.count("*").alias("payments"), F.count_if("has_cbk").alias("chargebacks"))
    totals = rings.join(done, "user_id").groupBy("ring_id").agg(
        F.count("*").alias("accounts"), F.sum("payments").alias("payments"), F.sum("chargebacks").alias("chargebacks"))
    devices = (tx.where("device_id <> 0").select("user_id", "device_id").distinct().join(rings, "user_id")
               .select("ring_id", "device_id").distinct().groupBy("ring_id").agg(F.count("*").alias("devices")))
    return (rings.join(totals, "ring_id").join(devices, "ring_id")
            .select("user_id", "ring_id", "accounts", "devices", "payments", "chargebacks"))
