"""Point-in-time history of an account before each probe time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.functions.columns import epoch_micros, from_epoch_micros
from chargewise.operators.sequence import sequence_measures


def history_before(probes: DataFrame, history: DataFrame, probe_key: str = "request_id") -> DataFrame:
    """For each probe: the account's history rows strictly before its time.

    Returns ``probe_key``, ``user_id``, ``history_rows``, ``history_amount``
    (0 if none), ``last_history_time`` (NULL if none) and
    ``history_chargebacks``. Probes and history are merged into one time
    order per account, probes first among equal times, and history totals are
    carried forward with :func:`sequence_measures`; no probe is paired with
    each of its history rows. Only accounts that have probes are read from the
    history (a semi join on the probes' accounts).
    """
    p = probes.select(F.col(probe_key).alias("_probe"), "user_id",
                      epoch_micros("transaction_date").alias("us"), F.lit(0).alias("_kind"),
                      F.lit(None).cast("double").alias("_a"), F.lit(None).cast("boolean").alias("_c"))
    history = history.join(probes.select("user_id").distinct(), "user_id", "left_semi")
    h = history.select(F.lit(None).cast(probes.schema[probe_key].dataType).alias("_probe"), "user_id",
                       epoch_micros("transaction_date").alias("us"), F.lit(1).alias("_kind"),
                       F.col("transaction_amount").alias("_a"), F.col("has_cbk").alias("_c"))
    is_h = F.col("_kind") == 1
    seq = sequence_measures(
        p.unionByName(h), "user_id", previous=False, order=("us", "_kind"), include_current=True,
        running={"history_rows": is_h.cast("long"),
                 "history_amount": F.when(is_h, F.coalesce(F.col("_a"), F.lit(0.0))).otherwise(F.lit(0.0)),
                 "history_chargebacks": (is_h & F.coalesce(F.col("_c"), F.lit(False))).cast("long")},
        running_max={"_last_us": F.when(is_h, F.col("us"))})
    return seq.where(F.col("_kind") == 0).select(
        F.col("_probe").alias(probe_key), "user_id", "history_rows", "history_amount",
        from_epoch_micros("_last_us").alias("last_history_time"), "history_chargebacks")
