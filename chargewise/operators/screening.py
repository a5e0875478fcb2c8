"""Screening rules with reasons: card bursts, fast-repeat patterns and account
amount anomalies, each judged against the key's history up to the payment.

The history of a card or account is read in one window. One with more than
``LARGE`` payments is split by day instead (:mod:`chargewise.operators.sequence`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewise.functions.columns import HOUR_US, MINUTE_US, epoch_micros
from chargewise.operators.sequence import recent_count, sequence_measures
from chargewise.session import fresh_dir

# Reason texts, in the order they are reported.
CARD_BURST = "Card repeated in <1h"
CARD_REPEAT = "Card fast repeat pattern (<60min)"
USER_REPEAT = "User fast repeat pattern (<60min)"
USER_ANOMALY = "User anomaly (z-score > 1)"

LARGE = 100_000


def _with_fast(df: DataFrame, key: str, name: str, minutes: float) -> DataFrame:
    """Add ``{name}_fast``: 1 when the key's previous row is at most ``minutes`` older."""
    prev = sequence_measures(df, key, prefix=f"{name}_")
    fast = F.coalesce(F.col("us") - F.col(f"{name}_prev_us") <= F.lit(int(minutes * MINUTE_US)), F.lit(False))
    return prev.withColumn(f"{name}_fast", fast.cast("long")).drop(f"{name}_prev_us")


def by_key_size(rows: DataFrame, key: str, whole: Callable[[DataFrame], DataFrame],
                sliced: Callable[[DataFrame], DataFrame], large: int) -> DataFrame:
    """Apply ``whole`` to the rows of keys with up to ``large`` of them, and ``sliced`` to those of larger keys."""
    hot = rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > large).select(key).checkpoint()
    if hot.isEmpty():
        return whole(rows)
    hot = F.broadcast(hot)  # one key per `large` rows at most
    rest = whole(rows.join(hot, key, "left_anti"))
    return rest.unionByName(sliced(rows.join(hot, key, "left_semi")).select(rest.columns))


def screen(tx: DataFrame, *, burst_rows: int = 3, burst_hours: float = 1.0, repeat_minutes: float = 60.0,
           min_fast: int = 2, z: float = 1.0, min_prior: int = 6, large: int = LARGE) -> DataFrame:
    """``(transaction_id, has_cbk, detected_fraud, fraud_reason)`` for every payment."""
    # Several passes read these rows; storing the narrow input once keeps each
    # pass from re-deriving it (and cuts the lineage).
    folder = fresh_dir(tx.sparkSession, "screened")
    tx.select("transaction_id", "user_id", "card_number", "transaction_amount", "has_cbk",
              epoch_micros("transaction_date").alias("us")).write.parquet(folder)
    base = tx.sparkSession.read.parquet(folder)
    lookback = int(burst_hours * HOUR_US)

    def in_order(key: str) -> Window:
        return Window.partitionBy(key).orderBy("us", "transaction_id")

    def since(key: str, rows: int) -> F.Column:
        return F.col("us") - F.lag("us", rows).over(in_order(key))

    def fast(key: str) -> F.Column:
        return F.coalesce(since(key, 1) <= F.lit(int(repeat_minutes * MINUTE_US)), F.lit(False)).cast("long")

    def upto(column: F.Column, key: str) -> F.Column:
        return F.sum(column).over(in_order(key).rowsBetween(Window.unboundedPreceding, 0))

    def whole_cards(rows: DataFrame) -> DataFrame:
        burst = F.coalesce(since("card_number", burst_rows) <= lookback, F.lit(False))
        return rows.select("*", burst.alias("burst"), fast("card_number").alias("card_fast")).select(
            "transaction_id", "burst", upto(F.col("card_fast"), "card_number").alias("card_fast_n"))

    def sliced_cards(rows: DataFrame) -> DataFrame:
        counted = recent_count(_with_fast(rows, "card_number", "card", repeat_minutes), "card_number", lookback, "recent")
        return sequence_measures(counted, "card_number", previous=False, running={"card_fast_n": F.col("card_fast")}
                                 ).withColumn("burst", F.col("recent") >= burst_rows)

    a = F.col("transaction_amount")
    has_a = a.isNotNull()
    own = {"pn": has_a.cast("long"), "ps": F.when(has_a, a).otherwise(F.lit(0.0)),
           "pss": F.when(has_a, a * a).otherwise(F.lit(0.0))}

    # One running pass gives the fast count up to each row and, less the row's
    # own part, the amount sums over the rows before it.
    def whole_users(rows: DataFrame) -> DataFrame:
        return rows.withColumn("user_fast", fast("user_id")).select(
            "transaction_id", "transaction_amount", upto(F.col("user_fast"), "user_id").alias("user_fast_n"),
            *[upto(v, "user_id").alias(f"{k}_upto") for k, v in own.items()])

    def sliced_users(rows: DataFrame) -> DataFrame:
        return sequence_measures(_with_fast(rows, "user_id", "user", repeat_minutes), "user_id", previous=False,
                                 running={"user_fast_n": F.col("user_fast"), **{f"{k}_upto": v for k, v in own.items()}})

    card = by_key_size(base.select("card_number", "us", "transaction_id"), "card_number", whole_cards, sliced_cards, large)
    user = by_key_size(base.select("user_id", "us", "transaction_id", "transaction_amount"), "user_id", whole_users,
                       sliced_users, large)
    user = user.withColumns({k: F.col(f"{k}_upto") - v for k, v in own.items()})
    mean = F.try_divide(F.col("ps"), F.col("pn"))
    var = F.greatest(F.try_divide(F.col("pss") - F.col("ps") * mean, F.col("pn") - 1), F.lit(0.0))
    std = F.when(var == 0, F.lit(1e-6)).otherwise(F.sqrt(var))
    anomaly = F.coalesce((F.col("pn") >= min_prior) & has_a & ((a - mean) / std > z), F.lit(False))
    # Only payments with a reason are joined back to all payments.
    card = card.select("transaction_id", "burst", (F.col("card_fast_n") >= min_fast).alias("card_repeat")
                       ).where("burst OR card_repeat")
    user = user.select("transaction_id", (F.col("user_fast_n") >= min_fast).alias("user_repeat"), anomaly.alias("anomaly")
                       ).where("user_repeat OR anomaly")
    joined = base.select("transaction_id", "has_cbk").join(card, "transaction_id", "left").join(user, "transaction_id", "left")
    reasons = {"burst": CARD_BURST, "card_repeat": CARD_REPEAT, "user_repeat": USER_REPEAT, "anomaly": USER_ANOMALY}
    reason = F.concat_ws("; ", *[F.when(F.col(c), F.lit(text)) for c, text in reasons.items()])
    return joined.select("transaction_id", "has_cbk", (reason != "").alias("detected_fraud"),
                         reason.alias("fraud_reason"))


def screening_breakdown(screened: DataFrame) -> DataFrame:
    """Among true chargebacks: rows per (detected_fraud, fraud_reason), most frequent first."""
    return (screened.where(F.col("has_cbk")).groupBy("detected_fraud", "fraud_reason")
            .agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "detected_fraud", "fraud_reason"))
