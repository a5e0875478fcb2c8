"""Feature jobs: each behavioural feature family over the labelled export,
and the full matrices the models train on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.operators import features as feat
from chargewise.operators.encoding import apply_codes, fit_codes
from chargewise.operators.large_accounts import behavioural_features
from chargewise.operators.models import FEATURE_SETS, raw_features
from chargewise.operators.serving import serving_features as decision_time
from chargewise.plans.intake import undecided_payments
from chargewise.schema import CATEGORY_FEATURES
from chargewise.session import fresh_dir
from chargewise.sources.tables import PAYMENTS_SQL, payments, read_ledger


def _features(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    return behavioural_features(payments(spark, data_dir)).select("transaction_id", *names)


def recency_and_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes since the account's previous payment, and its payments in the last 1h, 6h, 24h and 7d."""
    return _features(spark, data_dir, ["time_since_last_tx", *feat.COUNT_WINDOWS])


def recent_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of the account's last five log amounts."""
    return _features(spark, data_dir, ["mean_amount_last5", "std_amount_last5"])


def expanding_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account's running mean, median and spread of log amounts, and the payment against them."""
    return _features(spark, data_dir, ["user_mean_amount", "user_median_amount", "user_std_amount", "amount_vs_user_mean",
                                        "amount_vs_user_median", "amount_zscore_user", "amount_deviation_user"])


def amount_percentile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the account's earlier payments with a smaller amount."""
    return _features(spark, data_dir, ["amount_percentile_user"])


def novelty_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the account uses its device, merchant and card for the first time."""
    return _features(spark, data_dir, list(feat.NOVELTY.values()))


def amount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope of the account's last ten log amounts."""
    return _features(spark, data_dir, ["user_amount_trend"])


def chargeback_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chargeback rate of the account's earlier payments."""
    return _features(spark, data_dir, ["user_cbk_rate"])


def feature_matrix(tx: DataFrame, feature_set: str) -> DataFrame:
    """``transaction_id``, the named features in order, and the label.

    Category columns become 0-based codes of their text values in byte order,
    fitted on the rows given; ``transaction_amount`` is the log amount.
    """
    names = FEATURE_SETS[feature_set]
    folder = fresh_dir(tx.sparkSession, "payments")
    tx.write.parquet(folder)
    rows = tx.sparkSession.read.parquet(folder)
    # Codes join the payments, which are much narrower than their features.
    coded = apply_codes(rows, fit_codes(rows, CATEGORY_FEATURES), CATEGORY_FEATURES, "code_")
    f = raw_features(coded, feature_set, *[f"code_{c}" for c in CATEGORY_FEATURES], accounts=rows)
    values = [F.col(f"code_{n}" if n in CATEGORY_FEATURES else n).cast("double").alias(n) for n in names]
    return f.select("transaction_id", *values, "has_cbk")


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-column matrix and label of the boosted chargeback model."""
    return feature_matrix(payments(spark, data_dir), "boosted")


def ensemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25-column matrix of the three-model ensemble."""
    return feature_matrix(payments(spark, data_dir), "ensemble")


_BASE = f"""
SELECT *, epoch_us(transaction_date) AS us, ln(1 + coalesce(transaction_amount, 0)) AS x
FROM ({PAYMENTS_SQL})
"""

RECENCY_AND_COUNTS_SQL = f"""
SELECT transaction_id,
  coalesce((us - lag(us) OVER (PARTITION BY user_id ORDER BY us, transaction_id)) / 60000000.0, 99999)
    AS time_since_last_tx,
  count(*) OVER (PARTITION BY user_id ORDER BY us RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS tx_last_1h,
  count(*) OVER (PARTITION BY user_id ORDER BY us RANGE BETWEEN 21600000000 PRECEDING AND 1 PRECEDING) AS tx_last_6h,
  count(has_cbk) OVER (PARTITION BY user_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
    AS tx_last_24h,
  count(*) OVER (PARTITION BY user_id ORDER BY us RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING) AS tx_last_7d
FROM ({_BASE})
"""

RECENT_AMOUNT_STATS_SQL = f"""
SELECT transaction_id,
  avg(x) OVER (PARTITION BY user_id ORDER BY us, transaction_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
    AS mean_amount_last5,
  coalesce(stddev_samp(x) OVER (PARTITION BY user_id ORDER BY us, transaction_id
                                ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS std_amount_last5
FROM ({_BASE})
"""

EXPANDING_AMOUNT_STATS_SQL = f"""
WITH s AS (
  SELECT transaction_id, x,
    avg(x) OVER w AS m, median(x) OVER w AS med, stddev_samp(x) OVER w AS sd
  FROM ({_BASE})
  WINDOW w AS (PARTITION BY user_id ORDER BY us, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
t AS (SELECT *, CASE WHEN sd IS NULL OR sd = 0 THEN 1 ELSE sd END AS usd FROM s)
SELECT transaction_id, m AS user_mean_amount, med AS user_median_amount, usd AS user_std_amount,
  CASE WHEN m = 0 THEN 0 ELSE x / m END AS amount_vs_user_mean,
  CASE WHEN med = 0 THEN 0 ELSE x / med END AS amount_vs_user_median,
  (x - m) / usd AS amount_zscore_user,
  abs(x - m) AS amount_deviation_user
FROM t
"""

AMOUNT_PERCENTILE_HISTORY_SQL = f"""
WITH b AS ({_BASE})
SELECT p.transaction_id,
  CASE WHEN count(h.transaction_id) = 0 THEN 0.5
       ELSE (count(h.transaction_id) FILTER (WHERE h.x < p.x))::DOUBLE / count(h.transaction_id) END
    AS amount_percentile_user
FROM b p LEFT JOIN b h
  ON h.user_id = p.user_id AND (h.us < p.us OR (h.us = p.us AND h.transaction_id < p.transaction_id))
GROUP BY p.transaction_id
"""

NOVELTY_FLAGS_SQL = f"""
SELECT transaction_id,
  (row_number() OVER (PARTITION BY user_id, device_id ORDER BY us, transaction_id) = 1)::INT AS is_new_device,
  (row_number() OVER (PARTITION BY user_id, merchant_id ORDER BY us, transaction_id) = 1)::INT AS is_new_merchant,
  (row_number() OVER (PARTITION BY user_id, card_number ORDER BY us, transaction_id) = 1)::INT AS is_new_card
FROM ({_BASE})
"""

AMOUNT_TREND_SQL = f"""
WITH b AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY us, transaction_id) AS rn FROM ({_BASE}))
SELECT transaction_id,
  CASE WHEN rn >= 10 THEN regr_slope(x, rn) OVER (PARTITION BY user_id ORDER BY us, transaction_id
                                                   ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
       ELSE 0 END AS user_amount_trend
FROM b
"""

CHARGEBACK_RATE_HISTORY_SQL = f"""
SELECT transaction_id,
  coalesce(avg(has_cbk::INT) OVER (PARTITION BY user_id ORDER BY us, transaction_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS user_cbk_rate
FROM ({_BASE})
"""


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision-time features of each new payment request against its account's stored ledger rows."""
    ledger = read_ledger(spark, data_dir)
    return decision_time(undecided_payments(spark, data_dir, ledger), ledger)
