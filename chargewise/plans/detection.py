"""Investigation jobs: gap and amount detectors, unusual hours, screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargewise.operators import detectors, screening
from chargewise.sources.tables import PAYMENTS_SQL, payments


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes since the account's and the card's previous payment, with fast-repeat flags."""
    return detectors.transaction_gaps(payments(spark, data_dir, ["user_id", "card_number"]))


def fast_repeat_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.fast_repeaters(payments(spark, data_dir, ["user_id"]), "user_id")


def fast_repeat_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.fast_repeaters(payments(spark, data_dir, ["card_number"]), "card_number")


def fast_repeaters_with_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.fast_repeaters_with_chargeback(payments(spark, data_dir, ["user_id", "card_number", "has_cbk"]))


def user_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.user_amount_anomalies(payments(spark, data_dir, ["user_id"]))


def merchant_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.merchant_amount_anomalies(payments(spark, data_dir, ["merchant_id"]))


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.unusual_hours(payments(spark, data_dir, ["user_id", "has_cbk"]))


def chargeback_rate_by_unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.chargeback_rate_by_unusual_hours(payments(spark, data_dir, ["user_id", "has_cbk"]))


def device_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.device_amount_outliers(payments(spark, data_dir, ["device_id"]))


def approx_device_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.device_amount_outliers(payments(spark, data_dir, ["device_id"]), approximate=True)


def detector_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.detector_precision(payments(spark, data_dir, ["user_id", "merchant_id", "device_id", "has_cbk"]))


def screen_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment screened by the four card and account history rules, with reasons."""
    return screening.screen(payments(spark, data_dir, ["user_id", "card_number", "has_cbk"]))


def screening_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.screening_breakdown(screening.screen(payments(spark, data_dir, ["user_id", "card_number", "has_cbk"])))


_GAPS = f"""
WITH b AS (SELECT *, epoch_us(transaction_date) AS us FROM ({PAYMENTS_SQL}))
SELECT transaction_id, user_id, card_number, has_cbk,
       (us - lag(us) OVER (PARTITION BY user_id ORDER BY us, transaction_id)) / 60000000.0 AS user_gap_minutes,
       (us - lag(us) OVER (PARTITION BY card_number ORDER BY us, transaction_id)) / 60000000.0 AS card_gap_minutes
FROM b
"""

TRANSACTION_GAPS_SQL = f"""
SELECT transaction_id, user_gap_minutes, card_gap_minutes,
       coalesce(user_gap_minutes <= 60, false) AS user_fast_repeat,
       coalesce(card_gap_minutes <= 60, false) AS card_fast_repeat
FROM ({_GAPS})
"""

FAST_REPEAT_USERS_SQL = f"""
SELECT user_id, count(*) FILTER (WHERE user_gap_minutes <= 60) AS fast_repeats
FROM ({_GAPS}) GROUP BY user_id HAVING count(*) FILTER (WHERE user_gap_minutes <= 60) >= 2
"""

FAST_REPEAT_CARDS_SQL = f"""
SELECT card_number, count(*) FILTER (WHERE card_gap_minutes <= 60) AS fast_repeats
FROM ({_GAPS}) GROUP BY card_number HAVING count(*) FILTER (WHERE card_gap_minutes <= 60) >= 2
"""

FAST_REPEATERS_WITH_CHARGEBACK_SQL = f"""
SELECT 'user' AS kind, CAST(u.user_id AS VARCHAR) AS key, u.fast_repeats, c.chargebacks
FROM ({FAST_REPEAT_USERS_SQL}) u
JOIN (SELECT user_id, count(*) AS chargebacks FROM ({PAYMENTS_SQL}) WHERE has_cbk GROUP BY user_id) c USING (user_id)
UNION ALL
SELECT 'card', u.card_number, u.fast_repeats, c.chargebacks
FROM ({FAST_REPEAT_CARDS_SQL}) u
JOIN (SELECT card_number, count(*) AS chargebacks FROM ({PAYMENTS_SQL}) WHERE has_cbk GROUP BY card_number) c
USING (card_number)
"""


def _anomaly_sql(key: str, z: float, min_tx: int) -> str:
    return f"""
SELECT transaction_id, {key}, transaction_amount, z FROM (
  SELECT transaction_id, {key}, transaction_amount, n, sd,
         (transaction_amount - m) / (CASE WHEN sd = 0 THEN 0.000001 ELSE sd END) AS z
  FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS n, avg(transaction_amount) OVER (PARTITION BY {key}) AS m,
               stddev_samp(transaction_amount) OVER (PARTITION BY {key}) AS sd
        FROM ({PAYMENTS_SQL})))
WHERE n >= {min_tx} AND sd IS NOT NULL AND transaction_amount IS NOT NULL AND z > {z}
"""


USER_AMOUNT_ANOMALIES_SQL = _anomaly_sql("user_id", 1.0, 6)
MERCHANT_AMOUNT_ANOMALIES_SQL = _anomaly_sql("merchant_id", 1.2, 3)

_UNUSUAL = f"""
WITH r AS (SELECT transaction_id, user_id, has_cbk, hour(transaction_date)::INT AS hour FROM ({PAYMENTS_SQL})),
u AS (SELECT user_id, avg(sin(2 * pi() * hour / 24)) AS ms, avg(cos(2 * pi() * hour / 24)) AS mc
      FROM r GROUP BY user_id HAVING count(*) >= 3),
m0 AS (SELECT user_id, round(CASE WHEN ms = 0 AND mc = 0 THEN 0
                           ELSE ((atan2(ms, mc) % (2 * pi())) + 2 * pi()) % (2 * pi()) END * 24 / (2 * pi()), 9) AS mh
      FROM u),
m AS (SELECT user_id, ((mh % 24) + 24) % 24 AS mean_hour FROM m0)
SELECT r.*, mean_hour, least(abs(hour - mean_hour), 24 - abs(hour - mean_hour)) AS distance
FROM r JOIN m USING (user_id)
"""

UNUSUAL_HOURS_SQL = f"""
SELECT transaction_id, user_id, hour, mean_hour, distance FROM ({_UNUSUAL}) WHERE distance > 4
"""

CHARGEBACK_RATE_BY_UNUSUAL_HOURS_SQL = f"""
SELECT has_unusual_hour, count(*) AS users, avg(any_cbk::INT) AS cbk_user_share
FROM (SELECT user_id, bool_or(distance > 4) AS has_unusual_hour, coalesce(bool_or(has_cbk), false) AS any_cbk
      FROM ({_UNUSUAL}) GROUP BY user_id)
GROUP BY has_unusual_hour
"""

DEVICE_AMOUNT_OUTLIERS_SQL = f"""
WITH r AS (SELECT * FROM ({PAYMENTS_SQL}) WHERE device_id IS NOT NULL AND transaction_amount IS NOT NULL),
f AS (SELECT device_id, quantile_cont(transaction_amount, 0.75)
             + (quantile_cont(transaction_amount, 0.75) - quantile_cont(transaction_amount, 0.25)) AS upper_fence
      FROM r GROUP BY device_id)
SELECT transaction_id, device_id, transaction_amount, upper_fence
FROM r JOIN f USING (device_id) WHERE transaction_amount > upper_fence
"""


def _precision_sql(name: str, flagged_sql: str) -> str:
    return f"""
SELECT '{name}' AS detector, count(*) AS flagged, count(*) FILTER (WHERE p.has_cbk) AS chargebacks,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE p.has_cbk))::DOUBLE / count(*) END AS precision
FROM ({flagged_sql}) f JOIN ({PAYMENTS_SQL}) p USING (transaction_id)
"""


DETECTOR_PRECISION_SQL = "\nUNION ALL\n".join([
    _precision_sql("user_amount", USER_AMOUNT_ANOMALIES_SQL),
    _precision_sql("merchant_amount", MERCHANT_AMOUNT_ANOMALIES_SQL),
    _precision_sql("device_amount", DEVICE_AMOUNT_OUTLIERS_SQL),
])

SCREEN_TRANSACTIONS_SQL = f"""
WITH b AS (SELECT *, epoch_us(transaction_date) AS us FROM ({PAYMENTS_SQL})),
g AS (
  SELECT *,
    (row_number() OVER (PARTITION BY card_number ORDER BY us, transaction_id) - 1)
      - count(*) OVER (PARTITION BY card_number ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 3600000001 PRECEDING)
      AS card_recent,
    coalesce(us - lag(us) OVER (PARTITION BY card_number ORDER BY us, transaction_id) <= 3600000000, false) AS card_fast,
    coalesce(us - lag(us) OVER (PARTITION BY user_id ORDER BY us, transaction_id) <= 3600000000, false) AS user_fast,
    count(transaction_amount) OVER (PARTITION BY user_id ORDER BY us, transaction_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pn,
    avg(transaction_amount) OVER (PARTITION BY user_id ORDER BY us, transaction_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
    stddev_samp(transaction_amount) OVER (PARTITION BY user_id ORDER BY us, transaction_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS psd
  FROM b),
h AS (
  SELECT *,
    sum(card_fast::INT) OVER (PARTITION BY card_number ORDER BY us, transaction_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS card_fast_n,
    sum(user_fast::INT) OVER (PARTITION BY user_id ORDER BY us, transaction_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS user_fast_n,
    coalesce(pn >= 6 AND transaction_amount IS NOT NULL
             AND (transaction_amount - pm) / (CASE WHEN psd = 0 THEN 0.000001 ELSE psd END) > 1, false) AS anomaly
  FROM g),
r AS (
  SELECT transaction_id, has_cbk,
    concat_ws('; ',
      CASE WHEN card_recent >= 3 THEN 'Card repeated in <1h' END,
      CASE WHEN card_fast_n >= 2 THEN 'Card fast repeat pattern (<60min)' END,
      CASE WHEN user_fast_n >= 2 THEN 'User fast repeat pattern (<60min)' END,
      CASE WHEN anomaly THEN 'User anomaly (z-score > 1)' END) AS fraud_reason
  FROM h)
SELECT transaction_id, has_cbk, fraud_reason <> '' AS detected_fraud, fraud_reason FROM r
"""

SCREENING_BREAKDOWN_SQL = f"""
SELECT detected_fraud, fraud_reason, count(*) AS rows FROM ({SCREEN_TRANSACTIONS_SQL})
WHERE has_cbk GROUP BY ALL ORDER BY rows DESC
"""
