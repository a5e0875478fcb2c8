"""Investigation jobs over the labelled export: data quality, distributions
and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargewise.operators import profile
from chargewise.schema import PAYMENT_COLUMNS
from chargewise.sources.tables import PAYMENTS_SQL, payments, read_table

_TYPES = {"transaction_id": "bigint", "merchant_id": "bigint", "user_id": "bigint", "card_number": "string",
          "transaction_date": "timestamp_ntz", "transaction_amount": "double", "device_id": "bigint",
          "has_cbk": "boolean"}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null, null and distinct counts of each column of the raw export."""
    return profile.profile_columns(read_table(spark, data_dir, "card_transactions"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column profile with sketched distinct counts, for very large exports."""
    return profile.approx_profile_columns(read_table(spark, data_dir, "card_transactions"))


def describe_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(payments(spark, data_dir, []), "transaction_amount")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_balance(payments(spark, data_dir, ["has_cbk"]))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.date_range(payments(spark, data_dir, []))


def amount_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.amount_by_label(payments(spark, data_dir, ["has_cbk"]))


def approx_amount_quartiles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_amount_quartiles_by_label(payments(spark, data_dir, ["has_cbk"]))


def counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.counts_by_hour(payments(spark, data_dir, ["has_cbk"]))


def counts_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.counts_by_weekday(payments(spark, data_dir, ["has_cbk"]))


def missing_device_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_device_rate(payments(spark, data_dir, ["device_id", "has_cbk"]))


def shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.shared_devices(payments(spark, data_dir, ["device_id", "user_id"]))


def merchant_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.merchant_label_counts(payments(spark, data_dir, ["merchant_id", "has_cbk"]))


def single_transaction_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.single_transaction_merchants(payments(spark, data_dir, ["merchant_id", "has_cbk"]))


def fraud_users_with_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.fraud_users_with_device(payments(spark, data_dir, ["user_id", "device_id", "has_cbk"]))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.hourly_volume(payments(spark, data_dir, ["has_cbk"]))


def hourly_volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.hourly_volume_summary(payments(spark, data_dir, ["has_cbk"]))


# Column profile of the raw export, one UNION branch per column.
PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{_TYPES[c]}' AS data_type, count({c}) AS non_null, "
    f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM card_transactions"
    for c in PAYMENT_COLUMNS)

DESCRIBE_AMOUNTS_SQL = f"""
SELECT count(transaction_amount) AS n, avg(transaction_amount) AS mean, stddev_samp(transaction_amount) AS std,
       min(transaction_amount) AS min, quantile_cont(transaction_amount, 0.25) AS q25,
       quantile_cont(transaction_amount, 0.5) AS q50, quantile_cont(transaction_amount, 0.75) AS q75,
       max(transaction_amount) AS max
FROM ({PAYMENTS_SQL})
"""

CLASS_BALANCE_SQL = f"""
SELECT has_cbk, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM ({PAYMENTS_SQL}) GROUP BY has_cbk
"""

DATE_RANGE_SQL = f"""
SELECT min(transaction_date) AS first_time, max(transaction_date) AS last_time, count(*) AS rows
FROM ({PAYMENTS_SQL})
"""

AMOUNT_BY_LABEL_SQL = f"""
WITH r AS (SELECT has_cbk, transaction_amount AS a FROM ({PAYMENTS_SQL})
           WHERE has_cbk IS NOT NULL AND transaction_amount IS NOT NULL),
q AS (SELECT has_cbk, count(*) AS n, quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.5) AS median,
             quantile_cont(a, 0.75) AS q3 FROM r GROUP BY has_cbk),
w AS (SELECT q.has_cbk, min(a) FILTER (WHERE a >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(a) FILTER (WHERE a <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM r JOIN q USING (has_cbk) GROUP BY q.has_cbk),
o AS (SELECT w.has_cbk, count(*) FILTER (WHERE a < lower_whisker OR a > upper_whisker) AS outliers
      FROM r JOIN w USING (has_cbk) GROUP BY w.has_cbk)
SELECT has_cbk, n, q1, median, q3, lower_whisker, upper_whisker, outliers
FROM q JOIN w USING (has_cbk) JOIN o USING (has_cbk)
"""

COUNTS_BY_HOUR_SQL = f"""
SELECT hour(transaction_date)::INT AS hour, has_cbk, count(*) AS rows FROM ({PAYMENTS_SQL}) GROUP BY ALL
"""

COUNTS_BY_WEEKDAY_SQL = f"""
SELECT (isodow(transaction_date) - 1)::INT AS weekday, dayname(transaction_date) AS weekday_name, has_cbk,
       count(*) AS rows
FROM ({PAYMENTS_SQL}) GROUP BY ALL
"""

MISSING_DEVICE_RATE_SQL = f"""
SELECT count(*) FILTER (WHERE device_id IS NULL) AS rows_without_device,
       avg(has_cbk::INT) FILTER (WHERE device_id IS NULL) AS cbk_rate_without_device,
       avg(has_cbk::INT) AS overall_cbk_rate
FROM ({PAYMENTS_SQL})
"""

SHARED_DEVICES_SQL = f"""
SELECT device_id, count(DISTINCT user_id) AS users, count(*) AS rows
FROM ({PAYMENTS_SQL}) WHERE device_id IS NOT NULL
GROUP BY device_id HAVING count(DISTINCT user_id) > 1
ORDER BY users DESC, device_id LIMIT 10
"""

MERCHANT_LABEL_COUNTS_SQL = f"""
SELECT merchant_id, count(*) FILTER (WHERE NOT has_cbk) AS clean, count(*) FILTER (WHERE has_cbk) AS chargeback,
       count(*) FILTER (WHERE has_cbk IS NULL) AS unlabelled
FROM ({PAYMENTS_SQL}) GROUP BY merchant_id
"""

SINGLE_TRANSACTION_MERCHANTS_SQL = f"""
SELECT merchant_id, max(transaction_id) AS transaction_id, bool_or(has_cbk) AS has_cbk
FROM ({PAYMENTS_SQL}) GROUP BY merchant_id HAVING count(*) = 1
"""

FRAUD_USERS_WITH_DEVICE_SQL = f"""
SELECT user_id, count(*) AS rows FROM ({PAYMENTS_SQL})
WHERE has_cbk AND device_id IS NOT NULL GROUP BY user_id
"""

HOURLY_VOLUME_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS date, hour(transaction_date)::INT AS hour,
       count(*) AS transaction_count, coalesce(sum(transaction_amount), 0) AS total_amount,
       count(*) FILTER (WHERE has_cbk) AS chargeback_amount
FROM ({PAYMENTS_SQL}) GROUP BY ALL ORDER BY total_amount DESC
"""

HOURLY_VOLUME_SUMMARY_SQL = f"""
WITH b AS ({HOURLY_VOLUME_SQL}),
l AS (SELECT 'transaction_count' AS measure, transaction_count::DOUBLE AS v FROM b
      UNION ALL SELECT 'total_amount', total_amount FROM b
      UNION ALL SELECT 'chargeback_amount', chargeback_amount::DOUBLE FROM b)
SELECT measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM l GROUP BY measure
"""
