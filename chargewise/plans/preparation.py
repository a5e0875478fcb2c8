"""Model-preparation jobs: category codes, scaling, the split and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions.columns import log_amount
from chargewise.operators import encoding
from chargewise.operators.copies import chosen_copies, copies_set_aside
from chargewise.schema import CATEGORY_FEATURES, PAYMENT_COLUMNS
from chargewise.session import fresh_dir
from chargewise.sources.tables import PAYMENTS_SQL, normalize_transactions, payments, read_table


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies of card, account, merchant and device: 0-based codes in byte order."""
    return encoding.fit_codes(payments(spark, data_dir, ["card_number", "user_id", "merchant_id", "device_id"]), CATEGORY_FEATURES)


def standardize_log_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log amount standardized with the mean and population std over all payments."""
    x = payments(spark, data_dir, []).select("transaction_id", log_amount().alias("log_amount"))
    m = encoding.moments_of(encoding.fit_moments(x, ["log_amount"]))
    return encoding.standardize(x.withColumn("z", F.col("log_amount")), {
        "z__mean": m.get("log_amount__mean"), "z__std": m.get("log_amount__std")}, ["z"])


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled payments split 70/30, stratified by label, repeatable with seed 42."""
    labelled = payments(spark, data_dir, ["has_cbk"]).where(F.col("has_cbk").isNotNull())
    return encoding.split_train_test(labelled.select("transaction_id", "has_cbk")).select(
        "transaction_id", "has_cbk", "is_test")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.class_weights(payments(spark, data_dir, ["has_cbk"]))


CATEGORY_CODES_SQL = f"""
WITH p AS ({PAYMENTS_SQL}),
v AS (
  SELECT DISTINCT 'card_number' AS column_name, card_number AS value FROM p
  UNION ALL SELECT DISTINCT 'user_id', CAST(user_id AS VARCHAR) FROM p
  UNION ALL SELECT DISTINCT 'merchant_id', CAST(merchant_id AS VARCHAR) FROM p
  UNION ALL SELECT DISTINCT 'device_id', coalesce(CAST(device_id AS VARCHAR), '0') FROM p)
SELECT column_name, value,
       row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS code
FROM (SELECT DISTINCT * FROM v)
"""

STANDARDIZE_LOG_AMOUNT_SQL = f"""
WITH x AS (SELECT transaction_id, ln(1 + coalesce(transaction_amount, 0)) AS log_amount FROM ({PAYMENTS_SQL})),
m AS (SELECT avg(log_amount) AS mu, stddev_pop(log_amount) AS sd FROM x)
SELECT transaction_id, log_amount, CASE WHEN sd = 0 THEN 0 ELSE (log_amount - mu) / sd END AS z FROM x, m
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT has_cbk, count(*) AS rows FROM ({PAYMENTS_SQL}) WHERE has_cbk IS NOT NULL GROUP BY has_cbk)
SELECT has_cbk, rows,
  CASE WHEN has_cbk THEN (SELECT rows FROM c WHERE NOT has_cbk)::DOUBLE / rows ELSE 1.0 END AS ratio_weight,
  (SELECT sum(rows) FROM c) / (2.0 * rows) AS balanced_weight
FROM c
"""


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export cleaned once for later jobs: one row per payment, a missing device as 0.

    Writes the cleaned payments and the copies set aside to two folders below the shared
    folder and returns the former.
    """
    export = read_table(spark, data_dir, "card_transactions").select(*PAYMENT_COLUMNS)
    folder = fresh_dir(spark, "clean-export")
    chosen = chosen_copies(export).checkpoint()
    copies_set_aside(export, chosen).write.parquet(f"{folder}/set-aside")
    typed = normalize_transactions(chosen)
    typed.join(chosen.select("transaction_id", "copies", "conflicting"), "transaction_id").write.parquet(f"{folder}/payments")
    return spark.read.parquet(f"{folder}/payments")


# The copy with the smallest values, column by column, missing ones last.
CHOSEN_COPIES_SQL = """
SELECT * EXCLUDE rn FROM (
  SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_date NULLS LAST, transaction_amount NULLS LAST, merchant_id NULLS LAST, user_id NULLS LAST,
             card_number NULLS LAST, device_id NULLS LAST, has_cbk NULLS LAST) AS rn
  FROM card_transactions)
WHERE rn = 1
"""

CLEAN_EXPORT_SQL = f"""
SELECT transaction_id, merchant_id, user_id, card_number, transaction_date, transaction_amount,
       coalesce(device_id, 0) AS device_id, has_cbk, copies, versions > 1 AS conflicting
FROM ({CHOSEN_COPIES_SQL})
JOIN (SELECT transaction_id, count(*) AS versions FROM (SELECT DISTINCT * FROM card_transactions) GROUP BY ALL)
  USING (transaction_id)
"""
