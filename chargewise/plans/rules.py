"""Rule jobs over the labelled export: which payments the live rules deny."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.operators import rules
from chargewise.operators.copies import chosen_copies
from chargewise.plans.preparation import CHOSEN_COPIES_SQL
from chargewise.session import fresh_dir
from chargewise.sources.tables import PAYMENTS_SQL, export_columns, payments, read_table


def rule_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's three rule flags and the first rule that denies it."""
    flagged = rules.live_rule_flags(payments(spark, data_dir, ["user_id", "has_cbk"]))
    return flagged.select("transaction_id", "user_id", "r1", "r2", "r3", "rule_fired")


def rule_decisions_recent_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's chargeback rule as coded (at least 7 days old) and as documented (within the last 7 days).

    ``fired_coded`` and ``fired_recent`` are the first rule that denies it under either.
    Payments and chargeback share per first rule are written for both below the shared folder.
    """
    rows = chosen_copies(read_table(spark, data_dir, "card_transactions")).select(*export_columns(["user_id", "has_cbk"]))
    flagged = rules.live_rule_flags(rows, chargeback_mode="both").withColumn(
        "fired_recent", rules.first_rule("r1_recent")).checkpoint()
    compare_hit_rates(flagged).write.parquet(fresh_dir(spark, "chargeback-rules"))
    return flagged.select("transaction_id", "user_id", F.col("r1").alias("r1_coded"), "r1_recent",
                          F.col("rule_fired").alias("fired_coded"), "fired_recent")


def compare_hit_rates(flagged: DataFrame) -> DataFrame:
    """Hit rates per first rule under the chargeback rule as coded and as documented."""
    coded = rules.rule_hit_rates(flagged)
    recent = rules.rule_hit_rates(flagged.drop("rule_fired").withColumnRenamed("fired_recent", "rule_fired"))
    return coded.withColumn("variant", F.lit("coded")).unionByName(recent.withColumn("variant", F.lit("recent")))


def rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-test of the rule order: payments and chargeback share per first rule."""
    return rules.rule_hit_rates(rules.live_rule_flags(payments(spark, data_dir, ["user_id", "has_cbk"])))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each rule on its own against the label."""
    return rules.rule_backtest(rules.live_rule_flags(payments(spark, data_dir, ["user_id", "has_cbk"])))


# Plain window form of the three rules over the deduplicated export, in DuckDB.
RULE_FLAGS_TEMPLATE = """
WITH p AS ({payments}),
b AS (
  SELECT transaction_id, user_id, has_cbk, epoch_us(transaction_date) AS us,
         coalesce(transaction_amount, 0) AS a, coalesce(has_cbk, false) AS c
  FROM p),
f AS (
  SELECT *,
    min(CASE WHEN c THEN us END) OVER (PARTITION BY user_id) AS first_cbk,
    count(*) OVER (PARTITION BY user_id ORDER BY us RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING) AS n5,
    count(*) OVER (PARTITION BY user_id ORDER BY us RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING) AS n30,
    avg(a) OVER (PARTITION BY user_id ORDER BY us RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING) AS m30,
    stddev_pop(a) OVER (PARTITION BY user_id ORDER BY us RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING) AS s30,
    coalesce(sum(a) OVER (PARTITION BY user_id ORDER BY us RANGE BETWEEN 10800000000 PRECEDING AND 1 PRECEDING), 0) AS s3h
  FROM b),
r AS (
  SELECT transaction_id, user_id, has_cbk,
         coalesce(first_cbk <= us - 604800000000, false) AS r1,
         n5 >= 3 AS r2,
         CASE WHEN n30 > 0 THEN a + s3h > m30 + 2 * s30 ELSE false END AS r3
  FROM f)
SELECT transaction_id, user_id, r1, r2, r3,
       CASE WHEN r1 THEN 'R1' WHEN r2 THEN 'R2' WHEN r3 THEN 'R3' END AS rule_fired,
       has_cbk
FROM r
"""

RULE_FLAGS_SQL = RULE_FLAGS_TEMPLATE.format(payments=PAYMENTS_SQL)

RULE_DECISIONS_SQL = f"""
SELECT transaction_id, user_id, r1, r2, r3, rule_fired FROM ({RULE_FLAGS_SQL})
"""

RULE_HIT_RATES_SQL = f"""
SELECT coalesce(rule_fired, 'none') AS rule_fired, count(*) AS rows,
       count(*) FILTER (WHERE has_cbk) AS chargebacks,
       count(has_cbk) AS labelled,
       CASE WHEN count(has_cbk) > 0
            THEN (count(*) FILTER (WHERE has_cbk))::DOUBLE / count(has_cbk) END AS cbk_share
FROM ({RULE_FLAGS_SQL})
GROUP BY 1
"""

RULE_BACKTEST_SQL = f"""
WITH r AS (SELECT * FROM ({RULE_FLAGS_SQL}) WHERE has_cbk IS NOT NULL),
u AS (
  SELECT 'R1' AS rule, r1 AS f, has_cbk FROM r
  UNION ALL SELECT 'R2', r2, has_cbk FROM r
  UNION ALL SELECT 'R3', r3, has_cbk FROM r)
SELECT rule, count(*) FILTER (WHERE f) AS fired,
       count(*) FILTER (WHERE f AND has_cbk) AS hits,
       CASE WHEN count(*) FILTER (WHERE f) > 0
            THEN (count(*) FILTER (WHERE f AND has_cbk))::DOUBLE / count(*) FILTER (WHERE f) END AS precision,
       CASE WHEN count(*) FILTER (WHERE has_cbk) > 0
            THEN (count(*) FILTER (WHERE f AND has_cbk))::DOUBLE / count(*) FILTER (WHERE has_cbk) END AS recall
FROM u GROUP BY rule
"""

RULE_DECISIONS_RECENT_MODE_SQL = f"""
WITH c AS (
  SELECT transaction_id, count(*) FILTER (WHERE has_cbk) OVER (
    PARTITION BY user_id ORDER BY epoch_us(transaction_date)
    RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING) > 0 AS r1_recent
  FROM ({CHOSEN_COPIES_SQL}))
SELECT transaction_id, user_id, r1 AS r1_coded, r1_recent, rule_fired AS fired_coded,
       CASE WHEN r1_recent THEN 'R1' WHEN r2 THEN 'R2' WHEN r3 THEN 'R3' END AS fired_recent
FROM ({RULE_FLAGS_TEMPLATE.format(payments=CHOSEN_COPIES_SQL)}) JOIN c USING (transaction_id)
"""
