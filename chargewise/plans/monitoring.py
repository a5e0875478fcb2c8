"""Dashboard jobs over the decision ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargewise.operators import monitor
from chargewise.session import fresh_dir
from chargewise.sources.tables import ledger_since, read_ledger


def status_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.status_per_minute(read_ledger(spark, data_dir))


def status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.status_trend(monitor.status_per_minute(read_ledger(spark, data_dir)))


def status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.status_totals(read_ledger(spark, data_dir))


def write_payload(payload: DataFrame, path: str) -> DataFrame:
    """Write the one-row payload as a single JSON document and read it back."""
    payload.coalesce(1).write.mode("errorifexists").json(path)
    return payload.sparkSession.read.schema(payload.schema).json(path)


def monitoring_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard document: minute series, trends and totals per status, as JSON."""
    payload = monitor.monitoring_payload(read_ledger(spark, data_dir))
    return write_payload(payload, fresh_dir(spark, "monitoring"))


def read_ledger_since(spark: SparkSession, data_dir: str, since: str = "2024-03-01 00:00:00") -> DataFrame:
    """Ledger rows from ``since`` on, all columns unchanged."""
    return ledger_since(read_ledger(spark, data_dir), since)


_STATUS = """
SELECT *, CASE WHEN recommendation = 'approve' THEN 'Approve'
               WHEN recommendation = 'deny' AND recommendation_type = 'model_based' THEN 'DenyModel'
               WHEN recommendation = 'deny' THEN 'DenyRule' END AS status
FROM decision_ledger WHERE transaction_date >= TIMESTAMP '2019-01-01 00:00:00'
"""

STATUS_PER_MINUTE_SQL = f"""
SELECT status, strftime(transaction_date, '%Y-%m-%d %H:%M') AS minute, count(*) AS count
FROM ({_STATUS}) WHERE status IS NOT NULL GROUP BY ALL ORDER BY status, minute
"""

STATUS_TREND_SQL = f"""
WITH m AS (SELECT *, row_number() OVER (PARTITION BY status ORDER BY minute DESC) AS rn FROM ({STATUS_PER_MINUTE_SQL})),
s AS (SELECT status, sum(count) FILTER (WHERE rn <= 5) AS curr, sum(count) FILTER (WHERE rn BETWEEN 6 AND 10) AS prev,
             count(*) AS points FROM m GROUP BY status),
a AS (SELECT * FROM (VALUES ('Approve'), ('DenyModel'), ('DenyRule')) t(status)),
f AS (SELECT a.status, coalesce(curr, 0)::BIGINT AS curr, coalesce(prev, 0)::BIGINT AS prev, coalesce(points, 0) AS points
      FROM a LEFT JOIN s USING (status)),
c AS (SELECT status, curr, prev,
        (CASE WHEN points < 10 THEN 0 WHEN curr - prev > prev / 2 THEN 2 WHEN curr - prev > 0 THEN 1
              WHEN curr - prev < -prev / 2 THEN -2 WHEN curr - prev < 0 THEN -1 ELSE 0 END)::INT AS code
      FROM f)
SELECT status, curr, prev, code,
  CASE code WHEN 2 THEN 'Rising a lot' WHEN 1 THEN 'Rising' WHEN 0 THEN 'Stable' WHEN -1 THEN 'Falling'
            ELSE 'Falling a lot' END AS label
FROM c
"""

STATUS_TOTALS_SQL = f"""
WITH a AS (SELECT * FROM (VALUES ('Approve'), ('DenyModel'), ('DenyRule')) t(status)),
c AS (SELECT status, count(*) AS n FROM ({_STATUS}) WHERE status IS NOT NULL GROUP BY status),
f AS (SELECT a.status, coalesce(n, 0)::BIGINT AS count FROM a LEFT JOIN c USING (status))
SELECT * FROM f UNION ALL SELECT 'Total', sum(count)::BIGINT FROM f
"""

READ_LEDGER_SINCE_SQL = """
SELECT * FROM decision_ledger WHERE transaction_date >= TIMESTAMP '2024-03-01 00:00:00'
"""
