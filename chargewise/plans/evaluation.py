"""Evaluation jobs of the live model's stored scores and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargewise.operators import metrics
from chargewise.operators.health import weekly_health
from chargewise.session import shared_dir
from chargewise.sources.tables import read_ledger


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(read_ledger(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(read_ledger(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(read_ledger(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(read_ledger(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.precision_recall_curve(read_ledger(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_auc(read_ledger(spark, data_dir))


def model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week by week, how well the live model's stored scores separate chargebacks and how far they shifted."""
    shared_dir(spark)
    return weekly_health(read_ledger(spark, data_dir))


CONFUSION_MATRIX_SQL = """
SELECT a.actual, p.predicted,
       (SELECT count(*) FROM decision_ledger WHERE has_cbk = a.actual AND predicted_class = p.predicted) AS rows
FROM (VALUES (false), (true)) a(actual), (VALUES (false), (true)) p(predicted)
"""

CLASSIFICATION_REPORT_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE has_cbk AND predicted_class) AS tp,
         count(*) FILTER (WHERE NOT has_cbk AND predicted_class) AS fp,
         count(*) FILTER (WHERE has_cbk AND NOT predicted_class) AS fn,
         count(*) FILTER (WHERE NOT has_cbk AND NOT predicted_class) AS tn
  FROM decision_ledger),
r AS (
  SELECT *, tp + fp + fn + tn AS n,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
  FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0,
                tp + fn AS s1, tn + fp AS s0 FROM r)
SELECT 'false' AS label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f1_0::DOUBLE AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT 'true', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f1_0 * s0 + f1_1 * s1) / n, n FROM f
"""

_GROUPS = """
WITH g AS (SELECT fraud_probability AS s, count(*) FILTER (WHERE has_cbk) AS pos,
                  count(*) FILTER (WHERE NOT has_cbk) AS neg
           FROM decision_ledger GROUP BY 1)
SELECT s, pos, neg,
  coalesce(sum(pos) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above,
  coalesce(sum(neg) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_above,
  sum(pos) OVER () AS P, sum(neg) OVER () AS N
FROM g
"""

ROC_CURVE_SQL = f"""
SELECT NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT s, (neg_above + neg) / N, (pos_above + pos) / P FROM ({_GROUPS})
"""

ROC_AUC_SQL = f"""
SELECT sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       sum(neg * (2 * pos_above + pos)) / (2.0 * sum(pos) * sum(neg)) AS roc_auc
FROM ({_GROUPS})
"""

PRECISION_RECALL_CURVE_SQL = f"""
SELECT s AS threshold, (pos_above + pos) / (pos_above + pos + neg_above + neg) AS precision,
       (pos_above + pos) / P AS recall FROM ({_GROUPS})
UNION ALL SELECT NULL, 1.0, 0.0
"""

PR_AUC_SQL = f"""
SELECT sum((pos / P) * ((pos_above + pos) / (pos_above + pos + neg_above + neg)
       + CASE WHEN pos_above + neg_above = 0 THEN 1.0 ELSE pos_above / (pos_above + neg_above) END) / 2)::DOUBLE
       AS pr_auc
FROM ({_GROUPS})
"""

MODEL_HEALTH_SQL = """
WITH l AS (SELECT date_trunc('week', transaction_date)::DATE AS week_start, fraud_probability AS p, has_cbk, predicted_class
           FROM decision_ledger),
w AS (SELECT week_start, count(*) AS payments, count(*) FILTER (WHERE has_cbk) AS chargebacks, avg(p) AS mean_probability,
             count(*) FILTER (WHERE has_cbk AND predicted_class) AS hits, count(*) FILTER (WHERE predicted_class) AS flagged,
             lag(week_start) OVER (ORDER BY week_start) AS earlier
      FROM l GROUP BY week_start),
auc AS (SELECT a.week_start, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS roc_auc
        FROM l a JOIN l b ON a.week_start = b.week_start AND a.has_cbk AND NOT b.has_cbk GROUP BY 1),
v AS (SELECT DISTINCT w.week_start, w.earlier, l.p AS v FROM w JOIN l ON l.week_start IN (w.week_start, w.earlier)
      WHERE w.earlier IS NOT NULL),
s AS (SELECT v.week_start, v.v, avg((l.p <= v.v)::INT) FILTER (WHERE l.week_start = v.week_start) AS own,
             avg((l.p <= v.v)::INT) FILTER (WHERE l.week_start = v.earlier) AS earlier
      FROM v JOIN l ON l.week_start IN (v.week_start, v.earlier) GROUP BY 1, 2),
ks AS (SELECT week_start, max(abs(own - earlier)) AS score_shift FROM s GROUP BY 1)
SELECT week_start, payments, chargebacks, mean_probability, roc_auc, CASE WHEN flagged > 0 THEN hits / flagged END AS precision,
       CASE WHEN chargebacks > 0 THEN hits / chargebacks END AS recall, score_shift
FROM w LEFT JOIN auc USING (week_start) LEFT JOIN ks USING (week_start)
"""
