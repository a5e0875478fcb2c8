"""Monitoring and evaluation jobs agree with their DuckDB statements."""


import pytest

from chargewise.operators import metrics
from chargewise.operators.health import weekly_health
from chargewise.plans import evaluation as ev
from chargewise.plans import monitoring as mon
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck

CASES = [
    (mon.status_per_minute, mon.STATUS_PER_MINUTE_SQL, ["status", "minute"]),
    (mon.status_trend, mon.STATUS_TREND_SQL, ["status"]),
    (mon.status_totals, mon.STATUS_TOTALS_SQL, ["status"]),
    (mon.read_ledger_since, mon.READ_LEDGER_SINCE_SQL, ["transaction_id"]),
    (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL, ["actual", "predicted"]),
    (ev.classification_report, ev.CLASSIFICATION_REPORT_SQL, ["label"]),
    (ev.roc_curve, ev.ROC_CURVE_SQL, ["threshold"]),
    (ev.roc_auc, ev.ROC_AUC_SQL, None),
    (ev.precision_recall_curve, ev.PRECISION_RECALL_CURVE_SQL, ["threshold"]),
    (ev.pr_auc, ev.PR_AUC_SQL, None),
    (ev.model_health, ev.MODEL_HEALTH_SQL, ["week_start"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, key):
    d = data_dir("sf0.01")
    assert_same_rows(job(spark, d).toPandas(), duck(d, sql), key, rel=1e-9)


def test_curve_metrics_on_a_hand_worked_example(spark):
    df = spark.createDataFrame([(0.9, False), (0.9, True), (0.5, True), (0.1, False)],
                               "fraud_probability double, has_cbk boolean")
    assert metrics.roc_auc(df).first().roc_auc == pytest.approx(0.625)
    assert metrics.pr_auc(df).first().pr_auc == pytest.approx(2 / 3)


def test_trend_codes(spark):
    from pyspark.sql import functions as F
    from chargewise.operators.monitor import trend_code
    rows = [(16, 10, 10), (15, 10, 10), (10, 10, 10), (5, 10, 10), (5, 12, 10), (16, 10, 9)]
    df = spark.createDataFrame(rows, "curr long, prev long, points long")
    got = [r.c for r in df.select(trend_code(F.col("curr"), F.col("prev"), F.col("points")).alias("c")).collect()]
    assert got == [2, 1, 0, -1, -2, 0]


def test_monitoring_payload_is_one_json_document(spark):
    d = data_dir("sf0.01")
    row = mon.monitoring_payload(spark, d).collect()
    assert len(row) == 1
    r = row[0]
    totals = {x.status: x["count"] for x in mon.status_totals(spark, d).collect()}
    assert r.total_approve == totals["Approve"] and r.total == totals["Total"]
    assert sum(p["count"] for p in r.deny_rule_series) == totals["DenyRule"]
    minutes = [p["minute"] for p in r.approve_series]
    assert minutes == sorted(minutes)


def test_weekly_health_on_a_hand_worked_example(spark):
    """The second week lies three weeks after the first and has one label only."""
    rows = [("2024-01-01", 0.9, True, True), ("2024-01-07", 0.9, False, True), ("2024-01-02", 0.1, False, False),
            ("2024-01-22", 0.1, False, False), ("2024-01-28", 0.95, False, False)]
    df = spark.createDataFrame(rows, "day string, fraud_probability double, has_cbk boolean, predicted_class boolean")
    first, second = weekly_health(df.withColumn("transaction_date", df["day"].cast("timestamp"))).orderBy("week_start").collect()
    assert (str(first.week_start), str(second.week_start)) == ("2024-01-01", "2024-01-22")
    assert (first.roc_auc, first.precision, first.recall, first.score_shift) == (0.75, 0.5, 1.0, None)
    assert (second.roc_auc, second.precision, second.recall) == (None, None, None)
    assert second.score_shift == pytest.approx(0.5)
