"""Hand-worked cases of single clauses, on rows made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from chargewise.operators import detectors, metrics

START = dt.datetime(2024, 1, 1)


def test_opposite_hours_have_no_mean_direction(spark):
    rows = [(k, 1, START + dt.timedelta(days=k, hours=12 * (k % 2)), False) for k in range(4)]
    tx = spark.createDataFrame(rows, "transaction_id long, user_id long, transaction_date timestamp_ntz, has_cbk boolean")
    assert {(r["mean_hour"], r["hour"]) for r in detectors.unusual_hours(tx).collect()} == {(0.0, 12)}


def test_auc_of_billions_of_rows_does_not_overflow(spark, monkeypatch):
    groups = spark.range(1).select(F.lit(0.5).alias("s"), F.lit(3_000_000_000).alias("pos"),
                                   F.lit(4_000_000_000).alias("neg"), F.lit(0).cast("long").alias("pos_above"))
    monkeypatch.setattr(metrics, "score_groups", lambda *a: groups)
    assert metrics.roc_auc(spark.range(1)).first()["roc_auc"] == 0.5
