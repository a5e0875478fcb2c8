"""Feature and model-preparation jobs agree with their DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from chargewise.plans import features as fj
from chargewise.plans import preparation as prep
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck

CASES = [
    (fj.recency_and_counts, fj.RECENCY_AND_COUNTS_SQL, ["transaction_id"]),
    (fj.recent_amount_stats, fj.RECENT_AMOUNT_STATS_SQL, ["transaction_id"]),
    (fj.expanding_amount_stats, fj.EXPANDING_AMOUNT_STATS_SQL, ["transaction_id"]),
    (fj.amount_percentile_history, fj.AMOUNT_PERCENTILE_HISTORY_SQL, ["transaction_id"]),
    (fj.novelty_flags, fj.NOVELTY_FLAGS_SQL, ["transaction_id"]),
    (fj.amount_trend, fj.AMOUNT_TREND_SQL, ["transaction_id"]),
    (fj.chargeback_rate_history, fj.CHARGEBACK_RATE_HISTORY_SQL, ["transaction_id"]),
    (prep.category_codes, prep.CATEGORY_CODES_SQL, ["column_name", "value"]),
    (prep.standardize_log_amount, prep.STANDARDIZE_LOG_AMOUNT_SQL, ["transaction_id"]),
    (prep.class_weights, prep.CLASS_WEIGHTS_SQL, ["has_cbk"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, key):
    d = data_dir("sf0.01")
    assert_same_rows(job(spark, d).toPandas(), duck(d, sql), key, rel=1e-7)


def test_split_is_stratified_and_repeatable(spark):
    d = data_dir("sf0.01")
    a = prep.train_test_split(spark, d)
    counts = {(r.has_cbk, r.is_test): r["count"] for r in a.groupBy("has_cbk", "is_test").count().collect()}
    for label in (True, False):
        n = counts.get((label, True), 0) + counts.get((label, False), 0)
        assert abs(counts.get((label, True), 0) - 0.3 * n) <= 1
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = prep.train_test_split(spark, d)
        diff = a.join(b.withColumnRenamed("is_test", "t2"), ["transaction_id", "has_cbk"]) \
            .where(F.col("is_test") != F.col("t2")).count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert diff == 0


def test_training_matrices_have_all_features(spark):
    d = data_dir("sf0.001")
    t = fj.training_features(spark, d)
    e = fj.ensemble_features(spark, d)
    assert len(t.columns) == 26 and len(e.columns) == 27
    row = t.agg(*[F.count_if(F.isnan(c) | F.col(c).isNull()).alias(c) for c in t.columns[1:-1]]).first()
    assert all(v == 0 for v in row.asDict().values())
