"""Investigation jobs agree with their DuckDB statements on the stored tables."""

import pytest

from chargewise.plans import detection as det
from chargewise.plans import profiling as prof
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck

CASES = [
    (prof.profile_columns, prof.PROFILE_COLUMNS_SQL, ["column_name"]),
    (prof.describe_amounts, prof.DESCRIBE_AMOUNTS_SQL, None),
    (prof.class_balance, prof.CLASS_BALANCE_SQL, ["has_cbk"]),
    (prof.date_range, prof.DATE_RANGE_SQL, None),
    (prof.amount_by_label, prof.AMOUNT_BY_LABEL_SQL, ["has_cbk"]),
    (prof.counts_by_hour, prof.COUNTS_BY_HOUR_SQL, ["hour", "has_cbk"]),
    (prof.counts_by_weekday, prof.COUNTS_BY_WEEKDAY_SQL, ["weekday", "has_cbk"]),
    (prof.missing_device_rate, prof.MISSING_DEVICE_RATE_SQL, None),
    (prof.shared_devices, prof.SHARED_DEVICES_SQL, ["device_id"]),
    (prof.merchant_label_counts, prof.MERCHANT_LABEL_COUNTS_SQL, ["merchant_id"]),
    (prof.single_transaction_merchants, prof.SINGLE_TRANSACTION_MERCHANTS_SQL, ["merchant_id"]),
    (prof.fraud_users_with_device, prof.FRAUD_USERS_WITH_DEVICE_SQL, ["user_id"]),
    (prof.hourly_volume, prof.HOURLY_VOLUME_SQL, ["date", "hour"]),
    (prof.hourly_volume_summary, prof.HOURLY_VOLUME_SUMMARY_SQL, ["measure"]),
    (det.transaction_gaps, det.TRANSACTION_GAPS_SQL, ["transaction_id"]),
    (det.fast_repeat_users, det.FAST_REPEAT_USERS_SQL, ["user_id"]),
    (det.fast_repeat_cards, det.FAST_REPEAT_CARDS_SQL, ["card_number"]),
    (det.fast_repeaters_with_chargeback, det.FAST_REPEATERS_WITH_CHARGEBACK_SQL, ["kind", "key"]),
    (det.user_amount_anomalies, det.USER_AMOUNT_ANOMALIES_SQL, ["transaction_id"]),
    (det.merchant_amount_anomalies, det.MERCHANT_AMOUNT_ANOMALIES_SQL, ["transaction_id"]),
    (det.unusual_hours, det.UNUSUAL_HOURS_SQL, ["transaction_id"]),
    (det.chargeback_rate_by_unusual_hours, det.CHARGEBACK_RATE_BY_UNUSUAL_HOURS_SQL, ["has_unusual_hour"]),
    (det.device_amount_outliers, det.DEVICE_AMOUNT_OUTLIERS_SQL, ["transaction_id"]),
    (det.detector_precision, det.DETECTOR_PRECISION_SQL, ["detector"]),
    (det.screen_transactions, det.SCREEN_TRANSACTIONS_SQL, ["transaction_id"]),
    (det.screening_breakdown, det.SCREENING_BREAKDOWN_SQL, ["detected_fraud", "fraud_reason"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, key):
    d = data_dir("sf0.01")
    assert_same_rows(job(spark, d).toPandas(), duck(d, sql), key, rel=1e-7)
