"""Features of accounts handled in blocks equal those of accounts handled whole."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chargewise.operators.screening import screen
from chargewise.operators.features import prepare, whole_account_features
from chargewise.operators.large_accounts import behavioural_features
from chargewise.schema import PAYMENT_SCHEMA
from chargewise.sources.tables import payments
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


def assert_blocks_change_nothing(tx, block):
    whole = whole_account_features(prepare(tx))
    assert_same_rows(behavioural_features(tx, block).select(whole.columns).toPandas(), whole.toPandas(),
                     ["transaction_id"], rel=1e-7)


def test_one_account_with_a_third_of_all_payments(spark):
    hot = F.when(F.col("transaction_id") % 3 == 0, F.lit(777777)).otherwise(F.col("user_id"))
    assert_blocks_change_nothing(payments(spark, data_dir("sf0.001")).withColumn("user_id", hot), block=64)


@pytest.mark.parametrize("step", [0, 1800])
def test_ties_and_missing_values(spark, step):
    # Made-up payments: equal times and amounts across block edges, unknown and negative amounts, unknown labels.
    amounts = [5.0, 5.0, None, -3.0, 80.0, 5.0, 0.0, 12.5]
    rows = [(i, i % 4, 1 + i // 70, f"card{i % 3}", datetime(2024, 3, 1) + timedelta(seconds=step * (i // 3)),
             amounts[i * i % 8], None if i % 5 else i % 2, (None, True, False)[i % 3]) for i in range(100)]
    assert_blocks_change_nothing(spark.createDataFrame(rows, PAYMENT_SCHEMA), block=10)


def test_screening_of_large_keys_equals_that_of_small_ones(spark):
    tx = payments(spark, data_dir("sf0.001"))
    whole, sliced = screen(tx), screen(tx, large=10)
    assert whole.count() == sliced.count() and whole.where("detected_fraud").count() > 0
    assert whole.exceptAll(sliced).count() == 0
