from datetime import datetime, timedelta

import pytest
from chargewise.plans import rules as jobs
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck

PAYMENT_DDL = ("transaction_id long, merchant_id long, user_id long, card_number string, "
               "transaction_date timestamp_ntz, transaction_amount double, device_id long, has_cbk boolean")


def frame(spark, rows):
    return spark.createDataFrame(rows, PAYMENT_DDL)


def pay(i, t, amount=10.0, cbk=False, user=1):
    return (i, 5, user, "411111******1111", t, amount, None, cbk)


T = datetime(2024, 3, 1, 12, 0, 0)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_rule_decisions_match_sql(spark, scale):
    d = data_dir(scale)
    got = jobs.rule_decisions(spark, d).toPandas()
    assert_same_rows(got, duck(d, jobs.RULE_DECISIONS_SQL), ["transaction_id"])


def test_rule_backtest_and_hit_rates_match_sql(spark):
    d = data_dir("sf0.001")
    assert_same_rows(jobs.rule_hit_rates(spark, d).toPandas(), duck(d, jobs.RULE_HIT_RATES_SQL), ["rule_fired"])
    assert_same_rows(jobs.rule_backtest(spark, d).toPandas(), duck(d, jobs.RULE_BACKTEST_SQL), ["rule"])
