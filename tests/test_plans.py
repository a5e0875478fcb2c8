"""The physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from chargewise.plans import detection, features, preparation, profiling, rules
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_windows_are_keyed_by_account_and_hour(spark):
    p = plan(rules.rule_decisions(spark, data_dir("sf0.001")))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", p)
    assert windows, p
    assert any(part.startswith("user_id") and ", h" in part for part in windows)


def test_one_row_per_payment_limits_before_the_shuffle(spark):
    from chargewise.sources.tables import payments
    p = plan(payments(spark, data_dir("sf0.001"), ["has_cbk"]))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_gap_windows_are_keyed_by_day_slices(spark):
    p = plan(detection.transaction_gaps(spark, data_dir("sf0.001")))
    keys = re.findall(r"Window \[.*?\], \[([^\]]*)\]", p)
    assert any("user_" in k and "_slice" in k for k in keys)
    assert any("card_number" in k and "_slice" in k for k in keys)


def test_export_scans_read_only_needed_columns(spark):
    p = plan(profiling.counts_by_hour(spark, data_dir("sf0.001")))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", p).group(1)
    assert "has_cbk" in read and "transaction_date" in read
    assert "merchant_id" not in read and "card_number" not in read and "device_id" not in read


def test_no_single_partition_exchange_for_codes_or_split(spark):
    for df in (preparation.category_codes(spark, data_dir("sf0.001")),
               preparation.train_test_split(spark, data_dir("sf0.001"))):
        assert "SinglePartition" not in plan(df)


def exchanges(df) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan(df)))


@pytest.mark.parametrize("job,others", [(detection.screen_transactions, 3), (detection.screening_breakdown, 4)])
def test_screening_shuffles_payments_once_per_card_and_account(spark, job, others):
    """Beside these two, the joins that add the reasons by payment id need at most three shuffles, and counting one."""
    assert exchanges(job(spark, data_dir("sf0.001"))) <= 2 + others


@pytest.mark.parametrize("job", [features.training_features, features.ensemble_features])
def test_category_codes_join_payments_before_their_features(spark, job):
    p = plan(job(spark, data_dir("sf0.001")))
    assert "Join" in p and p.index("Window") < p.index("Join")  # the plan names its last step first
