"""One account holding a third of all payments: rule flags and screening stay exact."""

import os
import tempfile

import duckdb
import pytest

from chargewise.plans import detection, rules
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def hot_dir():
    # Derived test input: the sf0.01 export with every third payment moved to one account.
    out = tempfile.mkdtemp(prefix="hot-account-")
    src = os.path.join(data_dir("sf0.01"), "card_transactions.parquet")
    duckdb.sql(f"""COPY (SELECT * REPLACE (CASE WHEN transaction_id % 3 = 0 THEN 777777 ELSE user_id END AS user_id,
                                          CASE WHEN transaction_id % 3 = 0 THEN '400000******0000'
                                               ELSE card_number END AS card_number)
                        FROM '{src}') TO '{out}/card_transactions.parquet' (FORMAT PARQUET)""")
    return out


def test_rules_exact_with_a_hot_account(spark, hot_dir):
    assert_same_rows(rules.rule_decisions(spark, hot_dir).toPandas(), duck(hot_dir, rules.RULE_DECISIONS_SQL),
                     ["transaction_id"])


def test_screening_exact_with_a_hot_account_and_card(spark, hot_dir):
    assert_same_rows(detection.screen_transactions(spark, hot_dir).toPandas(),
                     duck(hot_dir, detection.SCREEN_TRANSACTIONS_SQL), ["transaction_id"])
