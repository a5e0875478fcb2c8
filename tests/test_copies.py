"""Copies of a payment: which one is kept, what is set aside, and the rules on the kept ones."""

from datetime import datetime

import pytest

from chargewise.operators.copies import chosen_copies, copies_set_aside
from chargewise.plans import preparation, rules
from chargewise.schema import PAYMENT_SCHEMA
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck

EARLY, LATE = datetime(2024, 3, 1), datetime(2024, 3, 2)


def test_choice_and_rest_on_made_up_copies(spark):
    rows = [(1, 5, 7, "a b", LATE, 1.0, None, True), (1, 5, 7, "a b", EARLY, None, None, True),
            (1, 5, 7, "a b", EARLY, 9.0, 4, None), (1, 5, 7, "a b", EARLY, 9.0, 4, None),
            (1, 5, 7, "a b", EARLY, 9.0, 4, False), (2, 5, 7, None, EARLY, 3.0, None, None),
            (2, 5, 7, None, EARLY, 3.0, None, None), (3, 1, 1, "c", EARLY, 1.0, 1, True)]
    export = spark.createDataFrame(rows, PAYMENT_SCHEMA)
    chosen = chosen_copies(export)
    kept = {r.transaction_id: r for r in chosen.collect()}
    assert tuple(kept[1]) == (*rows[4], 5, True)
    assert tuple(kept[2]) == (*rows[5], 2, False)
    assert tuple(kept[3]) == (*rows[7], 1, False)
    aside = copies_set_aside(export, chosen).collect()
    assert sorted(r.copies for r in aside if r.transaction_id == 1) == [1, 1, 2]
    assert [r.copies for r in aside if r.transaction_id == 2] == [1]
    assert sum(r.copies for r in aside) + len(kept) == len(rows)


@pytest.mark.parametrize("job,sql", [(preparation.clean_export, preparation.CLEAN_EXPORT_SQL),
                                     (rules.rule_decisions_recent_mode, rules.RULE_DECISIONS_RECENT_MODE_SQL)],
                         ids=["clean_export", "rule_decisions_recent_mode"])
def test_job_matches_sql(spark, job, sql):
    d = data_dir("sf0.001")
    assert_same_rows(job(spark, d).toPandas(), duck(d, sql), ["transaction_id"])


def test_hit_rates_cover_every_payment_under_both_rules(spark):
    flagged = spark.createDataFrame([("R1", None, True), ("R2", "R2", False), (None, "R1", None)],
                                    "rule_fired string, fired_recent string, has_cbk boolean")
    got = {(r.variant, r.rule_fired): (r.rows, r.cbk_share) for r in rules.compare_hit_rates(flagged).collect()}
    assert got == {("coded", "R1"): (1, 1.0), ("coded", "R2"): (1, 0.0), ("coded", "none"): (1, None),
                   ("recent", "none"): (1, 1.0), ("recent", "R2"): (1, 0.0), ("recent", "R1"): (1, None)}
