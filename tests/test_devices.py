"""Accounts that share devices: alerts, rings and the components behind them."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chargewise.operators import devices
from chargewise.operators.components import connected_components
from chargewise.plans import devices as jobs
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck

SCHEMA = "transaction_id long, user_id long, device_id long, transaction_date timestamp_ntz, has_cbk boolean"
START = datetime(2024, 3, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql,key", [(jobs.device_fraud_alerts, jobs.DEVICE_FRAUD_ALERTS_SQL, ["transaction_id"]),
                                         (jobs.account_rings, jobs.ACCOUNT_RINGS_SQL, ["user_id"])],
                         ids=["device_fraud_alerts", "account_rings"])
def test_job_matches_sql(spark, job, sql, key, scale):
    d = data_dir(scale)
    assert_same_rows(job(spark, d).toPandas(), duck(d, sql), key)


def test_rings_on_made_up_payments(spark):
    """Accounts 1 to 3 form a chain over two devices; 60 minutes link 5 and 6, 61 don't link 7 and 8."""
    uses = [(3, 10, 0), (2, 10, 59), (2, 11, 5000), (1, 11, 5050), (6, 12, 30), (5, 12, 90), (7, 13, 0), (8, 13, 61),
            (9, None, 0), (10, None, 0), (11, 0, 0), (12, 0, 0), (1, None, 9000), (13, 14, 0), (13, 14, 1)]
    rows = [(k, user, device, START + timedelta(minutes=m), user == 1) for k, (user, device, m) in enumerate(uses)]
    got = {tuple(r) for r in devices.account_rings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 1, 3, 2, 5, 2), (2, 1, 3, 2, 5, 2), (3, 1, 3, 2, 5, 2), (5, 5, 2, 1, 2, 0), (6, 5, 2, 1, 2, 0)}


def test_alerts_count_each_other_account_once_after_seven_days(spark):
    uses = [(1, 0, True), (1, 1, True), (2, 0, True), (3, 6.9, None), (3, 7, None), (1, 20, False), (2, 20, None)]
    rows = [(k, user, 5, START + timedelta(days=d), cbk) for k, (user, d, cbk) in enumerate(uses)]
    rows.append((99, 4, None, START + timedelta(days=30), None))
    got = {r.transaction_id: r.other_accounts for r in devices.device_alerts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {4: 2, 5: 1, 6: 1}


def test_components_of_a_long_chain_a_star_and_random_links(spark):
    rng = random.Random(5)
    links = [(k, k + 1) for k in range(100, 400)] + [(1000, k) for k in range(1001, 1400)] + [(7, 7)]
    links += [(rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(180)]
    rng.shuffle(links)
    root = {n: n for link in links for n in link}
    for _ in range(len(root)):
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            break
    linked = {n for a, b in links if a != b for n in (a, b)}
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(rows) == len(linked) and {r.node: r.component for r in rows} == {n: root[n] for n in linked}
    empty = spark.createDataFrame([], "a long, b long")
    assert connected_components(empty, "a", "b").agg(F.count("*")).first()[0] == 0
