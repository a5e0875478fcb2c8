"""Request intake, ledger merge and point-in-time history."""

import json

import pytest
from pyspark.sql import functions as F

from chargewise.operators.history import history_before
from chargewise.session import fresh_dir


BASE = {"transaction_id": 1, "merchant_id": 2, "user_id": 3, "card_number": "411111******1111",
        "transaction_date": "2024-04-01T10:00:00", "transaction_amount": 12.5, "device_id": 0, "has_cbk": False}


def body(**changes):
    b = {**BASE, **changes}
    return json.dumps({k: v for k, v in b.items() if v is not ...})


def test_history_before_excludes_equal_times(spark):
    probes = spark.createDataFrame([(1, 7, "2024-03-02 00:00:00"), (2, 7, "2024-01-01 00:00:00"),
                                    (3, 8, "2024-03-02 00:00:00")],
                                   "request_id long, user_id long, transaction_date string") \
        .withColumn("transaction_date", F.col("transaction_date").cast("timestamp_ntz"))
    hist = spark.createDataFrame([(7, "2024-03-01 00:00:00", 5.0, True), (7, "2024-03-02 00:00:00", 6.0, False),
                                  (7, "2024-02-01 00:00:00", 1.0, False)],
                                 "user_id long, transaction_date string, transaction_amount double, has_cbk boolean") \
        .withColumn("transaction_date", F.col("transaction_date").cast("timestamp_ntz"))
    got = {r.request_id: r for r in history_before(probes, hist).collect()}
    assert (got[1].history_rows, got[1].history_amount, got[1].history_chargebacks) == (2, 6.0, 1)
    assert str(got[1].last_history_time) == "2024-03-01 00:00:00"
    assert got[2].history_rows == 0 and got[2].last_history_time is None and got[2].history_amount == 0
    assert got[3].history_rows == 0
