"""Jobs on accounts that share devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargewise.operators import devices
from chargewise.operators.copies import chosen_copies
from chargewise.plans.preparation import CHOSEN_COPIES_SQL
from chargewise.session import shared_dir
from chargewise.sources.tables import read_table


def chosen_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return chosen_copies(read_table(spark, data_dir, "card_transactions")).select(
        "transaction_id", "user_id", "device_id", "transaction_date", "has_cbk").checkpoint()


def device_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments from a device on which another account had a chargeback at least 7 days before."""
    return devices.device_alerts(chosen_payments(spark, data_dir))


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of accounts that pay from the same device within an hour, with all their chargebacks."""
    return devices.account_rings(chosen_payments(spark, data_dir))


DEVICE_FRAUD_ALERTS_SQL = f"""
WITH p AS ({CHOSEN_COPIES_SQL})
SELECT a.transaction_id, a.user_id, a.device_id, count(DISTINCT b.user_id) AS other_accounts
FROM p a JOIN p b ON a.device_id = b.device_id AND a.user_id <> b.user_id AND b.has_cbk
                 AND b.transaction_date <= a.transaction_date - INTERVAL 7 DAYS
GROUP BY ALL
"""

ACCOUNT_RINGS_SQL = f"""
WITH RECURSIVE p AS ({CHOSEN_COPIES_SQL}),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b
          FROM p a JOIN p b ON a.device_id = b.device_id AND a.device_id <> 0 AND a.user_id <> b.user_id
                           AND abs(epoch_us(a.transaction_date) - epoch_us(b.transaction_date)) <= 3600000000),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
rings AS (SELECT a AS user_id, min(b) AS ring_id FROM reached GROUP BY a),
totals AS (SELECT ring_id, count(DISTINCT user_id) AS accounts, count(DISTINCT nullif(device_id, 0)) AS devices,
                  count(*) AS payments, count(*) FILTER (WHERE has_cbk) AS chargebacks
           FROM rings JOIN p USING (user_id) GROUP BY ring_id)
SELECT user_id, ring_id, accounts, devices, payments, chargebacks FROM rings JOIN totals USING (ring_id)
"""
