"""Payments that an export holds more than once: which copy counts, and what is set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.schema import PAYMENT_COLUMNS

# Columns that choose between copies, first one first; a missing value comes last.
CHOICE = ["transaction_date", "transaction_amount", "merchant_id", "user_id", "card_number", "device_id", "has_cbk"]


def _version() -> F.Column:
    return F.struct(*[part for c in CHOICE for part in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))])


def chosen_copies(export: DataFrame) -> DataFrame:
    """One row per ``transaction_id`` with its smallest copy in the order of ``CHOICE``.

    ``copies`` counts the payment's rows and ``conflicting`` tells whether they differ
    anywhere. The choice depends on values only, never on the order of rows, and copies
    are reduced before they are shuffled.
    """
    version = _version()
    reduced = export.groupBy("transaction_id").agg(
        F.min(version).alias("best"), F.count("*").alias("copies"),
        (~F.min(version).eqNullSafe(F.max(version))).alias("conflicting"))
    return reduced.select(*[c if c == "transaction_id" else F.col(f"best.{c}").alias(c) for c in PAYMENT_COLUMNS],
                          "copies", "conflicting")


def copies_set_aside(export: DataFrame, chosen: DataFrame) -> DataFrame:
    """All copies that were not chosen, equal ones as one row with their number in ``copies``."""
    best = chosen.where("copies > 1").select("transaction_id", _version().alias("_best"))
    versions = export.groupBy(*PAYMENT_COLUMNS).agg(F.count("*").alias("copies"))
    rest = versions.join(best, "transaction_id").withColumn(
        "copies", F.col("copies") - _version().eqNullSafe(F.col("_best")).cast("long"))
    return rest.where("copies > 0").drop("_best")
