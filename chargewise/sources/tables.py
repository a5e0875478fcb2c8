"""Reading the stored tables and choosing one row per payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.schema import PAYMENT_COLUMNS, PAYMENT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


KEY_COLUMNS = ["transaction_id", "transaction_date", "transaction_amount"]


def export_columns(columns=None) -> list[str]:
    """The payment columns a job reads: id, time and amount, plus ``columns``, in table order."""
    if columns is None:
        return list(PAYMENT_COLUMNS)
    wanted = set(KEY_COLUMNS) | set(columns)
    return [c for c in PAYMENT_COLUMNS if c in wanted]


def read_export(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The raw export with only the needed columns and each row's file position."""
    raw = read_table(spark, data_dir, "card_transactions")
    return raw.select(*export_columns(columns), F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.row_index").alias("_row"))


def one_row_per_payment(raw: DataFrame, columns=None) -> DataFrame:
    """Reduce an export to one row per ``transaction_id``.

    The export repeats some payments: identical copies, and corrections that
    carry another amount and a later time. The kept row is the earliest
    ``transaction_date``, then the smallest amount with a missing amount last,
    then the first copy in the export (file and row position, when the input
    carries them as ``_file`` and ``_row``; otherwise the copy with the fewest
    missing values, compared column by column).

    Planned as one hash exchange on the id and a per-partition sort, with a
    top-1 per id applied before the shuffle.
    """
    cols = [c for c in export_columns(columns) if c in raw.columns]
    order = [F.col("transaction_date").asc(), F.col("transaction_amount").asc_nulls_last()]
    if "_file" in raw.columns and "_row" in raw.columns:
        order += [F.col("_file").asc(), F.col("_row").asc()]
    else:
        order += [F.col(c).asc_nulls_last() for c in cols if c not in KEY_COLUMNS]
    w = Window.partitionBy("transaction_id").orderBy(*order)
    return (raw.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).select(*cols))


def payments(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The labelled export, one row per payment, with the needed columns only."""
    return one_row_per_payment(read_export(spark, data_dir, columns), columns)


# DuckDB form of :func:`one_row_per_payment`, used by the SQL checks of the
# queries that read the export; ``pos`` is the row's position in the file.
PAYMENTS_SQL = """
SELECT transaction_id, merchant_id, user_id, card_number, transaction_date,
       transaction_amount, device_id, has_cbk
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY transaction_date, transaction_amount IS NULL, transaction_amount, pos) AS rn
  FROM (SELECT *, row_number() OVER () AS pos FROM card_transactions))
WHERE rn = 1
"""


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "decision_ledger")


def ledger_since(ledger: DataFrame, since: str = "2024-03-01 00:00:00") -> DataFrame:
    """Ledger rows with ``transaction_date`` at or after ``since``.

    The comparison is on the stored column, so Parquet row groups outside the
    range are skipped and, on a ledger partitioned by payment date, whole
    folders are pruned.
    """
    cond = F.col("transaction_date") >= F.lit(since).cast("timestamp_ntz")
    if "payment_date" in ledger.columns:
        cond = cond & (F.col("payment_date") >= F.to_date(F.lit(since)))
    return ledger.where(cond)


def normalize_transactions(df: DataFrame) -> DataFrame:
    """The eight payment fields with their table types, a missing device as 0.

    For feeds whose columns arrive as text or mixed numeric types; ids are
    cast through an exact decimal so that '285475.0' is accepted.
    """
    out = {}
    for field in PAYMENT_SCHEMA.fields:
        c = F.col(field.name)
        if field.name in ("transaction_id", "merchant_id", "user_id", "device_id"):
            c = F.coalesce(c.try_cast("bigint"), c.try_cast("decimal(38,6)").try_cast("bigint"))
        else:
            c = c.try_cast(field.dataType)
        if field.name == "device_id":
            c = F.coalesce(c, F.lit(0).cast("bigint"))
        out[field.name] = c
    return df.select(*[out[c].alias(c) for c in PAYMENT_COLUMNS])
