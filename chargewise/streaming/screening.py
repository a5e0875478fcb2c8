"""Incremental screening of the payment export read as a stream.

Each micro-batch adds its rows to a stored history. A later row can change the
result of any payment dated after it, so payments are screened and emitted when
the stream is finalized, and the results equal those of the batch job however
late a row arrives. Where lateness is known to be bounded, ``lateness_days`` lets
a payment be emitted as soon as it is that much older than the newest one seen;
rows arriving later than that no longer change it. Emitted ids are recorded, so a
payment is emitted once across micro-batches, replays and restarts. Each emission
screens only the stored rows of the cards and accounts it emits for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargewise.functions.columns import DAY_US, epoch_micros
from chargewise.operators.screening import screen
from chargewise.schema import PAYMENT_SCHEMA
from chargewise.session import fs_exists
from chargewise.sources.tables import one_row_per_payment
from chargewise.streaming.intake import batch_writer
from chargewise.streaming.sinks import write_batch

SCREEN_SCHEMA = "transaction_id long, has_cbk boolean, detected_fraud boolean, fraud_reason string"


def payment_stream(spark: SparkSession, feed_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Export files arriving in a folder, oldest first, with each row's position in its file."""
    stream = spark.readStream.schema(PAYMENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(feed_dir)
    return stream.select("*", F.col("_metadata.file_name").alias("_name"), F.col("_metadata.row_index").alias("_row"))


class ScreeningState:
    """Stored rows seen so far and screening results emitted so far."""

    def __init__(self, spark: SparkSession, root: str, lateness_days: float | None = None):
        self.spark = spark
        self.rows_dir = f"{root}/rows"
        self.emitted_dir = f"{root}/emitted"
        self.lateness_us = None if lateness_days is None else int(lateness_days * DAY_US)

    def _read(self, path: str, schema) -> DataFrame:
        if fs_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def rows(self) -> DataFrame:
        """Stored rows with ``_file`` (micro-batch, then file name) and ``_row``, so that
        among repeated ids the first copy to arrive wins, as in the batch job."""
        if not fs_exists(self.spark, self.rows_dir):
            return self.spark.createDataFrame([], PAYMENT_SCHEMA)
        return self.spark.read.parquet(self.rows_dir).withColumn(
            "_file", F.concat(F.lpad(F.col("batch").cast("string"), 20, "0"), F.lit("/"), F.col("_name")))

    def emitted(self, other_than: int | str | None = None) -> DataFrame:
        """Emitted results; with ``other_than``, those of other micro-batches only,
        so that a replayed micro-batch recomputes its own output in full."""
        if not fs_exists(self.spark, self.emitted_dir):
            return self.spark.createDataFrame([], SCREEN_SCHEMA)
        out = self.spark.read.parquet(self.emitted_dir)
        if other_than is not None:
            out = out.where(F.col("batch").cast("string") != F.lit(str(other_than)))
        return out.select(*[f.split()[0] for f in SCREEN_SCHEMA.split(", ")])

    def emit(self, batch_id: int | str, final: bool = False) -> None:
        """Screen and emit payments that are settled and not yet emitted.

        A payment's reasons depend only on its card's and its account's rows,
        so only the stored rows of the cards and accounts of the payments
        being emitted are screened. Without a bound on lateness, payments are
        settled at the end of the stream (``final``).
        """
        if self.lateness_us is None and not final:
            return
        history = one_row_per_payment(self.rows())
        us = epoch_micros("transaction_date")
        due = history.join(self.emitted(other_than=batch_id).select("transaction_id"), "transaction_id", "left_anti")
        if not final:
            newest = history.agg(F.max(us).alias("m")).first().m
            if newest is None:
                return
            due = due.where(us <= F.lit(newest - self.lateness_us))
        due = due.select("transaction_id", "card_number", "user_id")
        cards = due.select("card_number").distinct().withColumn("_card", F.lit(True))
        users = due.select("user_id").distinct().withColumn("_user", F.lit(True))
        relevant = (history.join(cards, "card_number", "left").join(users, "user_id", "left")
                    .where(F.col("_card") | F.col("_user")).drop("_card", "_user"))
        result = screen(relevant).join(due.select("transaction_id"), "transaction_id", "left_semi")
        write_batch(result.select("transaction_id", "has_cbk", "detected_fraud", "fraud_reason"),
                    self.emitted_dir, batch_id)


def start_screening(stream: DataFrame, state: ScreeningState, checkpoint_dir: str,
                    available_now: bool = True) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, state.rows_dir, batch_id)
        state.emit(batch_id)

    return batch_writer(stream, per_batch, checkpoint_dir, available_now).start()
