"""Live decision counts per status and minute, updated as the ledger grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargewise.functions.columns import MINUTE_US, epoch_micros, from_epoch_micros
from chargewise.operators.monitor import MONITOR_SINCE, status
from chargewise.schema import LEDGER_SCHEMA
from chargewise.streaming.sinks import write_batch


def ledger_stream(spark: SparkSession, feed_dir: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(LEDGER_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(feed_dir)


def status_minute_counts(stream: DataFrame, since: str = MONITOR_SINCE) -> DataFrame:
    """Streaming counts per status and minute.

    No watermark: ledger rows may arrive in any time order and none may be
    dropped. The state holds one count per status and minute, so it grows with
    the monitored time span, not with the number of decisions.
    """
    us = epoch_micros("transaction_date")
    rows = (stream.where(F.col("transaction_date") >= F.lit(since).cast("timestamp_ntz"))
            .withColumn("status", status()).where(F.col("status").isNotNull())
            .withColumn("minute", from_epoch_micros(us - F.pmod(us, F.lit(MINUTE_US)))))
    return rows.groupBy("status", "minute").agg(F.count(F.lit(1)).alias("count"))


def start_status_counts(counts: DataFrame, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's updated counts under its batch id (update mode).

    A replayed micro-batch rewrites its own folder, and the state store with
    the checkpoint restores counts after a restart, so nothing is counted twice.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id)), out_dir, batch_id)

    w = counts.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every status and minute written so far."""
    rows = spark.read.parquet(out_dir)
    latest = Window.partitionBy("status", "minute").orderBy(F.desc("batch_id"))
    return (rows.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
            .select("status", "minute", F.col("count").cast("long").alias("count")))
