"""Small helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_dir, shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the cluster's shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """Like ``stored``, but as Parquet, so that readers load only the columns they use."""
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``function`` to Arrow batches; it returns the columns of ``schema`` by name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(function(batch))
    return df.mapInArrow(run, schema)


def labelled(labels: DataFrame, column: str, value: int) -> DataFrame:
    """Distinct ids of all documents with the given label, as ``doc_id``."""
    return labels.filter(F.col(column) == value).select("doc_id").dropna().distinct()


def with_flag(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Add a boolean column that tells whether ``doc_id`` is among distinct ids, however many there are."""
    flagged = if_small(ids.select(F.col("doc_id").alias("_id"), F.lit(True).alias("_in")))
    joined = docs.join(flagged, docs["doc_id"] == flagged["_id"], "left")
    return joined.select(*[docs[c] for c in docs.columns], F.coalesce("_in", F.lit(False)).alias(name))


def fold(doc_id: Column, parts: int) -> Column:
    """Stable fold number of a document: crc32 of its id's digits modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def text_key() -> Column:
    """Hash of a row's text; with ``doc_id`` it names a row where ids are null or repeat."""
    return F.xxhash64("text").alias("text_hash")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and text are not among the rejected ones."""
    gone = rejected.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_hash"])
    return docs.join(gone, same, "left_anti")


BROADCAST_BYTES = 10 << 20


def if_small(df: DataFrame) -> DataFrame:
    """Mark a table for broadcast if its values take at most ``BROADCAST_BYTES``; else it joins by shuffle."""
    def width(field: T.StructField) -> Column:
        if isinstance(field.dataType, (T.ArrayType, T.MapType)):
            return 16 * F.greatest(F.size(field.name), F.lit(0))
        return F.octet_length(field.name) if isinstance(field.dataType, (T.StringType, T.BinaryType)) else F.lit(8)

    row = sum((F.coalesce(width(f), F.lit(0)).cast("long") for f in df.schema), F.lit(8).cast("long"))
    size = df.select(F.sum(row)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df
