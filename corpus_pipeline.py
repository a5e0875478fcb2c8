"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that the
one before kept. Its result is written as Parquet to the cluster's shared folder
and read again by the next stage, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargewise.llm.disclosure import hide_disclosures
from chargewise.llm.fluency import keep_fluent
from chargewise.llm.language import keep_identified
from chargewise.llm.near_duplicates import keep_distinct
from chargewise.llm.packing import pack_stage
from chargewise.session import fresh_dir

STAGES = [
    ("quality classifier", keep_fluent),
    ("language identification", keep_identified),
    ("near duplicates", keep_distinct),
    ("personal data", hide_disclosures),
    ("packing", pack_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
