"""All pipeline stages together on a small corpus made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_documents import sentence

SCHEMA = "doc_id long, text string, lang string, source string"


def test_stages_drop_junk_and_copies_and_pack_the_rest(spark, tmp_path):
    rng = random.Random(31)
    clean = [(k, sentence(rng, 120), "en", "a") for k in range(300)]
    copies = [(k + 1000, clean[k][1], "en", "b") for k in range(20)]
    near = [(k + 2000, clean[k][1] + " extra", "en", "b") for k in range(20, 40)]
    junk = [(k + 3000, "".join(rng.choices("#$%&|<>QXZ", k=900)), "en", "c") for k in range(20)]
    rows = [*clean, *copies, *near, *junk, (5000, None, None, None), (5001, "", "en", None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(300).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(packed["doc_id"])
    assert len(kept & set(range(300))) >= 285
    assert not kept & {3000 + k for k in range(20)} and not kept & {5000, 5001}
    for k in range(40):
        pair = {k, k + (1000 if k < 20 else 2000)}
        assert len(kept & pair) <= 1
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        ends = (pieces["offset"] + pieces["length"]).tolist()
        assert pieces["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 4096
