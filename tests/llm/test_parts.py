"""Packing over several parts, archive reads over several tasks, and thresholds of rare languages."""

import random

from pyspark.sql import functions as F

from chargewise.llm import fluency, packing, warc


def test_parts_exchange_pieces_until_nothing_is_saved(spark, monkeypatch):
    random.seed(5)
    lengths = [random.choice([random.randint(1, 100), random.randint(30, 60), 100]) for _ in range(600)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    monkeypatch.setattr(packing, "PIECES_PER_PART", 60)
    packed = packing.pack(pieces, 100).join(pieces, "id").toPandas()
    assert sorted(packed["id"]) == list(range(600))
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.max() <= 100
    counts = packing.np.bincount(lengths, minlength=101)
    alone = len(set(packing.best_fit_decreasing(packing.np.array(lengths), 100)[0]))
    assert packing.fewest_sequences(counts, 100) <= packed["sequence_id"].nunique() <= alone * 1.03


def test_archives_are_read_in_stretches_of_bounded_size(spark, monkeypatch):
    # Made-up pages, one far larger than a stretch.
    pages = [(i, f"http://example.org/{i}", f"{i} " * (100_000 if i == 7 else 50 + i)) for i in range(200)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                warc.fresh_dir(spark, "test-warc"))
    monkeypatch.setattr(warc, "TASK_BYTES", 4 << 10)
    monkeypatch.setattr(warc, "GAP", 1 << 10)
    records = warc.read_records(index)
    assert records.select(F.spark_partition_id()).distinct().count() > 8
    assert {r.page_id: r.payload for r in records.collect()} == {i: html for i, _, html in pages}


def test_rare_languages_are_not_judged_by_a_single_document(spark):
    rows = [("en", float(i)) for i in range(1, 201)] + [("fr", 2.0), ("de", 900.0)]
    own, overall = fluency.language_thresholds(spark.createDataFrame(rows, "lang string, perplexity double"), 0.99)
    limits = {r["_lang"]: r["threshold"] for r in own.collect()}
    assert limits["en"] == 198 and limits["fr"] == overall >= 198 and limits["de"] == 900
