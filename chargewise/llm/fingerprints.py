"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch is the sorted array of a text's smallest distinct shingle hashes. Two
sketches estimate how alike or contained their texts are, one estimates how many
distinct shingles its text has, and sketches of a text's parts merge into one.
All functions are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIZE = 128


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, words: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """Sketch of a text; null and blank texts have an empty one, shorter texts one shingle of all their words."""
    found = F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")

    def hashes(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(own) - words + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.xxhash64(F.slice(own, start, words)))

    # as the one element of an array, the words are split once and not for every shingle
    every = F.element_at(F.transform(F.array(found), lambda own: F.when(F.size(own) > 0, hashes(own))), 1)
    return smallest(F.coalesce(every, F.array().cast("array<bigint>")), size)


def merged(left: Column, right: Column, size: int = SIZE) -> Column:
    """Sketch of two parts taken together."""
    return smallest(F.concat(left, right), size)


def resemblance(left: Column, right: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both texts; 1 for two empty texts."""
    both = merged(left, right, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(left, right)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(own: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below the sketch's size."""
    highest = (F.element_at(own, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(own) < size, F.size(own).cast("double")).otherwise((size - 1) / highest)


def containment(left: Column, right: Column, size: int = SIZE) -> Column:
    """Estimated share of the left text's shingles that the right text has too; 1 for an empty left text."""
    common = resemblance(left, right, size) * distinct_shingles(merged(left, right, size), size)
    return F.when(F.size(left) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(left, size)))


def printed(own: Column) -> Column:
    """A sketch as text: base64 of its hashes, 8 bytes each."""
    digits = F.array_join(F.transform(own, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    return F.regexp_replace(F.base64(F.unhex(digits)), "\\s", "")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and how like ``text`` its edited version and ``next_text`` are.

    Null texts count as empty; every row of ``docs`` gives one row.
    """
    sketched = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                           F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
                           sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("other"),
                           sketch(F.col("next_text")).alias("following"))
    return sketched.select("doc_id", "n_chars", "edited_sha256", printed(F.col("own")).alias("fingerprint"),
                           printed(F.col("other")).alias("edited_fingerprint"),
                           resemblance(F.col("own"), F.col("other")).alias("near_edited"),
                           resemblance(F.col("own"), F.col("following")).alias("near_next"))
