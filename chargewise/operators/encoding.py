"""Model inputs: category codes, standardization, splits and class weights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewise.operators.ranking import hash_positions, ordered_positions


def category_text(col_name: str) -> F.Column:
    """Text form of a category value: ids as decimal integers, a missing value as '0'."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("0"))


def fit_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value, code)``: each column's distinct text values, 0-based in byte order."""
    values = reduce(DataFrame.unionByName, [
        df.select(F.lit(c).alias("column_name"), category_text(c).alias("value")).distinct() for c in cols])
    return ordered_positions(values, "column_name", "value", "code").select("column_name", "value", "code")


def apply_codes(df: DataFrame, codes: DataFrame, cols: list[str], prefix: str = "") -> DataFrame:
    """Put each category column's code in the column ``{prefix}{name}``, by default in its own place.

    Values the codes never saw get 0.
    """
    out = df
    for c in cols:
        vocab = codes.where(F.col("column_name") == c).select(F.col("value").alias("_v"), F.col("code").alias("_c"))
        out = (out.withColumn("_v", category_text(c)).join(vocab, "_v", "left")
               .withColumn(f"{prefix}{c}", F.coalesce(F.col("_c"), F.lit(0)).cast("long")).drop("_v", "_c"))
    return out


def fit_moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: mean and population std of each column (``{c}__mean``, ``{c}__std``)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    return df.agg(*aggs)


def moments_of(moments: DataFrame) -> dict[str, float]:
    """The one-row moments table as plain numbers (a handful of scalars)."""
    row = moments.first()
    return row.asDict() if row is not None else {}


def standardize(df: DataFrame, moments: dict[str, float], cols: list[str]) -> DataFrame:
    """``(v - mean) / std`` per column; 0 where the std is 0 or undefined."""
    scaled = {}
    for c in cols:
        mean, std = moments.get(f"{c}__mean"), moments.get(f"{c}__std")
        if not std:
            scaled[c] = F.lit(0.0)
        else:
            scaled[c] = (F.col(c) - F.lit(float(mean))) / F.lit(float(std))
    return df.withColumns(scaled)


def split_train_test(df: DataFrame, test_share: float = 0.3, seed: int = 42, stratify: bool = True,
                     id_col: str = "transaction_id", label: str = "has_cbk") -> DataFrame:
    """Add ``is_test``: a repeatable split whose test part is ``round(test_share * n)`` rows
    of each label (of all rows when not stratified), chosen by a seeded hash order."""
    group = [label] if stratify else []
    ranked = hash_positions(df, group or [], id_col, seed, "_pos") if group else \
        hash_positions(df.withColumn("_all", F.lit(1)), ["_all"], id_col, seed, "_pos").drop("_all")
    cut = F.floor(F.col("_pos_of") * F.lit(test_share) + F.lit(0.5))
    return ranked.withColumn("is_test", F.col("_pos") < cut).drop("_pos", "_pos_of")


def assign_folds(df: DataFrame, folds: int = 5, seed: int = 42, id_col: str = "transaction_id",
                 label: str = "has_cbk") -> DataFrame:
    """Add ``fold`` in 0..folds-1, stratified: each fold holds within one row of
    ``1 / folds`` of each label."""
    ranked = hash_positions(df, [label], id_col, seed, "_pos")
    return ranked.withColumn("fold", (F.col("_pos") % folds).cast("int")).drop("_pos", "_pos_of")


def class_weights(df: DataFrame, label: str = "has_cbk") -> DataFrame:
    """Per label value: rows, negatives/positives weight for positives (1 for
    negatives), and balanced weight ``n / (2 * rows)``."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    neg = F.sum(F.when(~F.col(label), F.col("rows"))).over(everything)
    pos = F.sum(F.when(F.col(label), F.col("rows"))).over(everything)
    return counts.select(
        label, "rows",
        F.when(F.col(label), F.try_divide(neg.cast("double"), pos)).otherwise(F.lit(1.0)).alias("ratio_weight"),
        (F.sum("rows").over(everything) / (F.lit(2.0) * F.col("rows"))).alias("balanced_weight"))


def with_weights(df: DataFrame, weights: DataFrame, column: str = "ratio_weight", label: str = "has_cbk",
                 out: str = "weight") -> DataFrame:
    """Join a class-weight column onto labelled rows (two-row table, broadcast)."""
    return df.join(F.broadcast(weights.select(label, F.col(column).alias(out))), label, "left")
