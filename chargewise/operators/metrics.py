"""Evaluation of scores against labels: confusion matrix, report, ROC and PR.

Curve sums run in descending score order. Scores are first grouped to one row
per distinct value; cumulative sums across groups then use fixed score ranges
with per-range offsets, so no single task sorts every score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_matrix(scored: DataFrame, label: str = "has_cbk", predicted: str = "predicted_class") -> DataFrame:
    """Four rows ``(actual, predicted, rows)``; empty cells are 0."""
    cells = [(a, p) for a in (False, True) for p in (False, True)]
    counts = scored.agg(*[F.count_if((F.col(label) == a) & (F.col(predicted) == p)).alias(f"c{int(a)}{int(p)}")
                          for a, p in cells])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{int(a)}{int(p)}").alias("rows"))
        for a, p in cells])).alias("x")).select("x.*")


def classification_report(scored: DataFrame, label: str = "has_cbk",
                          predicted: str = "predicted_class") -> DataFrame:
    """Per class precision, recall, F1 and support; accuracy; macro and weighted means.

    Undefined ratios are 0.
    """
    y, p = F.col(label), F.col(predicted)
    c = scored.agg(F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
                   F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"))

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))

    def f1(pr, rc):
        return F.coalesce(F.try_divide(2 * pr * rc, pr + rc), F.lit(0.0))

    tp, fp, fn, tn = (F.col(k) for k in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1, p0, r0 = ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    wide = c.select(p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1_1"), s1.alias("s1"),
                    p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f1_0"), s0.alias("s0"),
                    n.alias("n"), ratio(tp + tn, n).alias("acc"))

    def row(name, pr, rc, f, s):
        return F.struct(F.lit(name).alias("label"), pr.cast("double").alias("precision"),
                        rc.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("long").alias("support"))

    def weighted(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    rows = [
        row("false", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        row("true", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f1_0") + F.col("f1_1")) / 2, F.col("n")),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f1_0", "f1_1"), F.col("n")),
    ]
    return wide.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def score_groups(scored: DataFrame, score: str = "fraud_probability", label: str = "has_cbk",
                 buckets: int = 4096) -> DataFrame:
    """One row per distinct score with its positives and negatives and, in
    descending score order, the positives and negatives strictly above it
    (``pos_above``, ``neg_above``) and the totals ``P`` and ``N``.

    Scores are probabilities, so fixed value ranges of width ``1 / buckets``
    split the order deterministically; a table with one row per range gives
    each range's offset.
    """
    g = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull()).groupBy(
        F.col(score).alias("s")).agg(F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg"))
    g = g.withColumn("_b", F.least(F.greatest(F.floor(F.col("s") * buckets), F.lit(0)), F.lit(buckets - 1)))
    per_bucket = g.groupBy("_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    higher = Window.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_b", F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_on"),
        F.sum("_bp").over(Window.partitionBy()).alias("P"), F.sum("_bn").over(Window.partitionBy()).alias("N"))
    within = Window.partitionBy("_b").orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, -1)
    local = g.select("*", F.coalesce(F.sum("pos").over(within), F.lit(0)).alias("_lp"),
                     F.coalesce(F.sum("neg").over(within), F.lit(0)).alias("_ln"))
    return local.join(F.broadcast(offsets), "_b").select(
        "s", "pos", "neg", (F.col("_op") + F.col("_lp")).alias("pos_above"),
        (F.col("_on") + F.col("_ln")).alias("neg_above"), "P", "N")


def roc_curve(scored: DataFrame, score: str = "fraud_probability", label: str = "has_cbk") -> DataFrame:
    """FPR and TPR at every distinct score (predict positive at or above it), after a (0, 0) row."""
    g = score_groups(scored, score, label)
    pts = g.select(F.col("s").alias("threshold"),
                   F.try_divide((F.col("neg_above") + F.col("neg")).cast("double"), F.col("N")).alias("fpr"),
                   F.try_divide((F.col("pos_above") + F.col("pos")).cast("double"), F.col("P")).alias("tpr"))
    start = scored.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(pts)


def roc_auc(scored: DataFrame, score: str = "fraud_probability", label: str = "has_cbk") -> DataFrame:
    """Positives, negatives and the area under the ROC curve, ties counting half.

    Each score group adds a trapezoid ``neg * (2 * pos_above + pos) / (2 P N)``.
    """
    g = score_groups(scored, score, label)
    area = F.sum(F.col("neg").cast("double") * (2 * F.col("pos_above") + F.col("pos")))
    sums = g.agg(F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
                 F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"), area.alias("_area"))
    return sums.select(
        "positives", "negatives",
        F.try_divide(F.col("_area"), F.lit(2.0) * F.col("positives") * F.col("negatives")).alias("roc_auc"))


def precision_recall_curve(scored: DataFrame, score: str = "fraud_probability", label: str = "has_cbk") -> DataFrame:
    """Precision and recall at every distinct score, plus an end row (NULL, 1, 0)."""
    g = score_groups(scored, score, label)
    tp, fp = F.col("pos_above") + F.col("pos"), F.col("neg_above") + F.col("neg")
    pts = g.select(F.col("s").alias("threshold"), F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
                   F.try_divide(tp.cast("double"), F.col("P")).alias("recall"))
    end = scored.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return pts.unionByName(end)


def pr_auc(scored: DataFrame, score: str = "fraud_probability", label: str = "has_cbk") -> DataFrame:
    """Trapezoid area under the precision-recall points (not average precision).

    Points run from the end row (recall 0, precision 1) by descending score;
    the point before a score group is the cumulative count above it.
    """
    g = score_groups(scored, score, label)
    tp, fp = F.col("pos_above") + F.col("pos"), F.col("neg_above") + F.col("neg")
    prec = F.try_divide(tp, tp + fp)
    before = F.col("pos_above") + F.col("neg_above")
    prev_prec = F.when(before == 0, F.lit(1.0)).otherwise(F.try_divide(F.col("pos_above"), before))
    step = F.try_divide(F.col("pos"), F.col("P")) * (prec + prev_prec) / 2
    return g.agg(F.coalesce(F.sum(step), F.lit(0.0)).cast("double").alias("pr_auc"))
