"""Health of a live model over time: how well its scores separate chargebacks, and how they shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewise.operators.ranking import sums_before


def weekly_health(scored: DataFrame, score: str = "fraud_probability", label: str = "has_cbk",
                  predicted: str = "predicted_class") -> DataFrame:
    """One row per calendar week that has payments, named by its Monday.

    ``roc_auc`` counts ties half and is NULL unless the week has both labels. ``score_shift`` is the largest
    gap between the score distributions of the week and of the latest earlier one (NULL for the first).
    Payments without a label count in ``payments``, ``mean_probability`` and ``score_shift`` only.

    Payments are first counted by week and score. Each count also goes to the following week as part of its
    comparison, so one pass over the scores of all weeks in order gives both measures.
    """
    y, p = F.col(label), F.col(predicted)
    rows = scored.withColumn("week_start", F.date_trunc("week", "transaction_date").cast("date"))
    hits = F.count_if(y & p)
    weeks = rows.groupBy("week_start").agg(
        F.count("*").alias("payments"), F.count_if(y).alias("chargebacks"), F.count_if(~y).alias("_clean"),
        F.avg(score).alias("mean_probability"),
        F.try_divide(hits.cast("double"), F.count_if(p & y.isNotNull())).alias("precision"),
        F.try_divide(hits.cast("double"), F.count_if(y)).alias("recall"), F.count(score).alias("_scores"))
    in_order = Window.orderBy("week_start")  # one row per week
    weeks = weeks.select("*", F.lag("_scores").over(in_order).alias("_earlier_scores"),
                         F.lead("week_start").over(in_order).alias("_next")).checkpoint()

    counts = rows.dropna(subset=[score]).groupBy("week_start", F.col(score).alias("value")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"), F.count("*").alias("own"))
    none = F.lit(0).cast("long")
    as_own = F.struct("week_start", "pos", "neg", "own", none.alias("earlier"))
    as_earlier = F.struct(F.col("_next").alias("week_start"), none.alias("pos"), none.alias("neg"), none.alias("own"),
                          F.col("own").alias("earlier"))
    measures = ["pos", "neg", "own", "earlier"]
    paired = (counts.join(weeks.select("week_start", "_next"), "week_start")
              .select("value", F.explode(F.array(as_own, as_earlier)).alias("c")).select("value", "c.*")
              .where("week_start IS NOT NULL").groupBy("week_start", "value").agg(*[F.sum(c).alias(c) for c in measures]))
    placed = sums_before(paired, "week_start", "value", measures).join(
        weeks.select("week_start", "_scores", "_earlier_scores"), "week_start")

    def share(name: str, total: str):
        return (F.col(f"{name}_before") + F.col(name)) / F.col(total)

    by_week = placed.groupBy("week_start").agg(
        F.sum(F.col("pos").cast("double") * (2 * F.col("neg_before") + F.col("neg"))).alias("_area"),
        F.max(F.abs(share("own", "_scores") - share("earlier", "_earlier_scores"))).alias("score_shift"))
    return weeks.join(by_week, "week_start", "left").select(
        "week_start", "payments", "chargebacks", "mean_probability",
        F.try_divide("_area", F.lit(2.0) * F.col("chargebacks") * F.col("_clean")).alias("roc_auc"),
        "precision", "recall", "score_shift")
