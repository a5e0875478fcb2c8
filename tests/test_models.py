"""Model invariants on the smallest tables, with few boosting rounds."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chargewise.operators import models
from chargewise.plans import training
from chargewise.session import fresh_dir
from chargewise.sources.tables import payments, read_ledger
from tests.conftest import data_dir

ROUNDS = 15


@pytest.fixture(scope="module")
def bundle(spark):
    return training.retrain(spark, read_ledger(spark, data_dir("sf0.001")), fresh_dir(spark, "test-bundles"),
                            rounds=ROUNDS)


def test_retrain_reports_held_out_metrics(bundle):
    m = bundle.metrics
    assert m["n_train"] + m["n_test"] == 800
    assert m["roc_auc"] > 0.7
    assert 0 <= m["pr_auc"] <= 1


def test_reloaded_bundle_scores_identically(spark, bundle):
    again = models.Bundle.load(spark, bundle.path)
    f = models.raw_features(payments(spark, data_dir("sf0.001")))
    a = bundle.score(f).select("transaction_id", F.col("p").alias("a"))
    b = again.score(f).select("transaction_id", F.col("p").alias("b"))
    assert a.join(b, "transaction_id").where(F.col("a") != F.col("b")).count() == 0


@pytest.mark.parametrize("live_is_perfect", [True, False])
def test_only_a_better_model_is_published(spark, bundle, live_is_perfect):
    """The live scores are replaced by the labels themselves or by their opposite."""
    ledger = read_ledger(spark, data_dir("sf0.001"))
    right = F.col("has_cbk") == F.lit(live_is_perfect)
    ledger = ledger.withColumns({"fraud_probability": right.cast("double"), "predicted_class": right})
    root = fresh_dir(spark, "test-promotion")
    current = models.Bundle(bundle.model, bundle.encoder).save(root)
    live, new = training.promote(spark, ledger, root, rounds=3).orderBy("model").collect()
    rows = ledger.toPandas().sort_values(["transaction_date", "transaction_id"])
    newest = rows.tail(3 * len(rows) // 10)
    assert live.test_rows == new.test_rows == len(newest)
    assert live.test_positives == new.test_positives == newest["has_cbk"].sum()
    assert live.roc_auc == float(live_is_perfect) and not live.publish
    assert new.publish is not live_is_perfect
    assert (models.latest_bundle(spark, root) == current) is live_is_perfect


def _shapley_by_orders(forest, x, features):
    """Shapley values of one row by their definition: the mean gain of knowing a feature over all orders."""
    def expected(node, known):
        f = int(forest.feature[0, node])
        if f < 0:
            return forest.value[0, node]
        left, right = forest.left[0, node], forest.right[0, node]
        if f in known:
            return expected(left if x[f] <= forest.threshold[0, node] else right, known)
        a, b = forest.cover[0, left], forest.cover[0, right]
        return (a * expected(left, known) + b * expected(right, known)) / (a + b)

    gains = np.zeros(features)
    orders = list(itertools.permutations(range(features)))
    for order in orders:
        for i, f in enumerate(order):
            gains[f] += expected(0, set(order[:i + 1])) - expected(0, set(order[:i]))
    return gains / len(orders)
