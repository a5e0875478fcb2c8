"""The boosted trees against MLlib's own learner, on made-up rows with few distinct values, so that both cut alike."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from chargewise.operators import models


def _rows(spark, seed, n=2000):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 30, (n, 4)).astype(float)
    y = x[:, 0] * x[:, 1] / 200 + np.sin(x[:, 2]) + rng.normal(size=n) > 1.5
    rows = [(i, r.tolist(), float(label), 3.0 if label else 1.0) for i, (r, label) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id int, x array<double>, label double, weight double").withColumn(
        "features", array_to_vector("x")).checkpoint()


def _probabilities(model, rows):
    scored = model.transform(rows).select("id", vector_to_array("probability")[1].alias("p"))
    return np.array([r.p for r in scored.orderBy("id").collect()])


@pytest.mark.parametrize("depth, rounds", [(3, 12), (5, 4)])
def test_models_grown_side_by_side_equal_those_of_mllib(spark, depth, rounds):
    tables = [_rows(spark, 1), _rows(spark, 2)]
    fitted = models.fit_boosted_each(tables, rounds=rounds, depth=depth, rate=0.1)
    for rows, model in zip(tables, fitted):
        theirs = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.1, weightCol="weight", maxBins=64).fit(rows)
        assert np.allclose(_probabilities(model, rows), _probabilities(theirs, rows), atol=1e-9)


def test_drawn_rows_do_not_depend_on_partitions(spark):
    rows = _rows(spark, 3)
    settings = {"rounds": 5, "depth": 3, "rate": 0.1, "subsample": 0.5}
    one, other = models.fit_boosted(rows, **settings), models.fit_boosted(rows.repartition(3, F.col("id")), **settings)
    assert np.allclose(_probabilities(one, rows), _probabilities(other, rows), atol=1e-9)
