import numpy as np
import pandas as pd

from chargewise.operators.profile import describe_numeric
from chargewise.operators.ranking import group_quantiles


def test_quantiles_of_groups_of_all_sizes(spark):
    rng = np.random.default_rng(1)
    sizes = {1: 1, 2: 2, 3: 5, 4: 4000, 5: 37}
    rows = pd.DataFrame({"k": np.repeat(list(sizes), list(sizes.values()))})
    rows["v"] = rng.integers(0, 300, len(rows)) / 7
    rows.loc[rows.k == 5, "v"] = 2.5
    got = group_quantiles(spark.createDataFrame(rows), ["k"], "v", (0.0, 0.25, 0.5, 0.9, 1.0)).toPandas()
    assert sorted(got.k) == list(sizes)
    for k, q in zip(got.k, got.q):
        assert np.allclose(q, np.quantile(rows.v[rows.k == k], [0, 0.25, 0.5, 0.9, 1]), rtol=1e-12)


def test_missing_keys_and_values_are_left_out(spark):
    df = spark.createDataFrame([(1, 4.0), (1, None), (None, 9.0), (2, None)], "k int, v double")
    assert [tuple(r) for r in group_quantiles(df, ["k"], "v", (0.5,)).collect()] == [(1, [4.0])]


def test_description_of_no_rows(spark):
    row = describe_numeric(spark.createDataFrame([], "v double"), "v").first()
    assert row.n == 0 and row.q50 is None
