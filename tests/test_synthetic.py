"""Generated grouped data: sizes, reproducibility, and recovery of each group's model."""

from __future__ import annotations

import numpy as np

from grouprisk.sources.synthetic import synthetic_groups
from tests.conftest import spark_rows


def test_sizes_and_reproducible(spark):
    df, params = synthetic_groups(spark, num_samples=500, num_dims=3, min_group_size=50, seed=4)
    a = spark_rows(df.orderBy("id"))
    b = spark_rows(synthetic_groups(spark, num_samples=500, num_dims=3, min_group_size=50, seed=4,
                                    partitions=7)[0].orderBy("id"))
    assert a["label"].tolist() == b["label"].tolist()
    assert len(a) == 500
    counts = a["g0"].value_counts().sort_index().to_numpy()
    assert np.array_equal(counts, params[0].sizes)
    assert (counts >= 50).all() and 2 <= len(counts) <= 4


def test_each_group_model_is_recovered(spark):
    df, params = synthetic_groups(spark, num_samples=4000, num_dims=3, noise=0.01, min_group_size=500,
                                  mean_range=2.0, variability=1.0, num_uniform_features=1, seed=9)
    pdf = spark_rows(df)
    p = params[0]
    for g in range(len(p.sizes)):
        part = pdf[pdf["g0"] == g]
        x = np.vstack(part["features"].to_numpy())
        z = np.hstack([np.ones((len(x), 1)), x])
        beta = np.linalg.lstsq(z, part["label"].to_numpy(), rcond=None)[0]
        assert np.allclose(beta[1:], p.coef[g], atol=0.01)
        assert np.isclose(beta[0], p.intercept[g], atol=0.01)
        # the uniform feature stays within mean +- variability
        assert np.all(np.abs(x[:, 2] - p.means[g, 2]) <= 1.0)


def test_multi_type_binary_with_indicators(spark):
    df, params = synthetic_groups(spark, num_samples=300, num_dims=2, num_group_types=2,
                                  drop_group_as_feature=False, binary=True, seed=2)
    pdf = spark_rows(df)
    width = 2 + sum(len(p.sizes) for p in params)
    assert all(len(f) == width for f in pdf["features"])
    assert set(pdf["label"]) <= {0.0, 1.0}
    assert {"g0", "g1"} <= set(pdf.columns)


def test_synthetic_experiment_runs(spark):
    from grouprisk.plans.synthetic_runs import synthetic_experiment

    hist = spark_rows(synthetic_experiment(spark, rounds=5, num_samples=300, num_dims=3, seed=1))
    assert sorted(hist["round"].unique()) == [1, 2, 3, 4, 5]
    groups = hist[hist["group"].notna()]
    for _, part in groups.groupby("round"):
        assert abs(part["weight"].sum() - 1.0) < 1e-9
