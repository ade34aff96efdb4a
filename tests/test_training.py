"""Training loops against small cases with known answers, and their laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from grouprisk.learners.moments import cell_moments, cell_sse, fit_weighted
from grouprisk.plans import regression_runs
from tests.conftest import spark_rows


@pytest.fixture(scope="module")
def intercept_only(spark):
    rows = [("A", 0.0), ("A", 0.0), ("A", 0.0), ("B", 1.0)]
    df = spark.createDataFrame(rows, "g string, y double")
    return cell_moments(df, [], "y", ["g"])


def _group_rows(hist, rnd):
    part = hist[(hist["round"] == rnd) & hist["group"].notna()].sort_values("group")
    return part


@pytest.fixture(scope="module")
def paired_rows(spark):
    a = [("A", float(x), 0.0 if x <= 4 else 1.0) for x in range(1, 9)]
    b = [("B", 2.0, 0.0), ("B", 3.0, 1.0), ("B", 5.5, 0.0), ("B", 7.0, 1.0)]
    return spark.createDataFrame(a + b, "g string, x double, y double")


def test_flagship_matches_expected_rows(spark, sf001):
    rows = spark_rows(regression_runs.flagship_language_minimax(spark, sf001)).set_index("lang")
    assert np.allclose(rows.loc["en"].tolist(), [0.063701, 0.063084, 0.692750], atol=1e-6)
    assert np.allclose(rows.loc["de"].tolist(), [0.080449, 0.080258, 0.151231], atol=1e-6)
    assert np.isclose(rows["final_weight"].sum(), 1.0)


def test_flagship_keeps_documents_of_unknown_language(spark, odd):
    rows = spark_rows(regression_runs.flagship_language_minimax(spark, odd))
    assert len(rows) == 5 and rows["lang"].isna().sum() == 1
    assert np.isclose(rows["final_weight"].sum(), 1.0)


def test_nearly_dependent_features_are_fitted_as_by_a_dense_solve(spark):
    # made-up rows: the second feature follows the first but for a millionth
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 3)) + 50
    x[:, 1] = x[:, 0] + 1e-6 * x[:, 1]
    y = x @ [1.0, -2.0, 0.5] + 1e5 * (x[:, 1] - x[:, 0]) + rng.normal(size=3000)
    g = rng.integers(0, 40, 3000)
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y, "g": g})).repartition(6)
    m = cell_moments(df, ["a", "b", "c"], "y", ["g"])
    w = np.linspace(0.0, 2.0, 40)
    beta = fit_weighted(m, w)
    z = np.column_stack([np.ones(3000), x - m.x_shift])
    root = np.sqrt(w[[m.cells["g"].tolist().index(k) for k in g]])
    dense = np.linalg.lstsq(z * root[:, None], (y - m.y_shift) * root, rcond=None)[0]
    assert z @ beta == pytest.approx(z @ dense, rel=1e-8, abs=1e-8)
    assert cell_sse(m, beta).sum() == pytest.approx(np.square(y - m.y_shift - z @ dense).sum(), rel=1e-8)


def test_moments_match_row_level_numpy(spark, sf001):
    rows = regression_runs.bike_rows(spark, sf001)
    pdf = rows.toPandas()
    m = cell_moments(rows, regression_runs.BIKE_FEATURES, "rented_bike_count", ["season"])
    w = np.linspace(0.5, 2.0, len(m.n))
    beta = fit_weighted(m, w)
    sse = cell_sse(m, beta)
    x = pdf[regression_runs.BIKE_FEATURES].to_numpy(float)
    y = pdf["rented_bike_count"].to_numpy(float)
    cell_w = dict(zip(m.cells["season"], w))
    rw = pdf["season"].map(cell_w).to_numpy()
    z = np.hstack([np.ones((len(x), 1)), x])
    coef, *_ = np.linalg.lstsq(z * np.sqrt(rw)[:, None], y * np.sqrt(rw), rcond=None)
    resid = y - z @ coef
    for k, season in enumerate(m.cells["season"]):
        mask = pdf["season"].to_numpy() == season
        assert np.isclose(sse[k], (resid[mask] ** 2).sum(), rtol=1e-9)


def test_regression_laws(spark, sf001):
    hist = spark_rows(regression_runs.train_minimax(spark, sf001))
    for rnd, part in hist.groupby("round"):
        groups = part[part["group"].notna()]
        pop = part[part["group"].isna()].iloc[0]
        assert np.isclose(groups["weight"].sum(), 1.0)
        assert (groups["weight"] > 0).all()
        assert np.isclose((groups["n"] * groups["error"]).sum() / groups["n"].sum(), pop["error"])


def test_bounded_multipliers_never_negative(spark, sf001):
    hist = spark_rows(regression_runs.train_bounded(spark, sf001))
    assert (hist["multiplier"].dropna() >= 0).all()
