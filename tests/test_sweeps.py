"""Bound sweeps: the grid, the range, the frontier, and runs that share scans."""

from __future__ import annotations

import numpy as np
import pytest
import pandas as pd

from grouprisk.plans import sweeps
from tests.conftest import spark_rows


def test_grid_ends_exact():
    assert sweeps.grid(0.0, 1.0, 4) == [0.0, 0.25, 0.5, 0.75, 1.0]
    assert sweeps.grid(0.3, 0.3, 5) == [0.3]
    g = sweeps.grid(0.1, 0.7, 3)
    assert g[0] == 0.1 and g[-1] == 0.7 and len(g) == 4


def _check_frontier(final: pd.DataFrame):
    on = final[final["frontier_rank"].notna()].sort_values("frontier_rank")
    assert len(on) >= 1
    assert on["frontier_rank"].tolist() == list(range(1, len(on) + 1))
    # along the frontier population error rises and worst error falls
    assert np.all(np.diff(on["pop_error"].to_numpy()) > 0)
    assert np.all(np.diff(on["worst_error"].to_numpy()) < 0)
    # no final point dominates a frontier point
    for _, f in on.iterrows():
        better = final[(final["pop_error"] <= f["pop_error"]) & (final["worst_error"] <= f["worst_error"])]
        assert ((better["pop_error"] == f["pop_error"]) & (better["worst_error"] == f["worst_error"])).all()


def test_bound_sweep_frontier(spark, sf0001):
    out = spark_rows(sweeps.bound_sweep_frontier(spark, sf0001, rounds=10, num_gammas=3))
    train = out[out["split"] == "train"]
    rng = train[train["run"] == "range"]
    low, high = out["gamma_low"].iloc[0], out["gamma_high"].iloc[0]
    assert np.isclose(rng[rng["final"]]["worst_error"].iloc[0], low)
    assert high >= low - 1e-12
    bounds = train[(train["run"] == "bound") & train["final"]].sort_values("j")
    assert bounds["j"].tolist() == list(range(len(bounds)))
    assert np.isclose(bounds["gamma"].iloc[0], low) and np.isclose(bounds["gamma"].iloc[-1], high)
    assert set(out["split"]) == {"train", "validation"}
    assert (out.groupby(["run", "j", "split"], dropna=False)["round"].max() == 10).all()
    for _, part in out[out["final"]].groupby("split"):
        _check_frontier(part)


def test_bound_sweep_false_negative_rates_on_odd_rows(spark, odd):
    out = spark_rows(sweeps.bound_sweep_rates(spark, odd, rounds=3, num_gammas=2, error_type="FN"))
    assert set(out["metric"]) == {"FN"}
    assert sorted(out["j"].unique()) == [0, 1, 2]
    assert (out.groupby("j")["round"].max() == 3).all()
    assert out["worst_error"].between(0, 1).all() and out["pop_error"].between(0, 1).all()
    _check_frontier(out[out["final"]])


def test_bound_sweep_rejects_other_metrics(spark, sf0001):
    with pytest.raises(ValueError):
        sweeps.bound_sweep_rates(spark, sf0001, error_type="zero_one")
