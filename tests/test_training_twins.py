"""Least-squares training jobs against a plain loop over the rows in NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from grouprisk.plans import regression_runs as runs
from tests.conftest import spark_rows


def solve(x, y, w):
    z = np.column_stack([np.ones(len(x)), x])
    root = np.sqrt(w)
    return np.linalg.lstsq(z * root[:, None], y * root, rcond=None)[0], z


def minimax(x, y, types, rounds, train=None, threshold=None):
    """Per round: squared errors of all rows, and each type's group weights after its update."""
    train = np.ones(len(y), bool) if train is None else train
    names = [sorted(set(g)) for g in types]
    member = [np.array([g == n for n in own]) for g, own in zip(types, names)]
    sizes = [(m & train).sum(1) for m in member]
    weights = [s / train.sum() for s in sizes]
    rows = lambda: train * np.mean([(q / s) @ m for q, s, m in zip(weights, sizes, member)], axis=0)
    scale, w, before = np.abs(y).max() ** 2, rows(), None  # steps shrink with the largest label of the table
    for t in range(1, rounds + 1):
        if threshold and t > 3 and np.abs(w - before).max() * train.sum() < threshold:
            return
        beta, z = solve(x, y, w)
        error = (z @ beta - y) ** 2
        for k, (m, s) in enumerate(zip(member, sizes)):
            q = weights[k] * np.exp(t**-0.5 / scale * ((m & train) @ error / s))
            weights[k] = q / q.sum()
        yield t, error, [dict(zip(n, q)) for n, q in zip(names, weights)]
        before, w = w, rows()


def table(rows, features, label):
    pdf = rows.toPandas()
    return pdf, pdf[features].to_numpy(float), pdf[label].to_numpy(float)


def test_linear_fit(spark, sf001):
    _, x, y = table(runs.bike_rows(spark, sf001), runs.BIKE_FEATURES, "rented_bike_count")
    found = spark_rows(runs.fit_linear(spark, sf001))
    beta, z = solve(x, y, np.ones(len(y)))  # features nearly determine each other, so predictions are compared
    assert z @ found["coefficient"].to_numpy() == pytest.approx(z @ beta, rel=1e-8, abs=1e-6)
    assert (found["n"] == len(y)).all()


@pytest.mark.parametrize("job", ["wine", "communities"])
def test_minimax_over_one_group_type(spark, sf001, job):
    if job == "wine":
        rows = runs.complete_rows(runs.wine_samples(spark, sf001), runs.WINE_FEATURES)
        features, label, group, out = runs.WINE_FEATURES, "quality", "color", "color"
        found = spark_rows(runs.wine_minimax_by_color(spark, sf001))
    else:
        rows = runs.complete_rows(runs.communities_by_plurality(runs.read_table(spark, sf001, "communities")), runs.COMMUNITY_FEATURES)
        features, label, group, out = runs.COMMUNITY_FEATURES, "ViolentCrimesPerPop", "pluralityRace", "group"
        found = spark_rows(runs.communities_minimax_by_plurality(spark, sf001))
    pdf, x, y = table(rows, features, label)
    found = found[found[out].notna()].set_index(["round", out])
    for t, error, (weights,) in minimax(x, y, [pdf[group].to_numpy()], 50):
        for name, weight in weights.items():
            row = found.loc[(t, name)]
            assert row["weight"] == pytest.approx(weight, abs=1e-6)
            assert row["error"] == pytest.approx(error[pdf[group] == name].mean(), rel=1e-5)


def test_early_stop(spark, sf001):
    pdf, x, y = table(runs.bike_rows(spark, sf001), runs.BIKE_FEATURES, "rented_bike_count")
    *_, (last, _, (weights,)) = minimax(x, y, [pdf["season"].to_numpy()], 2000, threshold=1e-3)
    found = spark_rows(runs.train_early_stop(spark, sf001))
    assert (found["rounds_done"] == last).all()
    assert found[found["group"].notna()].set_index("group")["weight"].to_dict() == pytest.approx(weights, abs=1e-6)


def test_held_out_rows_are_only_evaluated(spark, sf001):
    rows = runs.bike_rows(spark, sf001).join(spark.read.parquet(runs.bike_split(spark, sf001)), "reading_id")
    pdf, x, y = table(rows, runs.BIKE_FEATURES, "rented_bike_count")
    train = (pdf["split"] == "train").to_numpy()
    found = spark_rows(runs.train_with_validation(spark, sf001))
    found = found[found["group"].notna()].set_index(["round", "split", "group"])
    for t, error, (weights,) in minimax(x, y, [pdf["season"].to_numpy()], 50, train):
        for (split, season), part in pdf.assign(error=error).groupby(["split", "season"]):
            row = found.loc[(t, split, season)]
            assert row["error"] == pytest.approx(part["error"].mean(), rel=1e-5)
            assert split != "train" or row["weight"] == pytest.approx(weights[season], abs=1e-6)


def test_minimax_over_two_group_types(spark, sf001):
    pdf, x, y = table(runs.contact_rows(spark, sf001), runs.CONTACT_NUMERIC, "y")
    found = spark_rows(runs.train_multi_type(spark, sf001, rounds=6)).set_index(["round", "group_type", "group"])
    groups = [pdf["job"].to_numpy(), pdf["marital"].to_numpy()]
    for t, error, weights in minimax(x, y, groups, 6):
        for name, own, q in zip(["job", "marital"], groups, weights):
            for group, weight in q.items():
                row = found.loc[(t, name, group)]
                assert (row["error"], row["weight"]) == (pytest.approx(error[own == group].mean()), pytest.approx(weight))


def test_groups_to_protect(spark, sf0001):
    rounds, names = 5, runs.BIKE_GROUPINGS
    pdf = runs.read_table(spark, sf0001, "bike_hours").toPandas().drop_duplicates("reading_id")
    pdf = pdf.dropna(subset=[*names, *runs.BIKE_FEATURES])
    x, y = pdf[runs.BIKE_FEATURES].to_numpy(float), pdf["rented_bike_count"].to_numpy(float)
    found = spark_rows(runs.choose_groups_to_protect(spark, sf0001, rounds))
    assert len(found) == 36
    assert found.groupby(found["grouping"].fillna(""))["first_error"].agg(np.ptp).max() < 1e-3
    found = found.astype({"grouping": object}).set_index(["protected", found["grouping"].fillna("")])
    for protected, types in {"season": ["season"], "all": names}.items():
        groups = [pdf[g].astype(str).to_numpy() for g in types]
        mixed = np.mean([error for _, error, _ in minimax(x, y, groups, rounds)], axis=0)
        assert found.loc[(protected, ""), "worst_error"] == pytest.approx(mixed.mean(), rel=1e-5)
        for grouping in names:
            by_group = pdf.assign(e=mixed).groupby(pdf[grouping].astype(str))["e"].mean()
            row = found.loc[(protected, grouping)]
            assert (row["worst_group"], row["worst_error"]) == (by_group.idxmax(), pytest.approx(by_group.max(), rel=1e-5))
