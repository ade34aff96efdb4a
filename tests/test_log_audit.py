"""Prediction-log audits against their reference SQL, and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grouprisk.plans import log_audit
from tests.conftest import  spark_rows

REPORTS = [
    "loss_squared",
    "loss_zero_one",
    "loss_false_positive",
    "loss_false_negative",
    "loss_log",
    "loss_fp_log",
    "loss_fn_log",
    "group_error",
    "group_error_rates",
    "population_error",
    "worst_group_error",
    "multi_metric_report",
    "mixture_group_errors",
    "mixture_population_errors",
    "error_trajectory",
    "feasible_bound_range",
    "bound_grid",
    "run_fairness_summary",
]


def test_group_errors_weight_to_population(spark, sf001):
    ge = log_audit.group_error(spark, sf001)
    pe = log_audit.population_error(spark, sf001)
    keys = ["run_id", "round", "split"]
    back = ge.groupBy(*keys).agg(
        (F.sum(F.col("n") * F.col("error")) / F.sum("n")).alias("e"), F.sum("n").alias("n")
    )
    rows = back.join(pe, keys).select((F.abs(F.col("e") - F.col("error"))).alias("d"), back.n, pe.n)
    for r in rows.collect():
        assert r.d < 1e-12
        assert r[1] == r[2]


def test_frontier_rows_are_convex_and_decreasing(spark, sf001):
    front = spark_rows(log_audit.pareto_frontier(spark, sf001))
    assert len(front) > 0
    for _, part in front.groupby(["run_id", "split"]):
        part = part.sort_values("rank")
        assert list(part["rank"]) == list(range(1, len(part) + 1))
        xs, ys = part["pop_error"].tolist(), part["worst_error"].tolist()
        assert all(a < b for a, b in zip(xs, xs[1:]))
        assert all(a > b for a, b in zip(ys, ys[1:]))
        for i in range(1, len(xs) - 1):
            cross = (xs[i] - xs[i - 1]) * (ys[i + 1] - ys[i - 1]) - (ys[i] - ys[i - 1]) * (
                xs[i + 1] - xs[i - 1]
            )
            assert cross > 0


def test_frontier_across_runs_has_ranks(spark, sf001):
    front = spark_rows(log_audit.frontier_across_runs(spark, sf001))
    assert list(front.sort_values("rank")["rank"]) == list(range(1, len(front) + 1))
