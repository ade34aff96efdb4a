"""Sweeps over the group-error bound: the trade-off between overall and worst-group error.

A sweep first finds the range of bounds worth training at, then trains one
bounded run per bound on an evenly spaced grid, and reports every run's
trajectory (the mixture's population and worst group error after each
round) with the runs' final points on the lower-left convex Pareto frontier.

- :func:`bound_sweep_frontier` (regression): a minimax run gives the range,
  from its final worst group error to the worst group error at its round of
  least population error. All runs are arithmetic on one set of per-cell
  moments, so the whole sweep costs the two moment passes.
- :func:`bound_sweep_rates` (classification): the range of false-positive
  (or false-negative) rate bounds runs from 0 to the unweighted model's
  worst group rate. The bounded runs advance together, and each round
  scores all of their models in one scan of the rows.

- :func:`log_loss_bound_sweep` (logistic regression): a minimax run gives the range. All bounded runs
  then train together and share every pass over the rows.

Trajectories, ranges and frontiers are computed by the same DataFrame
operators that audit logged runs.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grouprisk.learners import logistic
from grouprisk.learners.moments import cell_moments
from grouprisk.operators import mixture
from grouprisk.operators.pareto import pareto_frontier
from grouprisk.operators.sets import join_keys_null_safe
from grouprisk.plans import fair_classifiers
from grouprisk.plans.classifier_runs import CENSUS_FEATURES, census_rows
from grouprisk.plans.regression_runs import BIKE_FEATURES, bike_rows, bike_split
from grouprisk.plans.results import result_frame
from grouprisk.session import fresh_dir
from grouprisk.training.classification import train_paired_runs
from grouprisk.training.logistic_paths import train_together
from grouprisk.training.regression import train_least_squares
from grouprisk.training.rowpass import Reweighting, Rounds, check_group_bound

RUN_KEYS = ["run", "j", "gamma", "split", "metric"]

HISTORY_FIELDS = [
    ("run", T.StringType()), ("j", T.IntegerType()), ("gamma", T.DoubleType()),
    ("split", T.StringType()), ("metric", T.StringType()), ("round", T.IntegerType()),
    ("group", T.StringType()), ("error", T.DoubleType()),
]


def trajectories(history: DataFrame) -> DataFrame:
    """Per run key and round: mixture population error, worst group error and its group.

    ``history`` has ``RUN_KEYS, round, group, error`` with the population's
    rows under a null ``group``.
    """
    mixed = mixture.running_mean(history, [*RUN_KEYS, "group"])
    is_group, error = F.col("group").isNotNull(), F.col("mixture_error")
    worst = F.min_by(F.struct(error, "group"), F.when(is_group, F.struct(-error, F.col("group"))))
    return mixed.groupBy(*RUN_KEYS, "round").agg(
        F.max(F.when(~is_group, error)).alias("pop_mixture_error"), worst.alias("worst")
    ).select(
        *RUN_KEYS, "round", "pop_mixture_error", F.col("worst.mixture_error").alias("worst_mixture_error"),
        F.col("worst.group").alias("worst_group"),
    )


def sweep_report(traj: DataFrame, gamma_low: float, gamma_high: float) -> DataFrame:
    """Trajectories with each run's final point flagged and ranked on the frontier per split and metric."""
    last = traj.groupBy(*RUN_KEYS).agg(F.max("round").alias("round")).withColumn("final", F.lit(True))
    marked = join_keys_null_safe(traj, last, [*RUN_KEYS, "round"], "left").withColumn(
        "final", F.coalesce(F.col("final"), F.lit(False))
    )
    finals = marked.filter("final").withColumn(
        "point", F.concat_ws("/", "run", F.coalesce(F.col("j").cast("string"), F.lit("")))
    )
    front = pareto_frontier(
        finals, "pop_mixture_error", "worst_mixture_error", "point", keys=["split", "metric"],
        rank="frontier_rank",
    ).select("split", "metric", "point", "frontier_rank")
    on_front = finals.join(front, ["split", "metric", "point"]).select(
        *RUN_KEYS, "round", "frontier_rank"
    )
    return join_keys_null_safe(marked, on_front, [*RUN_KEYS, "round"], "left").select(
        *RUN_KEYS,
        "round",
        F.col("pop_mixture_error").alias("pop_error"),
        F.col("worst_mixture_error").alias("worst_error"),
        "worst_group",
        "final",
        "frontier_rank",
        F.lit(float(gamma_low)).alias("gamma_low"),
        F.lit(float(gamma_high)).alias("gamma_high"),
    )


def grid(low: float, high: float, num_gammas: int) -> list[float]:
    """``num_gammas + 1`` bounds from ``low`` to ``high``, both ends exact; one if the range is empty."""
    if not high > low:
        return [float(low)]
    return [low + j * (high - low) / num_gammas for j in range(num_gammas)] + [float(high)]


def _tagged(hist: pd.DataFrame, run: str, j, gamma, metric: str) -> pd.DataFrame:
    out = hist.copy()
    out["run"], out["metric"] = run, metric
    out["j"] = pd.array([j] * len(out), dtype="Int32")
    out["gamma"] = pd.array([gamma] * len(out), dtype="Float64")
    if "split" not in out:
        out["split"] = "train"
    out["group"] = out["group"].map(lambda v: None if v is None or pd.isna(v) else str(v))
    return out[[name for name, _ in HISTORY_FIELDS]]


def bound_sweep_frontier(
    spark: SparkSession, data_dir: str, rounds: int = 50, num_gammas: int = 5, seed: int = 0
) -> DataFrame:
    """Sweep season-error bounds of the bike-rental model, on training and held-out rows.

    One row per run, split, metric and round; ``run`` is ``'range'`` for the
    minimax run that sets the range and ``'bound'`` for the grid runs, whose
    grid index is ``j`` and bound ``gamma``. Held-out rows never affect weights.
    """
    path = bike_split(spark, data_dir, seed=seed)
    rows = bike_rows(spark, data_dir).join(spark.read.parquet(path), "reading_id")
    m = cell_moments(rows, BIKE_FEATURES, "rented_bike_count", ["season", "split"])

    def run(mode: str, gamma=None) -> pd.DataFrame:
        return train_least_squares(m, ["season"], rounds, mode=mode, gamma=gamma, split_col="split")

    minimax = _tagged(run("minimax"), "range", None, None, "squared")
    fields = HISTORY_FIELDS
    ranges = mixture.feasible_bound_range(
        trajectories(result_frame(spark, minimax, fields)).filter(F.col("split") == "train"),
        RUN_KEYS,
    ).first()
    low, high = float(ranges["gamma_low"]), float(ranges["gamma_high"])
    parts = [minimax] + [
        _tagged(run("bounded", gamma), "bound", j, gamma, "squared")
        for j, gamma in enumerate(grid(low, high, num_gammas))
    ]
    history = result_frame(spark, pd.concat(parts, ignore_index=True), fields)
    return sweep_report(trajectories(history), low, high)


def bound_sweep_rates(
    spark: SparkSession, data_dir: str, rounds: int = 20, num_gammas: int = 5, error_type: str = "FP"
) -> DataFrame:
    """Sweep race-group false-positive (or false-negative) rate bounds of the income classifier.

    Bounds run from 0 to the unweighted classifier's worst group rate. The
    population error reported is 0/1 error; the worst error is the worst
    group rate of the mixture.
    """
    if error_type not in ("FP", "FN"):
        raise ValueError("error_type must be 'FP' or 'FN'")
    rate = "fp_rate" if error_type == "FP" else "fn_rate"
    chosen: dict = {}

    def bounds_from_unweighted(first: pd.DataFrame) -> list[float]:
        # every bounded run's first model is the unweighted classifier
        chosen["high"] = float(first[rate].max())
        return grid(0.0, chosen["high"], num_gammas)

    hist = train_paired_runs(
        census_rows(spark, data_dir), CENSUS_FEATURES, "income", "race", rounds, "bounded",
        error_type, bounds_from_unweighted,
    )
    hist = hist[["run", "gamma", "round", "group", "error"]].rename(columns={"run": "j"})
    hist["run"], hist["split"], hist["metric"] = "bound", "train", error_type
    hist["group"] = hist["group"].map(lambda v: None if v is None or pd.isna(v) else str(v))
    history = result_frame(spark, hist, HISTORY_FIELDS)
    return sweep_report(trajectories(history), 0.0, chosen["high"])


def _mixture_errors(run: Rounds) -> pd.DataFrame:
    """Mixture error of all rows and of the worst group, per split and round."""
    hist = run.history
    errors = hist.groupby(["split", "round"])["mixture_error"]
    everyone = hist[hist["group_type"].isna()].set_index(["split", "round"])["mixture_error"]
    worst = hist[hist["group_type"].notna()].groupby(["split", "round"])["mixture_error"].max()
    return pd.DataFrame({"pop_error": everyone, "worst_error": worst}, index=errors.size().index).reset_index()


def log_loss_bound_sweep(spark: SparkSession, data_dir: str, rounds: int = 50, num_gammas: int = 5) -> DataFrame:
    """What each cut in the worst group's log loss costs overall, for calls of 2024 and for later ones.

    Groups are outcomes of earlier campaigns. Calls before 2025 train; later ones are held out. Bounds run from
    the final worst group loss of a minimax run to its worst group loss where the overall loss is least.
    Mixture errors after every round are written per bound and split, with the models and settings. Warns
    where a run misses its bound, and fails where a fit does not converge.
    """
    group, is_new = "poutcome", F.col("contact_ts") >= F.expr(f"timestamp'{fair_classifiers.NEW_FROM}'")
    people = fair_classifiers.subscription_rows(spark, data_dir, [group])
    people = people.withColumn("split", F.when(is_new, "validation").otherwise("train"))
    design = logistic.design(people, [F.col(f) for f in fair_classifiers.FEATURES], "y", [group, "split"])
    start = lambda **settings: Reweighting(design.cells, [group], split="split", **settings)
    try:
        free = train_together(design, [start()], rounds)[0]
        errors = _mixture_errors(free).query("split == 'train'").sort_values(["pop_error", "worst_error", "round"])
        low, high = errors.set_index("round")["worst_error"][len(free.models)], errors["worst_error"].iloc[0]
        runs = train_together(design, [start(mode="bounded", gamma=g) for g in grid(low, high, num_gammas)], rounds)
    finally:
        design.release()
    for run in runs:
        check_group_bound(run)
    base = fresh_dir(spark, "runs")
    named = {"minimax": free, **{f"bound {j}": run for j, run in enumerate(runs)}}
    fair_classifiers.save(spark, base, {name: (run, design.std) for name, run in named.items()}, groups=group, error="log_loss")
    paths = pd.concat([_mixture_errors(run).assign(j=j, gamma=run.gamma) for j, run in enumerate(runs)])
    fields = [
        ("split", T.StringType()), ("j", T.IntegerType()), ("gamma", T.DoubleType()), ("round", T.IntegerType()),
        ("pop_error", T.DoubleType()), ("worst_error", T.DoubleType()),
    ]
    result_frame(spark, paths, fields).write.parquet(f"{base}/mixture_errors")
    final = spark.read.parquet(f"{base}/mixture_errors").where(F.col("round") == rounds).drop("round")
    front = pareto_frontier(final, "pop_error", "worst_error", "j", keys=["split"]).select("split", "j", "rank")
    return final.join(front, ["split", "j"], "left").select(
        "split", "j", "gamma", "pop_error", "worst_error", F.col("rank").isNotNull().alias("on_frontier")
    )
