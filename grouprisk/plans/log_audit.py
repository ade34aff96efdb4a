"""Audits of a prediction log: per-row losses, group errors, mixtures, frontiers.

The log (``score_log``) holds the score every round's model gave each contact
during training runs; ``contacts`` holds each contact's label and groups.
Every report here starts from :func:`grouprisk.operators.logs.scored_log` and
is 0/1 loss with a strict 0.5 threshold unless it says otherwise. Groups are
``job`` exactly as stored: case and trailing spaces make distinct groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprisk.functions import losses as L
from grouprisk.operators import metrics, mixture
from grouprisk.operators.logs import scored_log
from grouprisk.operators.pareto import pareto_frontier as frontier
from grouprisk.sources.tables import read_table

ROUND_KEYS = ["run_id", "round", "split"]
RUN_KEYS = ["run_id", "split"]


def scored(spark: SparkSession, data_dir: str, group_cols=("job",)) -> DataFrame:
    """Scored rows of the log in ``data_dir``; ``group`` is the job."""
    rows = scored_log(
        read_table(spark, data_dir, "score_log"),
        read_table(spark, data_dir, "contacts"),
        group_cols,
    )
    return rows.withColumn("group", F.col(group_cols[0]))


def _row_losses(spark: SparkSession, data_dir: str, loss: Column) -> DataFrame:
    s = scored(spark, data_dir)
    return s.select("log_id", "run_id", "round", "contact_id", loss.alias("loss"))


def loss_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared error of each logged score against the 0/1 label."""
    return _row_losses(spark, data_dir, L.squared_loss("y", "score"))


def loss_zero_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 loss of each logged prediction (score strictly above 0.5 predicts 1)."""
    return _row_losses(spark, data_dir, L.zero_one_loss("y", "pred"))


def loss_false_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """1.0 where subscription was predicted for a contact who did not subscribe."""
    return _row_losses(spark, data_dir, L.false_positive_loss("y", "pred"))


def loss_false_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """1.0 where no subscription was predicted for a contact who subscribed."""
    return _row_losses(spark, data_dir, L.false_negative_loss("y", "pred"))


def loss_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of each logged probability, clipped to [1e-15, 1 - 1e-15]."""
    return _row_losses(spark, data_dir, L.log_loss("y", "score"))


def loss_fp_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss on false positives only."""
    return _row_losses(spark, data_dir, L.false_positive_log_loss("y", "score", "pred"))


def loss_fn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss on false negatives only."""
    return _row_losses(spark, data_dir, L.false_negative_log_loss("y", "score", "pred"))


def _group_error(s: DataFrame) -> DataFrame:
    return metrics.group_errors(s, ROUND_KEYS, "group", L.zero_one_loss("y", "pred"))


def _population_error(s: DataFrame) -> DataFrame:
    return metrics.population_errors(s, ROUND_KEYS, L.zero_one_loss("y", "pred"))


def group_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 error of each round's model on each job group."""
    return _group_error(scored(spark, data_dir)).select(*ROUND_KEYS, "group", "n", "error")


def group_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """False-positive and false-negative rates per run, round, split and job group."""
    return metrics.group_error_rates(scored(spark, data_dir), ROUND_KEYS, "group").select(
        *ROUND_KEYS, "group", "n_neg", "n_pos", "fp_rate", "fn_rate"
    )


def population_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 error over all scored contacts per run, round and split."""
    return _population_error(scored(spark, data_dir)).select(*ROUND_KEYS, "n", "error")


def worst_group_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst group 0/1 error under job, under marital status, and over both."""
    s = scored(spark, data_dir, ("job", "marital"))
    return metrics.worst_group_errors(s, ROUND_KEYS, ["job", "marital"]).select(
        *ROUND_KEYS, "group_type", "worst_error", "worst_group", "worst_type"
    )


def multi_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and population values of 0/1 loss, FP rate, FN rate and log loss."""
    return metrics.multi_metric_report(scored(spark, data_dir), ROUND_KEYS, "group").select(
        *ROUND_KEYS, "metric", "group", "n", "value"
    )


def _group_mixture(s: DataFrame) -> DataFrame:
    return mixture.running_mean(_group_error(s), [*RUN_KEYS, "group"])


def _population_mixture(s: DataFrame) -> DataFrame:
    return mixture.running_mean(_population_error(s), RUN_KEYS)


def mixture_group_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job group, the running mean of round errors: the error of the mixture of models 1..t."""
    return _group_mixture(scored(spark, data_dir)).select(
        *RUN_KEYS, "group", "round", "error", "mixture_error"
    )


def mixture_population_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running mean of population round errors per run and split."""
    return _population_mixture(scored(spark, data_dir)).select(
        *RUN_KEYS, "round", "error", "mixture_error"
    )


def _trajectory(s: DataFrame) -> DataFrame:
    wrong = F.sum(L.zero_one_loss("y", "pred")).alias("wrong")
    counts = s.groupBy(*ROUND_KEYS, "group").agg(F.count(F.lit(1)).alias("n"), wrong)
    return mixture.error_trajectory(counts, RUN_KEYS)


def error_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each round: the mixture's population error and worst group error."""
    return _trajectory(scored(spark, data_dir)).drop("worst_error")


def feasible_bound_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and split, the range of group-error bounds worth training at."""
    return mixture.feasible_bound_range(_trajectory(scored(spark, data_dir)), RUN_KEYS).select(
        *RUN_KEYS, F.col("last_round").cast("int"), "gamma_low",
        F.col("best_round").cast("int"), "gamma_high",
    )


def bound_grid(spark: SparkSession, data_dir: str, num_gammas: int = 5) -> DataFrame:
    """The bounds a sweep trains at, from each run's training-split range."""
    ranges = mixture.feasible_bound_range(_trajectory(scored(spark, data_dir)), RUN_KEYS)
    return mixture.bound_grid(ranges.filter(F.col("split") == "train"), ["run_id"], num_gammas)


def pareto_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convex frontier of each run's (population, worst group) mixture errors over rounds."""
    traj = _trajectory(scored(spark, data_dir))
    front = frontier(
        traj, "pop_mixture_error", "worst_mixture_error", "round", keys=RUN_KEYS
    )
    return front.select(
        *RUN_KEYS, "rank", "round",
        F.col("pop_mixture_error").alias("pop_error"),
        F.col("worst_mixture_error").alias("worst_error"),
    )


def _summary(s: DataFrame) -> DataFrame:
    return mixture.run_summary(_trajectory(s), RUN_KEYS)


def run_fairness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per run and split: final mixture errors, worst group, round-1 worst error."""
    return _summary(scored(spark, data_dir))


def frontier_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs on the convex frontier of final training-split population and worst group errors."""
    points = _summary(scored(spark, data_dir)).filter(F.col("split") == "train")
    front = frontier(points, "final_pop_error", "final_worst_error", "run_id")
    return front.select(
        "rank", "run_id",
        F.col("final_pop_error").alias("pop_error"),
        F.col("final_worst_error").alias("worst_error"),
    )
