"""Errors of the uniform mixture of a run's round models, and what follows from them.

The mixture of models ``1..t`` draws one of them uniformly, so its expected
error on any set of rows is the plain mean of the round errors: a running mean
over rounds. These steps take per-round error tables (one row per run, round
and group, far smaller than the rows scored), so their windows and
aggregations are cheap at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_mean(
    df: DataFrame,
    partition: Sequence[str],
    value: str = "error",
    order: str = "round",
    out: str = "mixture_error",
) -> DataFrame:
    """Mean of ``value`` over rows ``1..current`` of each partition in ``order``."""
    frame = (
        Window.partitionBy(*partition)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(out, F.avg(value).over(frame))


def error_trajectory(group_counts: DataFrame, keys: Sequence[str], group: str = "group") -> DataFrame:
    """Per keys and round: the mixture's population error, its worst group error and the round's own worst.

    ``group_counts`` has ``keys, round, group, n, wrong``, one row per group of a round. Population errors are
    sums of the same rows, so the scored rows are read once. The worst group at a round is the one with
    the largest mixture error among groups with a value there, ties to the smaller name by code point.
    """
    errors = group_counts.withColumn("error", F.col("wrong") / F.col("n"))
    worst = F.min_by(F.struct("mixture_error", F.col(group)), F.struct(-F.col("mixture_error"), F.col(group)))
    rounds = running_mean(errors, [*keys, group]).groupBy(*keys, "round").agg(
        (F.sum("wrong") / F.sum("n")).alias("pop_error"),
        F.max("error").alias("worst_error"),
        worst.alias("worst"),
    )
    return running_mean(rounds, keys, "pop_error", out="pop_mixture_error").select(
        *keys, "round", "pop_mixture_error", F.col("worst.mixture_error").alias("worst_mixture_error"),
        F.col(f"worst.{group}").alias("worst_group"), "worst_error",
    )


def feasible_bound_range(trajectory: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The useful range of group-error bounds of each run.

    Low end: the worst group error of the final mixture. High end: the worst
    group error at the round of least population error, over all rounds,
    ties to the lower worst error and then the earlier round.
    """
    best = F.struct(
        F.col("pop_mixture_error"), F.col("worst_mixture_error"), F.col("round")
    )
    return trajectory.groupBy(*keys).agg(
        F.max("round").alias("last_round"),
        F.max_by("worst_mixture_error", "round").alias("gamma_low"),
        F.min_by("round", best).alias("best_round"),
        F.min_by("worst_mixture_error", best).alias("gamma_high"),
    )


def bound_grid(bounds: DataFrame, keys: Sequence[str], num_gammas: int = 5) -> DataFrame:
    """Evenly spaced bounds from ``gamma_low`` to ``gamma_high``, both ends included.

    ``gamma = low + j (high - low) / num_gammas`` for ``j = 0..num_gammas``,
    with the last point set to ``gamma_high`` itself so rounding never loses
    it. An empty range leaves the single point ``gamma_low``.
    """
    low, high = F.col("gamma_low"), F.col("gamma_high")
    steps = F.when(high > low, F.sequence(F.lit(0), F.lit(num_gammas))).otherwise(F.array(F.lit(0)))
    grid = bounds.select(*keys, "gamma_low", "gamma_high", F.explode(steps).alias("j"))
    gamma = F.when(F.col("j") == num_gammas, high).otherwise(
        low + F.col("j") * (high - low) / F.lit(float(num_gammas))
    )
    return grid.select(*keys, F.col("j").cast("int").alias("j"), gamma.alias("gamma"))


def run_summary(trajectory: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One line per run: rounds, final mixture errors, the worst group, round-1 worst error."""
    final = trajectory.groupBy(*keys).agg(
        F.max("round").cast("int").alias("rounds"),
        F.max_by("pop_mixture_error", "round").alias("final_pop_error"),
        F.max_by("worst_mixture_error", "round").alias("final_worst_error"),
        F.max_by("worst_group", "round").alias("worst_group"),
        F.max(F.when(F.col("round") == 1, F.col("worst_error"))).alias("round1_worst_error"),
    )
    return final.withColumn("improvement", F.col("round1_worst_error") - F.col("final_worst_error"))
