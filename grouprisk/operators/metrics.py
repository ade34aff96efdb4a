"""Group and population error reports over scored rows.

Every function here is one hash aggregation (partial on the map side, final
after a shuffle on the report keys), so its cost is one scan of the scored
rows whatever the number of groups or metrics. The inputs are any table with
the report keys, a group column, the label ``y``, a predicted class ``pred``
and, for log loss, a probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grouprisk.functions import losses as L


def _count_if(cond: Column) -> Column:
    return F.sum(cond.cast("long"))


def group_errors(
    scored: DataFrame, keys: Sequence[str], group: str, loss: Column
) -> DataFrame:
    """Mean loss per (keys, group): columns ``n`` and ``error``."""
    return scored.groupBy(*keys, group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(loss).alias("error")
    )


def population_errors(scored: DataFrame, keys: Sequence[str], loss: Column) -> DataFrame:
    """Mean loss over all rows per keys: columns ``n`` and ``error``."""
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("error"))


def group_error_rates(
    scored: DataFrame, keys: Sequence[str], group: str, y: str = "y", pred: str = "pred"
) -> DataFrame:
    """False-positive rate over each group's negatives, false-negative rate over its positives.

    A rate whose class has no rows is null (``try_divide``), never 0 or an error.
    """
    n_neg = _count_if(F.col(y) == 0)
    n_pos = _count_if(F.col(y) == 1)
    fp = F.sum(L.false_positive_loss(y, pred))
    fn = F.sum(L.false_negative_loss(y, pred))
    return scored.groupBy(*keys, group).agg(
        n_neg.alias("n_neg"),
        n_pos.alias("n_pos"),
        F.try_divide(fp, n_neg.cast("double")).alias("fp_rate"),
        F.try_divide(fn, n_pos.cast("double")).alias("fn_rate"),
    )


METRICS = ("zero_one", "fp_rate", "fn_rate", "log")


def multi_metric_report(
    scored: DataFrame,
    keys: Sequence[str],
    group: str,
    y: str = "y",
    pred: str = "pred",
    prob: str = "score",
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Group and population values of several metrics in one pass.

    One aggregation with grouping sets ``(keys, group)`` and ``(keys)``
    computes every metric for every group and for the whole population (group
    null); the result is then unpivoted to one row per metric. Rates are over
    the rows of their class and null when the class is absent.
    """
    n_neg = _count_if(F.col(y) == 0).cast("double")
    n_pos = _count_if(F.col(y) == 1).cast("double")
    exprs = {
        "zero_one": F.avg(L.zero_one_loss(y, pred)),
        "fp_rate": F.try_divide(F.sum(L.false_positive_loss(y, pred)), n_neg),
        "fn_rate": F.try_divide(F.sum(L.false_negative_loss(y, pred)), n_pos),
        "log": F.avg(L.log_loss(y, prob)),
    }
    unknown = [m for m in metrics if m not in exprs]
    if unknown:
        raise ValueError(f"unknown metrics {unknown}; choose from {sorted(exprs)}")
    wide = scored.groupingSets([[*keys, group], list(keys)], *keys, group).agg(
        F.count(F.lit(1)).alias("n"), *[exprs[m].alias(f"m_{m}") for m in metrics]
    )
    return wide.unpivot(
        [*keys, group, "n"], [f"m_{m}" for m in metrics], "metric", "value"
    ).withColumn("metric", F.expr("substring(metric, 3)"))


def worst_group_errors(
    scored: DataFrame,
    keys: Sequence[str],
    group_types: Sequence[str],
    y: str = "y",
    pred: str = "pred",
) -> DataFrame:
    """Largest group 0/1 error per type and over all types, with the group holding it.

    Rows are first reduced to one per combination of groups across the types
    (a small table), then unpivoted so each combination counts towards its
    group under every type; a null group value counts in no group of that
    type. Types overlap and are never intersected. Ties go to the smaller type
    name, then the smaller group name by code point. ``group_type`` null marks
    the row over all types.
    """
    cells = scored.groupBy(*keys, *group_types).agg(
        F.count(F.lit(1)).alias("n"), F.sum(L.zero_one_loss(y, pred)).alias("wrong")
    )
    long = cells.unpivot(
        [*keys, "n", "wrong"], list(group_types), "group_type", "group"
    ).filter(F.col("group").isNotNull())
    per_group = long.groupBy(*keys, "group_type", "group").agg(
        (F.sum("wrong") / F.sum("n")).alias("error")
    )
    order = F.struct(-F.col("error"), F.col("group_type"), F.col("group"))
    worst = per_group.groupingSets([[*keys, "group_type"], list(keys)], *keys, "group_type").agg(
        F.max("error").alias("worst_error"),
        F.min_by("group", order).alias("worst_group"),
        F.min_by("group_type", order).alias("worst_type"),
    )
    return worst
