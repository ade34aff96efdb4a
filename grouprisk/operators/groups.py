"""Group dictionaries: membership in long form, sizes, shares and dense ids.

Rows are reduced to one per combination of group values (``cells``) before
anything is unpivoted or ranked, so the shuffles carry at most one row per
cell and partition, whatever the size of the largest group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_membership(df: DataFrame, key: str, group_cols: Sequence[str]) -> DataFrame:
    """One row per key and group type: ``key, group_type, group`` (null values kept)."""
    return df.select(key, *[F.col(c).cast("string").alias(c) for c in group_cols]).unpivot(
        [key], list(group_cols), "group_type", "group"
    )


def group_sizes(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Size, population share and number of groups of each (group_type, group).

    A null value forms its own group. Shares of each type sum to 1.
    """
    cells = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    long = cells.select(
        "n", *[F.col(c).cast("string").alias(c) for c in group_cols]
    ).unpivot(["n"], list(group_cols), "group_type", "group")
    sizes = long.groupBy("group_type", "group").agg(F.sum("n").alias("n"))
    per_type = Window.partitionBy("group_type")
    return sizes.select(
        "group_type",
        "group",
        "n",
        (F.col("n") / F.sum("n").over(per_type)).alias("share"),
        F.count(F.lit(1)).over(per_type).alias("num_groups"),
    )


def index_groups(df: DataFrame, group: str, order_cols: Sequence[str], first_col: str) -> DataFrame:
    """Dense ids ``0, 1, ...`` in order of each group's first row.

    Row order is ascending ``order_cols``. One aggregate finds each group's
    first row; the ranking then runs over the group table only.
    """
    first = F.min(F.struct(*[F.col(c) for c in order_cols]))
    groups = df.groupBy(group).agg(
        first.alias("__first"), F.count(F.lit(1)).alias("n")
    )
    rank = Window.orderBy("__first")
    return groups.select(
        group,
        (F.row_number().over(rank) - 1).cast("int").alias("group_id"),
        F.col(f"__first.{first_col}").alias(f"first_{first_col}"),
        "n",
    )
