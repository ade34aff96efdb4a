"""Row weights from group weights.

A row's weight depends only on its groups (and label class), so weights are
computed on the small table of groups and joined back to the rows. The group
tables are aggregates, one row per group; adaptive execution sees their real
size at run time and broadcasts them when they are small, which keeps the
join from shuffling the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_weights(
    df: DataFrame,
    key: str,
    group_cols: Sequence[str],
    group_weights: DataFrame,
) -> DataFrame:
    """Weight of each row: the mean over types of ``q_g / n_g`` of its groups.

    ``group_weights`` has ``group_type, group, q``; ``n_g`` is the group's row
    count in ``df``. The weight is worked out once per cell (combination of
    groups across the types) and joined back on the group columns.
    """
    cols = list(group_cols)
    rows = df.select(key, *[F.col(c).cast("string").alias(c) for c in cols])
    cells = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_cell"))
    long = cells.withColumn("__cell", F.struct(*cols)).unpivot(
        ["__cell", "n_cell"], cols, "group_type", "group"
    )
    sizes = long.groupBy("group_type", "group").agg(F.sum("n_cell").alias("n_g"))
    per_group = sizes.join(group_weights, ["group_type", "group"], "left").select(
        "group_type", "group", (F.coalesce(F.col("q"), F.lit(0.0)) / F.col("n_g")).alias("w")
    )
    cond = (long.group_type == per_group.group_type) & long.group.eqNullSafe(per_group.group)
    cell_w = (
        long.join(per_group, cond, "left")
        .groupBy("__cell")
        .agg((F.sum("w") / F.lit(float(len(cols)))).alias("weight"))
        .select(*[F.col(f"__cell.{c}").alias(f"__{c}") for c in cols], "weight")
    )
    match = None
    for c in cols:
        m = rows[c].eqNullSafe(cell_w[f"__{c}"])
        match = m if match is None else match & m
    return rows.join(cell_w, match, "left").select(key, "weight")


def row_weights_by_class(
    df: DataFrame,
    key: str,
    group: str,
    label: str,
    multipliers: DataFrame,
    mode: str = "FP",
) -> DataFrame:
    """``1/N`` plus, on the weighted class, the group's multiplier over its class count.

    FP mode weights rows of class 0 (``lambda_g / neg_g``), FN mode rows of
    class 1 (``lambda_g / pos_g``). ``multipliers`` has ``group, lam``.
    """
    if mode not in ("FP", "FN"):
        raise ValueError("mode must be 'FP' or 'FN'")
    cls = 0 if mode == "FP" else 1
    rows = df.select(key, group, label)
    counts = rows.groupBy(group).agg(
        F.sum((F.col(label) == cls).cast("long")).alias("n_cls"),
        F.count(F.lit(1)).alias("n_g"),
    )
    total = Window.partitionBy()
    per_group = counts.join(multipliers, group, "left").select(
        group,
        F.sum("n_g").over(total).alias("N"),
        F.try_divide(F.coalesce(F.col("lam"), F.lit(0.0)), F.col("n_cls").cast("double")).alias("extra"),
    )
    joined = rows.join(per_group, group, "left")
    base = F.lit(1.0) / F.col("N")
    weight = F.when(
        (F.col(label) == cls) & F.col("extra").isNotNull(), base + F.col("extra")
    ).otherwise(base)
    return joined.select(key, F.col(label).cast("int").alias(label), weight.alias("weight"))


def shifted_weights(df: DataFrame, key: str, group: str, group_q: DataFrame) -> DataFrame:
    """Row weights ``q_g / n_g`` raised by the most negative one, if any is negative.

    The shift is taken once over all groups, which equals the minimum over
    rows because every row of a group has the same weight.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("n_g"))
    per_group = sizes.join(group_q, group, "inner").withColumn("w", F.col("q") / F.col("n_g"))
    everything = Window.partitionBy()
    shifted = per_group.withColumn(
        "w", F.col("w") - F.least(F.lit(0.0), F.min("w").over(everything))
    ).select(group, "w")
    return df.select(key, group).join(shifted, group, "inner").select(key, F.col("w").alias("weight"))
