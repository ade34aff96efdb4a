"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(parts: Sequence[tuple[str, DataFrame]], tag: str) -> DataFrame:
    """Append tables by column name, keeping duplicates, with a column naming each row's source."""
    if not parts:
        raise ValueError("nothing to append")
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in parts]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def join_keys_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key, keeping one copy of each key column.

    The right side's keys are renamed first, so the condition never refers to
    two columns of the same lineage.
    """
    renamed = right.select(
        *[F.col(k).alias(f"__right_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__right_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__right_{k}" for k in keys])
