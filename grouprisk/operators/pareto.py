"""Lower-left convex Pareto frontier of 2-D points, optionally per key.

A point is on the frontier when, for some weights ``a > 0`` and ``b > 0``, it
is the only point minimising ``a x + b y``. Those are the vertices of the
lower-left convex hull, without dominated points, points above a hull edge or
points strictly inside a straight edge. One or two non-dominated points are
their own frontier. Identical points merge, keeping the smallest id.

At scale the work is split in two. A point that is not on the frontier of
some subset of the points cannot be on the frontier of all of them, so every
partition first reduces its points to their local frontier (``mapInPandas``,
batch by batch). Only the survivors are shuffled by key and reduced again
(``applyInPandas``); a frontier is a small fraction of its points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def frontier_of(pdf: pd.DataFrame, x: str, y: str, ident: str) -> pd.DataFrame:
    """Frontier rows of one small pandas table of points, ordered by ascending ``x``."""
    if pdf.empty:
        return pdf
    pts = pdf.sort_values([x, y, ident], kind="mergesort")
    pts = pts.drop_duplicates([x, y], keep="first")
    # Non-dominated: along ascending x, y must fall strictly.
    ys = pts[y].to_numpy()
    running_min = np.minimum.accumulate(np.concatenate([[np.inf], ys[:-1]]))
    pts = pts[ys < running_min]
    xs, ys = pts[x].to_numpy(), pts[y].to_numpy()
    hull: list[int] = []
    for i in range(len(pts)):
        while len(hull) >= 2:
            o, a = hull[-2], hull[-1]
            cross = (xs[a] - xs[o]) * (ys[i] - ys[o]) - (ys[a] - ys[o]) * (xs[i] - xs[o])
            if cross <= 0:
                hull.pop()
            else:
                break
        hull.append(i)
    return pts.iloc[hull]


def _key_groups(pdf: pd.DataFrame, keys: Sequence[str]):
    if not keys:
        yield pdf
        return
    for _, part in pdf.groupby(list(keys), sort=False, dropna=False):
        yield part


def pareto_frontier(
    points: DataFrame,
    x: str,
    y: str,
    ident: str,
    keys: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Frontier points per key, numbered ``rank`` = 1, 2, ... by ascending ``x``.

    Rows with a null coordinate are not points and are left out.
    """
    keys = list(keys)
    cols = [*keys, x, y, ident]
    base = points.select(*cols).filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    schema = base.schema

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({c: pd.Series(dtype=object) for c in cols})
        for batch in batches:
            both = pd.concat([kept, batch], ignore_index=True) if len(kept) else batch
            kept = pd.concat(
                [frontier_of(g, x, y, ident) for g in _key_groups(both, keys)] or [both.iloc[:0]],
                ignore_index=True,
            )
        if len(kept):
            yield kept[cols]

    survivors = base.mapInPandas(local, schema)
    out_schema = T.StructType([*schema.fields, T.StructField(rank, T.IntegerType(), False)])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        front = frontier_of(pdf, x, y, ident).copy()
        front[rank] = np.arange(1, len(front) + 1, dtype="int32")
        return front[[*cols, rank]]

    if keys:
        return survivors.groupBy(*keys).applyInPandas(final, out_schema)
    one = "__all_points"
    tagged = survivors.withColumn(one, F.lit(0))
    tagged_schema = T.StructType([*out_schema.fields, T.StructField(one, T.IntegerType(), False)])

    def final_tagged(pdf: pd.DataFrame) -> pd.DataFrame:
        out = final(pdf.drop(columns=[one]))
        out[one] = 0
        return out

    return tagged.groupBy(one).applyInPandas(final_tagged, tagged_schema).drop(one)
