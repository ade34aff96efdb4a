"""Least squares per cell: a small triangle of numbers stands in for each cell's rows.

With ``z = (1, x)``, a QR decomposition turns a cell's rows ``(z, y)`` into a triangle ``R`` for which
``|R v| = |(z, y) v|`` whatever ``v``. Because weights are constant per cell, the weighted fit needs only the
cells' triangles, each times the root of its weight, and a group's squared error under coefficients ``b`` is
``|R (b, -1)|^2`` over its cells. So one distributed pass serves every round of a training run and every
bound of a sweep. Unlike sums of products, triangles keep full precision when features nearly depend on
each other.

Two passes over the rows are made:

1. one global aggregate for the feature means (the shift), minima and maxima (constant features get
   coefficient 0) and the largest absolute label;
2. one pass that reduces every Arrow batch to a triangle per cell. Triangles of one cell are stacked and
   reduced again, first among some tasks and then among all, so no task holds more than one per cell.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from grouprisk.learners.cellsums import FAN_IN, rows_by_cell


@dataclass
class CellMoments:
    """What least squares needs of each cell.

    ``cells`` holds the cell key columns; arrays are indexed by cell. ``factor`` holds
    the triangles of the rows ``(z, y - y_shift)`` with ``z = (1, x_kept - x_shift)``.
    """

    cells: pd.DataFrame
    n: np.ndarray
    factor: np.ndarray
    features: list[str]
    kept: np.ndarray
    x_shift: np.ndarray
    y_shift: float
    y_absmax: float

    @property
    def total(self) -> int:
        return int(self.n.sum())

    @property
    def zz(self) -> np.ndarray:
        """The sums of ``z z^T``."""
        z = self.factor[:, :, :-1]
        return np.einsum("cri,crj->cij", z, z)


def _global_stats(df: DataFrame, features: Sequence[str], label: str) -> dict:
    aggs = []
    for i, f in enumerate(features):
        c = F.col(f).cast("double")
        aggs += [F.avg(c).alias(f"m{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    y = F.col(label).cast("double")
    aggs += [F.avg(y).alias("my"), F.max(F.abs(y)).alias("ya"), F.count(F.lit(1)).alias("n")]
    return df.agg(*aggs).first().asDict()


def cell_moments(
    df: DataFrame, features: Sequence[str], label: str, cell_cols: Sequence[str]
) -> CellMoments:
    """What least squares of ``label`` on ``features`` needs of each cell.

    ``df`` must already hold only the rows to fit (no nulls in the features or
    the label). Its cells must be few: they are collected to the driver.
    """
    features = list(features)
    stats = _global_stats(df, features, label)
    if not stats["n"]:
        raise ValueError("no rows to fit")
    x_shift = np.array([stats[f"m{i}"] for i in range(len(features))], dtype=float)
    kept = np.array(
        [stats[f"lo{i}"] != stats[f"hi{i}"] for i in range(len(features))], dtype=bool
    )
    y_shift = float(stats["my"])
    z = [F.col(f).cast("double") - F.lit(float(m)) for f, m, k in zip(features, x_shift, kept) if k]
    rows = F.array(F.lit(1.0), *z, F.col(label).cast("double") - F.lit(y_shift))
    cells, n, factor = _cell_factors(df.select(*cell_cols, rows.alias("__row")), list(cell_cols), len(z) + 2)
    return CellMoments(cells, n, factor, features, kept, x_shift, y_shift, float(stats["ya"]))


def group_moments(df: DataFrame, features: Sequence[str], label: str, group_types: Sequence[str]) -> CellMoments:
    """Moments of every group of each type; ``cells`` holds ``group_type`` and ``group``, as text.

    A row counts once per type, so there are as many blocks as groups, not as combinations of groups.
    That is enough wherever a row's weight is a sum over its groups.
    """
    groups = F.array(*[F.struct(F.lit(t).alias("group_type"), F.col(t).cast("string").alias("group")) for t in group_types])
    used = [F.col(c) for c in dict.fromkeys([*features, label])]
    return cell_moments(df.select(*used, F.inline(groups)), features, label, ["group_type", "group"])


class _Factors(dict):
    """Rows and triangle of each cell met so far."""

    def add(self, key: tuple, n: int, rows: np.ndarray) -> None:
        seen, factor = self.get(key, (0, rows[:0]))
        self[key] = seen + n, np.linalg.qr(np.vstack([factor, rows]), mode="r")

    def batch(self, schema: pa.Schema, part: int) -> pa.RecordBatch:
        values = [(*key, part, n, factor.tobytes()) for key, (n, factor) in self.items()]
        columns = zip(*values) if values else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _cell_factors(rows: DataFrame, cell_cols: list[str], width: int) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Cells (sorted), their numbers of rows and the triangles of their ``__row`` arrays."""
    own = [("__part", T.IntegerType()), ("__n", T.LongType()), ("__factor", T.BinaryType())]
    schema = T.StructType([*[rows.schema[c] for c in cell_cols], *[T.StructField(n, t) for n, t in own]])
    arrow = to_arrow_schema(schema)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Factors()
        for batch in batches:
            values = pc.list_flatten(batch.column("__row")).to_numpy(zero_copy_only=False).reshape(-1, width)
            for key, places in rows_by_cell(batch, cell_cols).items():
                found.add(key, len(places), values[places])
        yield found.batch(arrow, TaskContext.get().partitionId() % FAN_IN)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Factors()
        for batch in batches:
            counts, factors = batch.column("__n").to_pylist(), batch.column("__factor").to_pylist()
            for key, places in rows_by_cell(batch, cell_cols).items():
                stacked = np.frombuffer(b"".join(factors[k] for k in places)).reshape(-1, width)
                found.add(key, sum(counts[k] for k in places), stacked)
        yield found.batch(arrow, 0)

    merged = rows.mapInArrow(reduce, schema).repartition(*cell_cols, "__part").mapInArrow(merge, schema)
    found = merged.repartition(*cell_cols, "__part").mapInArrow(merge, schema).collect()
    found.sort(key=lambda r: tuple((r[c] is None, str(r[c])) for c in cell_cols))
    factor = np.zeros((len(found), width, width))
    for k, row in enumerate(found):
        own_rows = np.frombuffer(bytes(row["__factor"])).reshape(-1, width)
        factor[k, : len(own_rows)] = own_rows
    cells = pd.DataFrame([[r[c] for c in cell_cols] for r in found], columns=cell_cols)
    return cells, np.array([r["__n"] for r in found], float), factor


def solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least-norm solution of ``a x = b`` after symmetric diagonal scaling."""
    d = np.sqrt(np.abs(np.diag(a)))
    inv = np.where(d > 0, 1.0 / np.where(d > 0, d, 1.0), 0.0)
    scaled = a * inv[:, None] * inv[None, :]
    x, *_ = np.linalg.lstsq(scaled, b * inv, rcond=None)
    return x * inv


def fit_weighted(m: CellMoments, cell_weights: np.ndarray) -> np.ndarray:
    """Coefficients in shifted coordinates minimising the weighted squared error; weights are 0 or more."""
    rows = (np.sqrt(cell_weights)[:, None, None] * m.factor).reshape(-1, m.factor.shape[2])
    z, y = rows[:, :-1], rows[:, -1]
    scale = np.linalg.norm(z, axis=0)
    scale[scale == 0] = 1.0
    return np.linalg.lstsq(z / scale, y, rcond=None)[0] / scale


def cell_sse(m: CellMoments, beta: np.ndarray) -> np.ndarray:
    """Sum of squared errors of each cell under shifted coefficients ``beta``."""
    return np.square(m.factor @ np.append(beta, -1.0)).sum(axis=1)


def original_coefficients(m: CellMoments, beta: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and one coefficient per feature (0 for constant features)."""
    coef = np.zeros(len(m.features))
    coef[m.kept] = beta[1:]
    intercept = m.y_shift + beta[0] - float(coef @ m.x_shift)
    return float(intercept), coef


def shifted_score(m: CellMoments, beta: np.ndarray):
    """``Column`` of ``beta . z`` for rows of the input, without the label shift."""
    expr = F.lit(float(beta[0]))
    kept = [f for f, k in zip(m.features, m.kept) if k]
    shifts = [float(s) for s, k in zip(m.x_shift, m.kept) if k]
    for b, f, s in zip(beta[1:], kept, shifts):
        expr = expr + F.lit(float(b)) * (F.col(f).cast("double") - F.lit(s))
    return expr
