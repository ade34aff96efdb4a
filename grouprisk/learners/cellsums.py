"""Per-cell sums of a NumPy function of the rows, computed per block of rows on the executors.

Learners that pass over the rows again and again (Newton steps, a network's
backward pass) hand a function ``block(z, y) -> vector`` to :func:`design_sums`,
which runs it over a design packed once by :func:`pack`. The driver receives
``cells x width`` numbers whatever the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Results of tasks that are added up by one task, and those that the driver adds up, at most.
FAN_IN, DRIVER_PARTS = 256, 8


def rows_by_cell(batch: pa.RecordBatch, cell_cols: Sequence[str]) -> dict[tuple, list[int]]:
    """The places of each cell's rows in a batch."""
    if not cell_cols:
        return {(): list(range(batch.num_rows))} if batch.num_rows else {}
    places: dict[tuple, list[int]] = {}
    for row, key in enumerate(zip(*(batch.column(c).to_pylist() for c in cell_cols))):
        places.setdefault(key, []).append(row)
    return places


def upper(m: np.ndarray) -> np.ndarray:
    """The upper triangle (diagonal included) of a symmetric matrix, row by row."""
    return m[np.triu_indices(m.shape[0])]


def symmetric(packed: np.ndarray, p: int) -> np.ndarray:
    """``... x p x p`` symmetric matrices from upper triangles packed by :func:`upper`."""
    i, j = np.triu_indices(p)
    out = np.zeros((*packed.shape[:-1], p, p))
    out[..., i, j] = packed
    out[..., j, i] = packed
    return out


def pack(frame: DataFrame, cell_cols: Sequence[str]) -> RDD:
    """Rows with ``__y`` and the array ``__z`` in blocks of one cell each: the cell's columns, ``__y``, and ``__z`` with a leading 1.

    Both are NumPy arrays, so tasks read them without converting rows, and a pass costs little more than its arithmetic.
    """
    fields = [frame.schema[c] for c in cell_cols]
    schema = T.StructType([*fields, *[T.StructField(n, T.BinaryType()) for n in ("__y", "__z")]])
    out_schema = to_arrow_schema(schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            y = batch.column("__y").to_numpy(zero_copy_only=False).astype(float, copy=False)
            z = pc.list_flatten(batch.column("__z")).to_numpy(zero_copy_only=False).astype(float, copy=False)
            z = np.hstack([np.ones((len(y), 1)), z.reshape(len(y), -1)])
            places = rows_by_cell(batch, cell_cols)
            columns = [pa.array(values, f.type) for values, f in zip(zip(*places), out_schema)]
            columns += [
                pa.array([y[rows].tobytes() for rows in places.values()], pa.binary()),
                pa.array([z[rows].tobytes() for rows in places.values()], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=out_schema)

    block = Row(*cell_cols, "__y", "__z")

    def arrays(row: Row) -> Row:
        *key, y, z = row
        y = np.frombuffer(y)
        return block(*key, y, np.frombuffer(z).reshape(len(y), -1))

    return frame.select(*cell_cols, "__y", "__z").mapInArrow(blocks, schema).rdd.map(arrays)


def task_sums(
    d: "Design", width: int, total: Callable[[Iterator[tuple[int, np.ndarray, np.ndarray]]], np.ndarray]
) -> np.ndarray:
    """The sum over all tasks of the ``width`` numbers that ``total`` returns for a task's blocks ``(cell, z, y)``.

    ``cell`` is a place in ``d.cells``. Results of many tasks are first added up on the executors, :data:`FAN_IN` at a
    time, until :data:`DRIVER_PARTS` are left. So the driver receives no more from a large table than from a small one.
    """
    cell_cols = d.cell_cols
    place = {key: k for k, key in enumerate(d.cells[cell_cols].itertuples(index=False, name=None))} if cell_cols else {(): 0}

    def first(blocks: Iterator[Row]) -> Iterator[np.ndarray]:
        yield total((place[tuple(key)], z, y) for *key, y, z in blocks)

    def merge(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        yield sum(parts, np.zeros(width))

    found, tasks = d.frame.mapPartitions(first), d.tasks
    while tasks > DRIVER_PARTS:
        tasks = -(-tasks // FAN_IN)
        found = found.repartition(tasks).mapPartitions(merge)
    return sum(found.collect(), np.zeros(width))


def design_sums(
    d: "Design", width: int, block: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[pd.DataFrame, np.ndarray]:
    """The design's cells and the ``cells x width`` sums of ``block`` over each cell's rows."""
    shape = (len(d.cells), width)

    def total(blocks: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
        sums = np.zeros(shape)
        for cell, z, y in blocks:
            sums[cell] += block(z, y)
        return sums.ravel()

    return d.cells[d.cell_cols], task_sums(d, shape[0] * width, total).reshape(shape)
