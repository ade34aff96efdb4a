"""Exact duplicates by Grace hash partitioning.

Texts are dealt out by hash, first between tasks by a shuffle and then, inside a
task whose share is too large for memory, between spill files, again and again with
fresh hash bits, until each part fits a hash table keyed by the complete text. Copies
that meet in one task before the shuffle are merged there, so a text that makes up a
large part of all rows crosses it once per task, not once per row.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes that one task keeps in its hash table before it spills.
TABLE_BYTES = 64 << 20
#: Spill files that an overfull part is dealt out to.
FANOUT = 16
#: Whitespace that counts as one space: space, tab, line feeds, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"

_SCHEMA = pa.schema([
    ("sha", pa.binary()), ("text", pa.large_binary()), ("keep_id", pa.int64()), ("copies", pa.int64())
])


def _merge(batches: Iterator[pa.RecordBatch], limit: int, level: int = 0) -> Iterator[pa.RecordBatch]:
    """One row per distinct text: its smallest id and the sum of its copies.

    ``level`` is the hash byte that deals rows out to spill files. Files belong to this task
    alone, and a task that is run again elsewhere writes its own.
    """
    table: dict[bytes, list] = {}
    used = 0
    for batch in batches:
        for sha, text, keep, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            entry = table.get(text)
            if entry is None:
                table[text] = [sha, keep, copies]
                used += len(text) + 200
            else:
                ids = [i for i in (entry[1], keep) if i is not None]
                entry[1], entry[2] = min(ids, default=None), entry[2] + copies
        if used > limit and len(table) > 1 and level < 32:
            yield from _spill(table, batches, limit, level)
            return
    yield from _rows(table)


def _rows(table: dict[bytes, list], limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for text, (sha, keep, copies) in table.items():
        rows.append((sha, text, keep, copies))
        size += len(text) + 100
        if size > limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SCHEMA.types)], schema=_SCHEMA)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SCHEMA.types)], schema=_SCHEMA)


def _spill(table, batches, limit: int, level: int) -> Iterator[pa.RecordBatch]:
    with tempfile.TemporaryDirectory() as folder:
        paths = [os.path.join(folder, f"{k}.arrow") for k in range(FANOUT)]
        files = [pa.OSFile(p, "wb") for p in paths]
        writers = [pa.ipc.new_stream(f, _SCHEMA) for f in files]

        def deal(batch: pa.RecordBatch) -> None:
            parts = pa.array([sha[level] % FANOUT for sha in batch.column(0).to_pylist()], pa.int32())
            for k, writer in enumerate(writers):
                part = batch.filter(pa.compute.equal(parts, k))
                if part.num_rows:
                    writer.write_batch(part)

        for batch in _rows(table):
            deal(batch)
        table.clear()
        for batch in batches:
            deal(batch)
        for writer, file in zip(writers, files):
            writer.close()
            file.close()
        for path in paths:
            with pa.OSFile(path) as file:
                yield from _merge(iter(pa.ipc.open_stream(file)), limit, level + 1)
            os.remove(path)


def find_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are identical once each run of whitespace is one space; null counts
    as empty. ``keep_id`` is the smallest doc_id with an equal text. A row with a null doc_id is
    kept only if no equal text has an id; of rows that repeat the kept id, all are kept.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.select("doc_id", "text", F.unhex(F.sha2("text", 256)).alias("sha"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge((b.cast(_SCHEMA) for b in batches), table_bytes)

    schema = "sha binary, text binary, keep_id long, copies long"
    ready = rows.select("sha", F.col("text").cast("binary").alias("text"), F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    groups = ready.mapInArrow(merge, schema).repartition("sha").mapInArrow(merge, schema)
    groups = groups.select(F.col("sha").alias("__sha"), "keep_id", F.col("copies").alias("group_size"))
    return rows.join(groups, rows.sha == F.col("__sha")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
