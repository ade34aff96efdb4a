"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table,
and shards take turns claiming their next free slot. All shards end up with the
same number of slots, give or take one, and adding or removing a shard moves few
slots of the others. The method is that of Maglev (Eisenbud et al., NSDI 2016).
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table: a prime, and so the size of what is broadcast, whatever the data.
TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that owns each slot. ``size`` must be a prime above the shard count."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, at least one")
    if len(shards) >= size:
        raise ValueError(f"{len(shards)} shards need a table of more than {size} slots")
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        place.append(int.from_bytes(digest[:8], "big") % size)
        step.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1)
    table, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % size
            table[place[shard]] = shard
            free -= 1
            if not free:
                return table


def assign_shards(
    docs: DataFrame, shards: Sequence[str], key: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """All rows and columns of ``docs`` plus ``shard``, the name of the shard each row belongs to.

    Equal keys share a shard. Rows with a null key are placed by the hash of the whole row,
    so that they spread too. An existing column named ``shard`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard")
    slots = spark.createDataFrame(
        pa.table({
            "__slot": pa.array(range(size), pa.int64()),
            "shard": pa.array([shards[i] for i in fill_table(shards, size)], pa.string()),
        })
    )
    columns = [F.col(f"`{c}`") for c in docs.columns]
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key))).otherwise(F.xxhash64(*columns))
    placed = docs.withColumn("__slot", F.pmod(hashed, F.lit(size)))
    return placed.join(F.broadcast(slots), "__slot", "left").drop("__slot")
