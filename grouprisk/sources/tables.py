"""Reading the raw input tables and removing delivered-twice copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``.

    Projections and filters applied later reach the scan, so callers select
    only the columns they use.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def once_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key where copies of a row were delivered more than once.

    The tables promise that rows sharing the key are identical copies, so
    removing exact copies of the projected row leaves one row per key. That
    runs as a hash aggregate keyed on the row, with a map-side partial
    stage that drops copies before the shuffle; a per-key ``first()`` of
    string columns would instead need a sort-based aggregate. Callers select
    only the columns they use before calling this, which keeps the key of
    the aggregate narrow. ``key`` documents which column the copies share.
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the table")
    return df.distinct()


def distinct_contacts(contacts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Contacts counted once per ``contact_id``, with the listed columns."""
    cols = ["contact_id", *[c for c in columns if c != "contact_id"]]
    return once_per_key(contacts.select(*cols), "contact_id")
