"""Shared fixtures: one local Spark session and the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("grouprisk-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="grouprisk-tests-")
        session.sparkContext.setCheckpointDir(path)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck_query(sql: str, data_dir: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')"
            )
    return con.execute(sql).df()


def _normalise(pdf: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pdf[columns].copy()
    for c in columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype(str)
        elif pd.api.types.is_float_dtype(s) or s.dtype == object and s.map(
            lambda v: isinstance(v, float)
        ).any():
            out[c] = pd.to_numeric(s, errors="coerce").round(6)
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("float64")
    out = out.astype(object).where(out.notna(), None)
    return out.sort_values(columns, key=lambda s: s.map(repr)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, atol: float = 2e-6):
    """Same multiset of rows, floats compared after rounding to 6 places."""
    assert list(actual.columns) == list(expected.columns), (
        list(actual.columns),
        list(expected.columns),
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(expected.columns)
    a, e = _normalise(actual, cols), _normalise(expected, cols)
    for c in cols:
        av, ev = a[c].tolist(), e[c].tolist()
        for i, (x, y) in enumerate(zip(av, ev)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, i, x, y)
                else:
                    assert abs(float(x) - float(y)) <= atol, (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


__all__ = ["assert_same_rows", "duck_query", "spark_rows", "data_root", "np"]
