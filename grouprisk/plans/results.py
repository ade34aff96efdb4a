"""Small result tables computed on the driver, turned into DataFrames."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CASTS = {
    T.IntegerType: int,
    T.LongType: int,
    T.DoubleType: float,
    T.StringType: str,
    T.BooleanType: bool,
}


def result_frame(spark: SparkSession, pdf: pd.DataFrame, fields) -> DataFrame:
    """A DataFrame of ``pdf``'s columns under ``fields`` = [(name, type)]; NaN becomes null."""
    schema = T.StructType([T.StructField(n, t, True) for n, t in fields])
    columns = []
    for name, dtype in fields:
        cast = _CASTS[type(dtype)]
        columns.append([None if pd.isna(v) else cast(v) for v in pdf[name].tolist()])
    return spark.createDataFrame(list(zip(*columns)), schema)
