"""Delimited text: a sniffing CSV reader and a CSV writer with a header row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def sniff_separator(spark: SparkSession, path: str) -> str:
    """``;`` if either of the first two lines holds one, else ``,``."""
    head = spark.read.text(path).limit(2).collect()
    return ";" if any(";" in (r.value or "") for r in head) else ","


def csv_scan(spark: SparkSession, path: str, sep: str | None = None) -> DataFrame:
    """A CSV file or folder with a header row, column types inferred.

    Whole-number columns become ``int`` when every value fits 32 bits, else
    ``bigint``; other numeric columns become ``double``; an empty field reads
    as null. Inference reads the data once more; callers that know the
    schema should pass it to ``spark.read.csv`` instead.
    """
    sep = sep or sniff_separator(spark, path)
    return spark.read.csv(
        path, sep=sep, header=True, inferSchema=True, nullValue="", emptyValue=None,
        enforceSchema=False, mode="FAILFAST",
    )


def csv_scan_headerless(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ","
) -> DataFrame:
    """A CSV without a header, read under a supplied schema."""
    return spark.read.csv(path, sep=sep, header=False, schema=schema, ignoreLeadingWhiteSpace=True)


def whitespace_scan(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """A text file split on runs of spaces and tabs under supplied names (all strings)."""
    from pyspark.sql import functions as F

    fields = F.split(F.trim(F.regexp_replace(F.col("value"), "\\s+", " ")), " ")
    lines = spark.read.text(path).filter(F.trim(F.col("value")) != "")
    return lines.select(*[fields[i].alias(n) for i, n in enumerate(names)])


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header row to a new folder; returns the path.

    Never overwrites: writing to an existing folder fails.
    """
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path
