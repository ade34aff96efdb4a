"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprisk.session import fresh_dir


def _smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or the node itself if it is smaller."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it is connected to.

    ``links`` has two columns of integers, ``a`` and ``b``; rows with nulls link nothing. Each step
    first ties a node's larger neighbours to its smallest one, then the node and its smaller ones,
    until all links lead straight to the smallest node. The number of steps grows with the logarithm of
    the number of nodes (Kiveris et al., SoCC 2014). Steps are written to the shared folder.
    """
    spark = links.sparkSession

    def written(step: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "components")
        step.distinct().write.parquet(path)
        return spark.read.parquet(path)

    print_of = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    now = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before, at = None, print_of(now)
    while at != before:
        both = _both_ways(now)
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = written(large.where("a <> b"))
        least = _smallest(large)  # every link leads from a larger node to a smaller one
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.unionByName(least.select("a", F.col("least").alias("b")))
        now = written(small.where("a <> b"))
        before, at = at, print_of(now)
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
