"""From raw documents to a sharded training mix, in stages that are each written and read again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprisk.llm.decontamination import find_contamination
from grouprisk.llm.jobs import SHARDS
from grouprisk.llm.language_id import UNKNOWN, label_languages, learn_languages
from grouprisk.llm.mixing import mix_sources
from grouprisk.llm.near_duplicates import join_similar
from grouprisk.llm.sharding import assign_shards
from grouprisk.session import fresh_dir
from grouprisk.sources.tables import read_table

#: A document of which no language holds this share of the letters is rejected.
MAIN_LANGUAGE_SHARE = 0.5


def _packed(docs: DataFrame) -> Column:
    """A whole row as one value, which keeps columns of any name apart from those that a stage adds."""
    return F.struct(*[F.col(f"`{name}`").alias(f"c{k}") for k, name in enumerate(docs.columns)]).alias("row")


def _unpacked(rows: DataFrame, column: str, names: list[str]) -> DataFrame:
    return rows.select(*[F.col(f"{column}.c{k}").alias(name) for k, name in enumerate(names)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language prevails."""
    # the whole row stands in for its id, so the decision needs no join
    found = label_languages(docs.select(_packed(docs).alias("doc_id"), "text"), learn_languages(docs))
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MAIN_LANGUAGE_SHARE))
    return _unpacked(known, "doc_id", docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each class of near-identical documents, that with the smallest doc_id."""
    path = fresh_dir(spark, "keyed")  # written, so that every reader sees the same keys
    docs.select(_packed(docs), F.monotonically_increasing_id().alias("row_key")).write.parquet(path)
    keyed = spark.read.parquet(path)
    doc_id, text = (F.col(f"row.c{docs.columns.index(name)}").alias(name) for name in ("doc_id", "text"))
    classes = join_similar(keyed.select(F.col("row_key").alias("doc_id"), text), count_links=False)
    classes = classes.select(F.col("doc_id").alias("row_key"), "class_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = classes.join(keyed.select("row_key", doc_id), "row_key").groupBy("class_id").agg(F.min(order).alias("least"))
    return _unpacked(keyed.join(kept.select("least.row_key"), "row_key", "left_semi"), "row", docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = find_contamination(docs.select(_packed(docs).alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return _unpacked(found.where(F.size("items") == 0), "doc_id", docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of the words."""
    # Rows alike in id, source and text get the same number of copies, so a hash of these finds a row's number.
    keys = [F.xxhash64(F.lit(k), "doc_id", "source", "text").alias(f"key{k}") for k in (1, 2)]
    copies = mix_sources(docs.select("doc_id", "source", "text", *keys), keep=("key1", "key2"))
    copies = copies.where("copies > 0").select("key1", "key2", "copies").distinct()
    repeated = docs.select(_packed(docs), *keys).join(copies, ["key1", "key2"])
    return _unpacked(repeated.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))), "row", docs.columns)


def place_on_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return assign_shards(docs, SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, from the table ``documents`` of ``data_dir``.

    Each stage's result is written to the shared folder, so that a lost executor costs a part of one
    stage only. Rows may lack a doc_id or share one. The last stage adds ``shard``.
    """
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "pipeline")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
