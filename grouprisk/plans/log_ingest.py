"""Validating and de-duplicating the prediction log before it is audited.

Copies of a message (same ``log_id``) collapse to one. Each message then
gets the reason of the first check it fails, in this order: ``null_score``,
``score_range`` (outside [0, 1]), ``bad_round`` (below 1), ``bad_split``
(neither 'train' nor 'validation'), ``unknown_contact``. Among messages that
pass, one per (run, round, contact) is kept, the earliest ``logged_at`` with
ties to the smaller ``log_id``; the rest are ``duplicate``. Late messages are
kept like any other.

Everything is written in one pass, partitioned by ``reason`` (``kept`` for
the clean log), so the clean log and the quarantine are two partitions of
one table and are never computed twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprisk.operators.logs import LOG_COLUMNS
from grouprisk.session import fresh_dir
from grouprisk.sources.tables import once_per_key, read_table

log = logging.getLogger(__name__)

KEPT = "kept"
SPLITS = ("train", "validation")
COLUMNS = [*LOG_COLUMNS, "logged_at"]


def tag_log(score_log: DataFrame, contacts: DataFrame) -> DataFrame:
    """The log once per ``log_id`` with a ``reason`` column (``kept`` for clean rows)."""
    messages = once_per_key(score_log.select(*COLUMNS), "log_id")
    known = contacts.select("contact_id").distinct().withColumn("__known", F.lit(True))
    checked = messages.join(known, "contact_id", "left")
    failed = (
        F.when(F.col("score").isNull(), "null_score")
        .when((F.col("score") < 0) | (F.col("score") > 1), "score_range")
        .when(F.col("round").isNull() | (F.col("round") < 1), "bad_round")
        .when(F.col("split").isNull() | ~F.col("split").isin(*SPLITS), "bad_split")
        .when(F.col("__known").isNull(), "unknown_contact")
    )
    tagged = checked.withColumn("__failed", failed)
    # The kept message of each (run, round, contact) is found by an aggregate, not by a window over
    # all messages of a key, and is matched back on the unique log_id.
    earliest = F.struct(F.col("logged_at").isNull(), F.col("logged_at"), F.col("log_id"))
    firsts = (
        tagged.filter(F.col("__failed").isNull())
        .groupBy("run_id", "round", "contact_id")
        .agg(F.min_by("log_id", earliest).alias("log_id"))
        .select("log_id", F.lit(True).alias("__first"))
    )
    reason = (
        F.when(F.col("__failed").isNotNull(), F.col("__failed"))
        .when(F.col("__first").isNull(), "duplicate")
        .otherwise(KEPT)
    )
    return tagged.join(firsts, "log_id", "left").withColumn("reason", reason).select(*COLUMNS, "reason")


def ingest(score_log: DataFrame, contacts: DataFrame, out_dir: str) -> dict[str, int]:
    """Write the tagged log to ``out_dir`` partitioned by reason; returns counts per reason."""
    spark = score_log.sparkSession
    tag_log(score_log, contacts).write.mode("errorifexists").partitionBy("reason").parquet(out_dir)
    counts = {
        r["reason"]: int(r["n"])
        for r in spark.read.parquet(out_dir).groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    log.info("prediction log ingested: %s", ", ".join(f"{k}={v}" for k, v in sorted(counts.items())))
    return counts


def clean_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The kept rows of an ingested log."""
    return spark.read.parquet(out_dir).filter(F.col("reason") == KEPT).select(*COLUMNS)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows set aside by an ingest, with their reason."""
    return spark.read.parquet(out_dir).filter(F.col("reason") != KEPT)


def score_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, de-duplicate and write the prediction log; return the clean rows."""
    out = fresh_dir(spark, "score_log_ingest")
    ingest(read_table(spark, data_dir, "score_log"), read_table(spark, data_dir, "contacts"), out)
    return clean_log(spark, out)
