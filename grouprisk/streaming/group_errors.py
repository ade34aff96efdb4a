"""Per-group 0/1 error of logged predictions, maintained while the log arrives.

The log is read with Structured Streaming from a folder of arriving Parquet
files; contacts are a static table joined to every micro-batch.

- Redelivered messages are removed with streaming ``dropDuplicates`` on
  ``log_id`` and no watermark, so copies count once however far apart they
  arrive, and no message is dropped for lateness. That state holds one key
  per message; on large logs set the RocksDB state store provider.
- The group counts are a streaming aggregation in ``update`` mode: every
  micro-batch emits only the groups it changed.
- Each micro-batch writes its updated rows with ``foreachBatch`` into an
  attempt folder and then a commit record, both keyed by batch id. A batch
  replayed after a restart recomputes the same rows from the checkpointed
  offsets and state, so any committed attempt of a batch is correct, and a
  half-written attempt (no commit record) is never read.
- The current report is, per key, the row of the newest committed batch.
- The contacts side of the join is re-evaluated in every micro-batch, so
  a contact added later is matched by later batches. Its de-duplication is
  a map-side hash aggregate. With frequent triggers over a large contacts
  table, pass a persisted ``contacts`` frame to read it once.

A stop and restart with the same checkpoint folder resumes from the last
committed offsets; the final report equals the batch report over the whole
log.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grouprisk.functions.losses import predicted_class, zero_one_loss
from grouprisk.operators.logs import LOG_COLUMNS, contact_labels

KEYS = ["run_id", "round", "split", "group"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _log_schema(spark: SparkSession, source: str):
    return spark.read.parquet(source).select(*LOG_COLUMNS).schema


def start(
    spark: SparkSession,
    source: str,
    contacts: DataFrame,
    checkpoint: str,
    out_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming report over Parquet files arriving under ``source``."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(_log_schema(spark, source))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    messages = reader.parquet(source).select(*LOG_COLUMNS)
    people = contact_labels(contacts, ["job"])
    scored = (
        messages.dropDuplicates(["log_id"])
        .filter(F.col("score").isNotNull())
        .join(people, "contact_id", "inner")
        .withColumn("group", F.col("job"))
    )
    counts = scored.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(zero_one_loss("y", predicted_class("score"))).alias("wrong"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
            "errorifexists"
        ).parquet(f"{out_dir}/updates/batch_id={batch_id}/attempt={attempt}")
        record = batch.sparkSession.createDataFrame(
            [(batch_id, attempt, dt.datetime.now(dt.timezone.utc).isoformat())],
            "batch_id long, attempt string, committed_at string",
        )
        record.coalesce(1).write.mode("errorifexists").json(
            f"{out_dir}/commits/batch_id={batch_id}/attempt={attempt}"
        )

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report as of the newest committed micro-batch: ``run_id, round, split, group, n, error``."""
    try:
        commits = spark.read.json(f"{out_dir}/commits").select("batch_id", "attempt")
        updates = spark.read.parquet(f"{out_dir}/updates")
    except AnalysisException:
        return spark.createDataFrame(
            [], "run_id bigint, round int, split string, group string, n bigint, error double"
        )
    one = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    rows = updates.join(one, ["batch_id", "attempt"], "inner")
    newest = Window.partitionBy(*KEYS).orderBy(F.col("batch_id").desc())
    latest = rows.withColumn("__r", F.row_number().over(newest)).filter("__r = 1")
    return latest.select(
        *KEYS, F.col("n").cast("long").alias("n"), (F.col("wrong") / F.col("n")).alias("error")
    )


def run_to_end(
    spark: SparkSession, source: str, contacts: DataFrame, checkpoint: str, out_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process everything that has arrived (resuming from ``checkpoint``), then report."""
    query = start(spark, source, contacts, checkpoint, out_dir, files_per_batch, True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_report(spark, out_dir)


def score_log_stream_group_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log in ``data_dir`` into the per-group error report.

    Checkpoint and output live under the shared folder, keyed by the input
    folder, so running this again resumes where the last run stopped.
    """
    import hashlib

    from grouprisk.session import job_dir
    from grouprisk.sources.tables import read_table

    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    base = job_dir(spark, "score_log_stream", key)
    return run_to_end(
        spark,
        # a glob, so the file source accepts a single table file as well as a folder
        f"{data_dir.rstrip('/')}/score_log.parque[t]",
        read_table(spark, data_dir, "contacts"),
        f"{base}/checkpoint",
        f"{base}/report",
    )
