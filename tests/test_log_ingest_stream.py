"""Prediction-log ingest against its reference SQL; the streaming report across a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grouprisk.plans import log_audit, log_ingest, reference_sql
from grouprisk.sources.tables import read_table
from grouprisk.streaming import group_errors
from tests.conftest import assert_same_rows, duck_query, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_matches_reference_sql(spark, request, which):
    data = request.getfixturevalue(which)
    df = log_ingest.score_log_ingest(spark, data)
    expected = duck_query(reference_sql("score_log_ingest"), data)
    assert_same_rows(spark_rows(df), expected[df.columns])


def test_ingest_accounts_for_every_message(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    counts = log_ingest.ingest(
        read_table(spark, odd, "score_log"), read_table(spark, odd, "contacts"), out
    )
    distinct = read_table(spark, odd, "score_log").select("log_id").distinct().count()
    assert sum(counts.values()) == distinct
    q = log_ingest.quarantine(spark, out)
    assert q.filter(F.col("reason") == "kept").count() == 0


def test_stream_survives_restart_and_matches_batch(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "score_log")
    landing = tmp_path / "landing"
    # The log arrives in two waves of files; the second wave repeats some
    # messages of the first, as redeliveries do.
    first = log.filter(F.col("log_id") % 2 == 0)
    second = log.filter(F.col("log_id") % 2 == 1).unionByName(first.limit(50))
    first.repartition(3).write.parquet(str(landing / "wave1"))
    contacts = read_table(spark, sf001, "contacts")
    checkpoint, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    source = str(landing / "*")
    partial = group_errors.run_to_end(spark, source, contacts, checkpoint, out, files_per_batch=1)
    assert partial.count() > 0
    second.repartition(3).write.parquet(str(landing / "wave2"))
    final = group_errors.run_to_end(spark, source, contacts, checkpoint, out, files_per_batch=1)
    expected = log_audit.group_error(spark, sf001)
    assert_same_rows(spark_rows(final), spark_rows(expected)[final.columns])
