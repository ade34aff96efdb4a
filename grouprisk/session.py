"""Where jobs keep the files they write.

Every folder a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so that executors on any machine can read it back
after a failure. Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one kind of output under the shared folder."""
    return "/".join([shared_dir(spark), "grouprisk", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A folder no earlier run has used, for outputs written once per run."""
    return job_dir(spark, *parts, uuid.uuid4().hex)
