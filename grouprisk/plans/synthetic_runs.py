"""The generated experiment: grouped linear data, then minimax least-squares training.

This job reads no table: it draws its rows with
:func:`grouprisk.sources.synthetic.synthetic_groups`, so its size is set by
``num_samples``. It is a library entry point for experiments, not a report
over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grouprisk.learners.moments import cell_moments
from grouprisk.plans.results import result_frame
from grouprisk.sources.synthetic import synthetic_groups
from grouprisk.training.regression import add_mixture, train_least_squares


def synthetic_experiment(
    spark: SparkSession, rounds: int = 50, num_samples: int = 200, num_dims: int = 10, seed: int = 0,
    **generator,
) -> DataFrame:
    """Round history of minimax reweighting over the generated groups (``group`` is the group number)."""
    rows, _ = synthetic_groups(spark, num_samples=num_samples, num_dims=num_dims, seed=seed, **generator)
    feats = [f"x{j}" for j in range(num_dims)]
    flat = rows.select(
        F.col("g0").cast("string").alias("group"), *[F.col("features")[j].alias(f) for j, f in enumerate(feats)],
        "label",
    )
    m = cell_moments(flat, feats, "label", ["group"])
    hist = add_mixture(train_least_squares(m, ["group"], rounds))
    hist["n"] = hist["n"].astype("int64")
    return result_frame(spark, hist, [
        ("round", T.IntegerType()), ("group", T.StringType()), ("n", T.LongType()),
        ("error", T.DoubleType()), ("mixture_error", T.DoubleType()), ("weight", T.DoubleType()),
    ])
