"""Fair least-squares training runs on the project tables.

Each job prepares its rows with DataFrame operations, makes the two moment
passes of :mod:`grouprisk.learners.moments`, and plays every round on the
per-cell sums. The history it returns has one row per round and group (plus
a population row with the group null) and is tiny next to the input.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grouprisk.learners.moments import (
    CellMoments, cell_moments, cell_sse, fit_weighted, group_moments, original_coefficients,
)
from grouprisk.operators.split import split_exact
from grouprisk.plans.cleaning import communities_by_plurality, wine_samples
from grouprisk.plans.results import result_frame
from grouprisk.session import fresh_dir
from grouprisk.sources.tables import distinct_contacts, once_per_key, read_table
from grouprisk.training.regression import add_mixture, check_bound, train_least_squares, train_on_group_moments

BIKE_FEATURES = [
    "hour_of_day", "temperature_c", "humidity_pct", "wind_speed_ms", "visibility_10m",
    "dew_point_c", "solar_radiation_mj_m2", "rainfall_mm", "snowfall_cm",
]
WINE_FEATURES = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]
COMMUNITY_FEATURES = [
    "population", "householdsize", "agePct12t29", "agePct65up", "medIncome", "pctWWage",
    "pctWInvInc", "PctPopUnderPov", "PctLess9thGrade", "PctUnemployed", "PctFam2Par",
    "PctHousOccup", "PctVacantBoarded", "MedRent", "PctSameCity85", "PctUsePubTrans",
]
CONTACT_NUMERIC = ["age", "balance", "duration_s", "campaign", "pdays", "previous"]


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null among the columns."""
    return df.dropna(subset=list(columns))


def bike_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike readings once per ``reading_id``, with no null among the used columns."""
    used = ["reading_id", "season", "rented_bike_count", *BIKE_FEATURES]
    bikes = once_per_key(read_table(spark, data_dir, "bike_hours").select(*used), "reading_id")
    return complete_rows(bikes, used)


def document_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents with ``x`` = share of characters a-z and ``y`` = quality."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "n_chars")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    rows = docs.join(labels, "doc_id").filter(
        F.col("text").isNotNull() & F.col("quality").isNotNull()
        & F.col("n_chars").isNotNull() & (F.col("n_chars") != 0)
    )
    share = F.length(F.regexp_replace("text", "[^a-z]", "")) / F.col("n_chars")
    return rows.select("lang", share.alias("x"), F.col("quality").cast("double").alias("y"))


def _history_frame(spark: SparkSession, pdf: pd.DataFrame, schema: T.StructType) -> DataFrame:
    return result_frame(spark, pdf, [(f.name, f.dataType) for f in schema.fields])


def _round_rows(hist: pd.DataFrame, group_name: str, weight: str = "weight") -> pd.DataFrame:
    out = hist.rename(columns={"group": group_name})
    out["n"] = out["n"].astype("int64")
    return out


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ROUND_SCHEMA = [
    ("round", T.IntegerType()), ("group", T.StringType()), ("n", T.LongType()),
    ("error", T.DoubleType()), ("mixture_error", T.DoubleType()),
]


def minimax_history(
    spark: SparkSession,
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    group: str,
    rounds: int = 50,
    out_group: str = "group",
    **options,
) -> DataFrame:
    """Minimax least-squares run: ``round, <group>, n, error, mixture_error, weight``."""
    m = cell_moments(rows, features, label, [group])
    hist = add_mixture(train_least_squares(m, [group], rounds, **options))
    hist = _round_rows(hist, out_group)
    schema = _schema([
        ("round", T.IntegerType()), (out_group, T.StringType()), ("n", T.LongType()),
        ("error", T.DoubleType()), ("mixture_error", T.DoubleType()), ("weight", T.DoubleType()),
    ])
    return _history_frame(spark, hist, schema)


def flagship_language_minimax(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    """Per language, unknown included: first-round error, mixture error and final weight of a minimax run.

    The model is least squares of document quality on the share of a-z
    characters, reweighting languages to lower the worst language's error.
    """
    m = cell_moments(document_rows(spark, data_dir), ["x"], "y", ["lang"])
    hist = add_mixture(train_least_squares(m, ["lang"], rounds))
    groups = hist[hist["group_type"].notna()]
    out = []
    for lang, part in groups.groupby("group", dropna=False):
        part = part.sort_values("round")
        out.append({
            "lang": lang if isinstance(lang, str) else None,
            "round1_error": float(part["error"].iloc[0]),
            "mixture_error": float(part["mixture_error"].iloc[-1]),
            "final_weight": float(part["weight"].iloc[-1]),
        })
    schema = _schema([
        ("lang", T.StringType()), ("round1_error", T.DoubleType()),
        ("mixture_error", T.DoubleType()), ("final_weight", T.DoubleType()),
    ])
    return _history_frame(spark, pd.DataFrame(out), schema)


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of hourly rentals on weather and time (unit weights)."""
    m = cell_moments(bike_rows(spark, data_dir), BIKE_FEATURES, "rented_bike_count", [])
    beta = fit_weighted(m, np.ones(len(m.n)))
    intercept, coef = original_coefficients(m, beta)
    rows = [("intercept", intercept)] + list(zip(BIKE_FEATURES, coef.tolist()))
    pdf = pd.DataFrame(rows, columns=["term", "coefficient"])
    pdf["n"] = m.total
    schema = _schema([("term", T.StringType()), ("coefficient", T.DoubleType()), ("n", T.LongType())])
    return _history_frame(spark, pdf, schema)


def train_minimax(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    """Minimax reweighting of seasons for a linear model of bike rentals."""
    return minimax_history(
        spark, bike_rows(spark, data_dir), BIKE_FEATURES, "rented_bike_count", "season", rounds
    )


def unweighted_worst_error(m: CellMoments, group_index: str) -> float:
    """Largest group mean squared error of the unweighted least-squares fit."""
    sse = cell_sse(m, fit_weighted(m, np.ones(len(m.n))))
    per = pd.DataFrame({"g": m.cells[group_index], "sse": sse, "n": m.n}).groupby("g").sum()
    return float((per["sse"] / per["n"]).max())


def train_bounded(
    spark: SparkSession, data_dir: str, rounds: int = 50, gamma: float | None = None
) -> DataFrame:
    """Least overall squared error with every season's error held under a bound.

    Without ``gamma`` the bound is 0.9 times the worst season error of the
    unweighted fit. Warns when the final mixture misses the bound by more
    than 0.001.
    """
    m = cell_moments(bike_rows(spark, data_dir), BIKE_FEATURES, "rented_bike_count", ["season"])
    if gamma is None:
        gamma = 0.9 * unweighted_worst_error(m, "season")
    hist = add_mixture(train_least_squares(m, ["season"], rounds, mode="bounded", gamma=gamma))
    check_bound(hist, gamma)
    schema = _schema([*ROUND_SCHEMA, ("multiplier", T.DoubleType())])
    return _history_frame(spark, _round_rows(hist, "group"), schema)


def bike_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 0) -> str:
    """Write the per-season hold-out split of the bike rows; returns its folder."""
    rows = bike_rows(spark, data_dir)
    split = split_exact(rows, "reading_id", ["season"], test_size, seed).select("reading_id", "split")
    path = fresh_dir(spark, "bike_split")
    split.write.mode("errorifexists").parquet(path)
    return path


def train_with_validation(
    spark: SparkSession, data_dir: str, rounds: int = 50, seed: int = 0
) -> DataFrame:
    """Minimax on training rows while every round is also scored on held-out rows."""
    path = bike_split(spark, data_dir, seed=seed)
    rows = bike_rows(spark, data_dir).join(spark.read.parquet(path), "reading_id")
    m = cell_moments(rows, BIKE_FEATURES, "rented_bike_count", ["season", "split"])
    hist = add_mixture(train_least_squares(m, ["season"], rounds, split_col="split"))
    schema = _schema([
        ("round", T.IntegerType()), ("split", T.StringType()), ("group", T.StringType()),
        ("n", T.LongType()), ("error", T.DoubleType()), ("mixture_error", T.DoubleType()),
        ("weight", T.DoubleType()),
    ])
    return _history_frame(spark, _round_rows(hist, "group"), schema)


def train_early_stop(
    spark: SparkSession, data_dir: str, max_rounds: int = 2000, threshold: float = 1e-3
) -> DataFrame:
    """Minimax on bike rentals until no row weight (times N) moves by the threshold."""
    m = cell_moments(bike_rows(spark, data_dir), BIKE_FEATURES, "rented_bike_count", ["season"])
    hist = add_mixture(train_least_squares(m, ["season"], max_rounds, stop_threshold=threshold))
    done = int(hist["round"].max())
    last = hist[hist["round"] == done].copy()
    last["rounds_done"] = done
    schema = _schema([
        ("group", T.StringType()), ("rounds_done", T.IntegerType()),
        ("mixture_error", T.DoubleType()), ("weight", T.DoubleType()),
    ])
    return _history_frame(spark, last, schema)


def wine_minimax_by_color(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    """Minimax over wine colours for a linear model of quality."""
    rows = complete_rows(wine_samples(spark, data_dir), WINE_FEATURES)
    return minimax_history(spark, rows, WINE_FEATURES, "quality", "color", rounds, out_group="color")


def communities_minimax_by_plurality(
    spark: SparkSession, data_dir: str, rounds: int = 50
) -> DataFrame:
    """Minimax over plurality-race groups for a linear model of violent crime."""
    cleaned = communities_by_plurality(read_table(spark, data_dir, "communities"))
    rows = complete_rows(cleaned, COMMUNITY_FEATURES)
    return minimax_history(
        spark, rows, COMMUNITY_FEATURES, "ViolentCrimesPerPop", "pluralityRace", rounds
    )


def contact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts once each with numeric features, no null marital, and ``y`` = subscribed."""
    people = distinct_contacts(
        read_table(spark, data_dir, "contacts"), ["job", "marital", "subscribed", *CONTACT_NUMERIC]
    )
    rows = complete_rows(people, ["marital", *CONTACT_NUMERIC])
    return rows.withColumn("y", (F.col("subscribed") == "yes").cast("double"))


def train_multi_type(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """Minimax with two overlapping group types, job and marital status, each with its own weights."""
    types = ["job", "marital"]
    m = group_moments(contact_rows(spark, data_dir), CONTACT_NUMERIC, "y", types)
    hist = add_mixture(train_on_group_moments(m, types, rounds, scale_eta_by_label=False))
    schema = _schema([
        ("round", T.IntegerType()), ("group_type", T.StringType()), ("group", T.StringType()),
        ("n", T.LongType()), ("error", T.DoubleType()), ("mixture_error", T.DoubleType()),
        ("weight", T.DoubleType()),
    ])
    return _history_frame(spark, _round_rows(hist, "group"), schema)


BIKE_GROUPINGS = ["station_id", "hour_of_day", "season", "holiday", "functioning_day"]


def choose_groups_to_protect(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    """What protecting one grouping of bike rentals, or all at once, does to the worst group of every other.

    One row per protected set and grouping: the worst group's error in the first round, the worst group of the
    final mixture and its error. A row with a null grouping gives those of all rentals. Errors and weights of
    every round and group are written per set. All sets share one pass over the rentals.
    """
    used = list(dict.fromkeys(["reading_id", *BIKE_GROUPINGS, "rented_bike_count", *BIKE_FEATURES]))
    bikes = once_per_key(read_table(spark, data_dir, "bike_hours").select(*used), "reading_id")
    m = group_moments(complete_rows(bikes, used), BIKE_FEATURES, "rented_bike_count", BIKE_GROUPINGS)
    sets = {**{g: [g] for g in BIKE_GROUPINGS}, "all": BIKE_GROUPINGS}
    runs = [add_mixture(train_on_group_moments(m, types, rounds)).assign(protected=name) for name, types in sets.items()]
    path = fresh_dir(spark, "protected_groups")
    _history_frame(spark, pd.concat(runs), _schema([
        ("protected", T.StringType()), ("round", T.IntegerType()), ("group_type", T.StringType()), ("group", T.StringType()),
        ("n", T.LongType()), ("error", T.DoubleType()), ("mixture_error", T.DoubleType()), ("weight", T.DoubleType()),
    ])).write.parquet(path)
    worst = F.struct((-F.col("mixture_error")).alias("error"), "group")
    return spark.read.parquet(path).groupBy("protected", F.col("group_type").alias("grouping")).agg(
        F.max(F.when(F.col("round") == 1, F.col("error"))).alias("first_error"),
        F.min(F.when(F.col("round") == rounds, worst)).alias("worst"),
    ).select("protected", "grouping", F.col("worst.group").alias("worst_group"), "first_error", (-F.col("worst.error")).alias("worst_error"))
