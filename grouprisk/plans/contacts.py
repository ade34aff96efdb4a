"""Jobs over the campaign contacts: group dictionaries, encodings, splits, weights, datasets.

Contacts are delivered with some rows twice; every job counts each
``contact_id`` once. Groups are values exactly as stored, so case and
trailing spaces make distinct groups.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprisk.operators import encode, groups, split, weights
from grouprisk.plans.regression_runs import BIKE_FEATURES
from grouprisk.session import fresh_dir, job_dir
from grouprisk.sources import prepared
from grouprisk.sources.tables import distinct_contacts, once_per_key, read_table

log = logging.getLogger(__name__)

GROUP_TYPES = ["job", "marital"]
NUMERIC_FEATURES = ["age", "balance", "day", "duration_s", "campaign", "pdays", "previous"]
CATEGORICAL_FEATURES = [
    "marital", "education", "credit_default", "housing", "loan", "channel", "month", "poutcome",
]
ONE_HOT_COLUMNS = ["marital", "education", "housing", "loan", "channel", "poutcome"]
DROP_SPECS = ["job@unknown", "marital@divorced", "campaign@1"]


def _contacts(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    return distinct_contacts(read_table(spark, data_dir, "contacts"), columns)


def drop_groups(spark: SparkSession, data_dir: str, specs=tuple(DROP_SPECS)) -> DataFrame:
    """Contacts outside the listed ``column@value`` groups."""
    people = _contacts(spark, data_dir, ["job", "marital", "campaign"])
    return encode.drop_groups(people, list(specs))


def group_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact's group under job and under marital status, in long form."""
    return groups.group_membership(_contacts(spark, data_dir, GROUP_TYPES), "contact_id", GROUP_TYPES)


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share and group count per group type, over distinct contacts."""
    return groups.group_sizes(_contacts(spark, data_dir, GROUP_TYPES), GROUP_TYPES)


def group_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers and non-subscribers per job group."""
    people = _contacts(spark, data_dir, ["job", "subscribed"])
    counts = people.groupBy("job").agg(
        F.sum((F.col("subscribed") == "yes").cast("long")).alias("n_pos"),
        F.sum((F.col("subscribed") == "no").cast("long")).alias("n_neg"),
    )
    return counts.select(
        F.col("job").alias("group"), "n_pos", "n_neg", (F.col("n_pos") + F.col("n_neg")).alias("n")
    )


def index_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense job-group ids in order of first appearance by contact time, then id."""
    people = _contacts(spark, data_dir, ["job", "contact_ts"])
    out = groups.index_groups(people, "job", ["contact_ts", "contact_id"], "contact_id")
    return out.select(F.col("job").alias("group"), "group_id", "first_contact_id", "n")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of the categorical contact columns, one row per contact and indicator."""
    people = _contacts(spark, data_dir, ONE_HOT_COLUMNS)
    return encode.one_hot_long(people, "contact_id", ONE_HOT_COLUMNS)


def split_stratified(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 0) -> DataFrame:
    """Hold out ``ceil(test_size * n)`` contacts of every job group."""
    people = _contacts(spark, data_dir, ["job"])
    return split.split_exact(people, "contact_id", ["job"], test_size, seed).select(
        "contact_id", "job", "split"
    )


def split_random(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 0) -> DataFrame:
    """Hold out ``ceil(test_size * N)`` of all contacts, ignoring groups."""
    people = _contacts(spark, data_dir, GROUP_TYPES)
    return split.split_exact(people, "contact_id", [], test_size, seed).select("contact_id", "split")


def row_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row weights from equal group weights ``1/G_t`` under job and marital status."""
    people = _contacts(spark, data_dir, GROUP_TYPES).filter(F.col("marital").isNotNull())
    sizes = groups.group_sizes(people, GROUP_TYPES)
    q = sizes.select("group_type", "group", (F.lit(1.0) / F.col("num_groups")).alias("q"))
    return weights.row_weights(people, "contact_id", GROUP_TYPES, q)


def row_weights_by_class(
    spark: SparkSession, data_dir: str, mode: str = "FP", multiplier: float = 0.1
) -> DataFrame:
    """Class-conditional row weights with the same multiplier for every job group."""
    people = _contacts(spark, data_dir, ["job", "subscribed"]).withColumn(
        "label", (F.col("subscribed") == "yes").cast("int")
    )
    lam = people.select("job").distinct().withColumn("lam", F.lit(multiplier))
    return weights.row_weights_by_class(people, "contact_id", "job", "label", lam, mode)


def row_weights_shifted(spark: SparkSession, data_dir: str, offset: float = 0.02) -> DataFrame:
    """Equal-error style weights ``q_g = p_g - offset`` made non-negative by one shift."""
    people = _contacts(spark, data_dir, ["job"])
    sizes = groups.group_sizes(people, ["job"])
    q = sizes.select(F.col("group").alias("job"), (F.col("share") - F.lit(offset)).alias("q"))
    return weights.shifted_weights(people, "contact_id", "job", q)


def rescale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike features divided by the power of ten bringing their largest magnitude into [1, 10)."""
    bikes = once_per_key(
        read_table(spark, data_dir, "bike_hours").select("reading_id", *BIKE_FEATURES), "reading_id"
    )
    divisors = encode.power_of_ten_divisors(bikes, BIKE_FEATURES)
    return encode.rescale(bikes, BIKE_FEATURES, divisors)


def prepared_contacts(contacts: DataFrame) -> tuple[DataFrame, list[str], bool, int]:
    """Contacts as a prepared dataset: ``(rows, feature names, is_binary, dropped rows)``.

    Numeric features first, then indicators of the categorical columns with
    levels taken over the kept rows. The label is 1.0 for subscribers; the
    group is ``job`` and is not a feature. ``row_id`` is ``contact_id``.
    """
    used = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "job", "subscribed"]
    people = distinct_contacts(contacts, used)
    kept = people.dropna(subset=used)
    counts = people.agg(
        F.count(F.lit(1)).alias("all"),
        F.sum(F.when(F.greatest(*[F.col(c).isNull() for c in used]), 1).otherwise(0)).alias("dropped"),
    ).first()
    levels = encode.category_levels(kept, CATEGORICAL_FEATURES)
    specs = encode.indicator_names(levels)
    names = [*NUMERIC_FEATURES, *[name for name, _, _ in specs]]
    features = F.array(
        *[F.col(c).cast("double") for c in NUMERIC_FEATURES],
        *[encode.indicator(c, lv) for _, c, lv in specs],
    )
    rows = encode.binarize_label(kept, "subscribed").select(
        F.col("contact_id").alias("row_id"),
        features.alias("features"),
        "label",
        "job",
        F.lit("train").alias("split"),
    )
    dropped = int(counts["dropped"] or 0)
    if dropped:
        log.info("prepared contacts: %d of %d contacts dropped for nulls", dropped, counts["all"])
    return rows, names, True, dropped


def prepare_contacts_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the contacts dataset and save it under a new name; return its rows."""
    rows, names, is_binary, dropped = prepared_contacts(read_table(spark, data_dir, "contacts"))
    base = fresh_dir(spark, "prepared")
    prepared.save_prepared(spark, rows, base, "contacts", names, is_binary, dropped)
    return prepared.load_prepared(spark, base, "contacts")


def dataset_name(data_dir: str, prefix: str = "contacts") -> str:
    """A dataset name tied to the input folder, so other inputs never reuse it."""
    return f"{prefix}-{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def load_or_prepare_dataset(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """The saved prepared contacts dataset if complete, else prepare, save and return it."""
    name = name or dataset_name(data_dir)
    return prepared.load_or_prepare(
        spark,
        job_dir(spark, "prepared"),
        name,
        lambda: prepared_contacts(read_table(spark, data_dir, "contacts")),
    )
