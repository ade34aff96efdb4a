"""Preparing any table for fair training from a short specification."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grouprisk.operators import encode
from grouprisk.plans.cleaning import wine_samples
from grouprisk.plans.regression_runs import BIKE_FEATURES, WINE_FEATURES
from grouprisk.session import fresh_dir
from grouprisk.sources import prepared
from grouprisk.sources.tables import once_per_key, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DatasetSpec:
    """What to make of a table: its row id, label, group columns, features, and ``column@value`` groups to drop."""

    name: str
    row_id: str
    label: str
    groups: tuple[str, ...]
    features: tuple[str, ...]
    without: tuple[str, ...] = ()

    def columns(self) -> list[str]:
        dropped = [column for column, _ in encode.parse_group_specs(self.without)]
        return list(dict.fromkeys([self.row_id, self.label, *self.groups, *self.features, *dropped]))


BIKE = DatasetSpec(
    "bike", "reading_id", "rented_bike_count", ("season",), (*BIKE_FEATURES, "holiday", "functioning_day")
)
CONTACTS = DatasetSpec(
    "contacts", "contact_id", "subscribed", ("marital", "education"),
    ("age", "balance", "duration_s", "housing", "channel", "month"), ("marital@divorced",),
)
WINE = DatasetSpec("wine", "sample_id", "quality", ("color",), tuple(WINE_FEATURES))


def prepare(table: DataFrame, spec: DatasetSpec) -> tuple[DataFrame, list[str], bool, int]:
    """``table`` as ``(rows, feature names, whether the label is binary, dropped rows)``.

    Rows hold ``row_id``, ``groups``, ``features`` and ``label``. Rows delivered twice count once, and
    rows with a null in a named column are dropped. A text feature becomes indicators in its place. A label
    of two values becomes 0/1, the greater being 1; any other must be a number.
    """
    unknown = [c for c in spec.columns() if c not in table.columns]
    if unknown:
        raise ValueError(f"the specification of {spec.name!r} names unknown columns: {unknown}")
    rows = encode.drop_groups(once_per_key(table.select(*spec.columns()), spec.row_id), spec.without)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.columns()])
    texts = [c for c in spec.features if isinstance(table.schema[c].dataType, T.StringType)]
    kept = lambda value: F.when(complete, value)
    found = rows.agg(
        F.count_if(~complete).alias("dropped"),
        F.min(kept(F.col(spec.label))).alias("low"), F.max(kept(F.col(spec.label))).alias("high"),
        *[F.array_sort(F.collect_set(kept(F.col(c)))).alias(f"levels_{k}") for k, c in enumerate(texts)],
    ).first()
    rows = rows.where(complete)
    between = rows.where((F.col(spec.label) > F.lit(found.low)) & (F.col(spec.label) < F.lit(found.high)))
    is_binary = found.low != found.high and between.isEmpty()
    is_text = isinstance(table.schema[spec.label].dataType, T.StringType)
    if is_text and not is_binary:
        raise ValueError(f"the text label {spec.label!r} must take exactly two values")
    label = F.col(spec.label) == F.lit(found.high) if is_binary else F.col(spec.label)
    names, features = [], []
    for c in spec.features:
        if c in texts:
            levels = {c: found[f"levels_{texts.index(c)}"]}
            for name, column, level in encode.indicator_names(levels):
                names.append(name)
                features.append(encode.indicator(column, level))
        else:
            names.append(c)
            features.append(F.col(c).cast("double"))
    out = rows.select(
        F.col(spec.row_id).cast("long").alias("row_id"),
        F.array(*[F.col(g).cast("string") for g in spec.groups]).alias("groups"),
        F.array(*features).alias("features"), label.cast("double").alias("label"),
    )
    return out, names, is_binary, found.dropped


def save_by_spec(spark: SparkSession, base: str, table: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Prepare ``table``, save it under its name unless that exists, and return the saved rows."""
    rows, names, is_binary, dropped = prepare(table, spec)
    log.info("%s: dropped %d rows that lack a value", spec.name, dropped)
    prepared.save_prepared(spark, rows, base, spec.name, names, is_binary, dropped, spec.groups)
    return prepared.load_prepared(spark, base, spec.name)


def prepare_datasets_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and save the bike, contact and wine tables, each by its specification; return all their rows."""
    base = fresh_dir(spark, "prepared")
    tables = [
        (BIKE, read_table(spark, data_dir, "bike_hours")),
        (CONTACTS, read_table(spark, data_dir, "contacts")),
        (WINE, wine_samples(spark, data_dir)),
    ]
    saved = [
        save_by_spec(spark, base, table, spec).select(F.lit(spec.name).alias("dataset"), "row_id", "groups", "features", "label")
        for spec, table in tables
    ]
    return reduce(DataFrame.unionAll, saved)
