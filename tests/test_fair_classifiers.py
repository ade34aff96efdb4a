"""Fair classifiers, subgroup audits, dataset specifications and the L1 fit against row-level NumPy."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from grouprisk.plans import datasets
from grouprisk.sources.tables import read_table
from tests.conftest import spark_rows
ROUNDS = 4


def _loss(y, p):
    p = np.clip(p, 1e-15, 1 - 1e-15)
    return -np.where(y == 1, np.log(p), np.log(1 - p))


def test_datasets_by_specification(spark, odd):
    got = spark_rows(datasets.prepare_datasets_by_spec(spark, odd))
    spec = datasets.CONTACTS
    people = pd.read_parquet(f"{odd}/contacts.parquet").drop_duplicates("contact_id")
    people = people[people["marital"] != "divorced"].dropna(subset=spec.columns()).set_index("contact_id")
    found = got[got["dataset"] == "contacts"].set_index("row_id")
    assert sorted(found.index) == sorted(people.index)
    channels, months = sorted(people["channel"].unique()), sorted(people["month"].unique())
    for row_id, row in found.iterrows():
        p = people.loc[row_id]
        features = [p["age"], p["balance"], p["duration_s"], p["housing"] == "yes"]
        features += [p["channel"] == c for c in channels] + [p["month"] == m for m in months]
        assert row["features"] == [float(v) for v in features]
        assert row["groups"] == [p["marital"], p["education"]] and row["label"] == (p["subscribed"] == "yes")
    with pytest.raises(ValueError, match="unknown columns"):
        datasets.prepare(spark.range(1), spec)
