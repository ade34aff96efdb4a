"""Contact jobs against their reference SQL, plus split and dataset laws."""

from __future__ import annotations

import math

import pytest

from grouprisk.plans import contacts, reference_sql
from tests.conftest import assert_same_rows, duck_query, spark_rows

WITH_SQL = [
    (contacts, "drop_groups"),
    (contacts, "group_membership"),
    (contacts, "group_sizes"),
    (contacts, "group_class_counts"),
    (contacts, "index_groups"),
    (contacts, "one_hot_encode"),
    (contacts, "row_weights"),
    (contacts, "row_weights_by_class"),
    (contacts, "row_weights_shifted"),
    (contacts, "rescale_features"),
]


@pytest.mark.parametrize("module,name", WITH_SQL, ids=[n for _, n in WITH_SQL])
def test_matches_reference_sql(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    expected = duck_query(reference_sql(name), sf001)
    assert_same_rows(spark_rows(df), expected[df.columns])


@pytest.mark.parametrize("name", ["group_sizes", "index_groups", "one_hot_encode", "row_weights"])
def test_odd_rows(spark, odd, name):
    df = getattr(contacts, name)(spark, odd)
    expected = duck_query(reference_sql(name), odd)
    assert_same_rows(spark_rows(df), expected[df.columns])


def test_stratified_split_is_exact_and_reproducible(spark, sf001):
    a = contacts.split_stratified(spark, sf001, seed=7)
    b = contacts.split_stratified(spark, sf001, seed=7)
    rows = spark_rows(a)
    assert rows["contact_id"].is_unique
    for job, part in rows.groupby("job"):
        assert (part["split"] == "validation").sum() == math.ceil(0.2 * len(part) - 1e-9), job
    again = spark_rows(b)
    key = ["contact_id", "split"]
    norm = lambda d: d[key].sort_values(key).reset_index(drop=True)
    assert norm(rows).equals(norm(again))
    other = spark_rows(contacts.split_stratified(spark, sf001, seed=8))
    assert not norm(rows).equals(norm(other))


def test_random_split_count(spark, sf001):
    rows = spark_rows(contacts.split_random(spark, sf001))
    assert (rows["split"] == "validation").sum() == math.ceil(0.2 * len(rows) - 1e-9)
