"""Set operations: tagged unions and joins where null keys match."""

from __future__ import annotations

from grouprisk.operators.sets import join_keys_null_safe, union_tagged
from tests.conftest import assert_same_rows, spark_rows


def test_null_keys_match_each_other(spark):
    left = spark.createDataFrame([(1, None, "a"), (2, 5, "b"), (3, None, "c")], "k int, j int, v string")
    right = spark.createDataFrame([(1, None, 10.0), (2, 5, 20.0), (3, 7, 30.0)], "k int, j int, w double")
    got = spark_rows(join_keys_null_safe(left, right, ["k", "j"], "left").select("k", "j", "v", "w"))
    expected = spark_rows(spark.createDataFrame(
        [(1, None, "a", 10.0), (2, 5, "b", 20.0), (3, None, "c", None)], "k int, j int, v string, w double"
    ))
    assert_same_rows(got, expected)


def test_self_join_of_derived_frames(spark):
    base = spark.createDataFrame([(1, None), (1, None), (2, 3)], "k int, j int")
    counts = base.groupBy("k", "j").count()
    got = spark_rows(join_keys_null_safe(base, counts, ["k", "j"]).select("k", "j", "count"))
    assert sorted(got["count"].tolist()) == [1, 2, 2]


def test_union_tagged_keeps_copies(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    got = spark_rows(union_tagged([("a", a), ("b", b)], "src"))
    assert sorted(zip(got["x"], got["src"])) == [(1, "a"), (1, "a"), (2, "b")]
