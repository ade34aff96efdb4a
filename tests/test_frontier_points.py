"""The frontier of a handful of points, worked out by hand."""

from grouprisk.operators.pareto import pareto_frontier


def test_frontier_keeps_only_corners(spark):
    points = [(1.0, 5.0), (2.0, 2.0), (3.0, 1.9), (4.0, 1.0), (5.0, 4.0), (2.0, 2.0), (3.0, 1.5), (None, 0.0)]
    df = spark.createDataFrame([(*p, k) for k, p in enumerate(points)], "x double, y double, at int")
    rows = pareto_frontier(df, "x", "y", "at").orderBy("rank").collect()
    assert [(r["rank"], r.x, r.y, r["at"]) for r in rows] == [(1, 1.0, 5.0, 0), (2, 2.0, 2.0, 1), (3, 4.0, 1.0, 3)]
