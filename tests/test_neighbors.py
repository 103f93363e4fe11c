"""Query-point searches with no points and with several blocks of points."""

from __future__ import annotations

from pyspark.sql import functions as F

from linesmith.operators import neighbors as N

ROWS = [(1, "a", [0.0, 0.0]), (2, "b", [300.0, 0.0]), (3, "c", [600.0, 1.0])]


def test_any_number_of_query_points(spark):
    rows = spark.createDataFrame(ROWS, "row_id bigint, label string, features array<double>")
    queries = spark.range(601).select(F.col("id").alias("query_id"), F.array(F.col("id").cast("double"), F.lit(0.0)).alias("coords"))
    got = {r["query_id"]: r["label"] for r in N.nearest_per_query(rows, queries, 1).collect()}
    assert got == {q: "a" if q <= 150 else "b" if q <= 450 else "c" for q in range(601)}
    assert N.within_radius(rows, queries, 1.0).count() == 2 + 3 + 1

    none = queries.limit(0)
    assert N.majority_vote(N.nearest_per_query(rows, none, 1)).count() == 0
    assert N.within_radius(rows, none, 1.0).columns == ["query_id", "row_id", "label", "distance"]
