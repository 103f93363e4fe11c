"""Distances from labelled vectors to query points, rankings and nearest neighbours.

Distance is Euclidean over the shared prefix of a row and a query, so a row of
another width is still comparable.  A ranking of all rows is a global sort
(range-partitioned, parallel); numbering it uses the ordinal helper, which never
moves rows into one task.

Per-query neighbour searches compare every row with every query point, in blocks
of about ``QUERY_CHUNK`` points.  Only the ``k`` best rows per query and task survive
to the shuffle (a window group limit), so the shuffle carries ``k`` rows per query
per task whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesmith.functions.vectors import bounded_prefix_distance, prefix_distance
from linesmith.operators.nearest_join import nearest_rows
from linesmith.operators.ordering import rank_by

# Query points that a row is compared with at a time.
QUERY_CHUNK = 256

DEFAULT_QUERY_POINT = (2.0, 3.0)


def distance_to_point(
    rows: DataFrame, point: Sequence[float] = DEFAULT_QUERY_POINT, features: str = "features", on_short: str = "truncate"
) -> DataFrame:
    """Add ``distance``: Euclidean over the first min(width, len(point)) coordinates.

    Extra features are always ignored.  A row shorter than the point is compared
    over its own width with ``on_short="truncate"``, and fails the job with
    ``on_short="error"``.
    """
    if on_short not in ("truncate", "error"):
        raise ValueError("on_short must be 'truncate' or 'error'")
    distance = prefix_distance(features, point)
    if on_short == "error":
        short = F.raise_error(F.concat(F.lit("fewer features than the query point: "), F.col(features).cast("string")))
        distance = F.when(F.size(features) >= len(point), distance).otherwise(short)
    return rows.withColumn("distance", distance)


def nearest_neighbors(
    lines: DataFrame, point: Sequence[float] = DEFAULT_QUERY_POINT, lenient: bool = False, line: str = "line"
) -> DataFrame:
    """Raw CSV lines to a full distance ranking: ``rank, label, distance``.

    Strict: plain fields, any bad number or a row shorter than the point fails
    the job, empty labels are kept.  Lenient: quoted CSV, bad rows and empty
    labels are dropped, short rows are compared over their own width.  Ties are
    ordered by label.
    """
    from linesmith.sources import vectors as V

    if lenient:
        rows = V.load_vectors_lenient(lines, line=line).where(F.col("label") != "")
        scored = distance_to_point(rows, point, on_short="truncate")
    else:
        scored = distance_to_point(V.load_vectors_strict(lines, line=line), point, on_short="error")
    return rank_by_distance(scored, ties_by_label=True)


def rank_by_distance(scored: DataFrame, ties_by_label: bool = True) -> DataFrame:
    """``rank, label, distance`` with consecutive ranks by ascending distance.

    With ``ties_by_label`` equal distances are ordered by label (code points);
    otherwise their order is left open.
    """
    order = [F.col("distance"), F.col("label")] if ties_by_label else [F.col("distance")]
    # The row's own number comes last, so rows at one distance can lie in several sorted partitions.
    scored = scored.select("label", "distance", F.monotonically_increasing_id().alias("tie"))
    return rank_by(scored, [*order, F.col("tie")], "rank").drop("tie")


def _query_pairs(rows: DataFrame, queries: DataFrame, features: str, keep: Sequence[str]) -> DataFrame:
    """One row per (row, query point) with its ``distance``.

    The points are gathered into blocks of about ``QUERY_CHUNK``, and every row
    meets every block and expands it with ``inline``.  Spark broadcasts the
    blocks only if they are small.
    """
    total, width = queries.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("coords")), F.lit(0))).first()
    block = F.pmod(F.xxhash64("query_id"), F.lit(-(-total // QUERY_CHUNK) or 1))
    point = F.struct(F.col("query_id").cast("bigint").alias("query_id"), F.col("coords").cast("array<double>").alias("coords"))
    blocks = queries.groupBy(block.alias("_block")).agg(F.collect_list(point).alias("_points")).select("_points")
    pairs = rows.select(*keep, F.col(features).alias("_v")).crossJoin(blocks).select(*keep, "_v", F.inline("_points"))
    return pairs.withColumn("distance", bounded_prefix_distance("_v", "coords", width)).drop("_v", "coords")


def nearest_per_query(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    features: str = "features",
    row_id: str = "row_id",
    keep: Sequence[str] = ("label",),
) -> DataFrame:
    """``query_id, rank, row_id, <keep>, distance``: the ``k`` nearest rows per query.

    Ties are broken by the smaller ``row_id``.  ``queries`` has ``query_id`` and
    ``coords``; distances use the shared prefix of row and query.
    """
    keep = [row_id, *keep]
    order = Window.partitionBy("query_id").orderBy(F.col("distance"), F.col(row_id))
    ranked = _query_pairs(rows, queries, features, keep).withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", *keep, "distance")


def within_radius(
    rows: DataFrame,
    queries: DataFrame,
    radius: float,
    features: str = "features",
    keep: Sequence[str] = ("row_id", "label"),
) -> DataFrame:
    """``query_id, <keep>, distance`` for every row within ``radius`` (inclusive) of a query.

    Rows and queries meet in strips of the first coordinate that are slightly wider than the radius, so only those of neighbouring
    strips are compared.  One without coordinates is near nothing.
    """
    # Far out all strips are one, where doubles no longer tell them apart.
    width, last = radius * 1.001 or 1.0, float(2**40)

    def strip(x):
        return F.floor(F.greatest(F.lit(-last), F.least(F.lit(last), x / width)))

    width_of_points = queries.agg(F.coalesce(F.max(F.size("coords")), F.lit(0))).first()[0]
    points = queries.select("query_id", F.col("coords").cast("array<double>").alias("_q"))
    here = strip(F.get("_q", F.lit(0)))
    points = points.select("*", F.explode(F.sequence(here - 1, here + 1)).alias("_strip"))
    placed = rows.select(*keep, F.col(features).alias("_v"), strip(F.get(features, F.lit(0))).alias("_strip"))
    pairs = placed.join(points, "_strip").withColumn("distance", bounded_prefix_distance("_v", "_q", width_of_points))
    return pairs.where(F.col("distance") <= F.lit(radius)).select("query_id", *keep, "distance")


def majority_vote(neighbours: DataFrame, group: str = "query_id") -> DataFrame:
    """``group, predicted, votes`` from ranked neighbours (``label, distance``).

    The most frequent label wins; a tie goes to the label whose nearest member is
    closer, then to the smaller label.
    """
    per_label = neighbours.groupBy(group, "label").agg(
        F.count(F.lit(1)).cast("int").alias("votes"), F.min("distance").alias("nearest")
    )
    order = Window.partitionBy(group).orderBy(F.col("votes").desc(), F.col("nearest"), F.col("label"))
    best = per_label.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
    return best.select(group, F.col("label").alias("predicted"), "votes")


def class_centroids(rows: DataFrame, features: str = "features") -> DataFrame:
    """``label, feature, mean, n``: the mean of every feature position per label."""
    from linesmith.functions.fields import feature_name

    cells = rows.select("label", F.posexplode(features).alias("_i", "value"))
    return cells.groupBy("label", feature_name(F.col("_i") + 1).alias("feature")).agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n")
    )


def nearest_centroid(centroids: DataFrame, queries: DataFrame) -> DataFrame:
    """``query_id, predicted, distance``: the closest class centroid per query.

    Query coordinates and centroid means meet in an equi-join on the feature
    position; positions 1 to the query's width that a centroid has are compared.
    """
    from linesmith.functions.fields import feature_name

    coords = queries.select("query_id", F.posexplode("coords").alias("_i", "q")).select(
        "query_id", feature_name(F.col("_i") + 1).alias("feature"), "q"
    )
    pairs = coords.join(centroids.select("label", "feature", "mean"), "feature")
    dist = pairs.groupBy("query_id", "label").agg(
        F.sqrt(F.sum((F.col("q") - F.col("mean")) * (F.col("q") - F.col("mean")))).alias("distance")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("distance"), F.col("label"))
    best = dist.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
    return best.select("query_id", F.col("label").alias("predicted"), "distance")


def nearest_others(rows: DataFrame, k: int, row_id: str = "row_id", features: str = "features") -> DataFrame:
    """``row_id, rank, neighbor_id, distance``: each row's ``k`` nearest other rows.

    Exact Euclidean distance between rows of equal width; ties go to the smaller id.
    """
    found = nearest_rows(rows, rows, k, row_id, features)
    return found.select(F.col("query_id").alias(row_id), "rank", F.col("row_id").alias("neighbor_id"), "distance")


def fill_labels(rows: DataFrame, k: int = 5) -> DataFrame:
    """``row_id, label, features, filled``: rows without a label get that of their ``k`` nearest labelled rows.

    The majority decides, with ties as in :func:`majority_vote`; filled labels never vote.  An unlabelled
    row that no labelled row has the width of keeps its empty label.
    """
    labelled, unlabelled = rows.where(F.col("label") != ""), rows.where(F.coalesce(F.col("label"), F.lit("")) == "")
    votes = nearest_rows(unlabelled, labelled, k).join(labelled.select("row_id", "label"), "row_id")
    votes = majority_vote(votes).withColumnRenamed("query_id", "row_id")
    filled = unlabelled.join(votes, "row_id", "left").select(
        "row_id", F.coalesce("predicted", F.lit("")).alias("label"), "features", F.col("predicted").isNotNull().alias("filled")
    )
    return labelled.select("row_id", "label", "features", F.lit(False).alias("filled")).union(filled)
