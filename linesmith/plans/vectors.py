"""Reports over ``vector_lines`` (labelled CSV rows), ``means_files`` and ``query_points``.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame (a few first read a small lookup table, such as saved means or
query points, on the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.functions.fields import all_present
from linesmith.operators import centering as C
from linesmith.operators import neighbors as N
from linesmith.operators.dedupe import keep_first
from linesmith.operators.ordering import restore_input_order as order_rows
from linesmith.sources import vectors as V
from linesmith.sources.means import load_means as parse_means
from linesmith.sources.means import means_file_check as check_means_lines
from linesmith.sources.tables import (
    VECTOR_LINES,
    cleaned,
    means_files,
    query_points,
    read_table,
    vector_lines,
)

# Saved means files referenced by the reports.
DEFAULT_MEANS = "means/run_2026_01_15/part-r-00000"
PARTIAL_MEANS = "means/run_2026_02_01/part-r-00000"
LEGACY_MEANS = "means/legacy/means.txt"

# The fixed query point of the distance ranking.
QUERY = (2.0, 3.0)


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vector_lines(spark, tables_dir)


def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leniently accepted rows with a non-empty label, one per ``row_id``."""
    raw = read_table(spark, tables_dir, VECTOR_LINES)
    once = keep_first(raw, ["row_id"], ["ingested_at", "file_path", "byte_offset"])
    rows = V.load_vectors_lenient(cleaned(once))
    return rows.where(F.col("label") != "").select("row_id", "label", "features")


def load_vectors_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, label, features`` under the strict rule; a bad cell fails the job."""
    return V.load_vectors_strict(_vectors(spark, tables_dir)).select("row_id", "label", "features")


def load_vectors_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, label, features`` of every leniently accepted row."""
    return V.load_vectors_lenient(_vectors(spark, tables_dir)).select("row_id", "label", "features")


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, line, feature, cell, reason`` for what lenient loading discards."""
    rejects = V.rejected_records(_vectors(spark, tables_dir))
    return rejects.select("row_id", F.col("raw_line").alias("line"), "feature", "cell", "reason")


def vector_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, label, features`` of accepted rows (rejects: see :func:`quarantined`)."""
    verdicts = V.quarantine(_vectors(spark, tables_dir)).select("row_id", "label", "features", "reason")
    return V.keep_where(verdicts, F.col("reason").isNull(), ["label", "features"]).select("row_id", "label", "features")


def quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, line, reason`` of every rejected row with a non-NULL line."""
    verdicts = V.quarantine(_vectors(spark, tables_dir)).select("row_id", "raw_line", "reason")
    return V.keep_where(verdicts, F.col("reason").isNotNull(), ["raw_line", "reason"]).select(
        "row_id", F.col("raw_line").alias("line"), "reason"
    )


def dedupe_vector_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, file_path, byte_offset, line, ingested_at``, one row per record."""
    raw = read_table(spark, tables_dir, VECTOR_LINES)
    once = keep_first(raw, ["row_id"], ["ingested_at", "file_path", "byte_offset"])
    return once.select("row_id", "file_path", "byte_offset", "line", "ingested_at")


def unpivot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, feature, cell``: one row per feature cell, label dropped."""
    return V.unpivot_cells(_vectors(spark, tables_dir)).select("row_id", "feature", "cell")


def restore_input_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ordinal, row_id, line``: every row numbered in file, then byte order."""
    raw = read_table(spark, tables_dir, VECTOR_LINES)
    return order_rows(raw, ["file_path", "byte_offset"]).select("ordinal", "row_id", "line")


def distance_to_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, label, distance`` to (2.0, 3.0) for every accepted row."""
    rows = V.load_vectors_lenient(_vectors(spark, tables_dir))
    return N.distance_to_point(rows, QUERY).select("row_id", "label", "distance")


def labelled_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows with a non-empty label and their ``distance`` to (2.0, 3.0)."""
    rows = V.load_vectors_lenient(_vectors(spark, tables_dir)).where(F.col("label") != "")
    return N.distance_to_point(rows, QUERY)


def distance_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rank, label, distance``: labelled accepted rows by distance, ties by label."""
    return N.rank_by_distance(labelled_scores(spark, tables_dir), ties_by_label=True)


def rank_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rank, label, distance``: as :func:`distance_ranking`, tie order left open."""
    return N.rank_by_distance(labelled_scores(spark, tables_dir), ties_by_label=False)


def strict_scores(lines: DataFrame) -> DataFrame:
    """``label, distance`` under strict parsing; fewer than two features or a bad
    cell fails the job."""
    rows = V.load_vectors_strict(lines)
    short = F.raise_error(F.concat(F.lit("fewer than two features in line: "), F.col("line")))
    checked = F.when(F.size("features") >= 2, F.col("features")).otherwise(short)
    return N.distance_to_point(rows.withColumn("features", checked), QUERY)


def distance_ranking_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rank, label, distance`` under strict parsing; malformed input fails the job."""
    return N.rank_by_distance(strict_scores(_vectors(spark, tables_dir)), ties_by_label=True)


def feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``feature, mean`` over every cell that is a number."""
    return C.feature_means(V.unpivot_cells(_vectors(spark, tables_dir)))


def feature_means_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``feature, mean``; any cell that is not a number fails the job."""
    return C.feature_means_strict(_vectors(spark, tables_dir))


def feature_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``feature, good, bad, min_value, max_value, mean`` per feature position."""
    return C.feature_coverage(V.unpivot_cells(_vectors(spark, tables_dir)))


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``feature, n, p50, p90`` of the good cells of every feature position."""
    return C.feature_quantiles(V.unpivot_cells(_vectors(spark, tables_dir)))


def load_means(spark: SparkSession, tables_dir: str, file_path: str = DEFAULT_MEANS, on_bad_line: str = "skip") -> DataFrame:
    """``feature, mean`` from one saved means file; a bad mean fails the job."""
    return parse_means(means_files(spark, tables_dir, file_path), on_bad_line)


def means_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``means_line_id, file_path, line_no, line, reason`` for every problem line."""
    checked = check_means_lines(means_files(spark, tables_dir))
    return checked.select("means_line_id", "file_path", "line_no", "line", "reason")


def means_drift(spark: SparkSession, tables_dir: str, file_path: str = DEFAULT_MEANS) -> DataFrame:
    """``feature, saved, current, diff``: a saved means file against today's means."""
    saved = load_means(spark, tables_dir, file_path).withColumnRenamed("mean", "saved")
    current = feature_means(spark, tables_dir).withColumnRenamed("mean", "current")
    both = saved.join(current, "feature", "full_outer")
    return both.select("feature", "saved", "current", (F.col("current") - F.col("saved")).alias("diff"))


def features_without_mean(spark: SparkSession, tables_dir: str, file_path: str = LEGACY_MEANS) -> DataFrame:
    """``feature, n``: cells whose feature has no key in the means file."""
    cells = V.unpivot_cells(_vectors(spark, tables_dir))
    return C.features_without_mean(cells, load_means(spark, tables_dir, file_path))


def center_keep_missing(spark: SparkSession, tables_dir: str, file_path: str = PARTIAL_MEANS) -> DataFrame:
    """``row_id, label, features``: accepted rows minus saved means, unmatched values kept."""
    rows = V.load_vectors_lenient(_vectors(spark, tables_dir)).select("row_id", "label", "features")
    return C.center(rows, load_means(spark, tables_dir, file_path), drop_missing=False)


def center_drop_missing(spark: SparkSession, tables_dir: str, file_path: str = PARTIAL_MEANS) -> DataFrame:
    """``row_id, label, features``: strict rows cut at a bad cell, minus saved means,
    values without a mean omitted."""
    rows = C.strict_prefix_rows(_vectors(spark, tables_dir)).select("row_id", "label", "features")
    return C.center(rows, load_means(spark, tables_dir, file_path), drop_missing=True)


def centering_rows(lines: DataFrame) -> DataFrame:
    """Rows to center on computed means: quoted CSV read without trimming, empty
    lines and rows with a bad number dropped, label-only rows kept."""
    return V.load_vectors_lenient(lines, min_features=0, strip=False)


def mean_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, label, features``: rows centered on the means of the same rows, in input order."""
    lines = _vectors(spark, tables_dir)
    means = C.feature_means(V.unpivot_cells(lines))
    rows = centering_rows(lines).select("file_path", "byte_offset", "row_id", "label", "features")
    centered = C.center(rows, means, drop_missing=False)
    return order_rows(centered, ["file_path", "byte_offset"], "seq").select("seq", "label", "features")


def mean_center_saved_means(spark: SparkSession, tables_dir: str, file_path: str = DEFAULT_MEANS) -> DataFrame:
    """``seq, label, features``: strict rows centered on a saved means file, in input order."""
    rows = C.strict_prefix_rows(_vectors(spark, tables_dir)).select(
        "file_path", "byte_offset", "row_id", "label", "features"
    )
    centered = C.center(rows, load_means(spark, tables_dir, file_path), drop_missing=True)
    return order_rows(centered, ["file_path", "byte_offset"], "seq").select("seq", "label", "features")


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``label, n, share``: accepted rows per label and their share of all accepted rows."""
    rows = V.load_vectors_lenient(_vectors(spark, tables_dir))
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.select("label", "n", (F.col("n") / total).alias("share"))


def vector_width_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``features, rows, valid_rows``: rows by number of features after the label."""
    parsed = V.parse_lenient(_vectors(spark, tables_dir))
    width = F.greatest(F.col("n_fields") - 1, F.lit(0)).cast("bigint")
    return parsed.groupBy(width.alias("features")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(all_present(F.col("features"))).alias("valid_rows")
    )


def class_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``label, feature, mean, n``: per label, the mean of each feature position."""
    rows = V.load_vectors_lenient(_vectors(spark, tables_dir))
    return N.class_centroids(rows)


def nearest_centroid_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``query_id, predicted, distance``: each query point's nearest class centroid."""
    return N.nearest_centroid(class_centroids(spark, tables_dir), query_points(spark, tables_dir))


def knn_top_k_per_query(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """``query_id, rank, row_id, label, distance``: the ``k`` nearest valid rows per query."""
    rows = valid_rows(spark, tables_dir)
    return N.nearest_per_query(rows, query_points(spark, tables_dir), k)


def knn_classify_queries(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """``query_id, predicted, votes``: majority label of each query's ``k`` nearest rows."""
    return N.majority_vote(knn_top_k_per_query(spark, tables_dir, k))


def approx_knn_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``query_id, rank, row_id, distance``: 10 nearest 5-feature rows per 5-coordinate query.

    The search is exact (recall 1), which meets any recall bound.
    """
    rows = valid_rows(spark, tables_dir).where(F.size("features") == 5)
    queries = query_points(spark, tables_dir).where(F.size("coords") == 5)
    return N.nearest_per_query(rows, queries, k, keep=()).select("query_id", "rank", "row_id", "distance")


def distance_within_radius(spark: SparkSession, tables_dir: str, radius: float = 1.5) -> DataFrame:
    """``query_id, row_id, label, distance`` for valid rows within ``radius`` of each query."""
    return N.within_radius(valid_rows(spark, tables_dir), query_points(spark, tables_dir), radius)


# DuckDB statements of what the reports above return, over views named like the
# tables.  The tests run them next to the Spark plans and compare the rows.
_WS = r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_DEC = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_NUM = rf"^[{_WS}]*({_DEC}|[+-]?(?i:infinity|inf|nan))[{_WS}]*$"
_STRICT = rf"^[{_WS}]*({_DEC})[{_WS}]*$"


def _parse_sql(cell: str, pattern: str = _NUM) -> str:
    return f"CASE WHEN regexp_matches({cell}, '{pattern}') THEN TRY_CAST(regexp_extract({cell}, '{pattern}', 1) AS DOUBLE) END"


VECTOR_ROWS_SQL = rf"""
vclean AS (
  SELECT *, regexp_replace(
      CASE WHEN byte_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
      '\r$', '') AS l
  FROM vector_lines WHERE line IS NOT NULL),
trimmed AS (SELECT *, regexp_replace(l, '^[{_WS}]+|[{_WS}]+$', '', 'g') AS t FROM vclean),
csv AS (SELECT *, CASE WHEN t = '' THEN []::VARCHAR[] ELSE list_transform(
    regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda c: CASE WHEN regexp_matches(c, '^"(?:[^"]|"")*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) END AS f
  FROM trimmed),
parsed AS (SELECT *, f[1] AS label, list_transform(f[2:], lambda c: {_parse_sql('c')}) AS v FROM csv),
accepted AS (SELECT * FROM parsed WHERE len(f) >= 2 AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL))),
cells AS (SELECT row_id, 'feature' || generate_subscripts(f[2:], 1) AS feature, unnest(f[2:]) AS cell FROM csv),
goodcells AS (SELECT feature, {_parse_sql('cell')} AS value FROM cells),
means_now AS (SELECT feature, avg(value) AS mean FROM goodcells WHERE value IS NOT NULL GROUP BY feature),
once AS (SELECT * FROM accepted WHERE label <> ''
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingested_at, file_path, byte_offset) = 1)"""


def _distance_sql(v: str, q: str) -> str:
    return (
        f"sqrt(list_sum(list_transform(range(1, least(len({v}), len({q})) + 1),"
        f" lambda i: ({v}[i] - {q}[i]) * ({v}[i] - {q}[i]))))"
    )


def _means_sql(file_path: str) -> str:
    return rf"""(SELECT split_part(regexp_replace(line, '\r$', ''), chr(9), 1) AS feature,
    arg_max(TRY_CAST(regexp_extract(split_part(regexp_replace(line, '\r$', ''), chr(9), 2), '{_STRICT}', 1) AS DOUBLE), line_no) AS mean
  FROM means_files WHERE file_path = '{file_path}' AND len(string_split(regexp_replace(line, '\r$', ''), chr(9))) = 2
  GROUP BY 1)"""


LOAD_VECTORS_LENIENT_SQL = f"WITH {VECTOR_ROWS_SQL} SELECT row_id, label, v AS features FROM accepted"

VECTOR_QUARANTINE_SQL = LOAD_VECTORS_LENIENT_SQL

REJECTED_RECORDS_SQL = f"""WITH {VECTOR_ROWS_SQL},
bad AS (SELECT row_id, line, 'feature' || generate_subscripts(f[2:], 1) AS feature, unnest(f[2:]) AS cell FROM csv)
SELECT row_id, line, feature, cell, 'bad_number' AS reason FROM bad WHERE {_parse_sql('cell')} IS NULL
UNION ALL
SELECT row_id, line, NULL, NULL, 'no_features' FROM csv WHERE len(f) <= 1"""

DEDUPE_VECTOR_ROWS_SQL = """SELECT row_id, file_path, byte_offset, line, ingested_at FROM vector_lines
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingested_at, file_path, byte_offset) = 1"""

UNPIVOT_FEATURES_SQL = f"WITH {VECTOR_ROWS_SQL} SELECT row_id, feature, cell FROM cells"

RESTORE_INPUT_ORDER_SQL = """SELECT row_number() OVER (ORDER BY file_path, byte_offset) AS ordinal, row_id, line
FROM vector_lines"""

DISTANCE_TO_QUERY_SQL = f"""WITH {VECTOR_ROWS_SQL}
SELECT row_id, label, {_distance_sql('v', '[2.0, 3.0]')} AS distance FROM accepted"""

DISTANCE_RANKING_SQL = f"""WITH {VECTOR_ROWS_SQL},
s AS (SELECT label, {_distance_sql('v', '[2.0, 3.0]')} AS distance FROM accepted WHERE label <> '')
SELECT row_number() OVER (ORDER BY distance, label) AS rank, label, distance FROM s"""

FEATURE_MEANS_SQL = f"WITH {VECTOR_ROWS_SQL} SELECT feature, mean FROM means_now"

FEATURE_COVERAGE_SQL = f"""WITH {VECTOR_ROWS_SQL}
SELECT feature, count(value)::BIGINT AS good, count(*) FILTER (WHERE value IS NULL)::BIGINT AS bad,
  min(value) AS min_value, max(value) AS max_value, avg(value) AS mean
FROM goodcells GROUP BY feature"""

LOAD_MEANS_SQL = f"SELECT * FROM {_means_sql(DEFAULT_MEANS)}"

MEANS_FILE_CHECK_SQL = rf"""WITH m AS (SELECT *, regexp_replace(line, '\r$', '') AS t FROM means_files),
p AS (SELECT *, string_split(t, chr(9)) AS f FROM m),
k AS (SELECT *, CASE WHEN len(f) = 2 THEN f[1] END AS key FROM p)
SELECT means_line_id, file_path, line_no, line, CASE
  WHEN t = '' THEN 'blank'
  WHEN len(f) <> 2 THEN 'bad_fields'
  WHEN NOT regexp_matches(f[2], '{_STRICT}') THEN 'bad_number'
  WHEN NOT regexp_matches(f[1], '^feature[1-9][0-9]*$') THEN 'unknown_key'
  WHEN EXISTS (SELECT 1 FROM k k2 WHERE k2.file_path = k.file_path AND k2.key = k.key AND k2.line_no > k.line_no)
    THEN 'overridden' END AS reason
FROM k WHERE reason IS NOT NULL"""

MEANS_DRIFT_SQL = f"""WITH {VECTOR_ROWS_SQL}, saved AS {_means_sql(DEFAULT_MEANS)}
SELECT coalesce(saved.feature, means_now.feature) AS feature, saved.mean AS saved, means_now.mean AS current,
  means_now.mean - saved.mean AS diff
FROM saved FULL OUTER JOIN means_now ON saved.feature = means_now.feature"""

FEATURES_WITHOUT_MEAN_SQL = f"""WITH {VECTOR_ROWS_SQL}, m AS {_means_sql(LEGACY_MEANS)}
SELECT feature, count(*)::BIGINT AS n FROM cells WHERE feature NOT IN (SELECT feature FROM m) GROUP BY feature"""

CENTER_KEEP_MISSING_SQL = f"""WITH {VECTOR_ROWS_SQL}, m AS {_means_sql(PARTIAL_MEANS)},
mm AS (SELECT map_from_entries(list((feature, mean))) AS mp FROM m)
SELECT row_id, label, list_transform(v, lambda x, i: x - coalesce(mp['feature' || i], 0.0)) AS features
FROM accepted, mm"""

LABEL_COUNTS_SQL = f"""WITH {VECTOR_ROWS_SQL}
SELECT label, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share FROM accepted GROUP BY label"""

VECTOR_WIDTH_PROFILE_SQL = f"""WITH {VECTOR_ROWS_SQL}
SELECT greatest(len(f) - 1, 0)::BIGINT AS features, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE coalesce(list_bool_and(list_transform(v, lambda x: x IS NOT NULL)), true))::BIGINT AS valid_rows
FROM parsed GROUP BY 1"""

CLASS_CENTROIDS_SQL = f"""WITH {VECTOR_ROWS_SQL},
c AS (SELECT label, 'feature' || generate_subscripts(v, 1) AS feature, unnest(v) AS value FROM accepted)
SELECT label, feature, avg(value) AS mean, count(*)::BIGINT AS n FROM c GROUP BY label, feature"""

NEAREST_CENTROID_CLASSIFY_SQL = f"""WITH {VECTOR_ROWS_SQL},
c AS (SELECT label, 'feature' || generate_subscripts(v, 1) AS feature, unnest(v) AS value FROM accepted),
cent AS (SELECT label, feature, avg(value) AS mean FROM c GROUP BY label, feature),
q AS (SELECT query_id, 'feature' || generate_subscripts(coords, 1) AS feature, unnest(coords) AS x FROM query_points),
d AS (SELECT query_id, label, sqrt(sum((x - mean) * (x - mean))) AS distance
  FROM q JOIN cent USING (feature) GROUP BY query_id, label)
SELECT query_id, label AS predicted, distance FROM d
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY distance, label) = 1"""

KNN_TOP_K_PER_QUERY_SQL = f"""WITH {VECTOR_ROWS_SQL},
pairs AS (SELECT query_id, row_id, label, {_distance_sql('v', 'coords')} AS distance FROM once, query_points)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, row_id))::INT AS rank,
  row_id, label, distance FROM pairs QUALIFY rank <= 5"""

KNN_CLASSIFY_QUERIES_SQL = f"""WITH nn AS ({KNN_TOP_K_PER_QUERY_SQL}),
votes AS (SELECT query_id, label, count(*)::INT AS votes, min(distance) AS nearest FROM nn GROUP BY query_id, label)
SELECT query_id, label AS predicted, votes FROM votes
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, nearest, label) = 1"""

DISTANCE_WITHIN_RADIUS_SQL = f"""WITH {VECTOR_ROWS_SQL},
pairs AS (SELECT query_id, row_id, label, {_distance_sql('v', 'coords')} AS distance FROM once, query_points)
SELECT query_id, row_id, label, distance FROM pairs WHERE distance <= 1.5"""

_UNTRIMMED_ROWS_SQL = rf"""
rows_csv AS (SELECT *, CASE WHEN l = '' THEN []::VARCHAR[] ELSE list_transform(
    regexp_extract_all(',' || l, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda c: CASE WHEN regexp_matches(c, '^"(?:[^"]|"")*"$') THEN replace(c[2:-2], '""', '"') ELSE c END) END AS rf
  FROM vclean),
rows_parsed AS (SELECT *, rf[1] AS rlabel, list_transform(rf[2:], lambda c: {_parse_sql('c')}) AS rv FROM rows_csv),
rows_kept AS (SELECT * FROM rows_parsed
  WHERE len(rf) >= 1 AND coalesce(list_bool_and(list_transform(rv, lambda x: x IS NOT NULL)), true))"""

_STRICT_ROWS_SQL = rf"""
strict_split AS (SELECT *, string_split(regexp_replace(l, ',+$', ''), ',') AS sf FROM vclean),
strict_vals AS (SELECT *, sf[1] AS slabel, list_transform(sf[2:], lambda c: {_parse_sql('c', _STRICT)}) AS sv FROM strict_split),
strict_rows AS (SELECT *, CASE WHEN list_position(list_transform(sv, lambda x: x IS NULL), true) IS NULL THEN sv
  ELSE sv[1:list_position(list_transform(sv, lambda x: x IS NULL), true) - 1] END AS sp FROM strict_vals)"""

MEAN_CENTER_SQL = f"""WITH {VECTOR_ROWS_SQL}, {_UNTRIMMED_ROWS_SQL},
mm AS (SELECT map_from_entries(list((feature, mean))) AS mp FROM means_now)
SELECT row_number() OVER (ORDER BY file_path, byte_offset) AS seq, rlabel AS label,
  list_transform(rv, lambda x, i: x - coalesce(mp['feature' || i], 0.0)) AS features
FROM rows_kept, mm"""

CENTER_DROP_MISSING_SQL = f"""WITH {VECTOR_ROWS_SQL}, {_STRICT_ROWS_SQL}, m AS {_means_sql(PARTIAL_MEANS)},
mm AS (SELECT map_from_entries(list((feature, mean))) AS mp FROM m)
SELECT row_id, slabel AS label,
  list_filter(list_transform(sp, lambda x, i: x - mp['feature' || i]), lambda y: y IS NOT NULL) AS features
FROM strict_rows, mm"""

MEAN_CENTER_SAVED_MEANS_SQL = f"""WITH {VECTOR_ROWS_SQL}, {_STRICT_ROWS_SQL}, m AS {_means_sql(DEFAULT_MEANS)},
mm AS (SELECT map_from_entries(list((feature, mean))) AS mp FROM m)
SELECT row_number() OVER (ORDER BY file_path, byte_offset) AS seq, slabel AS label,
  list_filter(list_transform(sp, lambda x, i: x - mp['feature' || i]), lambda y: y IS NOT NULL) AS features
FROM strict_rows, mm"""


def five_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows (one per record, non-empty label) with exactly five features."""
    return valid_rows(spark, tables_dir).where(F.size("features") == 5)


def knn_self_top_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """``row_id, rank, neighbor_id, distance``: every row's ``k`` nearest other rows."""
    return N.nearest_others(five_feature_rows(spark, tables_dir), k)


def knn_leave_one_out_accuracy(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """``label, rows, correct, accuracy``: each row classified by its ``k`` nearest
    other rows (majority vote), compared with its own label."""
    rows = five_feature_rows(spark, tables_dir)
    labels = rows.select(F.col("row_id").alias("neighbor_id"), "label")
    neighbours = N.nearest_others(rows, k).join(labels, "neighbor_id")
    predicted = N.majority_vote(neighbours, group="row_id")
    truth = rows.select("row_id", F.col("label").alias("truth"))
    judged = truth.join(predicted, "row_id", "left")
    per_label = judged.groupBy(F.col("truth").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("predicted") == F.col("truth")).alias("correct"),
    )
    return per_label.withColumn("accuracy", F.col("correct") / F.col("rows"))


KNN_SELF_TOP_K_SQL = f"""WITH {VECTOR_ROWS_SQL},
five AS (SELECT row_id, v FROM once WHERE len(v) = 5),
pairs AS (SELECT a.row_id, b.row_id AS neighbor_id, {_distance_sql('a.v', 'b.v')} AS distance
  FROM five a JOIN five b ON a.row_id <> b.row_id)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbor_id))::INT AS rank,
  neighbor_id, distance FROM pairs QUALIFY rank <= 3"""

KNN_LEAVE_ONE_OUT_ACCURACY_SQL = f"""WITH {VECTOR_ROWS_SQL},
five AS (SELECT row_id, label, v FROM once WHERE len(v) = 5),
pairs AS (SELECT a.row_id, b.label, {_distance_sql('a.v', 'b.v')} AS distance, b.row_id AS nid
  FROM five a JOIN five b ON a.row_id <> b.row_id),
nn AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, nid) <= 5),
votes AS (SELECT row_id, label, count(*) AS votes, min(distance) AS nearest FROM nn GROUP BY row_id, label),
pred AS (SELECT row_id, label AS predicted FROM votes
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY votes DESC, nearest, label) = 1)
SELECT five.label, count(*)::BIGINT AS rows, count(*) FILTER (WHERE predicted = five.label)::BIGINT AS correct,
  count(*) FILTER (WHERE predicted = five.label) / count(*) AS accuracy
FROM five LEFT JOIN pred USING (row_id) GROUP BY five.label"""
