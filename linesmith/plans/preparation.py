"""Reports that check and complete ``vector_lines`` before they are used: ranges, scales, labels.

Each function takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.operators import scaling
from linesmith.operators.dedupe import keep_first
from linesmith.operators.neighbors import fill_labels
from linesmith.operators.ordering import restore_input_order
from linesmith.plans.vectors import _UNTRIMMED_ROWS_SQL, VECTOR_ROWS_SQL, _distance_sql, centering_rows
from linesmith.sources import vectors as V
from linesmith.sources.tables import VECTOR_LINES, cleaned, read_table, vector_lines


def feature_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, feature, value, low, high``: cells far outside their feature's usual range, which distort its mean."""
    return scaling.feature_outliers(vector_lines(spark, tables_dir).select("row_id", "line"))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, label, features``: every feature with mean 0 and deviation 1, in input order."""
    lines = vector_lines(spark, tables_dir)
    rows = centering_rows(lines).select("file_path", "byte_offset", "row_id", "label", "features")
    scaled = scaling.standardize(rows, scaling.feature_scales(V.unpivot_cells(lines)))
    return restore_input_order(scaled, ["file_path", "byte_offset", "row_id"], "seq").select("seq", "label", "features")


def fill_missing_labels(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """``row_id, label, features, filled``: rows without a label get the one most frequent among their nearest labelled rows."""
    raw = read_table(spark, tables_dir, VECTOR_LINES)
    once = keep_first(raw, ["row_id"], ["ingested_at", "file_path", "byte_offset"])
    return fill_labels(V.load_vectors_lenient(cleaned(once)).select("row_id", "label", "features"), k)


def vector_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, first_ingested_at, outcome, rows``: accepted and rejected rows of each file, by reason."""
    judged = V.quarantine(vector_lines(spark, tables_dir).select("file_path", "ingested_at", "line"))
    outcome = F.coalesce("reason", F.lit("accepted"))
    counts = judged.groupBy("file_path", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"), F.min("ingested_at").alias("first"))
    # At most three rows per file reach this window.
    first = F.min("first").over(Window.partitionBy("file_path")).alias("first_ingested_at")
    return counts.select("file_path", first, "outcome", "rows")


# DuckDB statements of the same results, over views named like the tables.
FEATURE_OUTLIERS_SQL = f"""WITH {VECTOR_ROWS_SQL},
c AS (SELECT row_id, 'feature' || generate_subscripts(v, 1) AS feature, unnest(v) AS value FROM parsed),
ordered AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS i,
  count(*) OVER (PARTITION BY feature) AS m FROM c WHERE isfinite(value)),
q AS (SELECT feature, max(value) FILTER (i = (m + 3) // 4) AS q1, max(value) FILTER (i = (3 * m + 3) // 4) AS q3
  FROM ordered GROUP BY feature),
r AS (SELECT feature, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM q)
SELECT row_id, feature, value, low, high FROM c LEFT JOIN r USING (feature)
WHERE value IS NOT NULL AND (NOT isfinite(value) OR value < low OR value > high)"""

STANDARDIZE_FEATURES_SQL = f"""WITH {VECTOR_ROWS_SQL}, {_UNTRIMMED_ROWS_SQL},
scales AS (SELECT feature, CASE WHEN count(*) FILTER (NOT isfinite(value)) > 0 THEN 'nan'::DOUBLE
    ELSE avg(value) FILTER (isfinite(value)) END AS mean,
  CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) FILTER (isfinite(value)) END AS deviation
  FROM goodcells WHERE value IS NOT NULL GROUP BY feature),
mm AS (SELECT map_from_entries(list((feature, {{'m': mean, 'd': deviation}}))) AS mp FROM scales)
SELECT row_number() OVER (ORDER BY file_path, byte_offset, row_id) AS seq, rlabel AS label,
  list_transform(rv, lambda x, i: CASE WHEN isnan(mp['feature' || i].m) THEN 'nan'::DOUBLE WHEN mp['feature' || i].d = 0 THEN 0
    ELSE (x - mp['feature' || i].m) / mp['feature' || i].d END) AS features
FROM rows_kept, mm"""

FILL_MISSING_LABELS_SQL = f"""WITH {VECTOR_ROWS_SQL},
everyone AS (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingested_at, file_path, byte_offset) = 1),
pairs AS (SELECT a.row_id, b.label, b.row_id AS nid, {_distance_sql('a.v', 'b.v')} AS distance
  FROM everyone a JOIN everyone b ON a.label = '' AND b.label <> '' AND len(a.v) = len(b.v)),
near AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, nid) <= 5),
votes AS (SELECT row_id, label, count(*) AS votes, min(distance) AS nearest FROM near GROUP BY row_id, label),
chosen AS (SELECT row_id, label AS predicted FROM votes
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY votes DESC, nearest, label) = 1)
SELECT row_id, coalesce(predicted, label) AS label, v AS features, predicted IS NOT NULL AS filled
FROM everyone LEFT JOIN chosen USING (row_id)"""

VECTOR_QUARANTINE_REPORT_SQL = f"""WITH {VECTOR_ROWS_SQL},
judged AS (SELECT file_path, ingested_at, CASE WHEN len(f) <= 1 THEN 'no_features'
  WHEN list_bool_and(list_transform(v, lambda x: x IS NOT NULL)) THEN 'accepted' ELSE 'bad_number' END AS outcome FROM parsed),
files AS (SELECT file_path, min(ingested_at) AS first_ingested_at FROM judged GROUP BY file_path)
SELECT file_path, first_ingested_at, outcome, count(*)::BIGINT AS rows FROM judged JOIN files USING (file_path)
GROUP BY ALL"""
