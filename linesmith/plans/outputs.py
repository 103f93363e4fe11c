"""Reports that write their result as text and return what was written.

Output goes to the path the caller gives, or to a fresh folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.operators.ordering import with_ordinal
from linesmith.plans import jobs
from linesmith.plans import text as text_reports
from linesmith.plans import vectors as vector_reports
from linesmith.session import work_dir
from linesmith.sources import sinks
from linesmith.sources.tables import vector_lines
from linesmith.sources.text_files import POSITION, scan_lines_positioned


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line``: the lines of a text folder."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def write_key_values(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write word counts as ``word<TAB>n`` lines in byte order; return the lines read back."""
    path = path or work_dir(spark, "word-counts")
    sinks.write_key_values(text_reports.word_count(spark, tables_dir), path, "word", "n")
    return read_lines(spark, path)


def replace_output(spark: SparkSession, tables_dir: str, path: str, mode: str = "overwrite") -> DataFrame:
    """Write word counts to ``path``, replacing (``overwrite``) or refusing
    (``errorifexists``) an earlier output there; return the folder's lines."""
    sinks.write_key_values(text_reports.word_count(spark, tables_dir), path, "word", "n", mode)
    return read_lines(spark, path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``seq, line``: the lines of a text folder numbered in file order."""
    lines = scan_lines_positioned(spark, path, "\n")
    return with_ordinal(lines, POSITION, "seq").select("seq", "line")


def write_vector_rows(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the centered rows of ``mean_center`` as ``label,v1,...,vn`` lines in
    input order; return ``seq, line`` read back."""
    path = path or work_dir(spark, "centered")
    sinks.write_vector_rows(vector_reports.mean_center(spark, tables_dir), path, order="seq")
    return numbered_lines(spark, path)


def mean_center_resumable(spark: SparkSession, tables_dir: str, work_path: str | None = None) -> DataFrame:
    """``seq, label, features``: two-phase mean-centering of ``vector_lines``.

    The means are persisted under ``work_path`` as ``feature<TAB>mean`` lines;
    running again with the same ``work_path`` reuses them.
    """
    work_path = work_path or work_dir(spark, "mean-center")
    lines = vector_lines(spark, tables_dir)
    position = ["file_path", "byte_offset", "row_id", "raw_line"]
    return jobs.mean_center_resumable(spark, lines, position, work_path, f"{work_path}/centered")


def anagram_group_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write folded anagram groups as ``signature<TAB>members`` lines in byte order
    of the signature; return ``ordinal, line`` read back in file order."""
    from linesmith.plans import anagrams as anagram_reports

    path = path or work_dir(spark, "anagram-groups")
    groups = anagram_reports.anagram_groups_folded(spark, tables_dir)
    sinks.write_key_values(groups, path, "signature", "members")
    return numbered_lines(spark, path).withColumnRenamed("seq", "ordinal")


def distance_ranking_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the distance ranking as ``label<TAB>distance`` lines, nearest first
    (ties by label); return ``rank, line`` read back in file order."""
    path = path or work_dir(spark, "ranking")
    scored = vector_reports.labelled_scores(spark, tables_dir).select("label", "distance")
    # The row's own number splits equal distances over several sorted files.
    scored = scored.withColumn("tie", F.monotonically_increasing_id()).orderBy("distance", "label", "tie")
    sinks.write_key_values(scored, path, "label", "distance", sort=False)
    return numbered_lines(spark, path).withColumnRenamed("seq", "rank")


def feature_means_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write feature means as ``feature<TAB>mean`` lines in byte order of the feature
    to a new folder (an existing one is refused); return the lines read back."""
    path = path or work_dir(spark, "means")
    sinks.write_key_values(vector_reports.feature_means(spark, tables_dir), path, "feature", "mean", "errorifexists")
    return read_lines(spark, path)
