"""Readers for the line tables kept in a folder of Parquet files.

Each table stores raw file lines with their provenance.  ``cleaned`` turns stored
lines into the lines a text reader would deliver: NULL (corrupt) records are
skipped, a byte-order mark at the start of a file and a trailing CR are removed.
The NULL filter is a plain predicate, so it reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.functions.text import drop_bom_and_cr

TEXT_LINES = "text_lines"
PHRASE_LINES = "phrase_lines"
VECTOR_LINES = "vector_lines"
TALLY_LINES = "tally_lines"
MEANS_FILES = "means_files"
QUERY_POINTS = "query_points"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, unique_key: str | None = None) -> DataFrame:
    """``df`` over at least the session's default parallelism.

    A small table stored as one row group is read by one task; the line
    parsers are CPU-heavy, so such a scan is spread first.  Large inputs
    already arrive in many splits and are left untouched (no shuffle).  With a
    ``unique_key`` rows are hashed on it; otherwise they are dealt round-robin,
    which stays even when a key repeats.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, unique_key) if unique_key else df.repartition(target)


def cleaned(df: DataFrame, line: str = "line", byte_offset: str | None = "byte_offset") -> DataFrame:
    """Rows with a non-NULL line, the line cleaned of its BOM and trailing CR."""
    offset = F.col(byte_offset) if byte_offset else None
    return df.where(F.col(line).isNotNull()).withColumn(line, drop_bom_and_cr(line, offset))


def text_lines(spark: SparkSession, tables_dir: str, for_parsing: bool = True) -> DataFrame:
    """Cleaned rows of ``text_lines`` (all columns kept).

    With ``for_parsing`` a single-split table is spread first (see :func:`spread`);
    plain projections and sorts leave it as read.
    """
    raw = read_table(spark, tables_dir, TEXT_LINES)
    # line_id is unique, so hashing on it spreads the rows evenly.
    return cleaned(spread(raw, "line_id") if for_parsing else raw)


def phrase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows of ``phrase_lines``."""
    return cleaned(read_table(spark, tables_dir, PHRASE_LINES))


def vector_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows of ``vector_lines``, keeping the stored line as ``raw_line``."""
    df = spread(read_table(spark, tables_dir, VECTOR_LINES)).withColumn("raw_line", F.col("line"))
    return cleaned(df)


def tally_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of ``tally_lines`` as stored."""
    return read_table(spark, tables_dir, TALLY_LINES)


def means_files(spark: SparkSession, tables_dir: str, file_path: str | None = None) -> DataFrame:
    """Rows of ``means_files``, optionally those of one file."""
    df = read_table(spark, tables_dir, MEANS_FILES)
    return df if file_path is None else df.where(F.col("file_path") == file_path)


def query_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of ``query_points``: query_id, query_name, coords."""
    return read_table(spark, tables_dir, QUERY_POINTS)
