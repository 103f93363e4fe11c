"""Reading plain text files: one row per line, optionally with its source position.

Spark's text reader splits at LF, CRLF and CR, drops a UTF-8 byte-order mark at
the start of a file and keeps blank lines, which is exactly how the line tables
are cleaned.  The position is ``(file_path, block_start, split_seq)``: the file, the
start of the split that read the line, and a per-partition increasing id.  It
sorts lines into file order, but its values depend on the splits, so it is for
ordering only and never part of an output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION = ["file_path", "block_start", "split_seq"]


def scan_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of a file or folder of text files: ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def scan_lines_positioned(spark: SparkSession, path: str | list[str], line_sep: str | None = None) -> DataFrame:
    """Lines with a sortable position: ``file_path, block_start, split_seq, line``.

    With ``line_sep`` only that ends a line.  Output of :mod:`linesmith.sources.sinks` is
    read back with a line feed, since its fields may hold a CR.
    """
    return spark.read.text(path, lineSep=line_sep).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("split_seq"),
        F.col("value").alias("line"),
    )
