"""Saved word-count outputs: ``word<TAB>count`` lines from earlier counting runs.

A line is valid when it is a word (possibly empty), exactly one TAB, then a
base-10 integer with an optional sign and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# word, one TAB, a signed base-10 integer, nothing else.
TALLY_LINE = r"\A([^\t]*)\t([+-]?[0-9]+)\z"


def parse_tallies(lines: DataFrame, line: str = "line") -> DataFrame:
    """Valid tally lines with ``word`` and ``n``; other lines are skipped."""
    c = F.col(line)
    return (
        lines.where(c.rlike(TALLY_LINE))
        .withColumn("word", F.regexp_extract(c, TALLY_LINE, 1))
        .withColumn("n", F.regexp_extract(c, TALLY_LINE, 2).cast("bigint"))
    )


def tally_rejects(lines: DataFrame, line: str = "line") -> DataFrame:
    """Invalid tally lines with ``reason``: ``blank``, ``no_tab`` or ``bad_count``."""
    c = F.col(line)
    reason = (
        F.when(c == "", F.lit("blank"))
        .when(~c.contains("\t"), F.lit("no_tab"))
        .otherwise(F.lit("bad_count"))
    )
    return lines.where(c.isNull() | ~c.rlike(TALLY_LINE)).withColumn("reason", reason)
