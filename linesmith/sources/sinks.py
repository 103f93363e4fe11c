"""Writing results as plain text lines.

Outputs are unquoted text, one record per line with no header, written through
Spark's text writer (``write.csv`` would quote and trim keys).  Ordered outputs
are sorted by a range-partitioned sort, so part files follow each other in order
and each is sorted.  ``mode`` is Spark's save mode: ``"overwrite"`` replaces an
earlier result, ``"errorifexists"`` fails on an existing path and leaves it
untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replace_output(lines: DataFrame, path: str, mode: str = "overwrite", line: str = "line") -> None:
    """Write the single string column ``line`` as text lines at ``path``."""
    lines.select(F.col(line).alias("value")).write.mode(mode).text(path)


def key_value_lines(df: DataFrame, key: str = "word", value: str = "n") -> Column:
    """``key<TAB>value`` with no quoting or escaping."""
    return F.concat_ws("\t", F.col(key), F.col(value).cast("string"))


def write_key_values(
    df: DataFrame, path: str, key: str = "word", value: str = "n", mode: str = "overwrite", sort: bool = True
) -> None:
    """Write ``key<TAB>value`` lines, in byte order of the key when ``sort``."""
    out = df.orderBy(key) if sort else df
    replace_output(out.select(key_value_lines(out, key, value).alias("line")), path, mode)


def csv_label(label: Column) -> Column:
    """A label as a CSV field: quoted, inner quotes doubled, when it holds a comma or quote."""
    needs = label.contains(",") | label.contains('"')
    quoted = F.concat(F.lit('"'), F.replace(label, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(label)


def vector_line(label: Column | str = "label", features: Column | str = "features") -> Column:
    """``label,v1,...,vn``; a label-only row has no trailing comma.

    Values use Spark's double-to-text cast (``1.0``, ``-0.25``, ``1.0E7``), which
    reads back as the same double.
    """
    label = F.col(label) if isinstance(label, str) else label
    features = F.col(features) if isinstance(features, str) else features
    line = F.concat_ws(",", csv_label(label), F.transform(features, lambda x: x.cast("string")))
    # An empty label alone is quoted, so its line differs from a blank one.
    return F.when(line == "", F.lit('""')).otherwise(line)


def write_vector_rows(df: DataFrame, path: str, order: str = "seq", mode: str = "overwrite") -> None:
    """Write ``label,v1,...,vn`` lines in the order of column ``order`` (no key column)."""
    out = df.orderBy(order).select(vector_line().alias("line"))
    replace_output(out, path, mode)
