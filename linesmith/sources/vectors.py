"""Parsing labelled CSV lines (``label,f1,...,fn``) into typed vectors.

Two ingest rules exist:

* **strict** — fields split at commas with no quoting, trailing empty fields
  dropped; any feature that is not a number fails the whole job;
* **lenient** — the line is trimmed and read as quoted CSV; a line with a bad
  number, or with fewer than ``min_features`` features, is dropped (and can be
  listed with its reason by :func:`rejected_records` or :func:`quarantine`).

All functions take a DataFrame of already cleaned lines (see
``linesmith.sources.tables.cleaned``) and carry its other columns through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.functions.fields import (
    all_present,
    feature_name,
    parse_cells,
    parse_number,
    plain_fields,
    quoted_fields,
)
from linesmith.functions.text import strip_unicode


def tail(arr: Column) -> Column:
    """All elements but the first (empty for arrays of length 0 or 1)."""
    return F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))


def first(arr: Column) -> Column:
    """The first element, NULL for an empty array."""
    return F.try_element_at(arr, F.lit(1))


def strict_parts(line: Column, sep: str = ",") -> tuple[Column, Column]:
    """``(label, values)`` under the strict rule; values hold NULL for bad cells."""
    fields = plain_fields(line, sep)
    return first(fields), parse_cells(tail(fields), lenient=False)


def load_vectors_strict(lines: DataFrame, sep: str = ",", line: str = "line") -> DataFrame:
    """Add ``label`` and ``features``; a feature that is not a number fails the job.

    Width is not checked.  The check is part of the ``features`` expression, so
    any action that reads the features raises on the first bad cell.
    """
    label, values = strict_parts(F.col(line), sep)
    checked = F.when(all_present(values), values).otherwise(
        F.raise_error(F.concat(F.lit("not a number in line: "), F.col(line)))
    )
    return lines.withColumn("label", label).withColumn("features", checked)


def lenient_parts(line: Column, sep: str = ",", strip: bool = True) -> tuple[Column, Column, Column]:
    """``(text, fields, values)`` under the lenient rule.

    ``text`` is the line after trimming (when ``strip``), ``fields`` its CSV
    fields (none for an empty line) and ``values`` the features after the
    label, NULL where a cell is not a number.
    """
    text = strip_unicode(line) if strip else line
    fields = quoted_fields(text, sep)
    return text, fields, parse_cells(tail(fields), lenient=True)


def parse_lenient(lines: DataFrame, sep: str = ",", strip: bool = True, line: str = "line") -> DataFrame:
    """Add ``label``, ``features`` and the helper column ``n_fields``.

    ``features`` holds NULL for a bad cell; ``n_fields`` counts CSV fields (0 for
    an empty line).  Use :func:`load_vectors_lenient` to keep valid rows only.
    """
    _, fields, _ = lenient_parts(F.col(line), sep, strip)
    return (
        lines.withColumn("_fields", fields)
        .withColumn("label", first(F.col("_fields")))
        .withColumn("features", parse_cells(tail(F.col("_fields")), lenient=True))
        .withColumn("n_fields", F.size("_fields"))
        .drop("_fields")
    )


def accepted(min_features: int = 1) -> Column:
    """Predicate on :func:`parse_lenient` output: enough features, all numbers."""
    enough = (F.col("n_fields") >= 1 + min_features) & (F.col("n_fields") >= 1)
    return enough & all_present(F.col("features"))


def keep_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, as ``columns``, in one pass.

    A plain filter on computed columns would be pushed below their projection
    and recompute the parse once per reference; emitting each row as a zero- or
    one-element array evaluates the parse exactly once.
    """
    kept = F.filter(F.array(F.struct(*columns)), lambda _: condition)
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, F.inline(kept))


def load_vectors_lenient(
    lines: DataFrame, sep: str = ",", min_features: int = 1, strip: bool = True, line: str = "line"
) -> DataFrame:
    """Valid rows with ``label`` (quotes removed, may be empty) and ``features``.

    Rows with a bad number or fewer than ``min_features`` features are dropped,
    and so are lines that are empty (after trimming, when ``strip``).
    """
    parsed = parse_lenient(lines, sep, strip, line)
    return keep_where(parsed, accepted(min_features), ["label", "features"]).drop("n_fields")


def rejected_records(lines: DataFrame, sep: str = ",", line: str = "line") -> DataFrame:
    """What lenient loading discards, one row per rejected cell or line.

    Adds ``feature``, ``cell`` and ``reason``: ``bad_number`` for each field after
    the label that is not a number (with its feature name and text), and
    ``no_features`` for a line that is empty after trimming or holds only a label.
    """
    text = strip_unicode(F.col(line))
    fields = quoted_fields(text, sep)
    reject = "struct<feature:string,cell:string,reason:string>"
    bad_cells = F.filter(
        F.transform(
            tail(fields),
            lambda c, i: F.struct(
                feature_name(i + 1).alias("feature"),
                c.alias("cell"),
                F.when(parse_number(c).isNull(), F.lit("bad_number")).alias("reason"),
            ),
        ),
        lambda r: r["reason"].isNotNull(),
    ).cast(f"array<{reject}>")
    no_features = F.array(
        F.struct(
            F.lit(None).cast("string").alias("feature"),
            F.lit(None).cast("string").alias("cell"),
            F.lit("no_features").alias("reason"),
        )
    ).cast(f"array<{reject}>")
    rejects = F.when(F.size(fields) <= 1, no_features).otherwise(bad_cells)
    return lines.select("*", F.inline(rejects))


def quarantine(lines: DataFrame, sep: str = ",", line: str = "line") -> DataFrame:
    """Every line with its lenient verdict: ``label``, ``features`` and ``reason``.

    ``reason`` is NULL for an accepted row, ``no_features`` for an empty,
    whitespace-only or label-only line, and ``bad_number`` otherwise.
    """
    parsed = parse_lenient(lines, sep, True, line)
    reason = (
        F.when(F.col("n_fields") <= 1, F.lit("no_features"))
        .when(~all_present(F.col("features")), F.lit("bad_number"))
    )
    return parsed.withColumn("reason", reason).drop("n_fields")


def unpivot_cells(lines: DataFrame, sep: str = ",", quoted: bool = True, line: str = "line") -> DataFrame:
    """One row per feature cell: ``feature`` (``featureN``) and the unparsed ``cell``.

    The label is dropped; empty and label-only lines yield no rows.  With
    ``quoted`` the trimmed line is read as CSV, otherwise it is split plainly.
    """
    if quoted:
        fields = quoted_fields(strip_unicode(F.col(line)), sep)
    else:
        fields = plain_fields(F.col(line), sep)
    cells = F.transform(
        tail(fields), lambda c, i: F.struct(feature_name(i + 1).alias("feature"), c.alias("cell"))
    )
    return lines.select("*", F.inline(cells))
