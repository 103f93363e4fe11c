"""Column expressions that split delimited lines into fields and parse numbers.

Two dialects exist side by side:

* **plain** fields: split on the separator with no quoting, trailing empty fields
  removed (the behaviour of Java's ``String.split``);
* **quoted** fields: CSV, where a field wholly enclosed in double quotes may hold
  the separator and a doubled quote stands for one quote.

Numbers are validated by a regular expression before they are cast, so that
strings such as ``1d`` or ``0x10`` that Java would accept are rejected, and so a
bad cell is a NULL that callers can count, drop or turn into a failure.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from linesmith.functions.text import UNICODE_SPACE_CLASS, _col

_SP = f"[{UNICODE_SPACE_CLASS}]*"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_SPECIAL = r"[+-]?(?i:infinity|inf|nan)"

# Decimal numbers with optional sign, fraction and exponent; surrounding
# whitespace allowed.  The capture group is the number itself.
STRICT_NUMBER = rf"\A{_SP}({_DECIMAL}){_SP}\z"
# The same, also accepting inf, infinity and nan in any case.
LENIENT_NUMBER = rf"\A{_SP}({_DECIMAL}|{_SPECIAL}){_SP}\z"


def parse_number(cell: Column | str, lenient: bool = True) -> Column:
    """The cell as a DOUBLE, or NULL when it is not a number."""
    pattern = LENIENT_NUMBER if lenient else STRICT_NUMBER
    cell = _col(cell)
    return F.when(cell.rlike(pattern), F.regexp_extract(cell, pattern, 1)).try_cast("double")


def plain_fields(line: Column | str, sep: str = ",") -> Column:
    """Fields split at ``sep`` without quoting; trailing empty fields are removed.

    An empty line, or one made only of separators, gives ``[""]``.
    """
    q = re.escape(sep)
    return F.split(F.regexp_replace(_col(line), f"(?:{q})+\\z", ""), q)


def quoted_fields(line: Column | str, sep: str = ",") -> Column:
    """CSV fields of a line; an empty line has no fields.

    A field wholly in double quotes is unquoted (a doubled quote becomes one
    quote) and may hold the separator; any other field is taken as written.
    """
    q = re.escape(sep)
    field = rf'{q}("[^"]*+(?:""[^"]*+)*+"(?={q}|\z)|[^{q}]*)'
    raw = F.regexp_extract_all(F.concat(F.lit(sep), _col(line)), F.lit(field), 1)
    unquoted = F.transform(
        raw,
        lambda c: F.when(
            c.rlike(r'\A"[^"]*+(?:""[^"]*+)*+"\z'),
            F.replace(c.substr(F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(c),
    )
    return F.when(_col(line) == "", F.array().cast("array<string>")).otherwise(unquoted)


def parse_cells(cells: Column, lenient: bool = True) -> Column:
    """An array of cells as ARRAY<DOUBLE>, with NULL for each cell that is not a number."""
    return F.transform(cells, lambda c: parse_number(c, lenient))


def all_present(values: Column) -> Column:
    """True when no element of the array is NULL."""
    return F.forall(values, lambda v: v.isNotNull())


def prefix_before_null(values: Column) -> Column:
    """The elements before the first NULL."""
    first_null = F.array_position(F.transform(values, lambda v: v.isNull()), True)
    return F.when(first_null == 0, values).otherwise(F.slice(values, 1, first_null - 1))


def feature_name(index_1based: Column) -> Column:
    """``feature1``, ``feature2``, ... for a 1-based position."""
    return F.concat(F.lit("feature"), index_1based.cast("string"))
