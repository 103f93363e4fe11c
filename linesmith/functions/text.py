"""Column expressions for raw text lines: cleaning, stripping and tokenizing.

Everything here returns a ``Column`` built from Spark's built-in functions, so the
work stays inside the JVM and whole-stage code generation; nothing is evaluated in
Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's ``str.isspace`` accepts: the Unicode White_Space property
# plus the four information separators U+001C..U+001F.  Written as a Java regex
# character-class body (also valid RE2 syntax, so SQL oracles can share it).
UNICODE_SPACE_CLASS = (
    r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# ASCII whitespace as Java's ``\s`` defines it: space, TAB, LF, VT, FF, CR.
ASCII_SPACE_CLASS = r"\x{9}-\x{d}\x{20}"

BOM = "﻿"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_bom_and_cr(line: Column | str, byte_offset: Column | str | None = None) -> Column:
    """A stored line as a text reader delivers it.

    One leading U+FEFF is removed when the line starts its file (``byte_offset`` 0,
    or always when no offset is given) and one trailing CR is removed, so CRLF
    files read like LF files.  Blank lines and inner whitespace are kept.
    """
    line = _col(line)
    starts_file = F.lit(True) if byte_offset is None else (_col(byte_offset) == 0)
    no_bom = F.when(
        starts_file & line.startswith(BOM), line.substr(F.lit(2), F.length(line))
    ).otherwise(line)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def strip_unicode(s: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (Python's ``str.strip()``)."""
    return F.regexp_replace(
        _col(s), rf"\A[{UNICODE_SPACE_CLASS}]+|[{UNICODE_SPACE_CLASS}]+\z", ""
    )


def lstrip_unicode(s: Column | str) -> Column:
    """Remove leading Unicode whitespace."""
    return F.regexp_replace(_col(s), rf"\A[{UNICODE_SPACE_CLASS}]+", "")


def word_tokens(s: Column | str) -> Column:
    """Tokens under the Unicode rule: maximal runs of non-whitespace characters.

    TAB, U+00A0 and U+3000 separate tokens; an empty or whitespace-only line gives
    an empty array, never an empty token.
    """
    return F.array_remove(F.split(_col(s), f"[{UNICODE_SPACE_CLASS}]+"), "")


def split_tokens(s: Column | str) -> Column:
    """Tokens under the ASCII-split rule (Java's ``line.split("\\\\s+")``).

    Splits at runs of ASCII whitespace.  An empty line yields ``[""]``; a line that
    starts with whitespace and holds a non-whitespace character yields a first
    token ``""``; trailing whitespace and whitespace-only lines yield no empty
    token.  U+00A0 and U+3000 are ordinary characters.
    """
    s = _col(s)
    parts = F.split(s, f"[{ASCII_SPACE_CLASS}]+")
    has_word = s.rlike(f"[^{ASCII_SPACE_CLASS}]")
    kept = F.filter(parts, lambda w, i: (w != "") | ((i == 0) & has_word))
    return F.when(s == "", F.array(F.lit(""))).otherwise(kept)


def is_blank(s: Column | str) -> Column:
    """True when a line holds no token under the Unicode rule."""
    return ~_col(s).rlike(f"[^{UNICODE_SPACE_CLASS}]")
