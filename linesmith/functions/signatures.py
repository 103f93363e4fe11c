"""Anagram signatures as column expressions.

A signature is a canonical form shared by all anagrams: the characters of a phrase
sorted by code point.  Spark's ``split(s, '')`` yields whole code points (a
character outside the Basic Multilingual Plane stays one element) and
``sort_array`` on strings compares UTF-8 bytes, which is code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linesmith.functions.text import ASCII_SPACE_CLASS, _col, lstrip_unicode, strip_unicode


def sorted_chars(s: Column | str) -> Column:
    """The characters of ``s`` sorted by code point and joined back into a string."""
    return F.array_join(F.sort_array(F.split(_col(s), "")), "")


def exact_signature(line: Column | str) -> Column:
    """Case-sensitive signature: ASCII whitespace removed, other characters sorted.

    Case, digits, punctuation, U+00A0 and emoji all count.
    """
    return sorted_chars(F.regexp_replace(_col(line), f"[{ASCII_SPACE_CLASS}]", ""))


def folded_member(line: Column | str) -> Column:
    """A phrase as a group member: surrounding Unicode whitespace removed."""
    return strip_unicode(line)


def folded_signature(member: Column | str) -> Column:
    """Case- and space-insensitive signature of an already stripped member.

    Every U+0020 is removed, the rest is lowercased with Unicode full case
    mapping, sorted by code point, and any whitespace that sorted to the front
    (an inner TAB, for example) is dropped.
    """
    no_spaces = F.translate(_col(member), " ", "")
    return lstrip_unicode(sorted_chars(F.lower(no_spaces)))


def folded_word_signature(word: Column | str) -> Column:
    """Signature of a single token: lowercased, characters sorted."""
    return sorted_chars(F.lower(_col(word)))
