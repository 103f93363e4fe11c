"""Grouping phrases into anagram groups.

Two dialects:

* **exact** — lines untouched, ASCII whitespace removed from the signature only,
  case-sensitive; empty lines join the ``""`` group without adding a member;
* **folded** — lines stripped of surrounding whitespace (empty ones dropped),
  signatures ignore case and spaces.

A group's members are joined into one string, repeats kept, so a very common
phrase makes one long row.  To keep the shuffle small the rows are first counted
per ``(signature, member)`` inside each task; the group then receives one row per
distinct member with its count, and repeats are expanded only when the final
string is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesmith.functions.signatures import exact_signature, folded_member, folded_signature


def anagram_signatures(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the case-sensitive ``signature`` to every line."""
    return lines.withColumn("signature", exact_signature(line))


def anagram_signatures_folded(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``member`` (the stripped line, may be empty) and its folded ``signature``."""
    return lines.withColumn("member", folded_member(line)).withColumn(
        "signature", folded_signature("member")
    )


def folded_members(lines: DataFrame, line: str = "line") -> DataFrame:
    """Non-empty folded members with their signature: ``member, signature``."""
    signed = anagram_signatures_folded(lines.select(line), line)
    return signed.where(F.col("member") != "").select("member", "signature")


def member_counts(members: DataFrame, member: str = "member") -> DataFrame:
    """``signature, member, n``: occurrences of every distinct member."""
    return members.groupBy("signature", member).agg(F.count(F.lit(1)).alias("n"))


def _join_members(counts: Column) -> Column:
    """Sorted ``struct(member, n)`` entries to ``'a, a, b'`` (repeats expanded)."""
    expanded = F.flatten(F.transform(counts, lambda e: F.array_repeat(e["member"], e["n"].cast("int"))))
    return F.array_join(expanded, ", ")


def group_members(counts: DataFrame) -> DataFrame:
    """``signature, members`` from :func:`member_counts` output.

    A member with a NULL value marks a group that exists but adds no member.
    """
    entries = F.sort_array(
        F.collect_list(F.when(F.col("member").isNotNull(), F.struct("member", "n")))
    )
    return counts.groupBy("signature").agg(_join_members(entries).alias("members"))


def anagram_groups(lines: DataFrame, line: str = "line") -> DataFrame:
    """``signature, members`` under the exact rule.

    Empty lines share the signature ``""`` with whitespace-only lines but add no
    member, so that group lists only the whitespace-only lines, or is empty.
    """
    signed = anagram_signatures(lines.select(line), line).select(
        F.when(F.col(line) != "", F.col(line)).alias("member"), "signature"
    )
    return group_members(member_counts(signed))


def anagram_groups_folded(lines: DataFrame, line: str = "line") -> DataFrame:
    """``signature, members`` under the folded rule, members as written."""
    return group_members(member_counts(folded_members(lines, line)))


def group_sizes(lines: DataFrame, line: str = "line") -> DataFrame:
    """``signature, distinct_members, occurrences`` under the folded rule."""
    counts = member_counts(folded_members(lines, line))
    return counts.groupBy("signature").agg(
        F.count(F.lit(1)).alias("distinct_members"), F.sum("n").cast("bigint").alias("occurrences")
    )


def largest_anagram_groups(lines: DataFrame, k: int = 20, line: str = "line") -> DataFrame:
    """``rank, signature, distinct_members, occurrences`` of the ``k`` largest folded groups."""
    order = [F.col("distinct_members").desc(), F.col("occurrences").desc(), F.col("signature")]
    top = group_sizes(lines, line).orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "signature",
        "distinct_members",
        "occurrences",
    )


def anagram_group_size_histogram(lines: DataFrame, line: str = "line") -> DataFrame:
    """``k, groups, lines``: folded groups by their number of distinct members."""
    sizes = group_sizes(lines, line)
    return sizes.groupBy(F.col("distinct_members").alias("k")).agg(
        F.count(F.lit(1)).alias("groups"), F.sum("occurrences").cast("bigint").alias("lines")
    )
