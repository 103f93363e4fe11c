"""Reports over ``phrase_lines``: anagram signatures, groups and group statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linesmith.operators import anagrams as A
from linesmith.sources.tables import phrase_lines


def anagram_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``phrase_id, line, signature`` (case-sensitive signature)."""
    lines = phrase_lines(spark, tables_dir).select("phrase_id", "line")
    return A.anagram_signatures(lines)


def anagram_signatures_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``phrase_id, member, signature`` (case- and space-insensitive signature)."""
    lines = phrase_lines(spark, tables_dir).select("phrase_id", "line")
    return A.anagram_signatures_folded(lines).select("phrase_id", "member", "signature")


def anagram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``signature, members``: exact anagram groups, members as written."""
    return A.anagram_groups(phrase_lines(spark, tables_dir))


def anagram_groups_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``signature, members``: folded anagram groups, members stripped."""
    return A.anagram_groups_folded(phrase_lines(spark, tables_dir))


def largest_anagram_groups(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """``rank, signature, distinct_members, occurrences`` of the largest folded groups."""
    return A.largest_anagram_groups(phrase_lines(spark, tables_dir), k)


def anagram_group_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``k, groups, lines``: how many folded groups have ``k`` distinct members."""
    return A.anagram_group_size_histogram(phrase_lines(spark, tables_dir))


# DuckDB statements of what the reports above return, over views named like the
# tables.  The tests run them next to the Spark plans and compare the rows.
def anagram_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``signature, member, n``: every distinct phrase once, so a very common one stays a short row."""
    return A.member_counts(A.folded_members(phrase_lines(spark, tables_dir)))


_WS = r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

CLEAN_PHRASES_SQL = rf"""
clean AS (
  SELECT * REPLACE (regexp_replace(
      CASE WHEN byte_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
      '\r$', '') AS line)
  FROM phrase_lines WHERE line IS NOT NULL),
exact AS (SELECT phrase_id, line,
  array_to_string(list_sort(string_split(regexp_replace(line, '[\x{{9}}-\x{{d}}\x{{20}}]', '', 'g'), '')), '') AS signature
  FROM clean),
members AS (SELECT phrase_id, regexp_replace(line, '^[{_WS}]+|[{_WS}]+$', '', 'g') AS member FROM clean),
folded AS (SELECT phrase_id, member, regexp_replace(array_to_string(list_sort(string_split(
  lower(replace(member, ' ', '')), '')), ''), '^[{_WS}]+', '') AS signature FROM members),
sizes AS (SELECT signature, count(DISTINCT member)::BIGINT AS distinct_members, count(*)::BIGINT AS occurrences
  FROM folded WHERE member <> '' GROUP BY signature)"""

ANAGRAM_SIGNATURES_SQL = f"WITH {CLEAN_PHRASES_SQL} SELECT phrase_id, line, signature FROM exact"

ANAGRAM_SIGNATURES_FOLDED_SQL = f"WITH {CLEAN_PHRASES_SQL} SELECT phrase_id, member, signature FROM folded"

ANAGRAM_GROUPS_SQL = f"""WITH {CLEAN_PHRASES_SQL}
SELECT signature, coalesce(string_agg(CASE WHEN line <> '' THEN line END, ', ' ORDER BY line), '') AS members
FROM exact GROUP BY signature"""

ANAGRAM_GROUPS_FOLDED_SQL = f"""WITH {CLEAN_PHRASES_SQL}
SELECT signature, string_agg(member, ', ' ORDER BY member) AS members
FROM folded WHERE member <> '' GROUP BY signature"""

LARGEST_ANAGRAM_GROUPS_SQL = f"""WITH {CLEAN_PHRASES_SQL}
SELECT (row_number() OVER (ORDER BY distinct_members DESC, occurrences DESC, signature))::INT AS rank,
  signature, distinct_members, occurrences
FROM sizes ORDER BY rank LIMIT 20"""

ANAGRAM_GROUP_SIZE_HISTOGRAM_SQL = f"""WITH {CLEAN_PHRASES_SQL}
SELECT distinct_members AS k, count(*)::BIGINT AS groups, sum(occurrences)::BIGINT AS lines
FROM sizes GROUP BY distinct_members"""

ANAGRAM_MEMBER_COUNTS_SQL = f"""WITH {CLEAN_PHRASES_SQL}
SELECT signature, member, count(*)::BIGINT AS n FROM folded WHERE member <> '' GROUP BY signature, member"""
