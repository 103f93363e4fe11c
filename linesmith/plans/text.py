"""Reports over ``text_lines``: word counts, token streams, top words, line checks.

Each function takes a session and the folder holding the tables, and returns a
lazy DataFrame.  Tokens are maximal runs of non-whitespace characters (Unicode
White_Space and U+001C..U+001F separate them) unless the name says ``split``,
which uses the ASCII-whitespace rule of ``String.split``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.functions.text import drop_bom_and_cr, is_blank
from linesmith.operators import words as W
from linesmith.operators.ordering import sort_by_key
from linesmith.sources.tables import TEXT_LINES, read_table, tally_lines, text_lines
from linesmith.sources.tallies import parse_tallies, tally_rejects


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, line``: every non-NULL line as a text reader delivers it."""
    return text_lines(spark, tables_dir, for_parsing=False).select("line_id", "line")


def scan_lines_positioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ordinal, file_path, byte_offset, line_id, line`` with ordinals in file order."""
    from linesmith.operators.ordering import with_ordinal

    lines = text_lines(spark, tables_dir, for_parsing=False).select("file_path", "byte_offset", "line_id", "line")
    return with_ordinal(lines, ["file_path", "byte_offset", "line_id"])


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, pos, word`` by the Unicode whitespace rule."""
    lines = text_lines(spark, tables_dir).select("line_id", "line")
    return W.tokenize_words(lines).select("line_id", F.col("pos").cast("int"), "word")


def tokenize_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, pos, word`` by the ASCII-split rule."""
    lines = text_lines(spark, tables_dir).select("line_id", "line")
    return W.tokenize_split(lines).select("line_id", F.col("pos").cast("int"), "word")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n`` over every line."""
    return W.word_count(text_lines(spark, tables_dir))


def word_count_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n`` under the ASCII-split rule, the empty token included."""
    return W.word_count_split(text_lines(spark, tables_dir))


def sort_by_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ordinal, word, n``: word counts numbered in byte order of the word."""
    return sort_by_key(word_count(spark, tables_dir), "word").select("ordinal", "word", "n")


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``rank, word, n``: the ``k`` most frequent words."""
    return W.top_words(word_count(spark, tables_dir), k)


def word_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source, word, n``: counts per source collection (NULL sources together)."""
    return W.word_count_by(text_lines(spark, tables_dir), "source")


def top_words_by_source(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``source, rank, word, n``: the ``k`` most frequent words of each source."""
    return W.top_words_by(word_count_by_source(spark, tables_dir), "source", k)


def word_count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, word, n``: counts per UTC day of the file's modification time."""
    lines = text_lines(spark, tables_dir).where(F.col("file_time").isNotNull())
    lines = lines.withColumn("day", F.to_date("file_time"))
    return W.word_count_by(lines, "day")


def case_variant_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``folded, word, n`` for words that occur in several letter cases."""
    return W.case_variant_words(word_count(spark, tables_dir))


def repeated_lines(spark: SparkSession, tables_dir: str, min_rows: int = 5) -> DataFrame:
    """``line, n, files``: boilerplate lines found in at least ``min_rows`` rows."""
    return W.repeated_lines(text_lines(spark, tables_dir), min_rows)


def word_file_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, files, lines, n`` for every word."""
    return W.word_file_frequency(text_lines(spark, tables_dir))


def tokenizer_dialect_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n_split, n_words`` where the two token rules disagree."""
    return W.tokenizer_dialect_diff(text_lines(spark, tables_dir))


def word_anagram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``signature, words, n_words, n``: distinct words that are case-folded anagrams."""
    return W.word_anagram_groups(word_count(spark, tables_dir))


def line_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source, rows, blank, tokens, distinct_words, max_tokens`` per source."""
    raw = read_table(spark, tables_dir, TEXT_LINES)
    lines = raw.withColumn("line", F.when(F.col("line").isNotNull(), drop_bom_and_cr("line", "byte_offset")))
    return W.line_token_stats(lines, "source")


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """``scope, source, est_distinct``: HyperLogLog estimates per source and overall.

    One rollup computes the per-source and the overall sketch in the same pass;
    ``rsd`` 0.01 keeps estimates well inside 5%.
    """
    tokens = W.words(text_lines(spark, tables_dir), keep=("source",))
    est = tokens.rollup("source").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("est_distinct"),
        F.grouping_id().alias("_g"),
    )
    return est.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit("source")).alias("scope"),
        "source",
        "est_distinct",
    )


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """``word, est_n``: words holding at least ``share`` of all tokens.

    Counts are exact (combined per task before the shuffle), so they are within
    any tolerance; the total comes from a scalar subquery over the same counts.
    """
    counts = word_count(spark, tables_dir)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        "word", F.col("n").cast("double").alias("est_n")
    )


def _flag(condition):
    """1 when the condition holds, else 0 (a NULL line counts as not holding it)."""
    return F.coalesce(condition, F.lit(False)).cast("int")


def file_encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: ``lines`` (positions), ``null_lines``, ``crlf_lines``, ``blank_lines``,
    ``has_bom`` and ``copies`` (most rows sharing a position).

    Rows are first combined per ``(file_path, byte_offset)`` and then per file,
    both aggregations combining inside tasks, so a large file is not a hot spot.
    """
    raw = read_table(spark, tables_dir, TEXT_LINES).select("file_path", "byte_offset", "line")
    line = F.col("line")
    clean = drop_bom_and_cr(line, F.col("byte_offset"))
    per_pos = raw.groupBy("file_path", "byte_offset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(_flag(line.isNull())).alias("is_null"),
        F.max(_flag(line.endswith("\r"))).alias("is_crlf"),
        F.max(_flag(line.isNotNull() & is_blank(clean))).alias("is_blank"),
        F.max(_flag((F.col("byte_offset") == 0) & line.startswith("﻿"))).alias("bom"),
    )
    return per_pos.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("is_null").cast("bigint").alias("null_lines"),
        F.sum("is_crlf").cast("bigint").alias("crlf_lines"),
        F.sum("is_blank").cast("bigint").alias("blank_lines"),
        (F.max("bom") == 1).alias("has_bom"),
        F.max("rows").cast("bigint").alias("copies"),
    )


def dedupe_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of ``text_lines``, one row per ``(file_path, byte_offset)``.

    Keeps the earliest ingested copy, ties by the smallest ``line_id``.
    """
    from linesmith.operators.dedupe import keep_first

    raw = read_table(spark, tables_dir, TEXT_LINES)
    return keep_first(raw, ["file_path", "byte_offset"], ["ingested_at", "line_id"])


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n``: saved counts summed per word over every valid tally line."""
    tallies = parse_tallies(tally_lines(spark, tables_dir))
    return tallies.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def tally_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``tally_id, file_path, line_no, line, reason`` for unusable tally lines."""
    return tally_rejects(tally_lines(spark, tables_dir)).select(
        "tally_id", "file_path", "line_no", "line", "reason"
    )


def saved_counts_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n`` from valid tally records, each ``tally_id`` counted once."""
    from linesmith.operators.dedupe import keep_first

    records = keep_first(tally_lines(spark, tables_dir), ["tally_id"], ["file_path", "line_no"])
    tallies = parse_tallies(records)
    return tallies.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def word_count_merge_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n``: saved totals (each record once) plus fresh counts of ``text_lines``."""
    return W.merge_counts(saved_counts_once(spark, tables_dir), word_count(spark, tables_dir))


# DuckDB statements of what the reports above return, over views named like the
# tables.  The tests run them next to the Spark plans and compare the rows.
_WS = r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_ASCII = r"\x{9}-\x{d}\x{20}"

CLEAN_TEXT_LINES_SQL = rf"""
clean AS (
  SELECT * REPLACE (regexp_replace(
      CASE WHEN byte_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
      '\r$', '') AS line)
  FROM text_lines WHERE line IS NOT NULL),
tokens AS (SELECT *, unnest(regexp_extract_all(line, '[^{_WS}]+')) AS word FROM clean),
wc AS (SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word)"""

SPLIT_TOKENS_SQL = rf"""CASE WHEN line = '' OR regexp_matches(line, '^[{_ASCII}]+[^{_ASCII}]')
  THEN list_prepend('', regexp_extract_all(line, '[^{_ASCII}]+'))
  ELSE regexp_extract_all(line, '[^{_ASCII}]+') END"""

SCAN_LINES_SQL = f"WITH {CLEAN_TEXT_LINES_SQL} SELECT line_id, line FROM clean"

SCAN_LINES_POSITIONED_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL}
SELECT row_number() OVER (ORDER BY file_path, byte_offset, line_id) AS ordinal,
       file_path, byte_offset, line_id, line FROM clean"""

TOKENIZE_WORDS_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL},
arr AS (SELECT line_id, regexp_extract_all(line, '[^{_WS}]+') AS t FROM clean)
SELECT line_id, generate_subscripts(t, 1)::INT AS pos, unnest(t) AS word FROM arr"""

TOKENIZE_SPLIT_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL},
arr AS (SELECT line_id, {SPLIT_TOKENS_SQL} AS t FROM clean)
SELECT line_id, generate_subscripts(t, 1)::INT AS pos, unnest(t) AS word FROM arr"""

WORD_COUNT_SQL = f"WITH {CLEAN_TEXT_LINES_SQL} SELECT word, n FROM wc"

WORD_COUNT_SPLIT_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL},
st AS (SELECT unnest({SPLIT_TOKENS_SQL}) AS word FROM clean)
SELECT word, count(*)::BIGINT AS n FROM st GROUP BY word"""

SORT_BY_KEY_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL}
SELECT row_number() OVER (ORDER BY word) AS ordinal, word, n FROM wc"""

TOP_WORDS_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL}
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS rank, word, n FROM wc
ORDER BY n DESC, word LIMIT 100"""

WORD_COUNT_BY_SOURCE_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL}
SELECT source, word, count(*)::BIGINT AS n FROM tokens GROUP BY source, word"""

TOP_WORDS_BY_SOURCE_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL},
ws AS (SELECT source, word, count(*)::BIGINT AS n FROM tokens GROUP BY source, word)
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY n DESC, word))::INT AS rank, word, n
FROM ws QUALIFY rank <= 10"""

WORD_COUNT_BY_DAY_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL}
SELECT CAST(file_time AS DATE) AS day, word, count(*)::BIGINT AS n
FROM tokens WHERE file_time IS NOT NULL GROUP BY 1, 2"""

CASE_VARIANT_WORDS_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL}
SELECT lower(word) AS folded, word, n FROM wc
QUALIFY count(*) OVER (PARTITION BY lower(word)) > 1"""

REPEATED_LINES_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL},
s AS (SELECT regexp_replace(line, '^[{_WS}]+|[{_WS}]+$', '', 'g') AS line, file_path FROM clean)
SELECT line, count(*)::BIGINT AS n, count(DISTINCT file_path)::BIGINT AS files
FROM s WHERE line <> '' GROUP BY line HAVING count(*) >= 5"""

WORD_FILE_FREQUENCY_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL}
SELECT word, count(DISTINCT file_path)::BIGINT AS files, count(DISTINCT line_id)::BIGINT AS lines,
       count(*)::BIGINT AS n FROM tokens GROUP BY word"""

TOKENIZER_DIALECT_DIFF_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL},
st AS (SELECT unnest({SPLIT_TOKENS_SQL}) AS word FROM clean),
sc AS (SELECT word, count(*)::BIGINT AS n FROM st GROUP BY word)
SELECT coalesce(sc.word, wc.word) AS word, coalesce(sc.n, 0)::BIGINT AS n_split,
       coalesce(wc.n, 0)::BIGINT AS n_words
FROM sc FULL OUTER JOIN wc ON sc.word = wc.word
WHERE coalesce(sc.n, 0) <> coalesce(wc.n, 0)"""

WORD_ANAGRAM_GROUPS_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL},
sig AS (SELECT array_to_string(list_sort(string_split(lower(word), '')), '') AS signature, word, n FROM wc)
SELECT signature, string_agg(word, ', ' ORDER BY word) AS words, count(*)::BIGINT AS n_words,
       sum(n)::BIGINT AS n
FROM sig GROUP BY signature HAVING count(*) >= 2"""

LINE_TOKEN_STATS_SQL = rf"""WITH base AS (
  SELECT source, line, regexp_replace(
      CASE WHEN byte_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
      '\r$', '') AS cl
  FROM text_lines),
per AS (SELECT source, line, cl,
  CASE WHEN line IS NULL THEN 0 ELSE len(regexp_extract_all(cl, '[^{_WS}]+')) END AS ntok FROM base),
dw AS (SELECT source, count(DISTINCT w)::BIGINT AS d FROM
  (SELECT source, unnest(regexp_extract_all(cl, '[^{_WS}]+')) AS w FROM base WHERE line IS NOT NULL)
  GROUP BY source),
st AS (SELECT source, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE line IS NOT NULL AND ntok = 0)::BIGINT AS blank,
  sum(ntok)::BIGINT AS tokens, max(ntok)::BIGINT AS max_tokens FROM per GROUP BY source)
SELECT st.source, rows, blank, tokens, coalesce(d, 0)::BIGINT AS distinct_words, max_tokens
FROM st LEFT JOIN dw ON st.source IS NOT DISTINCT FROM dw.source"""

FILE_ENCODING_REPORT_SQL = rf"""WITH pos AS (
  SELECT file_path, byte_offset, count(*) AS rows,
    coalesce(bool_or(line IS NULL), false) AS is_null,
    coalesce(bool_or(ends_with(line, chr(13))), false) AS is_crlf,
    coalesce(bool_or(line IS NOT NULL AND NOT regexp_matches(regexp_replace(
      CASE WHEN byte_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
      '\r$', ''), '[^{_WS}]')), false) AS is_blank,
    coalesce(bool_or(byte_offset = 0 AND starts_with(line, chr(65279))), false) AS bom
  FROM text_lines GROUP BY file_path, byte_offset)
SELECT file_path, count(*)::BIGINT AS lines, count(*) FILTER (WHERE is_null)::BIGINT AS null_lines,
  count(*) FILTER (WHERE is_crlf)::BIGINT AS crlf_lines, count(*) FILTER (WHERE is_blank)::BIGINT AS blank_lines,
  bool_or(bom) AS has_bom, max(rows)::BIGINT AS copies
FROM pos GROUP BY file_path"""

DEDUPE_REDELIVERED_FILES_SQL = """SELECT * FROM text_lines
QUALIFY row_number() OVER (PARTITION BY file_path, byte_offset ORDER BY ingested_at, line_id) = 1"""

_TALLY = r"^([^\t]*)\t([+-]?[0-9]+)$"

MERGE_COUNTS_SQL = f"""SELECT regexp_extract(line, '{_TALLY}', 1) AS word,
  sum(CAST(regexp_extract(line, '{_TALLY}', 2) AS BIGINT))::BIGINT AS n
FROM tally_lines WHERE regexp_matches(line, '{_TALLY}') GROUP BY 1"""

TALLY_LINE_REJECTS_SQL = f"""SELECT tally_id, file_path, line_no, line,
  CASE WHEN line = '' THEN 'blank' WHEN NOT contains(line, chr(9)) THEN 'no_tab' ELSE 'bad_count' END AS reason
FROM tally_lines WHERE NOT regexp_matches(line, '{_TALLY}')"""

WORD_COUNT_MERGE_TOTALS_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL},
once AS (SELECT * FROM tally_lines QUALIFY row_number() OVER (PARTITION BY tally_id ORDER BY file_path, line_no) = 1),
saved AS (SELECT regexp_extract(line, '{_TALLY}', 1) AS word,
  sum(CAST(regexp_extract(line, '{_TALLY}', 2) AS BIGINT)) AS n
  FROM once WHERE regexp_matches(line, '{_TALLY}') GROUP BY 1)
SELECT word, sum(n)::BIGINT AS n FROM (SELECT * FROM saved UNION ALL SELECT * FROM wc) GROUP BY word"""
