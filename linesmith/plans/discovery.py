"""Reports that find words in ``text_lines``: telling ones, misspelt ones, and where they stand together.

Each function takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linesmith.functions.text import UNICODE_SPACE_CLASS
from linesmith.operators import keywords, phrases, spelling
from linesmith.plans.anagrams import CLEAN_PHRASES_SQL
from linesmith.plans.text import CLEAN_TEXT_LINES_SQL
from linesmith.sources.tables import phrase_lines, text_lines


def file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``file_path, rank, word, n, score``: the words that set each text file apart from the others."""
    return keywords.file_keywords(text_lines(spark, tables_dir), k)


def phrase_anagrams_in_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``phrase, word, n``: words of the text files that are anagrams of a listed phrase."""
    return keywords.phrase_anagrams(phrase_lines(spark, tables_dir), text_lines(spark, tables_dir))


def word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, file_path, offsets``: the lines that hold a word, by file; redelivered lines add nothing."""
    return phrases.word_index(text_lines(spark, tables_dir), "byte_offset")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``first, second, n, score``: names and set phrases, found as neighbouring words that meet more often than chance."""
    return phrases.collocations(text_lines(spark, tables_dir))


def phrase_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``phrase, n, files``: how often the text files mention each listed phrase, and how many of them do."""
    return phrases.phrase_mentions(phrase_lines(spark, tables_dir), text_lines(spark, tables_dir))


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n, suggestion, suggestion_n``: words of the text files that look like a slip in a far more frequent one."""
    return spelling.spelling_suggestions(spelling.letter_words(text_lines(spark, tables_dir)))


# DuckDB statements of the same results, over views named like the tables.
FILE_KEYWORDS_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL},
counts AS (SELECT file_path, word, count(*)::BIGINT AS n FROM tokens GROUP BY file_path, word),
spread AS (SELECT word, count(*) AS holding FROM counts GROUP BY word),
scored AS (SELECT file_path, word, n, round(n * ln((SELECT count(DISTINCT file_path) FROM counts) / holding), 6) AS score
  FROM counts JOIN spread USING (word))
SELECT file_path, (row_number() OVER (PARTITION BY file_path ORDER BY score DESC, word))::INT AS rank, word, n, score
FROM scored QUALIFY rank <= 10"""

PHRASE_ANAGRAMS_IN_TEXT_SQL = f"""WITH
phrases AS (WITH {CLEAN_PHRASES_SQL} SELECT DISTINCT member AS phrase, signature FROM folded WHERE member <> ''),
words AS (WITH {CLEAN_TEXT_LINES_SQL} SELECT word, n, array_to_string(list_sort(string_split(lower(word), '')), '') AS signature FROM wc)
SELECT phrase, word, n FROM phrases JOIN words USING (signature) WHERE lower(replace(phrase, ' ', '')) <> lower(word)"""

WORD_INDEX_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL}
SELECT word, file_path, list_sort(list(DISTINCT byte_offset)) AS offsets FROM tokens GROUP BY word, file_path"""

COLLOCATIONS_SQL = f"""WITH {CLEAN_TEXT_LINES_SQL},
lists AS (SELECT regexp_extract_all(line, '[^{UNICODE_SPACE_CLASS}]+') AS t FROM clean),
pairs AS (SELECT unnest(t[:-2]) AS first, unnest(t[2:]) AS second FROM lists WHERE len(t) > 1),
counts AS (SELECT first, second, count(*)::DOUBLE AS k FROM pairs GROUP BY ALL),
tables AS (SELECT *, sum(k) OVER () AS total, sum(k) OVER (PARTITION BY first) AS r, sum(k) OVER (PARTITION BY second) AS c FROM counts),
cells AS (SELECT first, second, k, r, c, total, unnest([
    {{'o': k, 'e': r * c / total}}, {{'o': r - k, 'e': r * (total - c) / total}}, {{'o': c - k, 'e': (total - r) * c / total}},
    {{'o': total - r - c + k, 'e': (total - r) * (total - c) / total}}]) AS cell
  FROM tables WHERE k >= 5 AND k > r * c / total)
SELECT first, second, k::BIGINT AS n, 2 * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END) AS score
FROM cells GROUP BY first, second, k HAVING score >= 10.83"""
