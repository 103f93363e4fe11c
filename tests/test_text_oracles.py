"""Text reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from linesmith.plans import text as T
from tests.conftest import assert_same_rows

CASES = [
    (T.scan_lines, T.SCAN_LINES_SQL),
    (T.scan_lines_positioned, T.SCAN_LINES_POSITIONED_SQL),
    (T.tokenize_words, T.TOKENIZE_WORDS_SQL),
    (T.tokenize_split, T.TOKENIZE_SPLIT_SQL),
    (T.word_count, T.WORD_COUNT_SQL),
    (T.word_count_split, T.WORD_COUNT_SPLIT_SQL),
    (T.sort_by_key_report, T.SORT_BY_KEY_SQL),
    (T.top_words, T.TOP_WORDS_SQL),
    (T.word_count_by_source, T.WORD_COUNT_BY_SOURCE_SQL),
    (T.top_words_by_source, T.TOP_WORDS_BY_SOURCE_SQL),
    (T.word_count_by_day, T.WORD_COUNT_BY_DAY_SQL),
    (T.case_variant_words, T.CASE_VARIANT_WORDS_SQL),
    (T.repeated_lines, T.REPEATED_LINES_SQL),
    (T.word_file_frequency, T.WORD_FILE_FREQUENCY_SQL),
    (T.tokenizer_dialect_diff, T.TOKENIZER_DIALECT_DIFF_SQL),
    (T.word_anagram_groups, T.WORD_ANAGRAM_GROUPS_SQL),
    (T.line_token_stats, T.LINE_TOKEN_STATS_SQL),
    (T.file_encoding_report, T.FILE_ENCODING_REPORT_SQL),
    (T.dedupe_redelivered_files, T.DEDUPE_REDELIVERED_FILES_SQL),
    (T.merge_counts, T.MERGE_COUNTS_SQL),
    (T.tally_line_rejects, T.TALLY_LINE_REJECTS_SQL),
    (T.word_count_merge_totals, T.WORD_COUNT_MERGE_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_oracle(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)
