"""Anagram reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from linesmith.plans import anagrams as A
from tests.conftest import assert_same_rows

CASES = [
    (A.anagram_signatures, A.ANAGRAM_SIGNATURES_SQL),
    (A.anagram_signatures_folded, A.ANAGRAM_SIGNATURES_FOLDED_SQL),
    (A.anagram_groups, A.ANAGRAM_GROUPS_SQL),
    (A.anagram_groups_folded, A.ANAGRAM_GROUPS_FOLDED_SQL),
    (A.anagram_member_counts, A.ANAGRAM_MEMBER_COUNTS_SQL),
    (A.largest_anagram_groups, A.LARGEST_ANAGRAM_GROUPS_SQL),
    (A.anagram_group_size_histogram, A.ANAGRAM_GROUP_SIZE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_oracle(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)
