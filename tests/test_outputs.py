"""Written text outputs read back: exact round trips of the reports they hold."""

from __future__ import annotations

import pytest

from linesmith.plans import anagrams as A
from linesmith.plans import outputs as O
from linesmith.plans import text as T
from linesmith.plans import vectors as V
from linesmith.sources import vectors as SV


def test_word_count_lines_round_trip(spark, sf001):
    lines = [r["line"] for r in O.write_key_values(spark, sf001).collect()]
    back = {l.rsplit("\t", 1)[0]: int(l.rsplit("\t", 1)[1]) for l in lines}
    assert back == {r["word"]: r["n"] for r in T.word_count(spark, sf001).collect()}
    assert len(back) == len(lines)


def test_anagram_group_lines_sorted_round_trip(spark, sf001):
    got = O.anagram_group_lines(spark, sf001).orderBy("ordinal").collect()
    keys = [r["line"].split("\t", 1)[0] for r in got]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert {tuple(r["line"].split("\t", 1)) for r in got} == {
        (r["signature"], r["members"]) for r in A.anagram_groups_folded(spark, sf001).collect()
    }


def test_distance_ranking_lines_in_rank_order(spark, sf001):
    got = [(r["rank"], r["line"]) for r in O.distance_ranking_lines(spark, sf001).orderBy("rank").collect()]
    want = [(r["rank"], f"{r['label']}\t{r['distance']}") for r in V.distance_ranking(spark, sf001).orderBy("rank").collect()]
    assert len(got) == len(want)
    assert [float(l.rsplit("\t", 1)[1]) for _, l in got] == [float(l.rsplit("\t", 1)[1]) for _, l in want]
    assert [l.rsplit("\t", 1)[0] for _, l in got] == [l.rsplit("\t", 1)[0] for _, l in want]


def test_feature_means_lines_refuse_existing_folder(spark, sf001, tmp_path):
    path = str(tmp_path / "means")
    lines = [r["line"] for r in O.feature_means_lines(spark, sf001, path).collect()]
    assert {l.split("\t")[0]: float(l.split("\t")[1]) for l in lines} == {
        r["feature"]: r["mean"] for r in V.feature_means(spark, sf001).collect()
    }
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        O.feature_means_lines(spark, sf001, path)


def test_vector_rows_read_back_exactly(spark, sf001):
    written = O.write_vector_rows(spark, sf001)
    parsed = SV.load_vectors_lenient(written, min_features=0, strip=False)
    got = {r["seq"]: (r["label"], r["features"]) for r in parsed.collect()}
    want = {r["seq"]: (r["label"], r["features"]) for r in V.mean_center(spark, sf001).collect()}
    assert got == want
