"""Ranges, scales, labels and telling words: against DuckDB statements, sorted lists and plain formulas."""

from __future__ import annotations

import math
import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from linesmith.operators import keywords, scaling
from linesmith.operators.neighbors import fill_labels
from linesmith.operators.ranks import values_at_ranks
from linesmith.plans import discovery as D
from linesmith.plans import jobs
from linesmith.plans import preparation as P
from tests.conftest import assert_same_rows

CASES = [
    (P.feature_outliers, P.FEATURE_OUTLIERS_SQL),
    (P.standardize_features, P.STANDARDIZE_FEATURES_SQL),
    (P.fill_missing_labels, P.FILL_MISSING_LABELS_SQL),
    (P.vector_quarantine_report, P.VECTOR_QUARANTINE_REPORT_SQL),
    (D.file_keywords, D.FILE_KEYWORDS_SQL),
    (D.phrase_anagrams_in_text, D.PHRASE_ANAGRAMS_IN_TEXT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_oracle(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


def test_values_at_ranks_match_sorted_lists(spark):
    groups = {"a": [5.0] * 400 + [1.0, 9.0], "b": [float(i * 7 % 1000) for i in range(1000)], "c": [3.0], "d": [2.0, 1.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("a", None), ("e", None)]
    table = spark.createDataFrame(rows, "feature string, value double").repartition(7)
    parts = [(1, 4), (1, 2), (3, 4), (1, 1)]
    got = {r["feature"]: r["at"] for r in values_at_ranks(table, parts).collect()}
    assert got == {g: [sorted(v)[-(-len(v) * a // b) - 1] for a, b in parts] for g, v in groups.items()}


def test_outliers_with_infinite_nan_and_bad_cells(spark):
    lines = [f"x,{i},1,inf" for i in range(1, 9)] + ["x,100,1,nan", "x,-inf,1,x", "x,-9,1.5", "x", "", '"x,y",nan']
    table = spark.createDataFrame(list(enumerate(lines)), "row_id long, line string")
    got = {(r["row_id"], r["feature"], str(r["value"]), r["low"], r["high"]) for r in scaling.feature_outliers(table).collect()}
    # feature1 has ten finite cells; ranks 3 and 8 hold 2 and 7.  feature3 has no finite cell.
    first = [(8, "100.0"), (9, "-inf"), (13, "nan")]
    want = {(i, "feature1", v, -13.0, 22.0) for i, v in first} | {(10, "feature2", "1.5", 1.0, 1.0)}
    assert got == want | {(i, "feature3", "inf", None, None) for i in range(8)} | {(8, "feature3", "nan", None, None)}


def scales(spark, columns):
    cells = [(f"feature{i}", repr(v)) for i, column in enumerate(columns, 1) for v in column]
    found = scaling.feature_scales(spark.createDataFrame(cells, "feature string, cell string").repartition(5)).collect()
    return {r["feature"]: (r["mean"], r["deviation"]) for r in found}


@pytest.mark.parametrize("factor", [1.0, 2.0**-800, 2.0**900, 1e9])
def test_scaling_a_feature_changes_nothing(spark, factor):
    column = [(i * 37 % 101) * 1.25 + 1000 for i in range(300)] + [0.0, 1e-30]
    got = scales(spark, [[v * factor for v in column]])["feature1"]
    mean = sum(map(Fraction, column)) / len(column)
    deviation = math.sqrt(sum((Fraction(v) - mean) ** 2 for v in column) / len(column))
    assert got[0] == pytest.approx(float(mean) * factor, rel=1e-12)
    assert got[1] == pytest.approx(deviation * factor, rel=1e-12)


def test_scales_of_equal_extreme_and_broken_features(spark):
    top = 1.7e308
    got = scales(spark, [[0.1] * 7, [top, -top, top, -top], [1.0, float("inf")], [float("nan")], [0.0, 0.0]])
    assert got["feature1"] == (0.1, 0.0) and got["feature5"] == (0.0, 0.0)
    assert got["feature2"] == (0.0, pytest.approx(top))
    assert all(math.isnan(x) for f in ("feature3", "feature4") for x in got[f])

    table = spark.createDataFrame([("feature1", 1.0, 0.0), ("feature2", 0.0, top), ("feature4", math.nan, math.nan)], "feature string, mean double, deviation double")
    rows = spark.createDataFrame([([5.0, -top, 7.0, 1.0, 2.0],), ([],)], "features array<double>")
    got = [r["features"] for r in scaling.standardize(rows, table).collect()]
    assert [str(x) for x in got[0]] == ["0.0", "-1.0", "7.0", "nan", "2.0"] and got[1] == []


def write(path, lines):
    path.mkdir()
    (path / "rows.csv").write_text("\n".join(lines))
    return str(path)


def read(path):
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    return [line for p in parts for line in open(os.path.join(path, p), encoding="utf-8").read().splitlines()]


def test_saved_scales_apply_to_later_rows(spark, tmp_path):
    first, later = write(tmp_path / "in", ["a,1,10", "b,3,10", "", "c,x,10"]), write(tmp_path / "later", ["d,5,10,4"])
    scales_path, out = str(tmp_path / "scales"), str(tmp_path / "out")
    for _ in range(2):  # The second run replaces the first one's output.
        jobs.standardize_features_job(spark, first, scales_path, out)
    assert read(out) == ["a,-1.0,0.0", "b,1.0,0.0"]
    assert read(scales_path) == ["feature1\t2.0\t1.0", "feature2\t10.0\t0.0"]
    jobs.apply_scales_job(spark, later, scales_path, out)
    assert read(out) == ["d,3.0,0.0,4.0"]


def test_labels_are_filled_by_the_nearest_rows(spark, tmp_path):
    path = write(tmp_path / "in", ["a,0", "a,1", "b,2", ",0.4", ",1,1", "b,3", ",9", "b,8", "a,7", "c,8,8,8"])
    jobs.fill_missing_labels_job(spark, path, str(tmp_path / "out"), k=3)
    # 0.4 is nearest to a, a, b and 9 to b, a, b; no labelled row has two features.
    assert read(tmp_path / "out") == ["a,0.0", "a,1.0", "b,2.0", "a,0.4", ",1.0,1.0", "b,3.0", "b,9.0", "b,8.0", "a,7.0", "c,8.0,8.0,8.0"]
    none = spark.createDataFrame([(1, "", [1.0])], "row_id long, label string, features array<double>")
    assert [tuple(r) for r in fill_labels(none).collect()] == [(1, "", [1.0], False)]
    assert fill_labels(none.limit(0)).collect() == []


def test_keywords_with_ties_and_words_of_every_file(spark):
    lines = [("f1", "the cat the"), ("f1", "sat"), ("f2", "the dog"), ("f3", "the"), ("f4", "  "), ("f5", None)]
    table = spark.createDataFrame(lines, "file_path string, line string").where(F.col("line").isNotNull())
    got = [tuple(r) for r in keywords.file_keywords(table, 2).orderBy("file_path", "rank").collect()]
    rare = round(math.log(3), 6)
    assert got == [("f1", 1, "cat", 1, rare), ("f1", 2, "sat", 1, rare), ("f2", 1, "dog", 1, rare), ("f2", 2, "the", 1, 0.0), ("f3", 1, "the", 1, 0.0)]


def test_phrases_with_many_shuffled_variants(spark):
    phrases = spark.createDataFrame([(p,) for p in [" Dirty room ", "dirty ROOM", "dormitory", "odd", "", " ", "a b"]], "line string")
    texts = spark.createDataFrame([("Dormitory dormitory dirtyroom",), ("ba ab do",)], "line string")
    got = {tuple(r) for r in keywords.phrase_anagrams(phrases, texts).collect()}
    assert got == {
        ("Dirty room", "Dormitory", 1), ("Dirty room", "dormitory", 1), ("dirty ROOM", "Dormitory", 1), ("dirty ROOM", "dormitory", 1),
        ("dormitory", "dirtyroom", 1), ("a b", "ba", 1),
    }
