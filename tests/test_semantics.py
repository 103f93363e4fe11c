"""Edge cases of each rule on small rows built here, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linesmith.functions.text import drop_bom_and_cr, split_tokens, word_tokens
from linesmith.operators import anagrams as A
from linesmith.operators import centering as C
from linesmith.operators import neighbors as N
from linesmith.operators import words as W
from linesmith.sources import vectors as V
from linesmith.sources.tallies import parse_tallies, tally_rejects


def lines_df(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "id long, line string")


@pytest.mark.parametrize(
    "line,split,words",
    [
        (" a  b ", ["", "a", "b"], ["a", "b"]),
        ("", [""], []),
        ("   ", [], []),
        ("a\tb", ["a", "b"], ["a", "b"]),
        ("a b", ["a b"], ["a", "b"]),
        ("Hi hi,", ["Hi", "hi,"], ["Hi", "hi,"]),
        ("x　y\u001cz", ["x　y\u001cz"], ["x", "y", "z"]),
        ("\temoji 😀 ok", ["", "emoji", "😀", "ok"], ["emoji", "😀", "ok"]),
    ],
)
def test_token_rules(spark, line, split, words):
    row = spark.createDataFrame([(line,)], "line string").select(
        split_tokens("line").alias("s"), word_tokens("line").alias("w")
    ).first()
    assert row["s"] == split and row["w"] == words


def test_bom_and_cr_only_at_their_places(spark):
    df = spark.createDataFrame(
        [("﻿a\r", 0), ("﻿b\r", 10), ("c\r\r", 0), ("d", 0)], "line string, off long"
    )
    got = [r[0] for r in df.select(drop_bom_and_cr("line", "off")).collect()]
    assert got == ["a", "﻿b", "c\r", "d"]


@pytest.mark.parametrize(
    "lines,exact,folded",
    [
        (["Cat", "act"], {"Cat": "Cat", "act": "act"}, {"act": "Cat, act"}),
        (["act", " tac ", "act"], {"act": " tac , act, act"}, {"act": "act, act, tac"}),
        (["c\tat", "act"], {"act": "act, c\tat"}, {"act": "act, c\tat"}),
        (["", ""], {"": ""}, {}),
        (["ab!", "ba"], {"!ab": "ab!", "ab": "ba"}, {"!ab": "ab!", "ab": "ba"}),
        (["  ", "", "x"], {"": "  ", "x": "x"}, {"x": "x"}),
    ],
)
def test_anagram_rules(spark, lines, exact, folded):
    df = lines_df(spark, lines)
    assert {r["signature"]: r["members"] for r in A.anagram_groups(df).collect()} == exact
    assert {r["signature"]: r["members"] for r in A.anagram_groups_folded(df).collect()} == folded


def test_anagram_signature_laws(spark):
    df = lines_df(spark, ["Listen Silent", "silent   listen", "LISTEN\tsilent ", "😀ab", "ba😀"])
    sigs = [r["signature"] for r in A.anagram_signatures_folded(df).orderBy("id").collect()]
    assert sigs[0] == sigs[1] == sigs[2]
    assert sigs[3] == sigs[4] == "ab😀"


# Dirty CSV rows; the query point is (2.0, 3.0), the saved means feature1 = 1.0, feature2 = 2.0.
DIRTY = ["A,1,2", "B,3,x", "C,5", "D,2,3,9", "E,4,3,", "", '"F,G",5,7', "H", ",2,4"]


def test_lenient_ranking_and_centering(spark):
    df = lines_df(spark, DIRTY)
    rows = V.load_vectors_lenient(df)
    dist = {r["label"]: r["distance"] for r in N.distance_to_point(rows).collect()}
    assert dist == {"A": 2 ** 0.5, "C": 3.0, "D": 0.0, "F,G": 5.0, "": 1.0}
    means = spark.createDataFrame([("feature1", 1.0), ("feature2", 2.0)], "feature string, mean double")
    kept = V.load_vectors_lenient(df, min_features=0, strip=False)
    centered = {r["label"]: r["features"] for r in C.center(kept, means, drop_missing=False).collect()}
    assert centered == {"A": [0.0, 0.0], "C": [4.0], "D": [1.0, 1.0, 9.0], "F,G": [4.0, 5.0], "H": [], "": [1.0, 2.0]}


def test_strict_prefix_centering(spark):
    df = lines_df(spark, DIRTY)
    means = spark.createDataFrame([("feature1", 1.0), ("feature2", 2.0)], "feature string, mean double")
    rows = C.center(C.strict_prefix_rows(df), means, drop_missing=True)
    got = [(r["label"], r["features"]) for r in rows.orderBy("id").collect()]
    assert got == [
        ("A", [0.0, 0.0]), ("B", [2.0]), ("C", [4.0]), ("D", [1.0, 1.0]), ("E", [3.0, 1.0]),
        ("", []), ('"F', []), ("H", []), ("", [1.0, 2.0]),
    ]


def test_strict_ingest_fails_on_bad_cell(spark):
    with pytest.raises(Exception, match="not a number"):
        V.load_vectors_strict(lines_df(spark, ["A,1,2", "B,3,x"])).collect()
    ok = V.load_vectors_strict(lines_df(spark, ["A,1,2", "D,2,3,9", "E,4,3,"])).collect()
    assert [r["features"] for r in ok] == [[1.0, 2.0], [2.0, 3.0, 9.0], [4.0, 3.0]]


def test_lenient_means_and_rejects(spark):
    df = lines_df(spark, DIRTY)
    means = {r["feature"]: r["mean"] for r in C.feature_means(V.unpivot_cells(df)).collect()}
    assert means["feature1"] == pytest.approx(22 / 7) and means["feature2"] == pytest.approx(3.8)
    assert means["feature3"] == 9.0
    with pytest.raises(Exception, match="not a number"):
        C.feature_means_strict(df).collect()
    rejects = {(r["line"], r["feature"], r["reason"]) for r in V.rejected_records(df).collect()}
    assert rejects == {
        ("B,3,x", "feature2", "bad_number"),
        ("E,4,3,", "feature3", "bad_number"),
        ("", None, "no_features"),
        ("H", None, "no_features"),
    }


@pytest.mark.parametrize("cell,value", [(" 2.5 ", 2.5), ("-0", -0.0), ("1.239e+01", 12.39), ("7", 7.0), ("inf", float("inf")), ("1d", None), ("1_0", None), ("n/a", None), ("", None), ("1.2.3", None), ("?", None), (".5", 0.5)])
def test_number_rule(spark, cell, value):
    from linesmith.functions.fields import parse_number

    got = spark.createDataFrame([(cell,)], "c string").select(parse_number("c").alias("v")).first()["v"]
    assert got == value


def test_tally_rules(spark):
    lines = ["a\t3", "a\t-1", "A\t2", "\t5", "x", "b\t12.0", "c\t1e3", "", "d\t", "e\t1\t2"]
    df = lines_df(spark, lines)
    totals = {r["word"]: r["n"] for r in W.merge_counts(parse_tallies(df)).collect()}
    assert totals == {"a": 2, "A": 2, "": 5}
    reasons = {r["line"]: r["reason"] for r in tally_rejects(df).collect()}
    assert reasons == {"x": "no_tab", "b\t12.0": "bad_count", "c\t1e3": "bad_count", "": "blank", "d\t": "bad_count", "e\t1\t2": "bad_count"}


def test_ranking_ties_by_label_and_monotone(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 0.5), ("d", 10.0), ("e", 2.0)], "label string, distance double")
    got = [(r["rank"], r["label"]) for r in N.rank_by_distance(df).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b"), (4, "e"), (5, "d")]


def test_word_counts_split_evenly(spark):
    df = lines_df(spark, ["a b a", "", "b\tc", "  a"])
    whole = {r["word"]: r["n"] for r in W.word_count(df).collect()}
    parts = W.merge_counts(W.word_count(df.where("id < 2")), W.word_count(df.where("id >= 2")))
    assert {r["word"]: r["n"] for r in parts.collect()} == whole == {"a": 3, "b": 2, "c": 1}


def test_nearest_neighbors_pipeline(spark):
    # The query point is (2.0, 3.0).
    df = lines_df(spark, ["fir,2,5", "elm,5,7", "yew,2.5,3", "ash,2,1"])
    for lenient in (False, True):
        got = [(r["label"], r["distance"]) for r in N.nearest_neighbors(df, lenient=lenient).collect()]
        assert [g[0] for g in got] == ["yew", "ash", "fir", "elm"]
    with pytest.raises(Exception, match="fewer features"):
        N.nearest_neighbors(lines_df(spark, ["A,1"]), lenient=False).collect()
    short = N.nearest_neighbors(lines_df(spark, ["C,5", "", "B,3,x"]), lenient=True).collect()
    assert [(r["label"], r["distance"]) for r in short] == [("C", 3.0)]


def test_mean_center_pipeline(spark):
    df = lines_df(spark, ["u,2,10,-1", "v,4,30,1", "w,9,20,0"])
    for lenient in (False, True):
        got = [(r["seq"], r["label"], r["features"]) for r in C.mean_center(df, ["id"], lenient=lenient).collect()]
        assert got == [
            (1, "u", [-3.0, -10.0, -1.0]),
            (2, "v", [-1.0, 10.0, 1.0]),
            (3, "w", [4.0, 0.0, 0.0]),
        ]


def brute_force_others(points: dict[int, list[float]], k: int) -> set[tuple]:
    out = set()
    for i, p in points.items():
        dists = sorted(
            (sum((a - b) * (a - b) for a, b in zip(p, q)) ** 0.5, j) for j, q in points.items() if j != i
        )
        for rank, (d, j) in enumerate(dists[:k], start=1):
            out.add((i, rank, j, float(f"{d:.12g}")))
    return out


def test_nearest_others_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    points = {i: [rng.gauss(0, 1) for _ in range(5)] for i in range(300)}
    points.update({1000 + i: [5.0, 5.0, 5.0, 5.0, 5.0] for i in range(6)})  # exact duplicates
    points[2000] = [1e9, -1e9, 0.0, 0.0, 3.0]  # an isolated extreme point
    rows = spark.createDataFrame([(i, v) for i, v in points.items()], "row_id long, features array<double>")
    got = {(r[0], r[1], r[2], float(f"{r[3]:.12g}")) for r in N.nearest_others(rows, 3).collect()}
    assert got == brute_force_others(points, 3)


def test_nearest_others_with_fewer_rows_than_k(spark):
    points = {1: [0.0, 0.0], 2: [3.0, 4.0]}
    rows = spark.createDataFrame([(i, v) for i, v in points.items()], "row_id long, features array<double>")
    got = {(r[0], r[1], r[2], r[3]) for r in N.nearest_others(rows, 3).collect()}
    assert got == {(1, 1, 2, 5.0), (2, 1, 1, 5.0)}


def test_tab_separated_rows_and_a_means_file_with_other_keys(spark):
    rows = ["u\t2\t10\t-1", "v\t4\t30\t1", "w\t9\t20\t0"]
    df = lines_df(spark, rows)
    # With commas as separator each line is a label only, and there is nothing to average.
    assert C.feature_means(V.unpivot_cells(df)).count() == 0
    tabbed = [(r["label"], r["features"]) for r in C.mean_center(df, ["id"], lenient=True, sep="\t").collect()]
    assert tabbed[0] == ("u", [-3.0, -10.0, -1.0]) and tabbed[-1] == ("w", [4.0, 0.0, 0.0])
    # Saved means keyed 0, 1, 2 match no feature name.
    legacy = spark.createDataFrame([("0", 5.0), ("1", 20.0), ("2", 0.0)], "feature string, mean double")
    strict = C.center(C.strict_prefix_rows(df, sep="\t"), legacy, drop_missing=True)
    assert [r["features"] for r in strict.collect()] == [[]] * 3
    kept = C.center(V.load_vectors_lenient(df, sep="\t"), legacy, drop_missing=False)
    assert [r["features"] for r in kept.orderBy("id").collect()][0] == [2.0, 10.0, -1.0]
    uncovered = {r["feature"]: r["n"] for r in C.features_without_mean(V.unpivot_cells(df, sep="\t"), legacy).collect()}
    assert uncovered == {"feature1": 3, "feature2": 3, "feature3": 3}


def test_nearest_others_with_a_tight_cluster_and_a_huge_value(spark):
    import random

    rng = random.Random(3)
    points = {i: [1.0 + rng.random() * 1e-6 for _ in range(5)] for i in range(60)}
    points[99] = [1e15, 1.0, 1.0, 1.0, 1.0]  # far beyond every other row
    rows = spark.createDataFrame([(i, v) for i, v in points.items()], "row_id long, features array<double>")
    got = {(r[0], r[1], r[2], float(f"{r[3]:.12g}")) for r in N.nearest_others(rows, 3).collect()}
    assert got == brute_force_others(points, 3)


def test_long_quoted_label_and_long_line(spark):
    label = "ab" * 10_000
    df = lines_df(spark, [f'"{label}",1', f'"{label}""{label}",2'])
    got = [r["label"] for r in V.load_vectors_lenient(df).orderBy("id").collect()]
    assert got == [label, f'{label}"{label}']
    lines = spark.createDataFrame([("s", "w " * 20_000), ("s", ""), ("s", None)], "source string, line string")
    assert tuple(W.line_token_stats(lines).first()) == ("s", 3, 1, 20_000, 1, 20_000)


def test_repeated_rows_count_each_time_in_word_frequency(spark):
    rows = [("f", 1, "b a b"), ("f", 1, "b a b"), ("g", 2, "B a"), ("h", 3, "  b ")]
    lines = spark.createDataFrame(rows, "file_path string, line_id long, line string")
    got = {tuple(r) for r in W.word_file_frequency(lines).collect()}
    assert got == {("a", 2, 3, 3), ("b", 2, 3, 5), ("B", 1, 1, 1)}
