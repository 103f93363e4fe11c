"""Index, word pairs, mentions, spelling and row structure: against DuckDB statements, plain loops and NumPy."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linesmith.operators import phrases, spelling, structure
from linesmith.plans import discovery as D
from linesmith.plans import jobs
from linesmith.plans import structure as R
from linesmith.sources.tables import phrase_lines, text_lines
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("query,sql", [(D.word_index, D.WORD_INDEX_SQL), (D.collocations, D.COLLOCATIONS_SQL)], ids=["word_index", "collocations"])
def test_matches_oracle(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


def test_index_is_looked_up_by_word(spark, sf0001, tmp_path):
    path = str(tmp_path / "index")
    for _ in range(2):  # The second run replaces the first one's output.
        jobs.word_index_job(spark, sf0001, path)
    index = D.word_index(spark, sf0001)
    word = index.agg(F.max("word")).first()[0]
    found = jobs.find_word(spark, path, word)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, index.where(F.col("word") == word).collect()))
    assert "PushedFilters: [IsNotNull(word), EqualTo(word" in found._jdf.queryExecution().toString()


def test_mentions_match_a_plain_search(spark, sf0001):
    wanted = {tuple(w.lower() for w in r["line"].split()) for r in phrase_lines(spark, sf0001).collect()} - {()}
    n, files = Counter(), defaultdict(set)
    lengths = {len(p) for p in wanted}
    for r in text_lines(spark, sf0001).collect():
        tokens = [w.lower() for w in r["line"].split()]
        for run in (tuple(tokens[i : i + k]) for k in lengths for i in range(len(tokens) - k + 1)):
            if run in wanted:
                n[run] += 1
                files[run].add(r["file_path"])
    got = {r["phrase"]: (r["n"], r["files"]) for r in D.phrase_mentions(spark, sf0001).collect()}
    assert got == {" ".join(p): (n[p], len(files[p])) for p in wanted}


def test_overlapping_and_missing_mentions(spark):
    listed = spark.createDataFrame([(p,) for p in ["A a", " a  A ", "a", "b c d", "", "e"]], "line string")
    texts = spark.createDataFrame([("f", "a a A"), ("f", "a a A"), ("g", "b c"), ("g", "d a"), (None, "e")], "file_path string, line string")
    got = {tuple(r) for r in phrases.phrase_mentions(listed, texts).collect()}
    assert got == {("a a", 4, 1), ("a", 7, 2), ("b c d", 0, 0), ("e", 1, 0)}
    assert phrases.phrase_mentions(listed.limit(0), texts).collect() == []
    assert {r["n"] for r in phrases.phrase_mentions(listed, texts.limit(0)).collect()} == {0}
    assert phrases.collocations(texts.limit(0)).collect() == []


def test_runs_that_are_no_phrase_are_left_out_early(spark, monkeypatch):
    listed = spark.createDataFrame([(["w1", "w2"],), (["w7"],)], "tokens array<string>")
    texts = spark.createDataFrame([("f", " ".join(f"w{i}" for i in range(500)))], "file_path string, line string")
    assert sorted(map(tuple, phrases.likely_phrases(listed, texts).collect())) == [("f", "w1 w2"), ("f", "w7")]
    # With a crowded filter more runs pass, and the counts stay exact.
    monkeypatch.setattr(phrases, "FILTER_BITS", 6)
    lines = spark.createDataFrame([("W1  w2",), ("w7",), ("w2 w1",)], "line string")
    assert {tuple(r) for r in phrases.phrase_mentions(lines, texts).collect()} == {("w1 w2", 1, 1), ("w7", 1, 1), ("w2 w1", 0, 0)}


def slips(word, letters):
    """All strings one slip away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    out |= {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (out | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}) - {word}


def suggested(counts):
    letters, out = set("".join(counts)), set()
    for word, n in counts.items():
        near = [(-counts[s], s) for s in slips(word, letters) if counts.get(s, 0) >= 10 * n] if len(word) > 3 else []
        if near:
            out.add((word, n, min(near)[1], -min(near)[0]))
    return out


def test_suggestions_match_a_plain_search(spark, sf0001):
    counts = Counter(w.lower() for r in text_lines(spark, sf0001).collect() for w in r["line"].split() if w.isalpha())
    assert {tuple(r) for r in D.spelling_suggestions(spark, sf0001).collect()} == suggested(counts)


def test_slips_in_short_and_very_long_words(spark):
    counts = {"tree": 2, "three": 30, "tre": 30, "ether": 3, "there": 40, "\U00010428\U00010429ab": 1, "\U00010429\U00010428ab": 10}
    for size in range(29, 36):
        word = "".join(chr(97 + (i * i + size * i) % 23) for i in range(size)) + "é"
        counts[word] = 1000 * size
        # One slip at every place, each found once.
        for i in range(size):
            counts |= {word[:i] + word[i + 1 :]: 1, word[:i] + "z" + word[i:]: 2, word[:i] + "y" + word[i + 1 :]: 3}
            if word[i] != word[i + 1]:
                counts[word[:i] + word[i + 1] + word[i] + word[i + 2 :]] = 4
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = suggested(counts)
    assert len(want) > 700
    assert {tuple(r) for r in spelling.spelling_suggestions(table).collect()} == want


def test_components_match_numpy(spark, sf001, tmp_path):
    rows = R.usual_rows(spark, sf001)
    x = np.array([r["features"] for r in rows.collect()])
    table = R.principal_components(spark, sf001).collect()
    weights = np.array([r["weight"] for r in table]).reshape(5, 5)
    variances = np.array([r["variance"] for r in table[::5]])
    assert weights @ weights.T == pytest.approx(np.eye(5), abs=1e-9)
    assert np.cov((x @ weights.T).T, bias=True) == pytest.approx(np.diag(variances), abs=1e-6 * variances[0])
    assert list(variances) == sorted(variances, reverse=True) and sum(r["share"] for r in table[::5]) == pytest.approx(1)
    assert all(max(w, key=abs) > 0 for w in weights)

    saved, out = str(tmp_path / "saved"), str(tmp_path / "out")
    jobs.principal_components_job(spark, sf001, saved, out)
    got = {r["row_id"]: (r["component1"], r["component2"]) for r in spark.read.parquet(out).collect()}
    centred = (x - x.mean(axis=0)) @ weights[:2].T
    assert got == {r["row_id"]: pytest.approx(tuple(c), abs=1e-6) for r, c in zip(rows.collect(), centred)}
    assert structure.principal_components(rows.limit(0), 5).table(spark).collect() == []


def test_clusters_match_plain_rounds(spark, sf0001, tmp_path):
    rows = R.usual_rows(spark, sf0001).collect()
    x = np.array([r["features"] for r in rows])
    _, centers, names = R.clustered(spark, sf0001, rounds=0)
    for _ in range(20):
        near = np.array([min(range(len(centers)), key=lambda c: (((v - centers[c]) ** 2).sum(), c)) for v in x])
        centers = np.array([x[near == c].mean(axis=0) if (near == c).any() else centers[c] for c in range(len(centers))])
    near = [min(range(len(centers)), key=lambda c: (((v - centers[c]) ** 2).sum(), c)) for v in x]
    got = {(r["cluster"], r["feature"]): (r["center"], r["n"]) for r in R.cluster_rows(spark, sf0001).collect()}
    assert got == {(names[c], f"feature{f + 1}"): (pytest.approx(centers[c][f]), near.count(c)) for c in range(len(names)) for f in range(5)}
    jobs.cluster_rows_job(spark, sf0001, str(tmp_path / "out"))
    written = {tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert written == {(r["row_id"], names[c]) for r, c in zip(rows, near)}


def test_centers_with_ties_and_without_rows(spark):
    rows = spark.createDataFrame([(1, [0.0]), (2, [2.0]), (3, [1.0])], "row_id long, features array<double>")
    starts = np.array([[0.0], [2.0], [2.0], [99.0]])
    assert structure.k_means(rows, starts, 1).tolist() == [[0.5], [2.0], [2.0], [99.0]]
    assert structure.k_means(rows.limit(0), starts).tolist() == starts.tolist()
    assert structure.assign_clusters(rows, np.empty((0, 1)), []).collect() == []
