"""Removal of repeated passages against a count of all windows."""

import random
from collections import Counter

import pytest

from linesmith.llm import repeats
from linesmith.llm.repeats import repeated_in, without_repeats


def brute_force(texts, window):
    words = [(t or "").encode().split() for t in texts]
    starts = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + j for i in range(len(w) - window + 1) if starts[tuple(w[i : i + window])] > 1 for j in range(window)}
        out.append((b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)))
    return out


def corpus(seed):
    """Invented texts: copies with edits, passages that many share, loops of few words, and odd rows."""
    rng = random.Random(seed)
    def word():
        return f"w{rng.randrange(400)}"

    base = [[word() for _ in range(rng.randrange(300))] for _ in range(25)]
    shared = [word() for _ in range(60)]
    texts = []
    for i in range(120):
        text = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            text.insert(rng.randrange(len(text) + 1), word())
        if i % 3 == 0:
            at = rng.randrange(len(text) + 1)
            text[at:at] = shared[rng.randrange(10) : 60 - rng.randrange(10)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(text))
    loops = ["a " * 100, "a b c " * 50, "a b c " * 12, "b c " * 36, "x " * 34, "y " * 35, "z " * 36]
    return [*texts, *loops, None, "", " \n ", "one", texts[0], texts[0], " ".join(word() for _ in range(20_000))]


@pytest.mark.parametrize("most_pieces", [1024, 1])
def test_equals_a_count_of_all_windows(spark, monkeypatch, most_pieces):
    # With one piece a seed, all seeds with different pieces are crowded.
    monkeypatch.setattr(repeats, "MOST_PIECES", most_pieces)
    monkeypatch.setattr(repeats, "SHARD_WORDS", 500)
    texts = corpus(3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    found = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in without_repeats(docs, ["doc_id"]).collect()}
    assert found == dict(enumerate(brute_force(texts, 35)))


def test_passages_share_spans():
    a, b, c = (x.encode().split() for x in ("p q r s t u", "x q r s t y", "r s t u"))
    assert repeated_in([a, b, c], 3) == [[(1, 6)], [(1, 5)], [(0, 4)]]
    assert repeated_in([a, b, c], 5) == [[], [], []]
    assert repeated_in([], 3) == []


def test_equal_rows_null_ids_and_clashing_columns(spark):
    long = " ".join(map(str, range(50)))
    rows = [(1, long, "s", 7), (1, long, "s", 7), (None, "short text", None, None), (None, None, "t", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, row_key long")
    found = without_repeats(docs, ["doc_id", "spans", "row_key"]).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, "s", 7, "", 50, 50)] * 2 + [(None, None, None, "short text", 2, 0), (None, "t", 1, "", 0, 0)], key=str
    )


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(docs, ["doc_id"]).collect() == []
