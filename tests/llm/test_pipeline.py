"""The corpus pipeline over small tables that the test builds."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest

import corpus_pipeline
from linesmith.llm import similarity
from linesmith.llm.storage import stored

CLASHING = ["toxicity", "kept_row", "kept", "n_words", "size", "copies", "copy", "other_columns"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents with labels: originals, near copies, a null and an empty text."""
    rng, folder = random.Random(8), str(tmp_path_factory.mktemp("tables"))
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(900)]
    texts = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(60)]
    texts += [t + " more" for t in texts[:10]] + [None, ""]
    rows = [(i, t, "ab"[i % 2], *[f"{c}{i}" for c in CLASHING]) for i, t in enumerate(texts)]
    schema = ", ".join(["doc_id long", "text string", "source string", *(f"{c} string" for c in CLASHING)])
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, i % 2) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_other_columns(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    done = stage(spark, docs, tables)
    rows = done.collect()
    assert done.columns == docs.columns and rows
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING)
    assert stage(spark, docs.limit(0), tables).count() == 0


@pytest.mark.parametrize("few", [0, 32])
def test_classes_left_open_by_leaders(spark, monkeypatch, few):
    """Families around a shared text: members link in chains, but not all with the leader."""
    monkeypatch.setattr(similarity, "FEW", few)
    rng = random.Random(few + 5)
    texts = []
    for _ in range(6):
        text = [f"w{rng.randrange(10**6)}" for _ in range(120)]
        for _ in range(25):
            texts.append(" ".join(text))
            at = rng.randrange(100)
            text = text[:at] + [f"w{rng.randrange(10**6)}" for _ in range(3)] + text[at + rng.randrange(6) :]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    name = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = [new if n == old else n for n in name]
    assert {r.doc_id: r.component_id for r in similarity.similar_documents(docs).collect()} == dict(enumerate(name))


def test_only_texts_that_may_link_are_moved(spark, monkeypatch):
    """Made-up documents: pairs share half of their words, too few for a link, and two are near copies."""
    moved = []

    def noted(df, name):
        out = stored(df, name)
        if name == "texts":
            moved.append(out.count())
        return out

    monkeypatch.setattr(similarity, "stored", noted)
    texts = [" ".join([f"own{d}x{i}" for i in range(80)] + [f"shared{d % 15}x{i}" for i in range(80)]) for d in range(30)]
    texts.append(texts[0] + " more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(2, "doc_id")
    assert {r.doc_id: r.component_id for r in similarity.similar_documents(docs).collect()} == {**{i: i for i in range(30)}, 30: 0}
    assert sum(moved) == 2


def test_profiles_hold_few_copies_of_the_shingles():
    class Table:
        def mapInArrow(self, function, schema):
            return function

    texts = [" ".join(f"w{d % 300}x{i}" for i in range(900 + d // 300)) for d in range(600)]
    ids = pa.array(range(600))
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts)], names=["doc_id", "row_key", "text"])
    profile = similarity._profiles(Table(), 5)
    tracemalloc.start()
    profiles, repeated = profile([batch])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert profiles.num_rows == 600 and repeated.column(5).to_pylist() == [2] * 300 * 896
    assert peak < 6 * 8 * sum(profiles.column(2).to_pylist())
