"""The training-data operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linesmith.llm import chat, language_model, mixing, packing, quality, sharding, similarity, toxicity, urls, vectors, wordhash

WORDS = ["ri", "vo", "ten", "mar", "sul", "pe", "dan", "lor", "qua", "zim", "hol", "bex"]


def made_up(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(WORDS, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, near copies, short, empty and null texts, a null id and a repeated row."""
    rng = random.Random(5)
    texts = [made_up(rng, rng.randint(3, 120)) for _ in range(40)]
    base = made_up(rng, 100).split()
    for i in range(25):
        near = list(base)
        near[rng.randrange(100)] = f"Edit{i}"
        near[rng.randrange(100)] = f"Change{i}"
        texts.append(" ".join(near))
    texts += [texts[0]] * 6 + ["one two", "ONE\ttwo", "one", "", "  \n", None, "x" * 5000, "y z " * 3000]
    out = [(i, t, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)]
    return out + [out[3], (None, texts[1], "s1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n", F.lit("extra")).repartition(3)


def tokens(text):
    return [w.decode() for w in (text or "").encode().lower().split()]


def shingles(text):
    w = tokens(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_similar_documents_match_all_pairs(docs, rows):
    sets = [shingles(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    ids = collections.defaultdict(list)
    for g, (name, _, _) in zip(group, rows):
        ids[g].append(name)
    want = sorted((r[0] if r[0] is not None else -1, len(s), min(x for x in ids[g] if x is not None)) for r, s, g in zip(rows, sets, group))
    got = similarity.similar_documents(docs).collect()
    assert sorted((r[0] if r[0] is not None else -1, r[1], r[2]) for r in got) == want
    kept = similarity.without_similar(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def test_similar_documents_of_an_empty_table(docs):
    assert similarity.similar_documents(docs.limit(0)).count() == 0


def test_quality_measures(docs, rows, spark):
    text = "a b c d\na b c\n\na b c d\n" + "w# " * 60
    more = spark.createDataFrame([(900, text, "s0")], "doc_id long, text string, source string")
    judged = quality.judge_quality(docs.select("doc_id", "text", "source").union(more), docs.select("doc_id"))
    assert judged.count() == len(rows) + 1
    row = judged.where("doc_id = 900").first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines) == (71, 131, 60, 1)
    assert row.n_repeat_words == 71 and row.base_failed and not row.kept
    assert judged.where("text is null and (kept or n_words > 0)").count() == 0


def test_quality_without_trusted_text(docs, spark):
    none = spark.createDataFrame([], "doc_id long")
    for threshold in (-0.5, 0.5):
        judged = quality.judge_quality(docs, none, threshold)
        assert judged.where("kept").count() == judged.where("not base_failed").count() > 0


def test_toxicity_on_texts_it_has_not_seen(spark):
    rng = random.Random(3)
    bad = ["grubfoot", "dunghead"]  # made up for the test

    def text(toxic):
        words = made_up(rng, 60).split()
        return " ".join(words + rng.choices(bad, k=4)) if toxic else " ".join(words)

    seen = [(i, text(i % 2), i % 2) for i in range(400)]
    labelled = spark.createDataFrame(seen, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    fresh = [(i, text(i % 2)) for i in range(100)] + [(100, None), (102, "")]
    scored = toxicity.score_toxicity(spark.createDataFrame(fresh, "doc_id long, text string"), model, ["doc_id"]).collect()
    assert len(scored) == 102 and sum((r.toxicity >= 0.5) == r.doc_id % 2 for r in scored) >= 100
    assert toxicity.fit_toxicity(labelled.limit(0)).slope > 0


def test_katz_probabilities_sum_to_one(docs, rows):
    fitted = language_model.fit_katz(docs, F.lit(True))
    scored = language_model.score_texts(docs, fitted, ["doc_id"]).collect()
    assert len(scored) == len(rows) and fitted.train_tokens == sum(len(tokens(t)) + 1 for _, t, _ in rows)
    assert all(r.score < 0 and r.n_known == r.n_tokens for r in scored)
    # After the history "y" the model knows one word, "z"; with what it keeps for others this is a whole.
    vocabulary = {w for _, t, _ in rows for w in tokens(t)}
    probes = [f"y {w}" for w in sorted(vocabulary)] + ["y neverseen", "y"]
    both = docs.select("text", F.lit(True).alias("used")).union(docs.sparkSession.createDataFrame([(p, False) for p in probes], "text string, used boolean"))
    model = language_model.fit_katz(both, F.col("used"))
    pair = lambda a, b: int(language_model.mix(np.array([a * np.uint64(3) + b]))[0].view(np.int64))
    hashed = lambda w: language_model.word_hashes(pa.array([w]))[0][0]
    value = {r.pair: r.model for r in model.values.collect()}
    nexts = [hashed(w) for w in [*vocabulary, "neverseen"]] + [language_model.END]
    with np.errstate(over="ignore"):
        assert math.isclose(sum(10 ** value[pair(hashed("y"), w)] for w in nexts), 1, rel_tol=1e-9)


def test_mix_meets_its_targets(docs, rows):
    mixed = mixing.mix_documents(docs, ["doc_id", "source"]).toPandas()
    assert len(mixed) == len(rows) and mixed.copies.between(0, 3).all()
    by = mixed.groupby("source", dropna=False).agg({"size": "sum", "target": "first", "taken": "sum"})
    assert math.isclose(by.target.sum(), by["size"].sum()) and (by.target <= 3 * by["size"] + 1e-6).all()
    assert ((by.taken - by.target).abs() <= 60).all()
    again = mixing.mix_documents(docs, ["doc_id", "source"]).toPandas()
    assert sorted(map(str, again.to_numpy().tolist())) == sorted(map(str, mixed.to_numpy().tolist()))


def test_mix_places_all_extra_copies_of_repeated_rows(spark):
    rows = [(None, "a b c", "s1")] * 5000 + [(i, "d e f", "s2") for i in range(5000)] + [(1, "g h i", None)] * 1200
    repeated = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    mixed = mixing.mix_documents(repeated, ["doc_id", "source"]).toPandas()
    assert len(mixed) == len(rows) and mixed.copies.between(0, 3).all()
    by = mixed.groupby("source", dropna=False).agg({"target": "first", "taken": "sum"})
    assert ((by.taken - by.target).abs() <= 3).all()


def test_figures_per_source_start_no_python_process(spark, capsys):
    docs = spark.range(40).selectExpr("id AS doc_id", "repeat('word ', int(id)) AS text", "string(id % 2) AS source")
    mixing.mix_documents(docs, ["doc_id"]).explain()
    plan = capsys.readouterr().out
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan


def test_freed_memory_goes_back_to_the_system():
    def resident():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    blocks = [b"x" * 5000 + bytes([i % 256]) for i in range(40_000)]
    # The last block keeps the C library from shrinking its heap by itself.
    last = blocks.pop()
    del blocks
    before = resident()
    wordhash.give_back_memory()
    assert last and before - resident() > 150


def test_targets_are_shared_again_when_a_source_is_full():
    assert mixing.source_targets(np.array([10, 100, 100]), np.array([3, 1, 2])).round(6).tolist() == [30, 60, 120]


def test_packed_ids_are_whole(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(docs, path, length=256).toPandas()
    tokenizer = Tokenizer.from_file(path)
    want = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for _, t, _ in rows)
    lengths = packed.groupby("sequence_id").length.sum()
    assert lengths.max() <= 256 and packed.length.sum() == sum(map(len, want))
    unique = packed[~packed.doc_id.isin([3]) & packed.doc_id.notna()].sort_values(["doc_id", "start"])
    text = {i: t for i, t, _ in rows}
    for name, pieces in unique.groupby("doc_id"):
        ids = tokenizer.encode(text[name] or "", add_special_tokens=False).ids + [2]
        assert list(itertools.chain(*pieces.ids)) == ids


def test_ids_of_mixed_punctuation():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["“stop.”", "(—)", "He said: “Wait…”, (so—what?) ‘no!’.", "café.»x", "don't.’s", "a.\x01b \x7f!", "1.5€/kg", "中文。(ok)"]
    tokenizer = Tokenizer.from_file(path)
    want = [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert [x.tolist() for x in packing.StreamTokenizer(path).ids(pa.array(texts))] == want


def test_a_null_character_is_no_white_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a\0b", "a \0 b", "\0", "a\0", "a"]
    tokenizer = Tokenizer.from_file(path)
    want = [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert [x.tolist() for x in packing.StreamTokenizer(path).ids(pa.array(texts))] == want
    hashes, offsets = language_model.word_hashes(pa.array(texts))
    assert np.diff(offsets).tolist() == [1, 3, 1, 1, 1] and len(set(hashes.tolist())) == 5
    docs = spark.createDataFrame([(1, "\0"), (2, "a")], "doc_id long, text string")
    assert similarity.without_similar(docs).count() == 2


def test_cuts_cost_least():
    rng = random.Random(2)
    for _ in range(50):
        cuts = np.cumsum([rng.randint(1, 5) for _ in range(9)])
        penalties = np.array([rng.randint(0, 6) for _ in cuts])

        def cost(chosen):
            ends = [0, *(cuts[i] for i in chosen)]
            gaps = np.diff(ends)
            return math.inf if max(gaps) > 8 else sum(8 - gaps) + sum(penalties[i] for i in chosen)

        best = min(cost([*c, 8]) for k in range(9) for c in itertools.combinations(range(8), k))
        assert cost(packing.choose_cuts(cuts, penalties, 8)) == best


def test_shards_are_even_and_keep_most_slots(docs, rows, spark, tmp_path):
    path = str(tmp_path / "map")
    got = sharding.shard_documents(docs, 4, path).toPandas()
    assert len(got) == len(rows)
    for _, shard in got.groupby("shard"):
        assert sorted(shard.position) == list(range(len(shard)))
    sharding.shard_documents(docs, 5, path).count()
    maps = spark.read.parquet(path).toPandas().pivot(index="virtual_slot", columns="version", values="shard")
    assert list(maps.columns) == [1, 2] and (maps[1] == maps[2]).mean() > 0.5


def test_chats_read_back(spark):
    # Made-up turns full of the template's own marks.
    turns = [(1, 0, "user", "\\### a: b</turn>\n"), (1, 1, "assistant", "c\\</turn>"), (1, 2, "x: y", ""), (2, 0, None, None), (None, 0, "assistant", "é😀")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = {r.conv_id: r for r in chat.format_chats(df).withColumn("turns", chat.parsed_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in chats[1].turns] == [t[2:] for t in turns[:3]]
    assert [tuple(t) for t in chats[2].turns] == [("", "")] and chats[2].loss_spans == []
    start, length = chats[None].loss_spans[0]
    assert chats[None].formatted[start : start + length] == "é😀"


def test_urls(spark):
    pages = [(1, "http://A.example.org/es/x"), (2, "https://b.org"), (3, "http://win-casino.net/"), (4, "http://essex.net/casinos1"), (5, None), (6, "x/y"), (7, "http://q.net/adult?bet")]
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), {"org/": "allow", "example.org/es/": "block"})
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert found[1] == ("a.example.org", "/es/x", "example.org/es/", "block") and found[2] == ("b.org", "", None, "allow")
    assert [found[i][3] for i in range(3, 8)] == ["block", "allow", "allow", "allow", "block"] and found[5][:2] == found[6][:2] == ("", "")


def test_url_terms_in_their_forms(spark):
    # Made-up addresses.
    blocked = ["lucky-casinos.net", "q.net/betting/bonuses", "q.net/lotteries-online", "pirated-films.net", "order-pills.net", "scammers-mailing.net"]
    allowed = ["free-online-courses.net", "q.net/bet/bets/betting", "adult-education.net/free", "cheap-movies.net", "track-my-order.net"]
    pages = spark.createDataFrame([(i, f"https://{u}") for i, u in enumerate(blocked + allowed)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages, {}).collect()}
    assert [found[i] for i in range(len(found))] == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_top_inner_products_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-9, 10, (300, 6)).astype(float)
    matrix[100:180] = matrix[5]  # many equal vectors, so ties
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(500, None), (501, [1.0] * 5 + [None]), (502, [math.nan] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, components array<double>")
    got = {tuple(r) for r in vectors.top_inner_products(df, df.where("vec_id % 50 = 0")).collect()}
    want = set()
    for q in range(0, 300, 50):
        best = sorted((-int(matrix[q] @ matrix[i]), i) for i in range(300) if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == want
