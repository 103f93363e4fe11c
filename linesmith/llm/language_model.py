"""A Katz backoff language model over word pairs, and the log probability it gives whole texts.

Words are runs of characters other than ASCII white space, A-Z lower-cased; every text
closes with an end token.  Counts up to :data:`SMALL` are discounted by Good-Turing.  What that frees for a history goes to
the words never seen after it, in proportion to their single-word probabilities, with a
weight that makes each history's probabilities sum to exactly 1.  All unseen words together
are one more word of the vocabulary.

The counts and the model are tables keyed by word hashes and grow with the corpus.  Every
distinct word pair is evaluated once, first as a pair, then by backing off to its word; a text's
score is the sum over its pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.llm.storage import stored
from linesmith.llm.wordhash import mix, word_hashes

#: Counts above this are trusted as they are.
SMALL = 5
BEGIN, END = np.uint64(1), np.uint64(2)


@dataclass
class KatzModel:
    """``values`` (pair, model, base, known): log10 probabilities of every distinct word pair, and whether its word was in training."""

    values: DataFrame
    train_tokens: int


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(before, word) for all tokens, end tokens included, their pair hash, and the rows' offsets."""
    words, offsets = word_hashes(texts)
    words = np.insert(words, offsets[1:], END)
    offsets = offsets + np.arange(len(offsets))
    before = np.append(BEGIN, words[:-1])[: len(words)]
    before[offsets[:-1]] = BEGIN
    return before, words, mix(before * np.uint64(3) + words), offsets


def good_turing(counts: list[int]) -> list[float]:
    """Factors for counts 1 to :data:`SMALL`, from how many things have count 1, 2, ... up to one more.

    Where the estimate is not between 0 and 1, as in tiny corpora, absolute discounting takes its place.
    """
    ones, twos = counts[0], counts[1]
    absolute = [1 - (ones / (ones + 2 * twos) if ones else 0.0) / r * 0.999 for r in range(1, SMALL + 1)]
    if not all(counts):
        return absolute
    cut = (SMALL + 1) * counts[SMALL] / ones
    factors = [((r + 1) * counts[r] / (r * counts[r - 1]) - cut) / (1 - cut) if cut != 1 else 0 for r in range(1, SMALL + 1)]
    return factors if all(0 < f < 1 for f in factors) else absolute


def _discounted(df: DataFrame, n: str) -> Column:
    """``n`` after the discount that the counts in ``df`` call for."""
    row = df.agg(*(F.count_if(F.col(n) == r) for r in range(1, SMALL + 2))).first()
    out = F.col(n).cast("double")
    for r, factor in enumerate(good_turing(list(row)), 1):
        out = F.when(F.col(n) == r, F.lit(r * factor)).otherwise(out)
    return out


def fit_katz(docs: DataFrame, training: Column) -> KatzModel:
    """The model of the rows of ``docs`` (text) for which ``training`` holds, evaluated for the word pairs of all rows."""

    def count(batches):
        for batch in batches:
            before, words, keys, offsets = _pairs(batch.column(0))
            used = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(bool), np.diff(offsets))
            keys, first, back = np.unique(keys, return_index=True, return_inverse=True)
            n = np.bincount(back, weights=used, minlength=len(keys)).astype(np.int64)
            columns = [x.view(np.int64) for x in (keys, before[first], words[first])] + [n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["pair", "before", "word", "n"])

    rows = docs.select("text", F.coalesce(training, F.lit(False)).alias("used"))
    rows = rows.mapInArrow(count, "pair long, before long, word long, n long")
    pairs = stored(rows.groupBy("pair", "before", "word").agg(F.sum("n").alias("n")), "pair-counts")

    words = stored(pairs.groupBy("word").agg(F.sum("n").alias("count")), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    kept = _discounted(words, "count")
    seen = words.agg(F.coalesce(F.sum(kept), F.lit(0.0))).first()[0] / max(total, 1)
    unseen = max(1 - seen, 0.5 / (total + 1))
    single = F.when(F.col("count") > 0, kept * ((1 - unseen) / max(seen, 1e-300) / max(total, 1))).otherwise(unseen)
    base = (F.col("count") + 0.5) / (total + 0.5 * (distinct + 1))
    words = words.select("word", single.alias("single"), F.log10(base).alias("base"), (F.col("count") > 0).alias("known"))

    pairs = pairs.withColumn("kept", _discounted(pairs, "n")).join(words, "word")
    after = pairs.where("n > 0").groupBy("before")
    after = after.agg(F.sum("n").alias("total"), F.sum("kept").alias("kept_total"), F.sum("single").alias("single_total"))
    # Some probability is always left for words not seen after a history.
    left = F.greatest(1 - F.col("kept_total") / F.col("total"), 0.5 / (F.col("total") + 1))
    after = after.select(
        "before",
        ((1 - left) / F.col("kept_total")).alias("share"),
        (left / F.greatest(1 - F.col("single_total"), F.lit(1e-12))).alias("backoff"),
    )
    pairs = pairs.join(after, "before", "left")
    chance = F.when(F.col("n") > 0, F.col("kept") * F.col("share")).otherwise(F.coalesce("backoff", F.lit(1.0)) * F.col("single"))
    return KatzModel(stored(pairs.select("pair", F.log10(chance).alias("model"), "base", "known"), "katz"), total)


def score_texts(docs: DataFrame, model: KatzModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` with n_tokens, n_known, base_score and score of every whole text.

    ``docs`` are the rows the model was fitted with.  A null or empty text is its end token alone.
    """
    numbered = docs.select("text", F.monotonically_increasing_id().alias("row"), *keep)
    out = docs.select(F.lit(0).cast("long").alias("row"), *keep, *(F.lit(0).cast("long").alias(c) for c in ("pair", "n"))).schema

    def split(batches):
        for batch in batches:
            _, _, keys, offsets = _pairs(batch.column(0))
            found = [np.unique(keys[a:b], return_counts=True) for a, b in zip(offsets, offsets[1:])]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(k) for k, _ in found]))
            columns = [c.take(rows) for c in batch.columns[1:]]
            columns += [pa.array(np.concatenate([f[i] for f in found]).astype(np.int64)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=out.names)

    sums = [F.sum("n").alias("n_tokens"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("n_known")]
    sums += [F.sum(F.col("n") * F.col(c)).alias(name) for c, name in (("base", "base_score"), ("model", "score"))]
    return numbered.mapInArrow(split, out).join(model.values, "pair").groupBy("row", *keep).agg(*sums).drop("row")
