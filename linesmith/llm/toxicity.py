"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

Both classes are modelled over words, backing off to ever shorter beginnings of a word, which
inflected forms have in common, and then to counts that the classes share.  Counts are Kneser-Ney continuation counts: after
how many different words something occurs, so a phrase copied many times counts once.
Rare expressions, and those that both classes use much alike, lie below the discount:
they get their probability from the shared counts and speak for neither class.  A text's
evidence is the difference of its two log-likelihoods per word; a logistic curve fitted
to labelled texts that the counts have not seen turns it into a score from 0 to 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.storage import stored
from linesmith.llm.wordhash import byte_table, mix, text_parts, word_hashes

#: Words are runs of letters: ASCII punctuation and digits separate them, too.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
#: First bytes of a word that the levels below whole words look at, shortest first.
OPENINGS = (4, 6, 8)
#: Training uses at most this many labelled rows of either class, those with the smallest hash.
MAX_ROWS = 8_000
#: Taken off toxic text's counts, in units of what chance may add; the rest is left to the shared counts.
DISCOUNT = 3.0
#: A count is toxic text's own only as far as it exceeds this many times the rate of ordinary text.
CONTRAST = 2.0


@dataclass
class ToxicityModel:
    """Probabilities of every level, from openings to words, as sorted hashes with a row (ordinary, toxic) each."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    unseen: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing) -> np.ndarray:
    known, values = table
    if not len(known):
        return np.tile(np.asarray(missing, float), (len(keys), 1))
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where((known[at] == keys)[:, None], values[at], missing)


def _levels(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes and row offsets of the words' openings and of the words themselves."""
    return [word_hashes(texts, LETTERS, opening) for opening in (*OPENINGS, None)]


def evidence(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Per text, its log-likelihood as toxic less that as ordinary text, per word; 0 without words."""
    *openings, words = _levels(texts)
    _, offsets = words
    distinct, first, back = np.unique(words[0], return_index=True, return_inverse=True)
    known = np.tile(model.unseen, (len(distinct), 1))
    for table, (hashes, _) in zip(model.levels, [*openings, words]):
        known = _find(table, hashes[first], known)
    ratio = np.log(known[:, 1] / known[:, 0])[back]
    sums = np.append(0.0, np.cumsum(ratio))
    return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def _own(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The share of all counts that each of ``counts`` (rows of ordinary, toxic) keeps after the discount."""
    expected = counts[:, ::-1] * (totals / totals[::-1])
    own = np.maximum(counts - DISCOUNT * np.sqrt(1 + expected) - CONTRAST * expected, 0) / totals
    # Toxic writing is made of ordinary words, too, so these are never ordinary text's own.
    return own * (0, 1)


def _continuations(sample: DataFrame) -> DataFrame:
    """(before, levels, ordinary, toxic): the distinct word pairs and the classes that have them."""
    levels = [f"level{i}" for i in range(len(OPENINGS) + 1)]

    def pairs(batches):
        for batch in text_parts(batches, 0):
            *openings, (words, offsets) = _levels(batch.column(0))
            before = np.append(np.uint64(0), words[:-1])[: len(words)]
            before[offsets[:-1][offsets[:-1] < len(words)]] = 0
            toxic = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(bool), np.diff(offsets))
            for label in (False, True):
                rows = np.flatnonzero(toxic == label)
                _, first = np.unique(mix(before[rows] * np.uint64(3) + words[rows]), return_index=True)
                rows = rows[first]
                columns = [pa.array(x[rows].view(np.int64)) for x in (before, *(o for o, _ in openings), words)]
                columns += [pa.array(np.full(len(rows), label == x)) for x in (False, True)]
                yield pa.RecordBatch.from_arrays(columns, names=["before", *levels, "ordinary", "toxic"])

    kinds = ", ".join(f"{x} long" for x in ["before", *levels]) + ", ordinary boolean, toxic boolean"
    rows = sample.select("text", "toxic").mapInArrow(pairs, kinds)
    return rows.groupBy("before", *levels).agg(F.max("ordinary").alias("ordinary"), F.max("toxic").alias("toxic"))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """A model of ``labelled`` (text, toxic 0/1): a bounded sample, see :func:`labelled_sample`.

    A fifth of the rows fits the logistic curve, the others the counts.
    """
    fold = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    pairs = stored(_continuations(labelled.where(~fold)), "pairs")
    counted = [F.count_if(c).alias(c) for c in ("ordinary", "toxic")]
    often = (F.col("ordinary") > DISCOUNT) | (F.col("toxic") > DISCOUNT)

    def table(*keys: str) -> tuple[np.ndarray, ...]:
        """The keys seen often enough to matter, sorted by the first, and their counts in both classes."""
        got = pairs.groupBy(*keys).agg(*counted).where(often).toArrow()
        hashes = [got[k].to_numpy().view(np.uint64) for k in keys]
        order = np.argsort(hashes[0])
        counts = np.stack([got[c].to_numpy() for c in ("ordinary", "toxic")], 1).astype(float)
        return *(h[order] for h in hashes), counts[order]

    total = np.maximum(np.array(pairs.agg(*counted).first(), float), 1)
    # What is not a class's own is shared, and follows the level below.
    levels: list[tuple[np.ndarray, np.ndarray]] = []
    below = None
    for i in range(len(OPENINGS) + 1):
        hashes, *start, n = table(*(f"level{j}" for j in (i, i - 1) if j >= 0))
        own = _own(n, total)
        shared = (n - own * total).sum(1)[:, None]
        rest = np.maximum(1 - own.sum(0), 1e-6)
        if below is None:
            unseen = rest / total.sum()
            lower = shared / total.sum()
        else:
            # What is in no table takes the probabilities of its level below, since only the ratio of the two classes counts.
            within = shared / np.maximum(_find(below, start[0], (np.inf,)), 1)
            lower = _find(levels[-1], start[0], unseen) * np.minimum(within, 1)
        levels.append((hashes, own + rest * lower))
        below = hashes, shared
    model = ToxicityModel(levels, unseen)
    model.slope, model.intercept = _logistic(scored_evidence(labelled.where(fold), model))
    return model


def scored_evidence(labelled: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Rows (evidence, toxic) of a bounded labelled sample."""

    def score(batches):
        for batch in text_parts(batches, 0):
            found = pa.array(evidence(model, batch.column(0)))
            yield pa.RecordBatch.from_arrays([found, batch.column(1)], names=["x", "y"])

    rows = labelled.select("text", F.col("toxic").cast("double"))
    got = rows.mapInArrow(score, "x double, y double").toArrow()
    return np.stack([got[c].to_numpy() for c in ("x", "y")], 1)


def _logistic(rows: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic regression; a flat curve at 0 without both classes."""
    if len(np.unique(rows[:, 1])) < 2:
        return 10.0, -1.0
    x, y = rows.T
    # Both classes count alike, so a score of one half lies where they meet.
    share = 1 / np.where(y == 1, (y == 1).sum(), (y == 0).sum())
    # Texts beyond the middle of their class say nothing about where the classes meet.
    x = np.clip(x, *sorted(np.median(x[y == label]) for label in (0, 1)))
    scale = x.std() or 1.0
    inputs = np.stack([x / scale, np.ones_like(x)], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        slope = inputs.T @ (share * (y - p)) - ridge * share.sum() * beta * (1, 0)
        bend = (inputs * (share * p * (1 - p))[:, None]).T @ inputs + ridge * share.sum() * np.diag([1, 1e-3])
        step = np.linalg.solve(bend, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return beta[0] / scale, beta[1]


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of equally many labelled documents per class, at most :data:`MAX_ROWS`.

    Equal classes lose equally much to the discount, so text that neither knows speaks for neither.
    Rows without an id or a label are left out.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    counts = dict(labels.groupBy("toxic").count().collect())
    rows = min(MAX_ROWS, *(counts.get(label, 0) for label in (0, 1)))
    some = [
        labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
        for label in (0, 1)
    ]
    return stored(docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id").drop("doc_id").dropDuplicates(["text"]), "labelled")


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` with ``toxicity`` from 0 to 1 for every whole text.

    Null and empty texts have no evidence and get the curve's value at 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    out = docs.select(*keep, F.lit(None).cast("double").alias("toxicity")).schema

    def score(batches):
        known = ToxicityModel(**shared.value)
        for batch in text_parts(batches, 0):
            found = evidence(known, batch.column(0)) * known.slope + known.intercept
            found = 1 / (1 + np.exp(-np.clip(found, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found)], names=out.names)

    return docs.select(F.col("text").alias("scored_text"), *keep).mapInArrow(score, out)
