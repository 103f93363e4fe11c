"""Words in their places: a search index, word pairs that belong together, and mentions of listed phrases."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.functions.text import word_tokens
from linesmith.session import reliable_checkpoint

# The functions below travel to the executors with the tasks, so this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The filter of phrase_mentions has 2 ** FILTER_BITS bits, 16 MB.
FILTER_BITS = 27
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIXER = np.uint64(0xC4CEB9FE1A85EC53)


def word_index(lines: DataFrame, position: str, line: str = "line", file: str = "file_path") -> DataFrame:
    """``word, file, offsets``: where each file holds each word, as the sorted distinct ``position`` values of its lines."""
    places = lines.select(file, position, F.explode(F.array_distinct(word_tokens(line))).alias("word"))
    return places.groupBy("word", file).agg(F.sort_array(F.collect_set(position)).alias("offsets"))


def pair_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """``first, second, n``: how often two words stand side by side in a line, in this order."""
    tokens = lines.select(word_tokens(line).alias("tokens"))
    before = F.slice("tokens", F.lit(1), F.greatest(F.size("tokens") - 1, F.lit(0)))
    after = F.slice("tokens", F.lit(2), F.size("tokens"))
    pairs = F.zip_with(before, after, lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return tokens.select(F.inline(pairs)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def collocations(lines: DataFrame, min_count: int = 5, min_score: float = 10.83, line: str = "line") -> DataFrame:
    """``first, second, n, score``: neighbouring words found together far more often than chance.

    The score is the log-likelihood ratio of the pair's 2 x 2 table; 10.83 stands for a significance of 0.1%.
    Pairs rarer than ``min_count`` still count in the totals.
    """
    counts = reliable_checkpoint(pair_counts(lines, line))
    total = F.lit(counts.select(F.sum("n")).first()[0] or 0).cast("double")
    firsts = counts.groupBy("first").agg(F.sum("n").cast("double").alias("starts"))
    seconds = counts.groupBy("second").agg(F.sum("n").cast("double").alias("ends"))
    pairs = counts.where(F.col("n") >= min_count).join(firsts, "first").join(seconds, "second")
    n, starts, ends = F.col("n"), F.col("starts"), F.col("ends")

    def cell(k: Column, row: Column, column: Column) -> Column:
        return F.when(k > 0, k * F.log(k * total / (row * column))).otherwise(0.0)

    score = 2 * (
        cell(n, starts, ends)
        + cell(starts - n, starts, total - ends)
        + cell(ends - n, total - starts, ends)
        + cell(total - starts - ends + n, total - starts, total - ends)
    )
    scored = pairs.where(n * total > starts * ends).select("first", "second", "n", score.alias("score"))
    return scored.where(F.col("score") >= min_score)


def _run_slots(hashes: np.ndarray):
    """A function of (starts, stops) that gives the filter slot of each run of words, from the words' ``hashes``."""
    powers, inverse = (np.cumprod(np.full(len(hashes), base, np.uint64)) for base in (BASE, BASE_INVERSE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    # The highest bits of a product depend on all bits of its factors.
    return lambda starts, stops: ((sums[stops] - sums[starts]) * inverse[starts] * MIXER) >> np.uint64(64 - FILTER_BITS)


def _word_hashes(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes in ``lists`` and where each list ends among them."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.cumsum(sizes, dtype=np.int64)


def _phrase_filter(listed: DataFrame) -> np.ndarray:
    """A bit per slot, set where a phrase of ``listed`` (tokens) falls; its size does not depend on their number."""

    def slots(batches):
        for batch in batches:
            hashes, stops = _word_hashes(batch.column(0))
            if len(hashes):
                found = _run_slots(hashes)(np.concatenate([[0], stops[:-1]]), stops)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["slot"])

    taken = listed.select(F.transform("tokens", lambda w: F.xxhash64(w))).mapInArrow(slots, "slot long")
    taken = taken.groupBy(F.expr("slot div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")).toArrow()
    table = np.zeros((1 << FILTER_BITS) // 64, np.int64)
    table[taken["at"].to_numpy()] = taken["bits"].to_numpy()
    return table.view(np.uint64)


def _folded(df: DataFrame, line: str, *keep: str) -> DataFrame:
    return df.select(*keep, F.transform(word_tokens(line), F.lower).alias("tokens"))


def likely_phrases(listed: DataFrame, texts: DataFrame, line: str = "line", file: str = "file_path") -> DataFrame:
    """``file, phrase``: the runs of words in ``texts`` that are in ``listed`` (tokens), and very few others.

    A run is looked up in a filter of fixed size, by a hash; its words are joined only if it passes.
    """
    # Distinct lengths are few: at most the square root of twice the words in all phrases.
    lengths = sorted(listed.agg(F.collect_set(F.size("tokens"))).first()[0])
    known = texts.sparkSession.sparkContext.broadcast(_phrase_filter(listed))

    def likely(batches):
        for batch in batches:
            hashes, stops = _word_hashes(batch.column(2))
            if not len(hashes):
                continue
            words, slots = batch.column(1).flatten(), _run_slots(hashes)
            rows = np.repeat(np.arange(len(stops)), np.diff(stops, prepend=0))
            starts = np.arange(len(hashes))
            for length in lengths:
                starts = starts[starts + length <= stops[rows[starts]]]
                slot = slots(starts, starts + length)
                at = starts[(known.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1]
                run = words.take(pa.array((at[:, None] + np.arange(length)).ravel()))
                run = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * length, pa.int32()), run)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows[at])), pc.binary_join(run, " ")], names=["file", "phrase"])

    rows = _folded(texts, line, file).select(file, "tokens", F.transform("tokens", lambda w: F.xxhash64(w)))
    return rows.mapInArrow(likely, f"file {texts.schema[file].dataType.simpleString()}, phrase string")


def phrase_mentions(phrases: DataFrame, texts: DataFrame, line: str = "line", file: str = "file_path") -> DataFrame:
    """``phrase, n, files``: how often each phrase occurs in ``texts`` as a run of words of one line, and in how many files.

    Letter case and spacing do not matter.  Mentions may overlap, and a phrase that is never found has zeros.  Runs that
    are no phrase are nearly all left out before the shuffle, and the join drops the rest.  Runs are counted per file before
    they meet the phrases, so neither a common phrase nor a common word gathers its occurrences in one task.
    """
    listed = reliable_checkpoint(_folded(phrases, line).where(F.size("tokens") > 0).distinct())
    found = likely_phrases(listed, texts, line, file).groupBy("phrase", "file").agg(F.count(F.lit(1)).alias("n"))
    mentions = listed.select(F.array_join("tokens", " ").alias("phrase")).join(found, "phrase", "left").groupBy("phrase")
    # There is one row per phrase and file, so non-null files are distinct.
    return mentions.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("file").alias("files"))
