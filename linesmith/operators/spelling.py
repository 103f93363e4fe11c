"""Probable misspellings: words one typing slip away from a far more frequent word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.operators.words import words
from linesmith.session import reliable_checkpoint

#: Words of at least this many letters meet by an untouched end instead of by all ways to leave out a letter.
LONG = 32
END = LONG // 2 - 1


def letter_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """``word, n``: tokens made only of letters, lowercased and counted."""
    only = words(lines, line).where(F.col("word").rlike(r"\A\p{L}+\z"))
    return only.groupBy(F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def _meeting_points(word: str, reach: int) -> Column:
    """Keys of which two words one slip apart share at least one, if one side uses ``reach`` 1 and the other 0.

    A slip leaves equal words once a letter is taken out of one or both.  It touches at most two neighbouring letters,
    so of a long word it leaves the beginning or the end as it was; with the length this keeps such keys selective.
    """
    w, size = F.col(word), F.char_length(word)
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, size)))
    short = F.when(size <= LONG, F.array_append(without, w)).otherwise(F.array().cast("array<string>"))
    lengths = F.sequence(size - reach, size + reach)
    ends = [F.transform(lengths, lambda n: F.concat_ws(mark, n.cast("string"), part))
            for mark, part in (("<", F.left(w, F.lit(END))), (">", F.right(w, F.lit(END))))]
    long = F.when(size >= LONG, F.concat(*ends)).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(short, long))


def one_slip(a: str, b: str) -> Column:
    """True where one letter inserted, deleted or replaced, or two neighbours swapped, turns ``a`` into ``b``."""
    letters = F.arrays_zip(F.split(a, "").alias("a"), F.split(b, "").alias("b"))
    places = F.transform(letters, lambda x, i: F.struct(i.alias("i"), x["a"].alias("a"), x["b"].alias("b")))
    apart = F.filter(places, lambda x: x["a"] != x["b"])
    x, y = F.get(apart, F.lit(0)), F.get(apart, F.lit(1))
    swapped = (F.size(apart) == 2) & (y["i"] == x["i"] + 1) & (x["a"] == y["b"]) & (x["b"] == y["a"])
    same_length = F.char_length(a) == F.char_length(b)
    return (F.levenshtein(a, b, 1) == 1) | (same_length & F.coalesce(swapped, F.lit(False)))


def spelling_suggestions(counts: DataFrame, times: int = 10, min_letters: int = 4) -> DataFrame:
    """``word, n, suggestion, suggestion_n``: for each word the most frequent one a slip away, at least ``times`` as frequent.

    ``counts`` holds ``word, n``.  Ties go to the smaller word; words shorter than ``min_letters`` get no suggestion but
    may be one.  Words meet by shared keys, never all with all.
    """
    counts = reliable_checkpoint(counts)
    wanted = counts.where(F.char_length("word") >= min_letters).select("word", "n", F.explode(_meeting_points("word", 0)).alias("key"))
    offered = counts.where(F.col("n") >= times).select(F.col("word").alias("suggestion"), F.col("n").alias("suggestion_n"))
    offered = offered.select("*", F.explode(_meeting_points("suggestion", 1)).alias("key"))
    pairs = wanted.join(offered, "key").where(F.col("suggestion_n") >= times * F.col("n")).where(one_slip("word", "suggestion"))
    best = F.min(F.struct((-F.col("suggestion_n")).alias("less"), "suggestion")).alias("best")
    return pairs.groupBy("word", "n").agg(best).select("word", "n", "best.suggestion", (-F.col("best.less")).alias("suggestion_n"))
