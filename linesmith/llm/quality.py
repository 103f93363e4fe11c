"""Document quality rules: plain text measures, and likeness to trusted text.

Everything here is built from Spark's own expressions.  The likeness model counts
hashed n-grams, the last characters of every word, in trusted documents and in the
whole corpus.  A document's score is its mean log-likelihood ratio between the two
multinomials, so texts of any length compare.  Word endings tell prose from
tables, symbol noise and shouting in any language, and need no vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[ \t\n\x0B\f\r]+"
SYMBOLS = "#*$%&|<>"
#: N-grams are hashed into this many counters, so the model has a fixed size.
BUCKETS = 1 << 14
#: At most this many trusted documents are looked up in the corpus.
MAX_TRUSTED = 20_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more in the text."""

    def covered(windows: Column) -> Column:
        keyed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(k: Column) -> Column:
            same = lambda i, j: F.get(k, i)["h"].eqNullSafe(F.get(k, j)["h"])
            hits = F.filter(F.transform(k, lambda x, i: F.when(same(i, i - 1) | same(i, i + 1), x["i"])), F.isnotnull)
            return F.sort_array(hits)

        def total(s: Column) -> Column:
            gaps = F.transform(s, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - x, F.lit(3))))
            return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(let(keyed, starts), total))

    def windows(w: Column) -> Column:
        last = F.size(w) - 3
        each = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return F.when(last < 1, 0).otherwise(let(each, covered))

    return let(tokens, windows).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.trim(F.translate(x, "\t\x0b\x0c\r", "    ")) != "")
    hashed = F.transform(lines, lambda x: F.xxhash64(x))
    return let(hashed, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def endings(tokens: Column) -> Column:
    """The counter of each word's last three characters."""
    return F.transform(tokens, lambda w: F.pmod(F.xxhash64(F.right(w, F.lit(3))), F.lit(BUCKETS)).cast("int"))


def likeness_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``weights``: per counter, the log ratio of its share in trusted text to its share in all text.

    ``trusted`` holds doc_id values.  The corpus is counted whole; of the trusted
    ids at most :data:`MAX_TRUSTED` are used, those with the smallest hash, so they
    fit every task.  If ``docs`` holds no trusted text, every weight is 0.
    """
    some = trusted.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id")).limit(MAX_TRUSTED)
    marked = docs.select("doc_id", "text").join(F.broadcast(some.withColumn("trusted", F.lit(True))), "doc_id", "left")
    grams = marked.select("trusted", F.explode(endings(words(F.col("text")))).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("good"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    every = every.select("bucket", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "good")))
    rows = every.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "n", "good"))).alias("rows"), F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    share = lambda x, total: (x + F.lit(0.5)) / (total + F.lit(0.5 * BUCKETS))
    ratio = lambda x: F.when(F.col("good") > 0, F.log(share(x["good"], F.col("good")) / share(x["n"], F.col("n")))).otherwise(0.0)
    return rows.select(F.transform("rows", ratio).alias("weights"))


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = -0.5) -> DataFrame:
    """``docs`` (doc_id, text) with its measures and the verdict ``kept``.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, likeness,
    base_failed and kept; columns of these names in ``docs`` are replaced.  A text of
    under 50 words, or with over half of its words in repeated windows, fails; so
    does one whose likeness is under ``threshold``.  Without any trusted text in
    ``docs`` likeness is 0 and only the other rules decide.  Null and empty texts have no
    words and fail.  Every row gets its own verdict, copies included.
    """
    model = likeness_weights(docs, trusted).first()["weights"]
    if not any(model):
        threshold = min(threshold, 0.0)
    # A constant array, folded once per plan.
    weights = F.split(F.lit(",".join(map(repr, model))), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    score = lambda w, by: F.aggregate(endings(w), F.lit(0.0), lambda total, x: total + F.get(by, x))
    measures = let(
        words(F.col("text")),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_words(w).alias("n_repeat_words"),
            let(weights, lambda by: score(w, by) / F.greatest(F.size(w), F.lit(1))).alias("likeness"),
        ),
    )
    n_words, repeats, likeness = (F.col(f"_measures.{c}") for c in ("n_words", "n_repeat_words", "likeness"))
    failed = (n_words < 50) | (100 * repeats > 50 * n_words)
    return docs.withColumn("_measures", measures).withColumns(
        {
            "n_words": n_words,
            "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": repeated_lines(F.col("text")),
            "n_repeat_words": repeats,
            "likeness": likeness,
            "base_failed": failed,
            "kept": ~failed & (likeness >= threshold),
        }
    ).drop("_measures")
