"""Word counting and the reports built on it.

Every function takes a DataFrame of cleaned lines (column ``line`` plus whatever
provenance columns the report needs) and returns a lazy DataFrame.  Counting is
``explode`` followed by ``groupBy().count()``: Spark combines counts inside each
map task before the shuffle, so a very frequent word (``.`` leads the power law)
costs one row per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesmith.functions.signatures import folded_word_signature
from linesmith.functions.text import split_tokens, word_tokens


def tokenize_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per token under the Unicode rule: input columns, ``pos`` (1-based), ``word``."""
    return lines.select("*", F.posexplode(word_tokens(line)).alias("pos", "word")).withColumn(
        "pos", F.col("pos") + 1
    )


def tokenize_split(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per token under the ASCII-split rule (may yield an empty first token)."""
    return lines.select("*", F.posexplode(split_tokens(line)).alias("pos", "word")).withColumn(
        "pos", F.col("pos") + 1
    )


def words(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """The Unicode-rule tokens as a ``word`` column, with columns ``keep`` carried."""
    return lines.select(*keep, F.explode(word_tokens(line)).alias("word"))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """``word, n``: occurrences of every token, case and punctuation kept."""
    return words(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_split(lines: DataFrame, line: str = "line") -> DataFrame:
    """``word, n`` under the ASCII-split rule, the empty token included."""
    tokens = lines.select(F.explode(split_tokens(line)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def merge_counts(*counts: DataFrame) -> DataFrame:
    """Sum partial ``word, n`` tables per word."""
    merged = counts[0].select("word", "n")
    for c in counts[1:]:
        merged = merged.unionByName(c.select("word", "n"))
    return merged.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def word_count_by(lines: DataFrame, key: str, line: str = "line") -> DataFrame:
    """``key, word, n``: counts per group (a NULL key forms its own group)."""
    return words(lines, line, (key,)).groupBy(key, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``rank, word, n``: the ``k`` most frequent words, ties by word.

    ``orderBy().limit()`` plans as a per-task top-k followed by one merge of at
    most ``k`` rows per task, so no full sort happens.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word")).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("word"))
    # At most k rows reach this window.
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "n")


def top_words_by(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """``key, rank, word, n``: the ``k`` most frequent words of every group.

    The rank filter plans as a window group limit, which keeps only ``k`` rows
    per group in each task before the shuffle, so a large group does not move.
    """
    order = Window.partitionBy(key).orderBy(F.col("n").desc(), F.col("word"))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(key, "rank", "word", "n")


def case_variant_words(counts: DataFrame) -> DataFrame:
    """``folded, word, n`` for words whose lowercase form has several spellings."""
    folded = counts.withColumn("folded", F.lower("word"))
    per_form = Window.partitionBy("folded")
    # Groups hold distinct spellings of one word, not its occurrences.
    variants = folded.withColumn("_spellings", F.count(F.lit(1)).over(per_form))
    return variants.where(F.col("_spellings") > 1).select("folded", "word", "n")


def repeated_lines(lines: DataFrame, min_rows: int = 5, line: str = "line", file_col: str = "file_path") -> DataFrame:
    """``line, n, files``: non-blank lines (compared stripped) in at least ``min_rows`` rows."""
    from linesmith.functions.text import strip_unicode

    stripped = lines.select(strip_unicode(line).alias("line"), F.col(file_col).alias("_file"))
    stripped = stripped.where(F.col("line") != "")
    per_file = stripped.groupBy("line", "_file").agg(F.count(F.lit(1)).alias("n"))
    agg = per_file.groupBy("line").agg(F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("files"))
    return agg.where(F.col("n") >= min_rows)


def word_file_frequency(lines: DataFrame, line: str = "line", file_col: str = "file_path") -> DataFrame:
    """``word, files, lines, n``: in how many files and rows a word occurs, and how often.

    A word's first place in a row is marked while the row is at hand, so rows need no
    aggregation of their own.  The two levels left (file, word) are combined inside the
    map tasks, and a word present everywhere never concentrates raw tokens.
    """
    marked = lambda ws: F.transform(ws, lambda w, i: F.struct(w.alias("word"), (~w.eqNullSafe(F.get(ws, i - 1))).alias("_first")))
    # Equal words are neighbours once sorted; the words are bound to a name, so a line is not tokenized again per token.
    tokens = F.transform(F.array(F.sort_array(word_tokens(line))), marked)[0]
    per_file = lines.select(file_col, F.inline(tokens)).groupBy("word", file_col).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_first").alias("lines")
    )
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("n").cast("bigint").alias("n"),
    )


def tokenizer_dialect_diff(lines: DataFrame, line: str = "line") -> DataFrame:
    """``word, n_split, n_words`` for tokens whose counts differ between the two rules.

    Both token lists come from one scan and meet in one aggregation.
    """
    tagged = F.concat(
        F.transform(split_tokens(line), lambda w: F.struct(w.alias("word"), F.lit(1).alias("a"), F.lit(0).alias("b"))),
        F.transform(word_tokens(line), lambda w: F.struct(w.alias("word"), F.lit(0).alias("a"), F.lit(1).alias("b"))),
    )
    both = lines.select(F.inline(tagged))
    counts = both.groupBy("word").agg(
        F.sum("a").cast("bigint").alias("n_split"), F.sum("b").cast("bigint").alias("n_words")
    )
    return counts.where(F.col("n_split") != F.col("n_words"))


def line_token_stats(lines: DataFrame, key: str = "source", line: str = "line") -> DataFrame:
    """Per group: ``rows`` (NULL lines included), ``blank``, ``tokens``,
    ``distinct_words`` and ``max_tokens``.

    One scan and one tokenization: every line is exploded into its tokens
    (a line without tokens gives one row with a NULL token), the first row of
    each line carries the line's own figures, and two aggregation levels,
    per group and word and then per group, combine inside the tasks.
    """
    # The explode carries the line's size along, so the line itself is not tokenized again per token.
    sized = lambda ws: F.transform(ws, lambda w, i: F.struct(w.alias("word"), i.alias("_pos"), F.size(ws).alias("_n")))
    tokens = F.transform(F.array(word_tokens(line)), sized)[0]
    exploded = lines.select(key, F.col(line).isNull().alias("_null"), F.explode_outer(tokens).alias("_token"))
    exploded = exploded.select(key, "_null", "_token.word", "_token._pos", F.coalesce("_token._n", F.lit(0)).alias("_n"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    per_word = exploded.groupBy(key, "word").agg(
        F.count_if(first).alias("rows"),
        F.count_if(first & ~F.col("_null") & (F.col("_n") == 0)).alias("blank"),
        F.sum(F.when(first, F.col("_n")).otherwise(F.lit(0))).alias("tokens"),
        F.max("_n").alias("max_tokens"),
    )
    return per_word.groupBy(key).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("blank").cast("bigint").alias("blank"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.count("word").alias("distinct_words"),
        F.max("max_tokens").cast("bigint").alias("max_tokens"),
    )


def word_anagram_groups(counts: DataFrame) -> DataFrame:
    """``signature, words, n_words, n``: distinct words sharing a case-folded letter signature.

    Works on the word counts, so each word is handled once however often it
    occurs; only groups of at least two distinct words are kept.
    """
    signed = counts.withColumn("signature", folded_word_signature("word"))
    groups = signed.groupBy("signature").agg(
        F.array_join(F.sort_array(F.collect_list("word")), ", ").alias("words"),
        F.count(F.lit(1)).alias("n_words"),
        F.sum("n").cast("bigint").alias("n"),
    )
    return groups.where(F.col("n_words") >= 2)
