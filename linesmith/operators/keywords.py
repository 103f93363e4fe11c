"""Words that stand out: keywords of each file, and words that are anagrams of listed phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesmith.functions.signatures import folded_signature
from linesmith.operators.anagrams import folded_members
from linesmith.operators.words import word_count, word_count_by
from linesmith.session import reliable_checkpoint

#: Phrases of one signature are dealt over this many groups.
PARTS = 32


def file_keywords(lines: DataFrame, k: int = 10, file: str = "file_path") -> DataFrame:
    """``file, rank, word, n, score``: the ``k`` words of each file that are frequent in it and rare in the others.

    The score is ``n * ln(files / files with the word)``, rounded to six decimals, so a word of every file scores 0.  Ties go
    to the smaller word.  Only files with a word count.
    """
    # Counted once; what follows works on one row per file and distinct word.
    counts = reliable_checkpoint(word_count_by(lines, file))
    files = counts.select(F.count_distinct(file)).scalar()
    spread = counts.groupBy("word").agg(F.log(files / F.count(F.lit(1))).alias("rarity"))
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("n") * F.col("rarity"), 6))
    order = Window.partitionBy(file).orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select(file, "rank", "word", "n", "score")


def phrase_anagrams(phrases: DataFrame, texts: DataFrame, line: str = "line") -> DataFrame:
    """``phrase, word, n``: words of ``texts`` with the letters of a phrase, ignoring case and spaces, in another order.

    ``n`` counts the word in all ``texts``.  Each distinct phrase and word meet once.  A phrase with very many shuffled
    variants is spread over several tasks; the words, few of which match any phrase, are copied to them.
    """
    listed = folded_members(phrases, line).distinct().withColumn("part", F.pmod(F.hash("member"), F.lit(PARTS)))
    words = word_count(texts, line).withColumn("signature", folded_signature("word"))
    words = words.join(listed.select("signature").distinct(), "signature", "left_semi")
    words = words.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))

    def folded(text: str):
        return F.lower(F.translate(F.col(text), " ", ""))

    found = listed.join(words, ["signature", "part"]).where(folded("member") != folded("word"))
    return found.select(F.col("member").alias("phrase"), "word", "n")
