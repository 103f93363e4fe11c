"""From raw documents to packed training sequences, one stage after another.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame.  Columns of the documents that
no stage reads pass through all but the last one, whatever their names.  :func:`run` writes each
result to the session's shared folder, and the next stage reads it from there.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.llm.mixing import mix_documents
from linesmith.llm.packing import pack_documents
from linesmith.llm.quality import judge_quality
from linesmith.llm.reports import default_tokenizer
from linesmith.llm.similarity import without_similar
from linesmith.llm.storage import stored
from linesmith.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from linesmith.sources.tables import read_table


READ = ["doc_id", "text", "source"]


def keeping_columns(stage):
    """``stage`` with all columns that it doesn't read in one, so that their names cannot clash with its own."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in READ]
        if not others:
            return stage(spark, docs, tables_dir)
        read = [c for c in docs.columns if c in READ]
        done = stage(spark, docs.select(*read, F.struct(*(F.col(f"`{c}`") for c in others)).alias("other_columns")), tables_dir)
        return done.select(*(F.col(c) if c in READ else F.col("other_columns")[c].alias(c) for c in docs.columns))

    return run_stage


@keeping_columns
def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    return judge_quality(docs, trusted).where("kept").select(docs.columns)


@keeping_columns
def drop_toxic_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    model = fit_toxicity(labelled_sample(docs, read_table(spark, tables_dir, "labels")))
    return score_toxicity(docs, model, docs.columns).where("toxicity < 0.5").select(docs.columns)


@keeping_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group that shares most of its shingles."""
    return without_similar(docs)


@keeping_columns
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mix_documents(docs, docs.columns).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens, as pieces of documents with their token ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
