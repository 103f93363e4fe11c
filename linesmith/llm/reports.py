"""Reports over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.llm.language_model import fit_katz, score_texts
from linesmith.llm.mixing import mix_documents
from linesmith.llm.negatives import hard_negatives
from linesmith.llm.packing import pack_documents
from linesmith.llm.quality import judge_quality
from linesmith.llm.repeats import without_repeats
from linesmith.llm.sharding import shard_documents
from linesmith.llm.similarity import similar_documents
from linesmith.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from linesmith.llm.urls import judge_urls
from linesmith.llm.vectors import top_inner_products
from linesmith.llm.whitening import fit_whitening, identity_error, whiten
from linesmith.sources.tables import read_table

#: Whole sites and sections that are always taken or never.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from four fifths of the labels; ``held_out`` marks documents of the last fifth."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(labelled_sample(docs, labels.where(~held_out)))
    scored = score_toxicity(docs, model, ["doc_id"])
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, in steps of 1/256."""
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    usable = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    rows = read_table(spark, tables_dir, "embeddings").where(usable).select("vec_id", scaled.alias("components"))
    return top_inner_products(rows, rows.where("vec_id % 50 = 0"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's 32 strongest whitened components, fitted on all embeddings in steps of 1/64.

    ``deviation`` is null where it exceeds 64 bits.
    """
    usable = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.try_add(F.floor(64 * x.cast("double")), F.lit(1_000_000)))
    rows = read_table(spark, tables_dir, "embeddings").where(usable).select("vec_id", whole.alias("components"))
    model = fit_whitening(rows)
    return whiten(rows, model, ["vec_id"]).select(
        "vec_id", "component", F.lit(model.rows).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", "explained", F.lit(identity_error(rows, model)).alias("identity_error"),
    )


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh label is moved on by one to stand for mislabelled rows."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    usable = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    rows = read_table(spark, tables_dir, "embeddings").where(usable)
    rows = rows.select("vec_id", label.alias("label"), scaled.alias("components"))
    return hard_negatives(rows, rows.where("vec_id % 50 = 0"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words or more that occur elsewhere, too."""
    left = without_repeats(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be taken, by their address."""
    return judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    shards = shard_documents(read_table(spark, tables_dir, "documents"), 16)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the quality verdict of every document."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    judged = judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"), trusted)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer(), with_ids=False)


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken so that the sources reach their target words."""
    return mix_documents(read_table(spark, tables_dir, "documents"), ["doc_id", "source"])


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of four fifths of them; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = fit_katz(docs, ~F.col("held_out"))
    scored = score_texts(docs, model, ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
