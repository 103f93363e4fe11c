"""Streaming versions of the counting, validation and grouping jobs.

Each job reads a folder that Parquet files of line records arrive in, and keeps
its progress in ``checkpoint`` (the files each micro-batch read), so a stopped
job restarts where it stopped.  Running totals are kept in the stream's own state, and
each micro-batch writes the rows that it changed (see :mod:`linesmith.streaming.tables`);
finalized windows go to Spark's Parquet file sink.  Both are exactly-once across restarts.

Jobs run with ``availableNow`` by default: they process every file present and
stop.  Pass ``available_now=False`` to keep a job running on a timer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linesmith.functions.text import drop_bom_and_cr, word_tokens
from linesmith.operators import anagrams as A
from linesmith.operators import centering as C
from linesmith.operators import words as W
from linesmith.sources import vectors as V
from linesmith.sources.tables import cleaned
from linesmith.sources.tallies import parse_tallies
from linesmith.streaming.tables import read_batches, read_latest, write_batch

TEXT_LINES_SCHEMA = (
    "line_id bigint, source string, file_path string, byte_offset bigint, line string, "
    "file_time timestamp_ntz, ingested_at timestamp_ntz"
)
VECTOR_LINES_SCHEMA = "row_id bigint, file_path string, byte_offset bigint, line string, ingested_at timestamp_ntz"
TALLY_LINES_SCHEMA = "tally_id bigint, file_path string, line_no bigint, line string"
PHRASE_LINES_SCHEMA = "phrase_id bigint, file_path string, byte_offset bigint, line string"

COUNTS_SCHEMA = "word string, n bigint"
WINDOW_COUNTS_SCHEMA = "window_start timestamp_ntz, word string, n bigint"
MEANS_SCHEMA = "feature string, mean double"
MEMBER_COUNTS_SCHEMA = "signature string, member string, n bigint"
GROUPS_SCHEMA = "signature string, members string"


def read_arrivals(spark: SparkSession, source: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving in ``source``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run(
    stream: DataFrame, checkpoint: str, each_batch: Callable[[DataFrame, int], None], available_now: bool = True
) -> StreamingQuery:
    """Start ``each_batch`` over the rows that each micro-batch adds or changes; wait for it when ``available_now``."""
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def keep_current(totals: DataFrame, checkpoint: str, table: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` up to date with a streaming aggregate."""
    return run(totals, checkpoint, lambda changed, i: write_batch(changed, table, i), available_now)


def word_count_stream(
    spark: SparkSession, source: str, checkpoint: str, table: str, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Running ``word, n`` totals over ``text_lines`` records."""
    counts = W.word_count(cleaned(read_arrivals(spark, source, TEXT_LINES_SCHEMA, max_files)))
    return keep_current(counts, checkpoint, table, available_now)


def word_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current ``word, n`` totals of :func:`word_count_stream`."""
    return read_latest(spark, table, COUNTS_SCHEMA, ["word"])


def _hour_tokens(rows: DataFrame, event_time: str) -> DataFrame:
    lines = cleaned(rows)
    return lines.select(
        F.date_trunc("hour", F.col(event_time)).alias("window_start"),
        F.explode(word_tokens("line")).alias("word"),
    )


def windowed_word_count_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    max_lateness_hours: int = 6,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly ``window_start, word, n`` by file time, each window written once final.

    A row counts only if its ``file_time`` is set and it arrived at most
    ``max_lateness_hours`` after it.  The watermark trails the newest file time
    by the same bound, so a window is final, and appended to ``output``, once
    the stream has seen a file time that many hours past the window's end; with
    in-order arrival no row that counts is ever behind the watermark.
    """
    stream = read_arrivals(spark, source, TEXT_LINES_SCHEMA, max_files)
    late = F.col("ingested_at") > F.col("file_time") + F.expr(f"INTERVAL {max_lateness_hours} HOURS")
    timely = stream.where(F.col("file_time").isNotNull() & ~late)
    # File times are UTC wall-clock values; they become instants through UTC
    # explicitly, so hour windows do not depend on the session's time zone.
    zone = F.lit(spark.conf.get("spark.sql.session.timeZone"))
    as_instant = F.convert_timezone(F.lit("UTC"), zone, F.col("file_time")).cast("timestamp")
    timed = timely.withColumn("event_time", as_instant).withWatermark("event_time", f"{max_lateness_hours} hours")
    # Records without text still move the watermark: nothing may filter them out
    # below it, so NULL lines yield a NULL token that is dropped after the explode.
    text = drop_bom_and_cr("line", "byte_offset")
    tokens = timed.select("event_time", F.explode_outer(word_tokens(text)).alias("word"))
    tokens = tokens.where(F.col("word").isNotNull())
    counts = tokens.groupBy(F.window("event_time", "1 hour").alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
    start = F.convert_timezone(zone, F.lit("UTC"), F.col("w.start").cast("timestamp_ntz"))
    out = counts.select(start.alias("window_start"), "word", "n")
    writer = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def final_windows(spark: SparkSession, output: str) -> DataFrame:
    """The windows :func:`windowed_word_count_stream` has finalized so far."""
    return spark.read.schema(WINDOW_COUNTS_SCHEMA).parquet(output)


def windowed_word_count_upsert_stream(
    spark: SparkSession, source: str, checkpoint: str, table: str, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Hourly ``window_start, word, n`` by file time; a late row updates its window."""
    rows = read_arrivals(spark, source, TEXT_LINES_SCHEMA, max_files).where(F.col("file_time").isNotNull())
    counts = _hour_tokens(rows, "file_time").groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))
    return keep_current(counts, checkpoint, table, available_now)


def window_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current table of :func:`windowed_word_count_upsert_stream`."""
    return read_latest(spark, table, WINDOW_COUNTS_SCHEMA, ["window_start", "word"])


def feature_means_stream(
    spark: SparkSession, source: str, checkpoint: str, table: str, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Running means of the numeric cells of ``vector_lines`` records."""
    lines = cleaned(read_arrivals(spark, source, VECTOR_LINES_SCHEMA, max_files))
    return keep_current(C.feature_means(V.unpivot_cells(lines)), checkpoint, table, available_now)


def running_means(spark: SparkSession, table: str) -> DataFrame:
    """The current ``feature, mean`` of :func:`feature_means_stream`."""
    return read_latest(spark, table, MEANS_SCHEMA, ["feature"])


def merge_counts_stream(
    spark: SparkSession, source: str, checkpoint: str, table: str, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Running ``word, n`` totals of saved tally lines, each ``tally_id`` applied once.

    Record ids already seen are kept in the stream's state, so a redelivered record in any later batch is ignored.  Each
    batch writes what it adds to every word.
    """
    fresh = read_arrivals(spark, source, TALLY_LINES_SCHEMA, max_files).dropDuplicates(["tally_id"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(W.merge_counts(parse_tallies(batch)), table, batch_id)

    return run(fresh, checkpoint, each_batch, available_now)


def merged_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current ``word, n`` totals of :func:`merge_counts_stream`."""
    return W.merge_counts(read_batches(spark, table, COUNTS_SCHEMA))


def quarantine_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    accepted: str,
    quarantine: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate arriving CSV records once per ``row_id``.

    Accepted rows (``row_id, label, features``) go to ``accepted`` and rejected
    lines (``row_id, line, reason``) to ``quarantine``; each batch replaces only
    its own ``batch=<id>`` folder, so a replayed batch writes the same rows again.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = cleaned(batch.withColumn("raw_line", F.col("line")))
        verdicts = V.quarantine(rows)
        good = verdicts.where(F.col("reason").isNull()).select("row_id", "label", "features")
        bad = verdicts.where(F.col("reason").isNotNull()).select("row_id", F.col("raw_line").alias("line"), "reason")
        write_batch(good, accepted, batch_id)
        write_batch(bad, quarantine, batch_id)

    stream = read_arrivals(spark, source, VECTOR_LINES_SCHEMA, max_files).dropDuplicates(["row_id"])
    return run(stream, checkpoint, each_batch, available_now)


def accepted_rows(spark: SparkSession, accepted: str) -> DataFrame:
    """``row_id, label, features`` accepted by :func:`quarantine_stream` so far."""
    return read_batches(spark, accepted, "row_id bigint, label string, features array<double>").drop("batch")


def quarantined_rows(spark: SparkSession, quarantine: str) -> DataFrame:
    """``row_id, line, reason`` rejected by :func:`quarantine_stream` so far."""
    return read_batches(spark, quarantine, "row_id bigint, line string, reason string").drop("batch")


def anagram_groups_stream(
    spark: SparkSession, source: str, checkpoint: str, tables: str, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep folded anagram groups current as phrase list files arrive.

    The places in files whose phrase is applied are kept in the stream's state, so a phrase delivered again is
    skipped, and a file may arrive in parts.  Each batch writes the phrases that it adds to ``members`` under ``tables``, and to
    ``groups`` the groups that changed.
    """
    fresh = read_arrivals(spark, source, PHRASE_LINES_SCHEMA, max_files).dropDuplicates(["file_path", "byte_offset"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(A.member_counts(A.folded_members(cleaned(batch))), f"{tables}/members", batch_id)
        counts = read_batches(spark, f"{tables}/members", MEMBER_COUNTS_SCHEMA, upto=batch_id)
        changed = counts.where(F.col("batch") == batch_id).select("signature").distinct()
        changed = counts.join(changed, "signature", "left_semi").groupBy("signature", "member").agg(F.sum("n").alias("n"))
        write_batch(A.group_members(changed), f"{tables}/groups", batch_id)

    return run(fresh, checkpoint, each_batch, available_now)


def anagram_groups_table(spark: SparkSession, tables: str) -> DataFrame:
    """The current ``signature, members`` table of :func:`anagram_groups_stream`."""
    return read_latest(spark, f"{tables}/groups", GROUPS_SCHEMA, ["signature"])
