"""Streaming jobs over small arriving files written here, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import time

from linesmith.operators import anagrams as A
from linesmith.operators import words as W
from linesmith.sources.tables import cleaned
from linesmith.streaming import jobs
from linesmith.streaming.tables import read_batches, read_latest, write_batch

T0 = dt.datetime(2026, 2, 1, 0, 0)


def text_rows(spark, rows):
    data = [
        (i, "s", f"f{i % 2}.txt", i * 10, line, T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=h, minutes=ing))
        for i, (line, h, ing) in enumerate(rows)
    ]
    return spark.createDataFrame(data, jobs.TEXT_LINES_SCHEMA)


def deliver(df, folder: str, name: str, stamp: float) -> None:
    staged = f"{folder}/../staged-{name}"
    df.coalesce(1).write.parquet(staged)
    part = [p for p in os.listdir(staged) if p.startswith("part-")][0]
    target = f"{folder}/{name}.parquet"
    with open(f"{staged}/{part}", "rb") as src, open(target, "wb") as dst:
        dst.write(src.read())
    os.utime(target, (stamp, stamp))


def test_a_replayed_batch_replaces_itself(spark, tmp_path):
    table = str(tmp_path / "totals")
    assert read_latest(spark, table, jobs.COUNTS_SCHEMA, ["word"]).collect() == []
    first, second = (spark.createDataFrame(rows, jobs.COUNTS_SCHEMA) for rows in ([("a", 1), ("b", 1)], [("a", 4)]))
    write_batch(first, table, 0)
    for _ in range(2):
        write_batch(second, table, 1)
    assert {tuple(r) for r in read_latest(spark, table, jobs.COUNTS_SCHEMA, ["word"]).collect()} == {("a", 4), ("b", 1)}
    assert read_batches(spark, table, jobs.COUNTS_SCHEMA).count() == 3
    assert read_batches(spark, table, jobs.COUNTS_SCHEMA, upto=0).count() == 2


def test_redelivered_tally_lines_count_once(spark, tmp_path):
    src = str(tmp_path / "arrivals")
    os.makedirs(src)
    rows = [(1, "f", 0, "a\t2"), (2, "f", 1, "b\t5"), (3, "f", 2, "broken"), (4, "g", 0, "a\t-1")]
    whole = spark.createDataFrame(rows, jobs.TALLY_LINES_SCHEMA)
    for i, part in enumerate([whole.where("tally_id < 3"), whole]):
        deliver(part, src, f"part{i}", time.time() + i)
        jobs.merge_counts_stream(spark, src, str(tmp_path / "ckpt"), str(tmp_path / "table"))
    assert {tuple(r) for r in jobs.merged_counts(spark, str(tmp_path / "table")).collect()} == {("a", 1), ("b", 5)}


def test_word_count_stream_survives_restart(spark, tmp_path):
    src = str(tmp_path / "arrivals")
    os.makedirs(src)
    first = text_rows(spark, [("a b a", 0, 1), ("﻿c\r", 0, 2), (None, 1, 3)])
    second = text_rows(spark, [("b  b\tc", 2, 5), ("", 3, 1), ("a b", 3, 2)])
    now = time.time()
    deliver(first, src, "one", now)
    jobs.word_count_stream(spark, src, str(tmp_path / "ckpt"), str(tmp_path / "table"), max_files=1)
    deliver(second, src, "two", now + 5)
    jobs.word_count_stream(spark, src, str(tmp_path / "ckpt"), str(tmp_path / "table"), max_files=1)
    jobs.word_count_stream(spark, src, str(tmp_path / "ckpt"), str(tmp_path / "table"), max_files=1)
    got = {r["word"]: r["n"] for r in jobs.word_counts(spark, str(tmp_path / "table")).collect()}
    whole = cleaned(first.unionByName(second))
    assert got == {r["word"]: r["n"] for r in W.word_count(whole).collect()}


def test_phrase_file_that_arrives_in_parts(spark, tmp_path):
    src = str(tmp_path / "arrivals")
    os.makedirs(src)
    phrases = ["stone", "notes", "Tones", "lamp", "palm", "stone"]
    whole = spark.createDataFrame([(i, "p.txt", i * 8, p) for i, p in enumerate(phrases)], jobs.PHRASE_LINES_SCHEMA)
    now = time.time()
    parts = [whole.where("phrase_id < 2"), whole.where("phrase_id >= 2"), whole]
    for i, part in enumerate(parts):
        deliver(part, src, f"part{i}", now + i)
    jobs.anagram_groups_stream(spark, src, str(tmp_path / "ckpt"), str(tmp_path / "tables"), max_files=1)
    got = {tuple(r) for r in jobs.anagram_groups_table(spark, str(tmp_path / "tables")).collect()}
    assert got == {tuple(r) for r in A.anagram_groups_folded(cleaned(whole)).collect()}
    assert len(got) == 2


def test_windowed_stream_in_a_half_hour_time_zone(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        test_windowed_stream_drops_late_rows_and_closes_windows(spark, tmp_path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_windowed_stream_drops_late_rows_and_closes_windows(spark, tmp_path):
    src = str(tmp_path / "arrivals")
    os.makedirs(src)
    # (line, hour of file time, minutes until it arrived)
    on_time = text_rows(spark, [("a b", 0, 5), ("a", 0, 30), ("b", 1, 10)])
    late = text_rows(spark, [("late", 0, 7 * 60), ("c", 2, 60)])
    # A record with no text whose file time closes every open window.
    closing = text_rows(spark, [(None, 20, 0)])
    now = time.time()
    for i, (name, df) in enumerate([("one", on_time), ("two", late), ("three", closing)]):
        deliver(df, src, name, now + i)
    jobs.windowed_word_count_stream(spark, src, str(tmp_path / "ckpt"), str(tmp_path / "out"), max_files=1)
    got = {(r["window_start"].hour, r["word"]): r["n"] for r in jobs.final_windows(spark, str(tmp_path / "out")).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (1, "b"): 1, (2, "c"): 1}
