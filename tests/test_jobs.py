"""File-to-file jobs on small inputs written by the tests (BOM, CRLF, no final newline)."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from linesmith.plans import jobs
from linesmith.sources.sinks import write_vector_rows

BOM = "﻿"


def write(folder, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return str(folder)


def read_output(folder) -> list[str]:
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                lines += f.read().splitlines()
    return lines


# Words and how often the made-up text repeats them.
WORD_SAMPLE = [(7, ["river", "the", ";"]), (4, ["stone"]), (2, ["Heron"]), (1, ["mill-pond", "mist", ")"])]


def word_sample_text() -> str:
    tokens = [w for n, ws in WORD_SAMPLE for w in ws for _ in range(n)]
    lines = [" ".join(tokens[i : i + 9]) for i in range(0, len(tokens), 9)]
    return "\n".join(lines) + "\n"


def test_word_count_job_sorted_and_replacing(spark, tmp_path):
    src = write(tmp_path / "in", "sample.txt", word_sample_text())
    out = str(tmp_path / "out")
    jobs.word_count_job(spark, src, out)
    jobs.word_count_job(spark, src, out)  # a rerun replaces the earlier output
    lines = read_output(out)
    expected = {w: n for n, ws in WORD_SAMPLE for w in ws}
    assert dict((k, int(v)) for k, v in (l.split("\t") for l in lines)) == expected
    assert sum(expected.values()) == 30 and len(lines) == 8
    assert [l.split("\t")[0] for l in lines][:5] == [")", ";", "Heron", "mill-pond", "mist"]


def test_anagram_groups_job(spark, tmp_path):
    phrases = ["garden", "dirty room", "night", "plum", "danger", "dormitory", "thing", "gander"]
    src = write(tmp_path / "in", "anagrams.txt", "\n".join(phrases) + "\n")
    out = str(tmp_path / "out")
    jobs.anagram_groups_job(spark, src, out)
    assert read_output(out) == [
        "adegnr\tdanger, gander, garden",
        "dimoorrty\tdirty room, dormitory",
        "ghint\tnight, thing",
        "lmpu\tplum",
    ]


def test_distance_ranking_job_bom_crlf(spark, tmp_path):
    text = BOM + "fir,2,5\r\nelm,5,7\r\nyew,2.5,3\r\nash,2,1\r\noak,-1,-1"
    src = write(tmp_path / "in", "knn.csv", text)
    out = str(tmp_path / "out")
    jobs.distance_ranking_job(spark, src, out)
    got = [(l.split("\t")[0], float(l.split("\t")[1])) for l in read_output(out)]
    assert got == [
        ("yew", 0.5),
        ("ash", 2.0),
        ("fir", 2.0),
        ("elm", 5.0),
        ("oak", 5.0),
    ]


CENTER_SAMPLE = BOM + "u,2,10,-1\r\nv,4,30,1\r\nw,9,20,0"
CENTERED = ["u,-3.0,-10.0,-1.0", "v,-1.0,10.0,1.0", "w,4.0,0.0,0.0"]


def test_feature_means_job_refuses_existing_output(spark, tmp_path):
    src = write(tmp_path / "in", "n.csv", CENTER_SAMPLE)
    out = str(tmp_path / "means")
    jobs.feature_means_job(spark, src, out)
    assert read_output(out) == ["feature1\t5.0", "feature2\t20.0", "feature3\t0.0"]
    with pytest.raises(AnalysisException):
        jobs.feature_means_job(spark, src, out)
    assert read_output(out) == ["feature1\t5.0", "feature2\t20.0", "feature3\t0.0"]


def test_mean_center_job_keeps_input_order(spark, tmp_path):
    src = write(tmp_path / "in", "n.csv", CENTER_SAMPLE)
    out = str(tmp_path / "out")
    jobs.mean_center_job(spark, src, out)
    assert read_output(out) == CENTERED


def test_mean_center_job_orders_several_files(spark, tmp_path):
    first = [f"A{i},{i},1" for i in range(14)]
    second = [f"B{i},{i},2" for i in range(14)]
    write(tmp_path / "in", "a.csv", "\n".join(first) + "\n")
    src = write(tmp_path / "in", "b.csv", "\n".join(second) + "\n")
    out = str(tmp_path / "out")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        jobs.mean_center_job(spark, src, out)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    labels = [l.split(",")[0] for l in read_output(out)]
    assert labels == [f"A{i}" for i in range(14)] + [f"B{i}" for i in range(14)]


def test_mean_center_saved_means_job_tab_and_legacy(spark, tmp_path):
    src = write(tmp_path / "in", "n.csv", CENTER_SAMPLE)
    means = write(tmp_path / "m", "means.txt", "feature1\t5.0\nfeature2\t20.0\nfeature3\t0.0\n")
    out = str(tmp_path / "out")
    jobs.mean_center_saved_means_job(spark, src, means, out)
    assert read_output(out) == CENTERED
    legacy = write(tmp_path / "legacy", "means.txt", "0\t5.0\n1\t20.0\n2\t0.0\n")
    jobs.mean_center_saved_means_job(spark, src, legacy, out)
    assert read_output(out) == ["u", "v", "w"]


def test_mean_center_saved_means_job_fails_on_bad_mean(spark, tmp_path):
    src = write(tmp_path / "in", "n.csv", CENTER_SAMPLE)
    means = write(tmp_path / "m", "means.txt", "feature1\t3.0\nfeature2\tabc\n")
    with pytest.raises(Exception, match="bad mean"):
        jobs.mean_center_saved_means_job(spark, src, means, str(tmp_path / "out"))


def test_strict_jobs_fail_and_write_nothing(spark, tmp_path):
    src = write(tmp_path / "in", "bad.csv", "A,1,2\nB,3,x\n")
    out = tmp_path / "out"
    with pytest.raises(Exception, match="not a number"):
        jobs.distance_ranking_strict_job(spark, src, str(out))
    assert not out.exists() or not [p for p in os.listdir(out) if p.startswith("part-")]
    with pytest.raises(Exception, match="not a number"):
        jobs.feature_means_strict_job(spark, src, str(tmp_path / "means"))


def test_mean_center_resumable_reuses_written_means(spark, tmp_path):
    src = write(tmp_path / "in", "n.csv", CENTER_SAMPLE)
    work = str(tmp_path / "work")
    first = jobs.mean_center_resumable_job(spark, src, work, str(tmp_path / "out1")).collect()
    assert [r["features"] for r in first][0] == [-3.0, -10.0, -1.0]
    again = jobs.mean_center_resumable_job(spark, src, work, str(tmp_path / "out2")).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again]
    # Committed means from an interrupted run are used as they are, not recomputed.
    other = str(tmp_path / "work2")
    spark.createDataFrame([("feature1\t0.5",), ("feature2\t0.0",), ("feature3\t1e7",)], "value string").write.text(
        f"{other}/means"
    )
    resumed = jobs.mean_center_resumable_job(spark, src, other, str(tmp_path / "out3")).collect()
    assert resumed[0]["features"] == [1.5, 10.0, -1.0 - 1e7]
    assert read_output(tmp_path / "out3")[0] == "u,1.5,10.0,-1.0000001E7"


def test_table_jobs_write_what_the_reports_return(spark, sf001, tmp_path):
    from linesmith.plans import text as T
    from linesmith.plans import vectors as V

    jobs.dedupe_redelivered_files_job(spark, sf001, str(tmp_path / "dedupe"))
    written = spark.read.parquet(str(tmp_path / "dedupe"))
    assert written.count() == T.dedupe_redelivered_files(spark, sf001).count()
    assert written.select("file_path", "byte_offset").distinct().count() == written.count()

    jobs.vector_quarantine_job(spark, sf001, str(tmp_path / "ok"), str(tmp_path / "rejects"))
    ok = spark.read.parquet(str(tmp_path / "ok")).count()
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    raw = spark.read.parquet(f"{sf001}/vector_lines.parquet").where("line IS NOT NULL").count()
    assert ok + rejects.count() == raw
    assert {r[0] for r in rejects.select("reason").distinct().collect()} <= {"no_features", "bad_number"}

    totals = str(tmp_path / "totals")
    jobs.word_count_merge_totals_job(spark, sf001, totals)
    jobs.word_count_merge_totals_job(spark, sf001, totals)  # a rerun gives the same totals
    again = {r["word"]: r["n"] for r in spark.read.parquet(totals).collect()}
    assert again == {r["word"]: r["n"] for r in T.word_count_merge_totals(spark, sf001).collect()}
    assert V.dedupe_vector_rows(spark, sf001).count() == spark.read.parquet(f"{sf001}/vector_lines.parquet").select("row_id").distinct().count()


def test_saved_means_with_a_bad_mean_fail(spark, sf001):
    from linesmith.plans import vectors as V

    with pytest.raises(Exception, match="bad mean"):
        V.load_means(spark, sf001, "means/run_2026_02_20/part-r-00000").collect()
    legacy = {r["feature"] for r in V.load_means(spark, sf001, "means/legacy/means.txt").collect()}
    assert legacy == {"0", "1", "2", "3", "4"}


def test_written_rows_read_back(spark, tmp_path):
    rows = [(1, "", []), (2, "a\rb", [1.5]), (3, 'x, "y"', [-0.25, 2.0]), (4, "z", [])]
    df = spark.createDataFrame(rows, "seq long, label string, features array<double>")
    write_vector_rows(df, str(tmp_path / "out"))
    got = [(r["label"], r["features"]) for r in jobs.read_vector_output(spark, str(tmp_path / "out")).orderBy("seq").collect()]
    assert got == [r[1:] for r in rows]


def test_anagram_member_counts_job(spark, tmp_path):
    src = write(tmp_path / "in", "a.txt", "Plum\nplum\nlump\nplum\n")
    jobs.anagram_member_counts_job(spark, src, str(tmp_path / "out"))
    assert read_output(tmp_path / "out") == ["lmpu\tPlum\t1", "lmpu\tlump\t1", "lmpu\tplum\t2"]
