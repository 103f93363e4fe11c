"""File-to-file jobs: read a folder of text files, write a folder of text lines.

Every job takes an input path and an output folder.  Outputs are plain text
(``key<TAB>value`` or ``label,v1,...,vn``), sorted where the format promises an
order.  Jobs that replace their output use Spark's ``overwrite`` mode; the means
jobs use ``errorifexists`` so an earlier result is never silently replaced.

A job whose input is malformed under a strict rule fails while computing, before
its writer commits, so it leaves no part files behind.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.operators import anagrams as A
from linesmith.operators import centering as C
from linesmith.operators import neighbors as N
from linesmith.operators import scaling as S
from linesmith.operators import words as W
from linesmith.operators.ordering import with_ordinal
from linesmith.sources import vectors as V
from linesmith.sources.means import load_means
from linesmith.sources.sinks import replace_output, vector_line, write_key_values
from linesmith.sources.text_files import POSITION, scan_lines, scan_lines_positioned


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark job finished writing ``path`` (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def word_count_job(spark: SparkSession, input_path: str, output_path: str, mode: str = "overwrite") -> None:
    """Write ``word<TAB>n`` lines (Unicode whitespace tokens) sorted by word."""
    write_key_values(W.word_count(scan_lines(spark, input_path)), output_path, "word", "n", mode)


def word_count_split_job(spark: SparkSession, input_path: str, output_path: str, mode: str = "overwrite") -> None:
    """Write ``word<TAB>n`` lines under the ASCII-split rule, sorted by word."""
    write_key_values(W.word_count_split(scan_lines(spark, input_path)), output_path, "word", "n", mode)


def anagram_groups_job(spark: SparkSession, input_path: str, output_path: str, mode: str = "overwrite") -> None:
    """Write exact ``signature<TAB>members`` lines sorted by signature."""
    groups = A.anagram_groups(scan_lines(spark, input_path))
    write_key_values(groups, output_path, "signature", "members", mode)


def anagram_groups_folded_job(spark: SparkSession, input_path: str, output_path: str, mode: str = "overwrite") -> None:
    """Write folded ``signature<TAB>members`` lines sorted by signature."""
    groups = A.anagram_groups_folded(scan_lines(spark, input_path))
    write_key_values(groups, output_path, "signature", "members", mode)


def anagram_member_counts_job(spark: SparkSession, input_path: str, output_path: str, mode: str = "overwrite") -> None:
    """Write ``signature<TAB>member<TAB>n`` lines, one per distinct member, sorted."""
    counts = A.member_counts(A.folded_members(scan_lines(spark, input_path))).orderBy("signature", "member")
    replace_output(counts.select(F.concat_ws("\t", "signature", "member", "n").alias("line")), output_path, mode)


def distance_ranking_job(
    spark: SparkSession, input_path: str, output_path: str, point=N.DEFAULT_QUERY_POINT, mode: str = "overwrite"
) -> None:
    """Write ``label<TAB>distance`` lines of valid labelled rows, nearest first.

    Rows that fail lenient parsing are dropped; ties are ordered by label.
    """
    rows = V.load_vectors_lenient(scan_lines(spark, input_path)).where(F.col("label") != "")
    scored = N.distance_to_point(rows, point).select("label", "distance")
    out = scored.withColumn("tie", F.monotonically_increasing_id()).orderBy("distance", "label", "tie")
    write_key_values(out, output_path, "label", "distance", mode, sort=False)


def distance_ranking_strict_job(
    spark: SparkSession, input_path: str, output_path: str, point=N.DEFAULT_QUERY_POINT, mode: str = "overwrite"
) -> None:
    """As :func:`distance_ranking_job` under strict parsing: any malformed row
    (a bad number, or fewer than two features) fails the job."""
    from linesmith.plans.vectors import strict_scores

    scored = strict_scores(scan_lines(spark, input_path)).select("label", "distance")
    write_key_values(scored.withColumn("tie", F.monotonically_increasing_id()).orderBy("distance", "label", "tie"), output_path, "label", "distance", mode, sort=False)


def feature_means_job(spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists") -> None:
    """Write ``feature<TAB>mean`` lines sorted by feature; cells that are not
    numbers are skipped.  Fails if the output folder exists."""
    means = C.feature_means(V.unpivot_cells(scan_lines(spark, input_path)))
    write_key_values(means, output_path, "feature", "mean", mode)


def feature_means_strict_job(spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists") -> None:
    """As :func:`feature_means_job`, but a cell that is not a number fails the job."""
    means = C.feature_means_strict(scan_lines(spark, input_path))
    write_key_values(means, output_path, "feature", "mean", mode)


def _write_ordered(rows: DataFrame, output_path: str, mode: str) -> None:
    out = rows.orderBy(*POSITION).select(vector_line().alias("line"))
    replace_output(out, output_path, mode)


def mean_center_job(spark: SparkSession, input_path: str, output_path: str, mode: str = "overwrite") -> None:
    """Center rows on the feature means of the same input; write ``label,v1,...,vn``
    lines in input order.

    Means are computed first (one pass), then the rows are centered and written
    (a second pass); rows with a bad number are dropped, label-only rows kept.
    """
    lines = scan_lines_positioned(spark, input_path)
    means = C.feature_means(V.unpivot_cells(lines))
    rows = V.load_vectors_lenient(lines, min_features=0, strip=False)
    _write_ordered(C.center(rows, means, drop_missing=False), output_path, mode)


def mean_center_saved_means_job(
    spark: SparkSession, input_path: str, means_path: str, output_path: str, mode: str = "overwrite"
) -> None:
    """Center rows on a saved means file, omitting features without a mean.

    Rows are split without quoting and cut before a bad cell; a bad mean in the
    means file fails the job.
    """
    means = read_means_file(spark, means_path)
    rows = C.strict_prefix_rows(scan_lines_positioned(spark, input_path))
    _write_ordered(C.center(rows, means, drop_missing=True), output_path, mode)


def read_means_file(spark: SparkSession, path: str, on_bad_line: str = "skip", lenient: bool = False) -> DataFrame:
    """``feature, mean`` from a ``feature<TAB>mean`` text file; later listings win."""
    lines = scan_lines_positioned(spark, path).withColumn("_order", F.struct(*POSITION))
    return load_means(lines, on_bad_line, order="_order", lenient=lenient)


def mean_center_resumable(
    spark: SparkSession, lines: DataFrame, position: list[str], work_path: str, output_path: str
) -> DataFrame:
    """Two-phase mean-centering of ``lines`` that resumes after a stop.

    Phase one writes the means as ``feature<TAB>mean`` lines under
    ``work_path/means``; a rerun finds them committed (``_SUCCESS``) and skips
    the phase.  Phase two centers the rows on the means read back and writes
    ``label,v1,...,vn`` lines to ``output_path`` in the order of ``position``,
    replacing any earlier output.  Returns ``seq, label, features`` read back.
    """
    means_path = f"{work_path.rstrip('/')}/means"
    if not committed(spark, means_path):
        means = C.feature_means(V.unpivot_cells(lines))
        write_key_values(means, means_path, "feature", "mean", "overwrite")
    # Doubles are written in a form that reads back exactly, including NaN and Infinity.
    means = read_means_file(spark, means_path, lenient=True)
    rows = V.load_vectors_lenient(lines, min_features=0, strip=False)
    centered = C.center(rows, means, drop_missing=False)
    out = centered.orderBy(*position).select(vector_line().alias("line"))
    replace_output(out, output_path, "overwrite")
    return read_vector_output(spark, output_path)


def mean_center_resumable_job(spark: SparkSession, input_path: str, work_path: str, output_path: str) -> DataFrame:
    """:func:`mean_center_resumable` over a folder of CSV text files."""
    return mean_center_resumable(spark, scan_lines_positioned(spark, input_path), POSITION, work_path, output_path)


def read_vector_output(spark: SparkSession, path: str) -> DataFrame:
    """``seq, label, features`` of a folder of ``label,v1,...,vn`` lines, in file order."""
    lines = scan_lines_positioned(spark, path, "\n")
    rows = V.load_vectors_lenient(lines, min_features=0, strip=False)
    return with_ordinal(rows, POSITION, "seq").select("seq", "label", "features")


def standardize_features_job(
    spark: SparkSession, input_path: str, scales_path: str, output_path: str, mode: str = "overwrite"
) -> None:
    """Scale every feature to mean 0 and deviation 1; write ``label,v1,...,vn`` lines in input order.

    ``scales_path`` receives ``feature<TAB>mean<TAB>deviation`` lines, with which :func:`apply_scales_job` scales later rows alike.
    """
    scales = S.feature_scales(V.unpivot_cells(scan_lines_positioned(spark, input_path))).orderBy("feature")
    replace_output(scales.select(F.concat_ws("\t", "feature", "mean", "deviation").alias("line")), scales_path, mode)
    apply_scales_job(spark, input_path, scales_path, output_path, mode)


def apply_scales_job(spark: SparkSession, input_path: str, scales_path: str, output_path: str, mode: str = "overwrite") -> None:
    """Scale rows by the figures that :func:`standardize_features_job` saved for earlier ones."""
    rows = V.load_vectors_lenient(scan_lines_positioned(spark, input_path), min_features=0, strip=False)
    _write_ordered(S.standardize(rows, read_scales(spark, scales_path)), output_path, mode)


def read_scales(spark: SparkSession, path: str) -> DataFrame:
    """``feature, mean, deviation`` from a folder of saved lines."""
    parts = F.split("line", "\t")
    return scan_lines(spark, path).select(
        parts[0].alias("feature"), parts[1].cast("double").alias("mean"), parts[2].cast("double").alias("deviation")
    )


def fill_missing_labels_job(spark: SparkSession, input_path: str, output_path: str, k: int = 5, mode: str = "overwrite") -> None:
    """Give rows without a label that of their nearest labelled rows; write all rows as ``label,v1,...,vn`` lines in input order."""
    rows = with_ordinal(V.load_vectors_lenient(scan_lines_positioned(spark, input_path)), POSITION, "row_id")
    filled = N.fill_labels(rows.select("row_id", "label", "features"), k).orderBy("row_id")
    replace_output(filled.select(vector_line().alias("line")), output_path, mode)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table, replacing an earlier version by default."""
    df.write.mode(mode).parquet(path)


def dedupe_redelivered_files_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write ``text_lines`` without redelivered copies (earliest ingested copy kept)."""
    from linesmith.plans.text import dedupe_redelivered_files

    write_table(dedupe_redelivered_files(spark, tables_dir), output_path)


def dedupe_vector_rows_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write ``vector_lines`` with one row per record id."""
    from linesmith.plans.vectors import dedupe_vector_rows

    write_table(dedupe_vector_rows(spark, tables_dir), output_path)


def vector_quarantine_job(spark: SparkSession, tables_dir: str, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted rows (``row_id, label, features``) to a typed table and
    rejected lines (``row_id, line, reason``) to a quarantine table."""
    from linesmith.plans.vectors import quarantined, vector_quarantine

    write_table(vector_quarantine(spark, tables_dir), accepted_path)
    write_table(quarantined(spark, tables_dir), quarantine_path)


def word_count_merge_totals_job(spark: SparkSession, tables_dir: str, totals_path: str) -> None:
    """Write saved totals plus fresh counts as the totals table, replacing the earlier one."""
    from linesmith.plans.text import word_count_merge_totals

    write_table(word_count_merge_totals(spark, tables_dir), totals_path)


def word_index_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the index of ``text_lines`` sorted by word, so that :func:`find_word` reads only the blocks that may hold it."""
    from linesmith.plans.discovery import word_index

    write_table(word_index(spark, tables_dir).orderBy("word", "file_path"), output_path)


def find_word(spark: SparkSession, index_path: str, word: str) -> DataFrame:
    """``word, file_path, offsets`` of one word in an index that :func:`word_index_job` wrote."""
    return spark.read.parquet(index_path).where(F.col("word") == word)


def principal_components_job(spark: SparkSession, tables_dir: str, components_path: str, output_path: str) -> None:
    """Write means and directions to ``components_path``, and each row's first two coordinates (``row_id, component1, component2``)."""
    from linesmith.operators import structure
    from linesmith.plans.structure import WIDTH, usual_rows

    rows = usual_rows(spark, tables_dir)
    write_table(structure.principal_components(rows, WIDTH).table(spark), components_path)
    reduce_rows_job(rows, components_path, output_path)


def reduce_rows_job(rows: DataFrame, components_path: str, output_path: str) -> None:
    """Reduce ``rows`` (``features`` and other columns) by the directions that :func:`principal_components_job` saved."""
    from linesmith.operators import structure

    saved = structure.read_components(rows.sparkSession.read.parquet(components_path))
    write_table(structure.reduce_rows(rows, saved), output_path)


def cluster_rows_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write ``row_id, cluster`` of every row that takes part."""
    from linesmith.plans.structure import clustered

    write_table(clustered(spark, tables_dir)[0], output_path)
