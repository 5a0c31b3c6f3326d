"""Jobs over folders of CSV review exports.

Every job reads the export files in parallel through ``ratelens.sources.exports`` and
works on DataFrames from there. Jobs that write take their output folders as arguments
and never delete or overwrite: a job writes into a new folder, or, where a rerun must
replace the output, into a new ``run=<stamp>`` folder whose reader takes the newest
finished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions import band_left, flag_indicator_expr, is_flag, minutes_expr, rate_half_up
from ratelens.functions.csvtext import csv_fields
from ratelens.operators import rates, significance
from ratelens.operators.clean import clean_reviews
from ratelens.sources import exports as X
from ratelens.session import NEW_ONLY, latest_run, mark_finished, new_run, new_run_folder
from ratelens.sources.ratetext import rate_table_sink

# Fields longer than this break CSV readers that keep their default field-size limit.
FIELD_SIZE_LIMIT = 131_072

# Subset sizes in physical lines after the header: 1, 5 and 10 million.
DEFAULT_SUBSET_LINES = (1_000_000, 5_000_000, 10_000_000)


# ---- scans --------------------------------------------------------------------------

def csv_scan_parallel_multiline(spark: SparkSession, folder: str) -> DataFrame:
    """Whole records, multi-line bodies intact, read across many tasks."""
    return X.parallel_multiline_scan(spark, folder)


def csv_scan_multiline(spark: SparkSession, folder: str) -> DataFrame:
    """Headed multi-line CSV read keeping complete records of exactly 23 fields."""
    return X.multiline_scan(spark, folder).select("file_name", "line_no", "fields")


def csv_scan_line_split(spark: SparkSession, folder: str) -> DataFrame:
    """Line-by-line read keeping lines that parse to exactly 23 fields."""
    return X.line_split_scan(spark, folder).select("file_name", "line_no", "fields")


def csv_positional_project(spark: SparkSession, folder: str) -> DataFrame:
    """Study fields by position from complete records of 23 or more fields."""
    return X.positional_project(X.raw_lines(spark, folder)).select(
        "file_name", "line_no", "n_fields", "review_id", "recommended", "steam_purchase",
        "received_for_free", "playtime_at_review",
    )


# ---- the rate job's checks ------------------------------------------------------------

def checked_records(raw: DataFrame) -> DataFrame:
    """Records of ``raw_lines_of`` with the study fields by position and the first check each fails.

    ``reason`` is null for a kept record; otherwise short_row (cut off or fewer than 23
    fields), bad_outcome, bad_exposure, bad_number or negative, in that order. ``record`` is
    the exact text of a rejected record, null for others.
    """
    def field(i):
        v = F.get(F.col("fields"), i)
        return F.when(v != "", v)

    rec, free, playtime = field(8), field(14), field(21)
    signed = minutes_expr(playtime, allow_negative=True)
    short = ~F.coalesce(F.col("complete") & (F.col("n_fields") >= X.RECORD_WIDTH), F.lit(False))
    reason = (
        F.when(short, F.lit("short_row"))
        .when(~is_flag(rec), F.lit("bad_outcome"))
        .when(~is_flag(free), F.lit("bad_exposure"))
        .when(signed.isNull(), F.lit("bad_number"))
        .when(signed < 0, F.lit("negative"))
    )
    fields = {"review_id": 3, "app_id": 1, "recommended": 8, "received_for_free": 14, "steam_purchase": 13, "playtime_at_review": 21}
    records = X.parsed_records(raw, {
        **{name: F.when(~short, field(i)) for name, i in fields.items()},
        "reason": reason, "record": F.when(reason.isNotNull(), F.col("record")),
    })
    mins = minutes_expr("playtime_at_review")
    return records.drop("n_lines", "complete").withColumns(
        {"rec": flag_indicator_expr("recommended"), "mins": mins, "band": band_left(mins)}
    )


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    return checked_records(X.raw_lines(spark, folder))


def malformed_record_quarantine(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Every record the rate job rejects, with its reason and exact text.

    With ``out_folder`` (a folder that does not exist yet) the rows are also written
    there as Parquet, and the returned frame reads them back.
    """
    rejected = _checked(spark, folder).filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "record")
    if out_folder is None:
        return rejected
    rejected.write.mode(NEW_ONLY).parquet(out_folder)
    return spark.read.parquet(out_folder)


def retention_audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Kept and skipped records per file by first failed check."""
    return (
        _checked(spark, folder)
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "file_name",
            F.when(F.col("reason").isNull(), "kept").otherwise("skipped").alias("status"),
            "reason",
            "n",
        )
    )


def _typed_clean(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select(
        "file_name", "line_no",
        F.col("review_id").try_cast("long").alias("review_id"),
        F.col("app_id").try_cast("long").alias("app_id"),
        "recommended", "received_for_free", "steam_purchase", "rec", "mins", "band",
    )


def _rate_cells(checked: DataFrame) -> DataFrame:
    """One aggregation serving both the rate table and the kept and skipped counts."""
    return checked.groupBy("reason", "received_for_free", "band").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rec").cast("long")).alias("pos")
    )


def distributed_rate_table_job(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """The map-and-reduce rate job as one Spark job.

    Writes ``out_folder/cells`` (the single aggregation), ``out_folder/rate_table``
    (headerless tab-separated rate lines) and ``out_folder/counts`` (kept and skipped
    record counts), none of which may exist yet, and returns the rate table.
    """
    cells_path = f"{out_folder}/cells"
    _rate_cells(_checked(spark, folder)).write.mode(NEW_ONLY).parquet(cells_path)
    cells = spark.read.parquet(cells_path)
    table = cells.filter(F.col("reason").isNull()).select(
        "received_for_free", "band", "pos", "n", rate_half_up("pos", "n").alias("rate")
    )
    rate_table_sink(table, f"{out_folder}/rate_table")
    counts = cells.groupBy().agg(
        F.sum(F.when(F.col("reason").isNull(), F.col("n")).otherwise(0)).alias("kept"),
        F.sum(F.when(F.col("reason").isNotNull(), F.col("n")).otherwise(0)).alias("skipped"),
    )
    counts.write.mode(NEW_ONLY).json(f"{out_folder}/counts")
    return table


def record_counts(spark: SparkSession, out_folder: str) -> DataFrame:
    """The kept and skipped counts a rate job wrote to ``out_folder``."""
    return spark.read.schema("kept long, skipped long").json(f"{out_folder}/counts")


def clean_review_table_build(spark: SparkSession, folder: str, table_folder: str, quarantine_folder: str) -> DataFrame:
    """Typed table of valid records plus a quarantine of rejected ones, both Parquet.

    Each run writes a new ``run=<stamp>`` folder under ``table_folder`` and under
    ``quarantine_folder``, then one marker for both. ``read_clean_table`` and
    ``read_quarantine`` read the newest marked run, so a rerun replaces what readers see,
    an unfinished one is never seen, and nothing is appended to or deleted.
    Returns this run's clean table.
    """
    run = new_run()
    table_run, quarantine_run = f"{table_folder.rstrip('/')}/{run}", f"{quarantine_folder.rstrip('/')}/{run}"
    checked = _checked(spark, folder)
    _typed_clean(checked).write.mode(NEW_ONLY).parquet(table_run)
    checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "record").write.mode(
        NEW_ONLY
    ).parquet(quarantine_run)
    mark_finished(spark, table_folder, run)
    return spark.read.parquet(table_run)


def read_clean_table(spark: SparkSession, table_folder: str) -> DataFrame:
    """The clean table of the newest finished ``clean_review_table_build``."""
    return spark.read.parquet(f"{table_folder.rstrip('/')}/{latest_run(spark, table_folder)}")


def read_quarantine(spark: SparkSession, table_folder: str, quarantine_folder: str) -> DataFrame:
    """The quarantine that belongs to what ``read_clean_table`` returns."""
    return spark.read.parquet(f"{quarantine_folder.rstrip('/')}/{latest_run(spark, table_folder)}")


# ---- per-file inspection ------------------------------------------------------------

def export_file_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, records, repeated headers, wrong widths, cut-off tail, maxima.

    One pass over the cut records, of which only these facts are stored: every physical
    line belongs to exactly one record (header and blank lines included), so a file's line
    count is where its last record ends.
    """
    raw = X.raw_lines(spark, folder)
    rows = X.all_records(raw, {
        "n_fields": F.col("n_fields"), "repeats": F.col("record") == F.col("header"),
        "longest": F.array_max(F.transform("fields", lambda v: F.length(v))),
    }, X.header_lines(raw))
    counted = (F.col("line_no") > 1) & ~F.col("blank")
    return rows.groupBy("path").agg(
        F.first("file_name").alias("file_name"),
        # Blank lines are no records, but they are lines, also at the end of a file.
        F.max(F.col("line_no") + F.col("n_lines") - 1).alias("physical_lines"),
        F.count_if(counted).alias("records"),
        F.count_if(counted & F.col("repeats")).alias("header_repeats"),
        F.count_if(counted & F.col("complete") & (F.col("n_fields") < X.RECORD_WIDTH)).alias("short_records"),
        F.count_if(counted & F.col("complete") & (F.col("n_fields") > X.RECORD_WIDTH)).alias("wide_records"),
        F.coalesce(F.max(counted & ~F.col("complete")), F.lit(False)).alias("cut_off"),
        F.max(F.when(counted, F.col("n_lines"))).alias("max_record_lines"),
        F.max(F.when(counted & F.col("complete"), F.col("longest"))).cast("long").alias("max_field_chars"),
    ).drop("path")


def export_header_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, whether its header names and order equal the first file's.

    Jobs that take fields by position read a file whose header differs under the wrong
    names. Columns: file_name, n_fields,
    matches_first, first_difference (0-based index of the first differing name, or the
    shorter length when one header extends the other; null when they match).
    """
    expected = F.array(*[F.lit(n) for n in X.header_fields(spark, folder)])
    # A file's first line is the first of its first split; no other line is parsed.
    firsts = X.raw_lines(spark, folder).filter(F.col("block") == 0).groupBy("path").agg(
        F.min(F.struct("rid", "file_name", "line")).alias("h")
    )
    headers = firsts.select("h.file_name", csv_fields("h.line").alias("names"))
    diff_at = F.array_position(
        F.zip_with("names", expected, lambda a, b: F.coalesce(a == b, F.lit(False))), F.lit(False)
    )
    matches = F.col("names") == expected
    return headers.select(
        "file_name",
        F.size("names").cast("int").alias("n_fields"),
        matches.alias("matches_first"),
        F.when(~matches, (diff_at - 1).cast("int")).alias("first_difference"),
    )


def long_field_records(spark: SparkSession, folder: str, limit: int = FIELD_SIZE_LIMIT) -> DataFrame:
    """Fields of complete records longer than ``limit`` characters."""
    long = F.filter(F.transform("fields", lambda v, i: F.struct(i.alias("field_index"), F.length(v).alias("chars"))), lambda f: f["chars"] > limit)
    records = X.parsed_records(X.raw_lines(spark, folder), {"long": long})
    return records.select("file_name", "line_no", F.inline("long")).select(
        "file_name", "line_no", F.col("field_index").cast("int"), F.col("chars").cast("long")
    )


def scan_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Records per read mode against the physical line count and the multi-line read.

    ``lost`` is the multi-line read's records minus the mode's; rows equal to their file's
    header are left out of every mode. ``scan_partitions`` is the text scan's input
    partition count, which all three modes share here. Nothing but widths is stored of
    the records, and lines are counted as they are read.
    """
    parts = spark.read.text(folder).rdd.getNumPartitions()
    raw = X.raw_lines(spark, folder)
    headers = X.header_lines(raw)
    whole = F.coalesce((F.col("n_fields") == X.RECORD_WIDTH) & (F.col("record") != F.col("header")), F.lit(False))
    records = X.all_records(raw, {"whole": whole}, headers)
    alone = raw.join(headers, "path").filter((F.col("line") != F.col("header")) & (F.size(csv_fields("line")) == X.RECORD_WIDTH))
    per_file = records.groupBy("path").agg(
        F.count_if(F.col("whole")).alias("multiline"), F.max(F.col("line_no") + F.col("n_lines") - 2).alias("lines")
    )
    counts = per_file.agg(F.sum("multiline").alias("multiline"), F.sum("lines").alias("lines")).crossJoin(
        alone.agg(F.count(F.lit(1)).alias("line_split"))
    )
    modes = F.array(*[F.struct(F.lit(m).alias("mode"), F.coalesce(F.col(c), F.lit(0)).alias("records")) for m, c in
                      (("multiline", "multiline"), ("line_split", "line_split"), ("parallel", "multiline"))])
    return counts.select(F.inline(modes), "lines", "multiline").select(
        "mode", F.col("lines").alias("physical_lines"), "records", (F.coalesce("multiline", F.lit(0)) - F.col("records")).alias("lost"),
        F.lit(parts).cast("int").alias("scan_partitions"),
    )


# ---- the study jobs -----------------------------------------------------------------

_STUDY_NAMES = {
    "recommended": "recommended",
    "received_for_free": "received_for_free",
    "steam_purchase": "steam_purchase",
    "author.playtime_at_review": "author_playtime_at_review",
}


def _study_records(spark: SparkSession, folder: str) -> DataFrame:
    """Study fields of the headed multi-line read, each file's by the names of its own header."""
    raw = X.raw_lines(spark, folder)
    whole = F.coalesce(F.col("n_fields") == X.RECORD_WIDTH, F.lit(False))
    records = X.parsed_records(raw, {**X.named_fields(_STUDY_NAMES), "whole": whole}, X.header_lines(raw))
    return records.filter("whole").select("file_name", "line_no", *_STUDY_NAMES.values())


def _study_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Study fields of the line-by-line read. Headers are known by their text, so lines need
    no numbers and are parsed as they are read."""
    raw = X.raw_lines(spark, folder)
    data = raw.join(X.header_lines(raw), "path").filter(F.col("line") != F.col("header"))
    parsed = data.withColumn("fields", csv_fields("line"))
    named = [c.alias(name) for name, c in X.named_fields(_STUDY_NAMES).items()]
    return parsed.filter(F.size("fields") == X.RECORD_WIDTH).select("file_name", *named)


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to the new ``path`` and reads it back: later steps reuse it without
    lineage."""
    df.write.mode(NEW_ONLY).parquet(path)
    return df.sparkSession.read.parquet(path)


def _long_form(clean: DataFrame) -> DataFrame:
    """The study's count and five rate results in one long table.

    The DataFrame results come from one aggregation to exposure-by-band-by-purchase
    cells; the SQL result is answered by Spark SQL over ``clean`` as view ``reviews``.
    """
    cells = clean.groupBy("received_for_free", "band", "steam_purchase").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rec").cast("long")).alias("pos")
    ).checkpoint(eager=True)

    def result(name, keys, frame=None):
        src = cells if frame is None else frame
        g = src.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
        cols = []
        for k in ("received_for_free", "band", "steam_purchase"):
            cols.append(F.col(k) if k in keys else F.lit(None).cast("string").alias(k))
        return g.select(F.lit(name).alias("result"), *cols, "n", "pos", rate_half_up("pos", "n").alias("rate"))

    count_row = cells.agg(F.sum("n").alias("n")).select(
        F.lit("clean_count").alias("result"), *[F.lit(None).cast("string").alias(k) for k in ("received_for_free", "band", "steam_purchase")],
        "n", F.lit(None).cast("long").alias("pos"), F.lit(None).cast("double").alias("rate"),
    )
    by_sql = rates.rate_by_exposure_sql(clean, "reviews", with_pos=True)
    sql_rows = by_sql.select(
        F.lit("by_exposure_sql").alias("result"), "received_for_free", F.lit(None).cast("string").alias("band"),
        F.lit(None).cast("string").alias("steam_purchase"), "n", F.col("pos").cast("long").alias("pos"), "rate",
    )
    out = (
        count_row.unionByName(result("by_exposure", ["received_for_free"]))
        .unionByName(result("by_band_exposure", ["band", "received_for_free"]))
        .unionByName(result("by_band", ["band"]))
        .unionByName(result("by_purchase", ["steam_purchase"], cells.filter(is_flag("steam_purchase"))))
        .unionByName(sql_rows)
    )
    return out


def _study(rows: DataFrame, work_folder: str) -> DataFrame:
    clean = clean_reviews(rows).select("received_for_free", "band", "steam_purchase", "rec", "recommended")
    return _long_form(_materialise(clean, f"{new_run_folder(work_folder)}/clean"))


def multiline_review_study_job(spark: SparkSession, folder: str, work_folder: str) -> DataFrame:
    """The study's multi-line CSV job: headed read, width check, one clean, six results.

    The clean rows are written once to a new run folder under ``work_folder`` and every
    result reads them from there; the SQL result queries them as view ``reviews``.
    """
    return _study(_study_records(spark, folder), work_folder)


def line_split_review_study_job(spark: SparkSession, folder: str, work_folder: str) -> DataFrame:
    """The same study job over the line-by-line read, lost records and fragments included."""
    return _study(_study_lines(spark, folder), work_folder)


def free_copy_bias_study(spark: SparkSession, folder: str, report_folder: str) -> DataFrame:
    """From raw exports to the stratified free-against-bought test in one job.

    Reads the exports once (headed multi-line read), cleans, tests overall and per band,
    writes the tests and their display texts (JSON lines) to ``tests`` and ``report`` in
    a new run folder under ``report_folder``, and returns the tests.
    """
    clean = clean_reviews(_study_records(spark, folder))
    run = new_run_folder(report_folder)
    tests = _materialise(significance.stratified_test(clean), f"{run}/tests")
    significance.test_report(tests).coalesce(1).write.mode(NEW_ONLY).json(f"{run}/report")
    return tests


# ---- subsets --------------------------------------------------------------------------

def prefix_lines(lines: DataFrame, n: int, margin: int = 0) -> DataFrame:
    """Each file's lines up to ``n`` data lines after the header, less ``margin``."""
    return lines.filter(F.col("line_no") <= F.lit(n + 1 - margin))


def prefix_subset(spark: SparkSession, folder: str, out_folder: str, n: int = 1_000_000, margin: int = 0) -> DataFrame:
    """Cuts every export to its first ``n`` data lines less ``margin`` and writes the cut
    files, header included, to ``out_folder``. Returns the written lines.

    Each cut file has one writer task, which holds at most ``n + 1`` lines.
    ``out_folder`` must not exist yet.
    """
    subset = prefix_lines(X.export_lines(spark, folder), n, margin)
    X.write_export_files(subset, out_folder)
    return X.export_lines(spark, out_folder)


def subset_conclusion_job(
    spark: SparkSession, folder: str, work_folder: str, sizes=DEFAULT_SUBSET_LINES, margin: int = 50
) -> DataFrame:
    """Reruns the study on leading subsets of the exports and compares each conclusion.

    Every subset is written as files with their header under a new run folder of
    ``work_folder``, then read back and run through the same read, clean and test as the
    full exports.
    """
    run = new_run_folder(work_folder)
    lines = X.export_lines(spark, folder)
    frames = []
    for n in sizes:
        sub_folder = f"{run}/subset_{int(n)}"
        X.write_export_files(prefix_lines(lines, int(n), margin), sub_folder)
        frames.append((str(int(n)), sub_folder))
    frames.append(("full", folder))
    per_sample = None
    for label, path in frames:
        clean = clean_reviews(_study_records(spark, path))
        cells = significance.cell_counts(clean, F.col("received_for_free") == "True", F.col("rec") == 1).withColumn(
            "sample", F.lit(label)
        )
        per_sample = cells if per_sample is None else per_sample.unionByName(cells)
    tests = significance.with_test_columns(per_sample)
    full_sign = F.max(F.when(F.col("sample") == "full", F.signum("diff_pp"))).over(Window.partitionBy())
    flag = F.when(F.col("sample") == "full", F.lit(False)).otherwise(F.signum("diff_pp") != full_sign)
    return tests.select("sample", F.col("n").alias("records"), "diff_pp", "p", flag.alias("sign_reversed"))
