"""Export-file reading against the CSV module, at split sizes that cut records."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ratelens.plans import exports as jobs
from ratelens.sources import exports as X
from tests.csvfixtures import (
    EDGE_CASES, HEADER, csv_oracle, edge_case_text, encode, random_export, record, write_files,
)


@pytest.fixture
def small_splits(spark):
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.fixture(scope="module")
def edge_folder():
    folder = tempfile.mkdtemp(prefix="edge-", dir="/tmp")
    write_files(folder, {"reviews_00000.csv": edge_case_text()})
    return folder


def _records(spark, folder):
    return {(r.file_name, r.line_no): r for r in X.parallel_multiline_scan(spark, folder).collect()}


def test_records_match_csv_module_across_splits(spark, small_splits):
    rng = random.Random(5)
    folder = tempfile.mkdtemp(prefix="random-", dir="/tmp")
    texts = {f"reviews_{i:05d}.csv": random_export(rng, 120, i * 1000, cut_off=(i == 1)) for i in range(3)}
    write_files(folder, texts)
    assert spark.read.text(folder).rdd.getNumPartitions() > 3
    got = _records(spark, folder)
    expected = {(name, k): v for name, text in texts.items() for k, v in csv_oracle(text).items()}
    assert set(got) == set(expected)
    for key, (n_lines, body, width) in expected.items():
        r = got[key]
        assert (r.n_lines, r.record) == (n_lines, body), key
        assert r.n_fields == width
        assert r.complete == (width is not None)


def test_results_do_not_depend_on_split_size(spark, edge_folder, small_splits):
    small = sorted(tuple(r) for r in X.parallel_multiline_scan(spark, edge_folder).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 1024 * 1024))
    large = sorted(tuple(r) for r in X.parallel_multiline_scan(spark, edge_folder).collect())
    assert small == large


def test_line_numbers_are_exact(spark, edge_folder, small_splits):
    rows = X.export_lines(spark, edge_folder).orderBy("line_no").collect()
    expected = edge_case_text().split("\n")[:-1]
    assert [r.line for r in rows] == expected
    assert [r.line_no for r in rows] == list(range(1, len(expected) + 1))


def test_edge_cases_through_each_read(spark, edge_folder, small_splits):
    records = X.parallel_multiline_scan(spark, edge_folder).collect()
    assert len(records) == 20
    assert [r.complete for r in records if not r.complete] == [False]

    multi = X.multiline_scan(spark, edge_folder).select(F.col("fields")[0].alias("id")).collect()
    assert sorted(int(r.id) for r in multi) == [i for i in range(1, 20) if i not in (17, 18)]

    split = X.line_split_scan(spark, edge_folder).select(F.col("fields")[0].alias("id")).collect()
    assert sorted(int(r.id) for r in split) == [i for i in range(1, 20) if i not in (7, 17, 18)]

    checked = dict(enumerate(jobs._checked(spark, edge_folder).orderBy("line_no").collect(), start=1))
    for i, (_, expected) in enumerate(EDGE_CASES, start=1):
        r = checked[i]
        assert (r.reason or r.band) == expected and (r.record is None) == (r.reason is None), i
    assert checked[20].reason == "short_row"


def test_study_clean_rows_from_multiline_read(spark, edge_folder, small_splits):
    names = X.header_fields(spark, edge_folder)
    assert names[0] == "" and names[21] == "author.playtime_at_review"
    rows = jobs._study_records(spark, edge_folder)
    from ratelens.operators.clean import clean_reviews

    ids = sorted(int(r.line_no) for r in clean_reviews(rows).collect())
    kept_lines = {r.line_no for r in X.parallel_multiline_scan(spark, edge_folder).collect()}
    assert len(ids) == 9 and set(ids) <= kept_lines


def test_long_fields_and_health(spark, edge_folder, small_splits):
    long = jobs.long_field_records(spark, edge_folder).collect()
    assert [(r.field_index, r.chars) for r in long] == [(5, 200_000)]
    health = jobs.export_file_health(spark, edge_folder).collect()[0]
    assert health.physical_lines == len(edge_case_text().split("\n")) - 1
    assert (health.records, health.short_records, health.wide_records, health.cut_off) == (20, 1, 1, True)
    assert health.max_field_chars == 200_000 and health.max_record_lines == 3


def test_rate_job_counts_and_text(spark, edge_folder, small_splits):
    out = tempfile.mkdtemp(prefix="ratejob-", dir="/tmp")
    table = jobs.distributed_rate_table_job(spark, edge_folder, out)
    assert sum(r.n for r in table.collect()) == 10
    counts = jobs.record_counts(spark, out).collect()[0]
    assert (counts.kept, counts.skipped) == (10, 10)
    lines = sorted(open(os.path.join(out, "rate_table", f)).read() for f in os.listdir(os.path.join(out, "rate_table")) if f.startswith("part-"))
    text = "".join(lines)
    assert "False\t2_1to10h\t6\t6\t1.0000\n" in text


def test_write_then_read_round_trip(spark, edge_folder, small_splits):
    lines = X.export_lines(spark, edge_folder)
    out = tempfile.mkdtemp(prefix="roundtrip-", dir="/tmp") + "/files"
    X.write_export_files(lines, out)
    again = X.export_lines(spark, out)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in lines.collect())


def test_native_multiline_reader_keeps_the_same_records(spark, edge_folder):
    native = X.native_multiline_read(spark, edge_folder)
    cols = [F.col(f"`{c}`") for c in native.columns if c != "file_name"]
    got = sorted(tuple(r) for r in native.select(F.array(*cols).alias("f")).select("f").collect())
    ours = sorted(tuple(r) for r in X.multiline_scan(spark, edge_folder).select("fields").collect())
    assert got == ours


def test_prefix_subset_cuts_physical_lines(spark, edge_folder):
    out = tempfile.mkdtemp(prefix="subset-", dir="/tmp") + "/cut"
    rows = jobs.prefix_subset(spark, edge_folder, out, n=5, margin=2).orderBy("line_no").collect()
    expected = edge_case_text().split("\n")[:4]
    assert [r.line for r in rows] == expected and [r.line_no for r in rows] == [1, 2, 3, 4]


def test_subset_conclusion_drops_records_cut_by_the_boundary(spark, edge_folder):
    work = tempfile.mkdtemp(prefix="subsets-", dir="/tmp")
    got = {r.sample: r for r in jobs.subset_conclusion_job(spark, edge_folder, work, sizes=(5, 10), margin=2).collect()}
    # Lines 2-4 hold records 1-3; up to line 9, record 7 (lines 8-10) is cut off.
    assert (got["5"].records, got["10"].records, got["full"].records) == (3, 6, 9)
    assert got["full"].sign_reversed is False
    assert got["5"].diff_pp is None and got["5"].sign_reversed is None


def test_jobs_never_replace_existing_output(spark, edge_folder):
    out = tempfile.mkdtemp(prefix="nooverwrite-", dir="/tmp")
    jobs.distributed_rate_table_job(spark, edge_folder, out)
    with pytest.raises(Exception):
        jobs.distributed_rate_table_job(spark, edge_folder, out)
    assert jobs.record_counts(spark, out).count() == 1


def test_clean_table_rerun_replaces_what_readers_see(spark, edge_folder):
    base = tempfile.mkdtemp(prefix="cleanruns-", dir="/tmp")
    first = jobs.clean_review_table_build(spark, edge_folder, base + "/clean", base + "/quarantine").count()
    second = jobs.clean_review_table_build(spark, edge_folder, base + "/clean", base + "/quarantine").count()
    runs = [d for d in os.listdir(base + "/clean") if d.startswith("run=")]
    assert len(runs) == 2
    assert jobs.read_clean_table(spark, base + "/clean").count() == first == second == 10
    assert jobs.read_quarantine(spark, base + "/clean", base + "/quarantine").count() == 10
    # A newer run that stopped before its end is not read.
    spark.range(2).write.parquet(base + "/clean/run=99990101T000000000000Z-unfinished")
    assert jobs.read_clean_table(spark, base + "/clean").count() == 10
    assert jobs.read_quarantine(spark, base + "/clean", base + "/quarantine").count() == 10


def test_each_file_is_read_by_its_own_header(spark):
    def swapped(row):
        row = list(row)
        row[8], row[14] = row[14], row[8]
        return row

    rows = [record(i, rec="True", free="False") for i in range(5)]
    folder = tempfile.mkdtemp(prefix="headers-", dir="/tmp")
    write_files(folder, {
        "a.csv": encode([HEADER, *rows]), "b c.csv": encode([swapped(HEADER), *map(swapped, rows)]),
    })
    for read in (jobs._study_records, jobs._study_lines):
        got = read(spark, folder).select("file_name", "recommended", "received_for_free").collect()
        assert sorted(map(tuple, got)) == [("a.csv", "True", "False")] * 5 + [("b c.csv", "True", "False")] * 5


def test_records_are_the_same_when_the_split_table_is_shuffled(spark, small_splits, monkeypatch):
    rng = random.Random(17)
    folder = tempfile.mkdtemp(prefix="shuffled-", dir="/tmp")
    texts = {f"reviews_{i:05d}.csv": random_export(rng, 80, i * 1000, cut_off=(i == 0)) for i in range(2)}
    write_files(folder, texts)
    monkeypatch.setattr(X, "SPLIT_TABLE_BROADCAST_BYTES", 0)
    got = _records(spark, folder)
    expected = {(name, k): v for name, text in texts.items() for k, v in csv_oracle(text).items()}
    assert set(got) == set(expected)
    for key, (n_lines, body, width) in expected.items():
        assert (got[key].n_lines, got[key].record, got[key].n_fields) == (n_lines, body, width)
    lines = {(r.file_name, r.line_no): r.line for r in X.export_lines(spark, folder).collect()}
    assert lines == {(n, i + 1): line for n, t in texts.items() for i, line in enumerate(t.split("\n")[:-1])}


def test_header_consistency_flags_a_renamed_column(spark):
    from tests.csvfixtures import HEADER, encode, record

    folder = tempfile.mkdtemp(prefix="headers-", dir="/tmp")
    renamed = list(HEADER)
    renamed[8] = "recommended_flag"
    write_files(folder, {
        "a.csv": encode([HEADER, record(1)]),
        "b.csv": encode([renamed, record(2)]),
        "c.csv": encode([HEADER[:22], record(3)]),
    })
    got = {r.file_name: (r.n_fields, r.matches_first, r.first_difference) for r in jobs.export_header_consistency(spark, folder).collect()}
    assert got == {"a.csv": (23, True, None), "b.csv": (23, False, 8), "c.csv": (22, False, 22)}


def _sparsely_quoted(rng, n):
    """Records whose fields are quoted only where they must be; made up for the test."""
    bodies = ['a 27" screen', "plain", 'two\nlines, "x"', 'ends with "', '"starts', "\n\n", 'say ""hi""', "", 'a\n"\n,"b']
    lines = []
    for i in range(n):
        fields = [str(i), rng.choice(bodies), rng.choice(bodies), "True"]
        must = lambda f: f.startswith('"') or "," in f or "\n" in f
        lines.append(",".join('"' + f.replace('"', '""') + '"' if must(f) else f for f in fields) + "\n")
    return "id,a,b,flag\n" + "".join(lines)


def test_plain_quotes_open_nothing_wherever_files_are_split(spark, small_splits):
    rng = random.Random(23)
    folder = tempfile.mkdtemp(prefix="plainquotes-", dir="/tmp")
    texts = {f"r{i}.csv": _sparsely_quoted(rng, 700) for i in range(2)}
    write_files(folder, texts)
    lazy = X.parallel_multiline_scan(spark, folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")  # another layout before the result is used
    expected = {(name, k): v for name, text in texts.items() for k, v in csv_oracle(text).items()}
    for records in (lazy, X.parallel_multiline_scan(spark, folder)):
        got = {(r.file_name, r.line_no): r for r in records.collect()}
        assert set(got) == set(expected)
        assert all((got[k].n_lines, got[k].record, got[k].n_fields) == (*v[:2], 4) for k, v in expected.items())


def test_fields_full_of_quotes_and_text_after_a_closing_quote(spark):
    folder = tempfile.mkdtemp(prefix="quotes-", dir="/tmp")
    many = '""' * 200_000
    write_files(folder, {"a b+c.csv": f'h1,h2,h3\n1,"{many}",x\n2,"ab"cd,y\r\n'})
    rows = X.export_records(spark, folder).orderBy("line_no").collect()
    assert [r.file_name for r in rows] == ["a b+c.csv"] * 2
    assert rows[0].fields == ["1", '"' * 200_000, "x"]
    assert rows[1].fields == ["2", "abcd", "y\r"]


def test_blank_lines_at_the_end_are_lines(spark):
    folder = tempfile.mkdtemp(prefix="blank-", dir="/tmp")
    write_files(folder, {"a.csv": "h,_created\n1,2\n\n\n", "b.csv": "h,_created\n3,4\n"})
    health = {r.file_name: (r.physical_lines, r.records) for r in jobs.export_file_health(spark, folder).collect()}
    assert health == {"a.csv": (4, 1), "b.csv": (2, 1)}
    assert all(r.matches_first for r in jobs.export_header_consistency(spark, folder).collect())
