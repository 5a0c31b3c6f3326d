"""Exports of different layouts and the versions they bring, on small made-up files."""

import os
import shutil
import tempfile
from datetime import datetime

import pytest

from ratelens.operators.versions import RECORDS, latest_versions, stored_seconds, verdict_changes
from ratelens.plans import crawls
from ratelens.sources.exports import RECORD_WIDTH
from ratelens.streaming import refresh
from ratelens.streaming.commits import read_committed

FIELDS = list(crawls.FIELDS)
FILLERS = [f"x{i}" for i in range(RECORD_WIDTH - 1 - len(FIELDS))]


def _file(order, rows, tail=""):
    """A file whose columns stand in ``order``; rows give the values of FIELDS."""
    names = ["", *order]
    lines = [",".join(names)]
    for row in rows:
        values = dict(zip(FIELDS, row))
        lines.append(",".join(str(values.get(n, "")) for n in names))
    return "\n".join(lines) + "\n" + tail


@pytest.fixture(scope="module")
def folders():
    first = _file([*FIELDS, *FILLERS], [
        (1, 10, "english", '"two\nlines, ""quoted"""', 100, "True", "True", "False", 30),
        (2, 10, "english", "plain", 100, "False", "", "True", 700),
    ])
    # A quote inside a field that doesn't start with one is text; the last record is cut off.
    second = _file([*FILLERS, *reversed(FIELDS)], [
        (1, 10, "german", 'on a 27" screen', 200, "False", "True", "False", 40),
        (2, 10, "german", "older", 50, "True", "True", "True", 700),
        (3, 20, "german", "new", 70, "True", "True", "False", "12 h"),
        (4, 20, "german", "new", 70, "True", "True", "False", 5),
        (4, 20, "german", "same time", 70, "False", "True", "False", 5),
        ("5x", 20, "german", "bad id", 70, "False", "True", "False", 5),
    ], ",".join(["", *FILLERS, *reversed(FIELDS)]) + '\nshort,row\n9,"cut off')
    out = []
    for name, text in (("a.csv", first), ("b.csv", second)):
        folder = tempfile.mkdtemp(prefix="crawl-", dir="/tmp")
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
        out.append(folder)
    return out


def test_each_file_s_header_names_its_fields(spark, folders):
    rows = {(r.file_name, r.line_no): r for r in crawls.merge_exports(spark, folders).collect()}
    assert sorted(rows) == [("a.csv", 2), ("a.csv", 4)] + [("b.csv", n) for n in range(2, 8)]
    assert rows["a.csv", 2].review == 'two\nlines, "quoted"' and rows["a.csv", 4].steam_purchase is None
    assert rows["b.csv", 2].review == 'on a 27" screen' and rows["b.csv", 2].playtime_at_review == "40"


@pytest.mark.parametrize("reverse", [False, True])
def test_refreshed_table_does_not_depend_on_the_order_of_files(spark, folders, reverse):
    watched, base = tempfile.mkdtemp(prefix="watched-", dir="/tmp"), tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    run = lambda: refresh.start_refresh_stream(spark, watched, f"{base}/checkpoint", f"{base}/versions", f"{base}/aside").awaitTermination()
    for folder in reversed(folders) if reverse else folders:
        for name in os.listdir(folder):
            with open(f"{folder}/{name}", encoding="utf-8") as source, open(f"{watched}/{name}", "w", encoding="utf-8") as target:
                target.write(source.read())
        run()
    run()
    day = datetime(1970, 1, 1, 0, 1, 40, 900_000)  # second 100
    clean = spark.createDataFrame([
        (1, 10, "True", "False", "True", 1, 30.0, "1_under1h", day, 5), (2, 10, "True", "True", None, 1, 700.0, "3_10to100h", day, 6),
        (2, 10, "False", "True", None, 0, 800.0, "3_10to100h", day, 7), (8, 30, "True", "False", None, 1, 1.0, "1_under1h", day, 8),
    ], "review_id long, app_id long, recommended string, received_for_free string, steam_purchase string, rec int, mins double, band string, "
       "timestamp_updated timestamp_ntz, row_index long")
    table = {r.review_id: r for r in refresh.write_refreshed(spark, clean, f"{base}/versions", f"{base}/table").collect()}
    assert {i: (r.status, r.rec, r.updated_at) for i, r in table.items()} == {
        1: ("updated", 0, 200), 2: ("kept", 0, 100), 4: ("new", 0, 70), 8: ("kept", 1, 100)
    }
    aside = sorted((r.reason, r.record) for r in refresh.read_set_aside(spark, f"{base}/aside").collect())
    assert [r for r, _ in aside] == ["bad_id", "bad_number", "cut_off", "repeated_header", "wrong_width"]
    assert aside[2][1].startswith('9,"cut off') and aside[4][1] == "short,row"
    changes = verdict_changes(latest_versions(clean, refresh.read_versions(spark, f"{base}/versions"))).collect()
    assert [tuple(r) for r in changes] == [("False", "1_under1h", 1, 1, 0, -100.0)]


def test_waiting_files_are_refreshed_in_one_batch(spark, folders):
    watched, base = tempfile.mkdtemp(prefix="watched-", dir="/tmp"), tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    for folder in folders:
        for name in os.listdir(folder):
            shutil.copyfile(f"{folder}/{name}", f"{watched}/{name}")
    refresh.start_refresh_stream(spark, watched, f"{base}/checkpoint", f"{base}/versions", f"{base}/aside").awaitTermination()
    versions = read_committed(spark, f"{base}/versions", RECORDS).select("batch_id", "file_name", "line_no").collect()
    assert sorted(tuple(r) for r in versions) == [(0, "a.csv", 2), (0, "a.csv", 4)] + [(0, "b.csv", n) for n in (2, 3, 5, 6)]


def test_stored_seconds_know_no_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = spark.sql("SELECT timestamp_ntz'2021-03-28 02:30:00.999' AS t").select(stored_seconds("t").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.s == 1616898600
