"""Streams over arriving files end equal to the batch jobs, across restarts."""

import os
import random
import shutil
import tempfile

from pyspark.sql import functions as F

from ratelens.plans import exports as jobs
from ratelens.streaming import exports as export_streams
from ratelens.streaming import reviews as review_streams
from tests.csvfixtures import random_export, write_files


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_export_streams_count_every_file_once(spark):
    rng = random.Random(9)
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source, watch = os.path.join(base, "source"), os.path.join(base, "watch")
    texts = {f"reviews_{i:05d}.csv": random_export(rng, 60, i * 1000, cut_off=(i == 2)) for i in range(4)}
    write_files(source, texts)
    os.makedirs(watch)
    checkpoint, state = os.path.join(base, "ckpt"), os.path.join(base, "state")
    clean, quarantine = os.path.join(base, "clean"), os.path.join(base, "quarantine")
    for name in sorted(texts):
        shutil.copyfile(os.path.join(source, name), os.path.join(watch, f".{name}"))
        os.rename(os.path.join(watch, f".{name}"), os.path.join(watch, name))
        export_streams.start_export_cells_stream(spark, watch, checkpoint, state).awaitTermination()
        export_streams.start_clean_ingest_stream(spark, watch, checkpoint + "2", clean, quarantine).awaitTermination()
    # A restart with nothing new adds nothing.
    export_streams.start_export_cells_stream(spark, watch, checkpoint, state).awaitTermination()
    out = os.path.join(base, "batch")
    assert _rows(export_streams.rate_table_from_cells(spark, state)) == _rows(
        jobs.distributed_rate_table_job(spark, source, out))
    assert _rows(export_streams.retention_by_file_from_cells(spark, state)) == _rows(
        jobs.retention_audit_by_file(spark, source))
    assert _rows(export_streams.read_clean_table(spark, clean)) == _rows(
        jobs.clean_review_table_build(spark, source, out + "/clean", out + "/quarantine"))


def test_waiting_exports_are_taken_in_one_batch(spark):
    rng = random.Random(4)
    base = tempfile.mkdtemp(prefix="waiting-", dir="/tmp")
    watch, clean, quarantine = (os.path.join(base, name) for name in ("watch", "clean", "quarantine"))
    write_files(watch, {f"reviews_{i:05d}.csv": random_export(rng, 20, i * 1000, cut_off=(i == 1)) for i in range(3)})
    export_streams.start_clean_ingest_stream(spark, watch, base + "/ckpt", clean, quarantine).awaitTermination()
    assert [name for name in os.listdir(base + "/ckpt/commits") if name.isdigit()] == ["0"]
    assert _rows(export_streams.read_clean_table(spark, clean)) == _rows(
        jobs.clean_review_table_build(spark, watch, base + "/batch/clean", base + "/batch/quarantine"))


def test_review_streams_fold_late_rows_into_their_groups(spark):
    base = tempfile.mkdtemp(prefix="review-stream-", dir="/tmp")
    watch = os.path.join(base, "watch")
    os.makedirs(watch)
    rows = [
        (i, "True" if i % 3 else "False", "True" if i % 5 == 0 else "False", str(i * 37 % 9000),
         f"20{10 + i % 9}-0{1 + i % 9}-15 10:00:00")
        for i in range(200)
    ]
    # Made-up late rows: old reviews that arrive after all others.
    rows += [(500 + i, "False", "True", "30", "2009-12-02 00:00:00") for i in range(5)]
    schema = "row_index long, recommended string, received_for_free string, author_playtime_at_review string, ts string"
    df = spark.createDataFrame(rows, schema).select(
        "row_index", "recommended", "received_for_free", "author_playtime_at_review",
        F.to_timestamp_ntz("ts").alias("timestamp_created"),
    )
    chunks = os.path.join(base, "chunks")
    df.repartitionByRange(4, "row_index").write.parquet(chunks)
    parts = sorted(p for p in os.listdir(chunks) if p.startswith("part-"))
    for i, p in enumerate(parts):
        shutil.copyfile(os.path.join(chunks, p), os.path.join(watch, f"c{i}.parquet"))
        review_streams.start_monthly_rates_stream(spark, watch, df.schema, base + "/ck1", base + "/months").awaitTermination()
        review_streams.start_band_cells_stream(spark, watch, df.schema, base + "/ck2", base + "/bands").awaitTermination()
    months = {(r.month.isoformat(), r.received_for_free): (r.n, r.pos) for r in
              review_streams.monthly_rates_from_snapshot(spark, base + "/months").collect()}
    assert months[("2009-12-01", "True")] == (5, 0)
    total = sum(n for n, _ in months.values())
    tests = {r.stratum: r for r in review_streams.stratified_test_from_cells(spark, base + "/bands").collect()}
    assert tests["overall"].n == total


def test_a_replayed_batch_counts_once(spark):
    from ratelens.streaming.commits import read_committed, read_latest_committed, write_batch

    folder = tempfile.mkdtemp(prefix="commits-", dir="/tmp") + "/state"
    rows = spark.createDataFrame([("x", 1), ("y", 2)], "k string, v long")
    write_batch(rows, folder, 0)
    write_batch(rows, folder, 0)  # the same batch again, as after a failure
    write_batch(rows.filter("k = 'x'"), folder, 1)
    # An attempt without its commit marker, as when a task dies mid-write.
    rows.write.parquet(f"{folder}/batch_id=2/attempt=unfinished")
    got = sorted(tuple(r) for r in read_committed(spark, folder, "k string, v long").select("k", "v", "batch_id").collect())
    assert got == [("x", 1, 0), ("x", 1, 1), ("y", 2, 0)]
    assert [tuple(r) for r in read_latest_committed(spark, folder, "k string, v long").collect()] == [("x", 1)]
