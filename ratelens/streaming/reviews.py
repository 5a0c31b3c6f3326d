"""Streams over review rows arriving as Parquet files, in file order.

Both jobs are streaming aggregations whose state is one row per group: a band, or a
calendar month and exposure. Late rows (old reviews arriving last) update their group in
the state store; the state is bounded by the number of groups, not by the rows, so no
watermark has to drop anything. Each trigger commits the complete current table as a
new snapshot (``ratelens.streaming.commits``); readers take the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratelens.functions import rate_half_up
from ratelens.operators.clean import clean_reviews
from ratelens.operators.significance import TEST_COLUMNS, with_decision, with_overall, with_test_columns
from ratelens.streaming.commits import read_latest_committed, write_batch


def _review_stream(spark: SparkSession, watch_folder: str, schema, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(watch_folder)


def _start(agg: DataFrame, snapshot_folder: str, checkpoint: str, once: bool) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, snapshot_folder, batch_id)

    writer = agg.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_band_cells_stream(
    spark: SparkSession, watch_folder: str, schema, checkpoint: str, snapshot_folder: str,
    files_per_batch: int = 1, once: bool = True,
) -> StreamingQuery:
    """Keeps the free-against-bought cells per band current; see ``stratified_test_from_cells``."""
    clean = clean_reviews(_review_stream(spark, watch_folder, schema, files_per_batch))
    exposed = F.col("received_for_free") == "True"
    positive = F.col("rec") == 1
    cells = clean.groupBy("band").agg(
        F.sum(F.when(exposed & positive, 1).otherwise(0)).cast("long").alias("a"),
        F.sum(F.when(exposed & ~positive, 1).otherwise(0)).cast("long").alias("b"),
        F.sum(F.when(~exposed & positive, 1).otherwise(0)).cast("long").alias("c"),
        F.sum(F.when(~exposed & ~positive, 1).otherwise(0)).cast("long").alias("d"),
    )
    return _start(cells, snapshot_folder, checkpoint, once)


def stratified_test_from_cells(spark: SparkSession, snapshot_folder: str, alpha: float = 0.05) -> DataFrame:
    """The overall and per-band test on the stream's current cells."""
    cells = read_latest_committed(spark, snapshot_folder, "band string, a long, b long, c long, d long").withColumn(
        "n", F.col("a") + F.col("b") + F.col("c") + F.col("d")
    )
    tests = with_decision(with_test_columns(with_overall(cells, "band")), alpha)
    return tests.select(*TEST_COLUMNS).drop("rate_exposed", "rate_unexposed", "df")


def start_monthly_rates_stream(
    spark: SparkSession, watch_folder: str, schema, checkpoint: str, snapshot_folder: str,
    files_per_batch: int = 1, once: bool = True,
) -> StreamingQuery:
    """Keeps monthly free and bought counts current, late reviews included."""
    clean = clean_reviews(_review_stream(spark, watch_folder, schema, files_per_batch))
    month = F.trunc(F.col("timestamp_created").cast("date"), "month").alias("month")
    agg = clean.groupBy(month, "received_for_free").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rec").cast("long")).alias("pos")
    )
    return _start(agg, snapshot_folder, checkpoint, once)


def monthly_rates_from_snapshot(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """month, received_for_free, n, pos and rate from the stream's current table."""
    snap = read_latest_committed(spark, snapshot_folder, "month date, received_for_free string, n long, pos long")
    return snap.select("month", "received_for_free", "n", "pos", rate_half_up("pos", "n").alias("rate"))
