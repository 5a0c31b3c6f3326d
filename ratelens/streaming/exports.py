"""Streams over export files landing in a watched folder.

Each micro-batch holds whole files (the file source never splits a file across
batches), so the batch record cutter applies unchanged inside ``foreachBatch``. Batch
output goes through ``ratelens.streaming.commits``: a replayed batch counts once, and
the checkpoint's file log keeps a restarted stream from taking any file twice. Results
are sums over the committed batch outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratelens.functions import rate_half_up
from ratelens.streaming.commits import read_committed, write_batch
from ratelens.plans.exports import _typed_clean, checked_records
from ratelens.sources.exports import raw_lines_of


# Files that wait together are taken in batches of up to this size, as every batch has fixed
# costs of some seconds. A larger file is a batch of its own.
BATCH_BYTES = 10 * 1024 ** 3


def _file_stream(spark: SparkSession, watch_folder: str, files_per_batch: int | None) -> DataFrame:
    """Lines of arriving files; batches are limited by ``BATCH_BYTES`` if not by a number of files."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.format("text").option("lineSep", "\n")
        .option(*limit)
        .load(watch_folder)
        .select("*", "_metadata")
    )


def _start(stream: DataFrame, handler, checkpoint: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_export_cells_stream(
    spark: SparkSession, watch_folder: str, checkpoint: str, state_folder: str,
    files_per_batch: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Per batch of new export files, the rate job's cells by file, reason, exposure and band.

    Feeds both ``rate_table_from_cells`` and ``retention_by_file_from_cells``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = checked_records(raw_lines_of(batch))
        cells = checked.groupBy("file_name", "reason", "received_for_free", "band").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("rec").cast("long")).alias("pos")
        )
        write_batch(cells, state_folder, batch_id)

    return _start(_file_stream(spark, watch_folder, files_per_batch), handle, checkpoint, once)


def _cells(spark: SparkSession, state_folder: str) -> DataFrame:
    return read_committed(
        spark, state_folder, "file_name string, reason string, received_for_free string, band string, n long, pos long"
    )


def rate_table_from_cells(spark: SparkSession, state_folder: str) -> DataFrame:
    """The current rate table over every file processed so far."""
    kept = _cells(spark, state_folder).filter(F.col("reason").isNull())
    g = kept.groupBy("received_for_free", "band").agg(F.sum("pos").alias("pos"), F.sum("n").alias("n"))
    return g.select("received_for_free", "band", "pos", "n", rate_half_up("pos", "n").alias("rate"))


def retention_by_file_from_cells(spark: SparkSession, state_folder: str) -> DataFrame:
    """Current kept and skipped record counts per file and first failed check."""
    g = _cells(spark, state_folder).groupBy("file_name", "reason").agg(F.sum("n").alias("n"))
    return g.select(
        "file_name", F.when(F.col("reason").isNull(), "kept").otherwise("skipped").alias("status"), "reason", "n"
    )


def start_clean_ingest_stream(
    spark: SparkSession, watch_folder: str, checkpoint: str, clean_folder: str, quarantine_folder: str,
    files_per_batch: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Appends each new file's valid records to the clean table and the rest to the
    quarantine, each batch exactly once across restarts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = checked_records(raw_lines_of(batch))
        write_batch(_typed_clean(checked), clean_folder, batch_id)
        rejected = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "record")
        write_batch(rejected, quarantine_folder, batch_id)

    return _start(_file_stream(spark, watch_folder, files_per_batch), handle, checkpoint, once)


CLEAN_TABLE_SCHEMA = (
    "file_name string, line_no long, review_id long, app_id long, recommended string, received_for_free string, "
    "steam_purchase string, rec int, mins double, band string"
)


def read_clean_table(spark: SparkSession, clean_folder: str) -> DataFrame:
    """The clean table an ingest stream has built so far."""
    return read_committed(spark, clean_folder, CLEAN_TABLE_SCHEMA).drop("batch_id")


def read_quarantine(spark: SparkSession, quarantine_folder: str) -> DataFrame:
    """The quarantined records an ingest stream has set aside so far."""
    schema = "file_name string, line_no long, reason string, record string"
    return read_committed(spark, quarantine_folder, schema).drop("batch_id")
