"""Keeps a review table up to date as export files of later crawls arrive.

Every batch appends the valid records of its files as versions, and sets the others aside.
The refreshed table is the latest version of every review, so it depends on which files have
been read, not on their order, and a batch that is replayed after a stop counts once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratelens.operators.versions import RECORDS, latest_versions, refreshed_reviews, typed_versions, version_fault
from ratelens.plans.crawls import VERSION_FIELDS, misfit
from ratelens.session import NEW_ONLY, latest_run, mark_finished, new_run
from ratelens.sources.exports import header_lines, named_fields, parsed_records, raw_lines_of
from ratelens.streaming.commits import read_committed, write_batch
from ratelens.streaming.exports import _file_stream, _start

SET_ASIDE = "file_name string, line_no long, reason string, record string"


def start_refresh_stream(spark: SparkSession, watch_folder: str, checkpoint: str, versions_folder: str, set_aside_folder: str,
                         files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Appends the versions that newly arrived export files bring to ``versions_folder``, and
    every other record, with its exact text and what is wrong with it, to ``set_aside_folder``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        raw = raw_lines_of(batch)
        fields = named_fields(VERSION_FIELDS, required=False)
        reason = F.coalesce(misfit(), version_fault(fields))
        columns = {**fields, "reason": reason, "record": F.when(reason.isNotNull(), F.col("record"))}
        records = parsed_records(raw, columns, header_lines(raw))
        write_batch(typed_versions(records.filter("reason is null")), versions_folder, batch_id)
        write_batch(records.filter("reason is not null").select("file_name", "line_no", "reason", "record"), set_aside_folder, batch_id)

    return _start(_file_stream(spark, watch_folder, files_per_batch), handle, checkpoint, once)


def read_versions(spark: SparkSession, versions_folder: str) -> DataFrame:
    """The valid records of all files read so far."""
    return read_committed(spark, versions_folder, RECORDS).drop("batch_id")


def read_set_aside(spark: SparkSession, set_aside_folder: str) -> DataFrame:
    """The records set aside so far."""
    return read_committed(spark, set_aside_folder, SET_ASIDE).drop("batch_id")


def write_refreshed(spark: SparkSession, clean: DataFrame, versions_folder: str, table_folder: str) -> DataFrame:
    """Writes the refreshed table to a new run folder and returns it.

    ``clean`` is the clean review table as it was, with timestamp_updated and row_index.
    Readers of ``read_refreshed`` see the new table once it is whole.
    """
    run = new_run()
    path = f"{table_folder.rstrip('/')}/{run}"
    refreshed_reviews(latest_versions(clean, read_versions(spark, versions_folder))).write.mode(NEW_ONLY).parquet(path)
    mark_finished(spark, table_folder, run)
    return spark.read.parquet(path)


def read_refreshed(spark: SparkSession, table_folder: str) -> DataFrame:
    """The newest finished refreshed table."""
    return spark.read.parquet(f"{table_folder.rstrip('/')}/{latest_run(spark, table_folder)}")
