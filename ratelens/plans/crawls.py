"""Exports of several crawls, whose files differ in column order and quoting."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.sources import exports as X

# Names in the files' headers, and the columns they become.
FIELDS = {name: name for name in ("review_id", "app_id", "language", "review", "timestamp_updated", "recommended", "steam_purchase",
                                  "received_for_free")} | {"author.playtime_at_review": "playtime_at_review"}

VERSION_FIELDS = {name: alias for name, alias in FIELDS.items() if name not in ("language", "review")}


def merge_exports(spark: SparkSession, folders: list[str]) -> DataFrame:
    """One table from the export files of all folders: file_name, line_no and ``FIELDS``.

    Each file's own header says which field is which. Kept are complete records of exactly
    23 fields that don't repeat their file's header. Values are text as it stands in the
    file, without the quotes around it; empty ones are null. Repeated reviews stay.
    """
    raw = reduce(DataFrame.unionByName, [X.raw_lines(spark, folder) for folder in folders])
    records = X.parsed_records(raw, {"reason": misfit(), **X.named_fields(FIELDS)}, X.header_lines(raw))
    return records.filter("reason is null").select("file_name", "line_no", *FIELDS.values())


def misfit():
    """Why a record is no row of its file: cut_off, wrong_width or repeated_header; else null."""
    return (
        F.when(~F.col("complete"), "cut_off").when(F.col("n_fields") != X.RECORD_WIDTH, "wrong_width")
        .when(F.col("record") == F.col("header"), "repeated_header")
    )
