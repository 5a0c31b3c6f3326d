"""Exactly-once batch output for ``foreachBatch`` without deleting anything.

A micro-batch writes its rows to a new ``batch_id=<id>/attempt=<uuid>`` folder, then a
commit marker for that attempt. A batch replayed after a failure writes another attempt;
since a replay reads the same input, every committed attempt of a batch holds the same
rows, and readers take exactly one of them per batch. Uncommitted attempts are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.session import NEW_ONLY

_COMMITS = "_commits"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Writes one attempt of batch ``batch_id`` under ``folder`` and commits it."""
    attempt = uuid.uuid4().hex
    df.write.mode(NEW_ONLY).parquet(f"{folder}/batch_id={batch_id}/attempt={attempt}")
    marker = df.sparkSession.createDataFrame([(int(batch_id), attempt)], "batch_id long, attempt string")
    marker.coalesce(1).write.mode(NEW_ONLY).json(f"{folder}/{_COMMITS}/{batch_id}-{attempt}")


def _committed(spark: SparkSession, folder: str) -> DataFrame:
    marks = spark.read.schema("batch_id long, attempt string").json(f"{folder}/{_COMMITS}/*")
    return marks.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def read_committed(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of one committed attempt of every batch, with ``batch_id``."""
    data = spark.read.schema(f"{schema}, batch_id long, attempt string").parquet(folder)
    return data.join(_committed(spark, folder), ["batch_id", "attempt"]).drop("attempt")


def read_latest_committed(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of the newest committed batch: the current snapshot of a complete-mode stream."""
    last = _committed(spark, folder).agg(F.max("batch_id").alias("batch_id"))
    chosen = _committed(spark, folder).join(last, "batch_id")
    data = spark.read.schema(f"{schema}, batch_id long, attempt string").parquet(folder)
    return data.join(chosen, ["batch_id", "attempt"]).drop("batch_id", "attempt")
