"""Audits of repeated review records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_review_audit(reviews: DataFrame, key: str = "review_id", position: str = "row_index") -> DataFrame:
    """Review ids on two or more rows: copies, distinct versions, first and last position.

    A version is a distinct row when ``position`` is ignored, nulls equal to nulls. Rows
    are compared through a 128-bit digest (two seeded 64-bit xxhash values over every
    column and its null flag, so a null cannot shift into a neighbour), so shuffles carry
    16 bytes per row instead of the review text; two different rows of one id share a
    digest with odds near 2^-128. The count runs in two levels: per id and
    digest (identical copies merge map-side), then per id, where the map-side partial
    aggregate sends at most one row per id from each task, so an id holding a third of
    all rows, in any number of versions, never lands whole in one task.
    """
    parts = []
    for field in reviews.schema.fields:
        if field.name == position:
            continue
        value = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # -0.0 equals 0.0
        parts += [value, F.col(field.name).isNull()]
    digest = F.struct(F.xxhash64(F.lit(1), *parts).alias("h1"), F.xxhash64(F.lit(2), *parts).alias("h2"))
    slim = reviews.select(key, position, "timestamp_updated", digest.alias("_digest"))
    per_version = slim.groupBy(key, "_digest").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min(position).alias("_first"),
        F.max(position).alias("_last"),
        F.min("timestamp_updated").alias("_t0"),
        F.max("timestamp_updated").alias("_t1"),
    )
    grouped = per_version.groupBy(key).agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_row_index"),
        F.max("_last").alias("last_row_index"),
        F.min("_t0").alias("_t0"),
        F.max("_t1").alias("_t1"),
    )
    # More than one distinct update time exactly when the earliest and latest differ.
    changed = F.coalesce(F.col("_t0") != F.col("_t1"), F.lit(False))
    return grouped.filter(F.col("copies") >= 2).select(
        key,
        F.col("copies").cast("long").alias("copies"),
        F.col("versions").cast("long").alias("versions"),
        "first_row_index",
        "last_row_index",
        changed.alias("changed_update"),
    )
