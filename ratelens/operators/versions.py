"""Versions of reviews: the clean table's rows and records of later crawls.

A version is the review's state at ``updated_at``, in whole seconds since 1970. The latest
one counts; between equals a row of the clean table beats a later record, and then the
highest row, or the last file and line, wins. So the result depends neither on the order in
which files arrive nor on how often one is read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions import band_left, flag_indicator_expr, is_flag, minutes_expr

VALUES = ("app_id", "recommended", "received_for_free", "steam_purchase", "rec", "mins", "band", "updated_at")
RECORDS = ("review_id long, app_id long, recommended string, received_for_free string, steam_purchase string, rec int, "
           "mins double, band string, updated_at long, file_name string, line_no long")

# Numbers that fit a long whatever their digits.
WHOLE_NUMBER = "^[0-9]{1,18}$"


def stored_seconds(time) -> Column:
    """Whole seconds since 1970 of a timestamp as it is stored, in no time zone."""
    c = F.col(time) if isinstance(time, str) else time
    return F.unix_date(c.cast("date")).cast("long") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60 + F.second(c)


def version_fault(fields: dict[str, Column]) -> Column:
    """Why text fields are no version of a review, or null: bad_id (review_id, app_id or
    timestamp_updated is no whole number), bad_outcome, bad_exposure or bad_number (playtime)."""
    numbers = F.array(*[fields[n] for n in ("review_id", "app_id", "timestamp_updated")])
    return (
        F.when(F.exists(numbers, lambda v: ~F.coalesce(v.rlike(WHOLE_NUMBER), F.lit(False))), "bad_id")
        .when(~is_flag(fields["recommended"]), "bad_outcome").when(~is_flag(fields["received_for_free"]), "bad_exposure")
        .when(minutes_expr(fields["playtime_at_review"]).isNull(), "bad_number")
    )


def typed_versions(records: DataFrame) -> DataFrame:
    """Records without a fault, with the columns of ``RECORDS``."""
    mins = minutes_expr("playtime_at_review")
    return records.select(
        F.col("review_id").cast("long"), F.col("app_id").cast("long"), "recommended", "received_for_free", "steam_purchase",
        flag_indicator_expr("recommended").alias("rec"), mins.alias("mins"), band_left(mins).alias("band"),
        F.col("timestamp_updated").cast("long").alias("updated_at"), "file_name", "line_no",
    )


def latest_versions(clean: DataFrame, records: DataFrame) -> DataFrame:
    """One row per review_id: its latest version (``latest``), the latest one in the clean
    table (``before``, null if there is none) and ``status``.

    ``clean`` has the clean rows, with timestamp_updated and row_index; ``records`` the valid
    records of later crawls (``RECORDS``). ``status`` is new, updated if a record won,
    or kept. Partial results are merged before the shuffle, so a review with many versions
    is no burden.
    """
    version = F.struct(*VALUES)
    own = clean.withColumn("updated_at", stored_seconds("timestamp_updated")).select(
        "review_id", version.alias("version"),
        F.struct("updated_at", F.lit(1).alias("own"), "row_index", F.lit("").alias("file_name"), F.lit(0).cast("long").alias("line_no")).alias("place"),
    )
    later = records.select(
        "review_id", version.alias("version"),
        F.struct("updated_at", F.lit(0).alias("own"), F.lit(0).cast("long").alias("row_index"), "file_name", "line_no").alias("place"),
    )
    is_own = F.col("place.own") == 1
    found = own.unionByName(later).groupBy("review_id").agg(
        F.max_by("version", "place").alias("latest"), F.max("place").alias("place"),
        F.max_by("version", F.when(is_own, F.col("place"))).alias("before"), F.max("place.own").alias("known"),
    )
    status = F.when(F.col("known") == 0, "new").when(F.col("place.own") == 0, "updated").otherwise("kept")
    return found.select("review_id", "latest", F.when(F.col("known") == 1, F.col("before")).alias("before"), status.alias("status"))


def refreshed_reviews(versions: DataFrame) -> DataFrame:
    """The review table with every review in its latest version."""
    return versions.select("review_id", "latest.*", "status")


def verdict_changes(versions: DataFrame) -> DataFrame:
    """Updated reviews by their earlier channel and band: how many withdrew their
    recommendation, how many gained one, and the net gain in percentage points."""
    was, now = F.col("before.rec"), F.col("latest.rec")
    counted = versions.filter("status = 'updated'").groupBy(
        F.col("before.received_for_free").alias("received_for_free"), F.col("before.band").alias("band")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(was > now).alias("withdrawn"), F.count_if(now > was).alias("gained"))
    return counted.withColumn("net_pp", 100.0 * (F.col("gained") - F.col("withdrawn")) / F.col("n"))
