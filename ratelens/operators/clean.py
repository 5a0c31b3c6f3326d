"""Validation, encoding and banding of review rows.

Column names are parameters; the defaults are the review export's names. Every operator
is a lazy DataFrame transformation, so Catalyst merges the filters and prunes columns
down to the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions import band_left, band_right, flag_filter, flag_indicator_expr, is_flag, minutes_expr
from ratelens.functions.playtime import finite_minutes, looks_numeric

OUTCOME = "recommended"
EXPOSURE = "received_for_free"
PURCHASE = "steam_purchase"
MEASURE = "author_playtime_at_review"

# Reasons for skipping a row, in the order the checks run.
REJECT_REASONS = ("bad_outcome", "bad_exposure", "bad_number", "negative")


def flag_domain_filter(df: DataFrame, *cols: str) -> DataFrame:
    """Rows whose flags in ``cols`` are all exactly ``True`` or ``False``."""
    cols = cols or (OUTCOME, EXPOSURE)
    cond = flag_filter(cols[0])
    for c in cols[1:]:
        cond = cond & flag_filter(c)
    return df.filter(cond)


def flag_indicator(df: DataFrame, col: str = OUTCOME, out: str = "rec") -> DataFrame:
    """Rows with a valid ``col`` flag, plus ``out`` = 1 for True and 0 for False."""
    return df.filter(flag_filter(col)).withColumn(out, flag_indicator_expr(col))


def _parsed_minutes(df: DataFrame, col: str, out: str) -> DataFrame:
    # The regex runs once, in the first filter; the cheap cast may repeat where Catalyst
    # inlines ``out`` into the second filter.
    rows = df.filter(looks_numeric(col)).withColumn(out, F.col(col).try_cast("double"))
    return rows.filter(finite_minutes(F.col(out)).isNotNull())


def measure_parse_filter(df: DataFrame, col: str = MEASURE, out: str = "mins") -> DataFrame:
    """Rows whose playtime text is a finite, non-negative number, with ``out`` in minutes."""
    return _parsed_minutes(df, col, out)


def band_left_closed(df: DataFrame, col: str = "mins", out: str = "band", **kw) -> DataFrame:
    """Adds the left-closed playtime band of the minute column ``col``."""
    return df.withColumn(out, band_left(F.col(col), **kw))


def band_right_closed(
    df: DataFrame, col: str = MEASURE, mins: str = "mins", hours: str = "hours", out: str = "band", divisor: float = 60.0
) -> DataFrame:
    """Adds signed minutes, hours and the right-closed hour band; keeps every row.

    Negative minutes are kept, unparsable or non-finite text gives null, and rows whose
    hours fall outside the bins get a null band.
    """
    return (
        df.withColumn(mins, minutes_expr(col, allow_negative=True))
        .withColumn(hours, F.col(mins) / F.lit(divisor))
        .withColumn(out, band_right(F.col(hours)))
    )


def clean_reviews(
    df: DataFrame, outcome: str = OUTCOME, exposure: str = EXPOSURE, measure: str = MEASURE
) -> DataFrame:
    """The study's clean rows: valid outcome, exposure and playtime, with rec, mins and band.

    Repeated rows and repeated review ids are all kept; the purchase flag is not checked.
    Other input columns pass through, so callers select what they need and the scan reads
    only that.
    """
    flagged = df.filter(flag_filter(outcome) & flag_filter(exposure))
    return (
        _parsed_minutes(flagged, measure, "mins")
        .withColumn("rec", flag_indicator_expr(outcome))
        .withColumn("band", band_left(F.col("mins")))
    )


def reject_reason(outcome: str = OUTCOME, exposure: str = EXPOSURE, measure: str = MEASURE) -> Column:
    """The first failed check of a row, or null for a row that is kept."""
    signed = minutes_expr(measure, allow_negative=True)
    return (
        F.when(~is_flag(outcome), F.lit("bad_outcome"))
        .when(~is_flag(exposure), F.lit("bad_exposure"))
        .when(signed.isNull(), F.lit("bad_number"))
        .when(signed < 0, F.lit("negative"))
    )


def retention_audit(df: DataFrame, outcome: str = OUTCOME, exposure: str = EXPOSURE, measure: str = MEASURE) -> DataFrame:
    """Kept and skipped row counts by the first failed check: status, reason, n.

    One pass with a partial aggregate; the counts sum to the input row count.
    """
    reason = reject_reason(outcome, exposure, measure)
    return (
        df.select(reason.alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.when(F.col("reason").isNull(), "kept").otherwise("skipped").alias("status"),
            "reason",
            "n",
        )
    )


def clean_count(clean: DataFrame) -> DataFrame:
    """One row with the number of clean rows."""
    return clean.agg(F.count(F.lit(1)).alias("n"))
