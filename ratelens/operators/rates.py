"""Recommendation rates per group.

Every rate is pos / n rounded half up on exact integers. Groups with no rows are absent,
never zero-filled. Each query is one partial-plus-final hash aggregate; the handful of
result rows are re-aggregated or windowed only after that.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions import band_right, flag_filter, minutes_expr, rate_half_up
from ratelens.operators.clean import EXPOSURE, OUTCOME, PURCHASE

# SQL text of the free-against-bought rate over the clean rows registered as `reviews`.
RATE_BY_EXPOSURE_SQL = """
SELECT received_for_free,
       COUNT(*) AS n,
       CAST((SUM(rec) * 20000 + COUNT(*) - pmod(SUM(rec) * 20000 + COUNT(*), 2 * COUNT(*)))
            / (2 * COUNT(*)) / 10000.0 AS DOUBLE) AS rate
FROM reviews
GROUP BY received_for_free
"""


# The same answer with the positives as well, for results that carry pos.
RATE_BY_EXPOSURE_WITH_POS_SQL = """
SELECT received_for_free,
       COUNT(*) AS n,
       SUM(rec) AS pos,
       CAST((SUM(rec) * 20000 + COUNT(*) - pmod(SUM(rec) * 20000 + COUNT(*), 2 * COUNT(*)))
            / (2 * COUNT(*)) / 10000.0 AS DOUBLE) AS rate
FROM reviews
GROUP BY received_for_free
"""


def rate_by(clean: DataFrame, keys, indicator: str = "rec") -> DataFrame:
    """keys, n, pos and rate for each group of ``keys`` present in ``clean``."""
    keys = list(keys)
    return (
        clean.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(indicator).cast("long")).alias("pos"))
        .withColumn("rate", rate_half_up("pos", "n"))
    )


def rate_table(clean: DataFrame, exposure: str = EXPOSURE) -> DataFrame:
    """The central table: exposure, band, pos, n, rate (at most eight rows)."""
    return rate_by(clean, [exposure, "band"]).select(exposure, "band", "pos", "n", "rate")


def rate_by_exposure(clean: DataFrame, exposure: str = EXPOSURE) -> DataFrame:
    """Overall rate of free copies against bought copies."""
    return rate_by(clean, [exposure]).select(exposure, "n", "pos", "rate")


def rate_by_band_exposure(clean: DataFrame, exposure: str = EXPOSURE) -> DataFrame:
    """The free-against-bought rates within each playtime band."""
    return rate_by(clean, ["band", exposure]).select("band", exposure, "n", "rate")


def rate_by_band(clean: DataFrame) -> DataFrame:
    """Rate by playtime band alone."""
    return rate_by(clean, ["band"]).select("band", "n", "rate")


def rate_by_purchase(clean: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Rate by purchase channel over clean rows whose purchase flag is also valid."""
    return rate_by(clean.filter(flag_filter(purchase)), [purchase]).select(purchase, "n", "rate")


def rate_by_exposure_sql(clean: DataFrame, view: str = "reviews", with_pos: bool = False) -> DataFrame:
    """The overall rate answered by Spark SQL over ``clean`` registered as ``view``."""
    clean.createOrReplaceTempView(view)
    sql = RATE_BY_EXPOSURE_WITH_POS_SQL if with_pos else RATE_BY_EXPOSURE_SQL
    return clean.sparkSession.sql(sql.replace("FROM reviews", f"FROM {view}"))


def class_balance(clean: DataFrame, outcome: str = OUTCOME) -> DataFrame:
    """Count and percent share of each outcome value among the clean rows."""
    counts = clean.groupBy(outcome).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(outcome, "n", (F.col("n") * 100.0 / total).alias("pct"))


def ordered_result(rates: DataFrame, keys=("band", EXPOSURE), limit: int = 20) -> DataFrame:
    """Rows sorted ascending by ``keys`` with a 1-based position, first ``limit`` kept."""
    keys = list(keys)
    top = rates.orderBy(*keys).limit(limit)
    pos = F.row_number().over(Window.orderBy(*keys)).cast("int")
    return top.select(pos.alias("position"), *top.columns)


def rate_grouping_sets(clean: DataFrame, exposure: str = EXPOSURE) -> DataFrame:
    """Overall, per-exposure, per-band and per-pair rates from one pass over the rows.

    The rows are aggregated once to the finest cells; the coarser groupings are a cube
    over those few cells.
    """
    cells = clean.groupBy(exposure, "band").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rec").cast("long")).alias("pos")
    )
    rolled = cells.cube(exposure, "band").agg(
        F.sum("n").alias("n"), F.sum("pos").alias("pos"), F.grouping_id().alias("gid")
    )
    names = (
        F.when(F.col("gid") == 0, "exposure_band")
        .when(F.col("gid") == 1, "exposure")
        .when(F.col("gid") == 2, "band")
        .otherwise("all")
    )
    return rolled.select(
        names.alias("grouping"), exposure, "band", "n", "pos", rate_half_up("pos", "n").alias("rate")
    )


def exposure_band_mix(clean: DataFrame, exposure: str = EXPOSURE) -> DataFrame:
    """Share of each band within each exposure group."""
    cells = clean.groupBy(exposure, "band").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(exposure))
    return cells.select(exposure, "band", "n", (F.col("n") / total).alias("share"))


def exposure_purchase_overlap(clean: DataFrame, exposure: str = EXPOSURE, purchase: str = PURCHASE) -> DataFrame:
    """Free copies against purchase channel: n, pos, rate and share within each exposure."""
    cells = rate_by(clean.filter(flag_filter(purchase)), [exposure, purchase])
    total = F.sum("n").over(Window.partitionBy(exposure))
    return cells.select(
        exposure, purchase, "n", "pos", "rate", (F.col("n") / total).alias("share_of_exposure")
    )


def band_scheme_comparison(clean: DataFrame) -> DataFrame:
    """Cross-count of left-closed against right-closed bands on the clean rows."""
    right = band_right(F.col("mins") / F.lit(60.0))
    cells = clean.select(F.col("band").alias("band_left"), right.alias("band_right")).groupBy(
        "band_left", "band_right"
    ).agg(F.count(F.lit(1)).alias("n"))
    same = F.coalesce(F.col("band_left") == F.col("band_right"), F.lit(False))
    return cells.select("band_left", "band_right", "n", same.alias("same"))


def rate_table_right_closed(
    df: DataFrame, outcome: str = OUTCOME, exposure: str = EXPOSURE, measure: str = "author_playtime_at_review"
) -> DataFrame:
    """Rate table under the hour-based right-closed bands, valid flags required."""
    mins = minutes_expr(measure, allow_negative=True)
    rows = df.filter(flag_filter(outcome) & flag_filter(exposure)).select(
        exposure,
        band_right(mins / F.lit(60.0)).alias("band"),
        (F.col(outcome) == "True").cast("int").alias("rec"),
    ).filter(F.col("band").isNotNull())
    return rate_table(rows, exposure)


def rate_table_by_app(clean: DataFrame, apps: DataFrame, exposure: str = EXPOSURE) -> DataFrame:
    """Free-against-bought rates for every reviewed title, named from the catalogue.

    Aggregating before the join keeps the hot title from skewing it: the map-side partial
    aggregate reduces every title to a few rows, and the join sees one row per group.
    """
    rates = rate_by(clean, ["app_id", exposure])
    names = apps.select("app_id", "app_name")
    return rates.join(names, "app_id", "left").select("app_id", "app_name", exposure, "n", "pos", "rate")
