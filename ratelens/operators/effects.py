"""Effects of a free copy that allow for what titles, people and time have to do with it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.operators.clean import EXPOSURE

# Normal quantile of a two-sided 95% interval.
Z_95 = 1.96

COUNTS = ("free_n", "free_pos", "bought_n", "bought_pos")


def channel_counts(clean: DataFrame, *keys) -> DataFrame:
    """Free and bought rows, and the recommending ones among them, for each value of the keys."""
    free, positive = F.col(EXPOSURE) == "True", F.col("rec") == 1
    return clean.groupBy(*keys).agg(
        F.count_if(free).alias("free_n"), F.count_if(free & positive).alias("free_pos"),
        F.count_if(~free).alias("bought_n"), F.count_if(~free & positive).alias("bought_pos"),
    )


def title_clustered_test(clean: DataFrame, title: str = "app_id") -> DataFrame:
    """The free-against-bought difference with a cluster-robust interval, overall and per band.

    Reviews of one title resemble each other, so titles, not reviews, are the independent
    units: the error comes from how far each title's counts are from the overall rates.
    Everything follows from one row of counts per title and band, whatever a title's size.
    """
    cells = channel_counts(clean, title, "band")
    stratum = F.explode(F.array(F.lit("overall"), "band")).alias("stratum")
    titles = cells.select(stratum, title, *COUNTS).groupBy("stratum", title).agg(*[F.sum(c).alias(c) for c in COUNTS])
    totals = titles.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("titles"), *[F.sum(c).alias(f"all_{c}") for c in COUNTS]
    ).withColumns({f"{g}_rate": F.try_divide(f"all_{g}_pos", f"all_{g}_n") for g in ("free", "bought")})
    # A handful of strata, at most one more than there are bands.
    placed = titles.join(F.broadcast(totals), "stratum")

    def apart(group):
        return F.try_divide(F.col(f"{group}_pos") - F.col(f"{group}_rate") * F.col(f"{group}_n"), f"all_{group}_n")

    squares = placed.groupBy("stratum", "titles", *[c for c in totals.columns if c not in ("stratum", "titles")]).agg(
        F.sum((apart("free") - apart("bought")) ** 2).alias("squares")
    )
    g = F.col("titles")
    return squares.select(
        "stratum", "titles", (F.col("all_free_n") + F.col("all_bought_n")).alias("n"),
        (100 * (F.col("free_rate") - F.col("bought_rate"))).alias("diff_pp"),
        F.when(g > 1, 100 * F.sqrt(g / (g - 1) * F.col("squares"))).alias("se_pp"),
    ).withColumns({
        "low_pp": F.col("diff_pp") - Z_95 * F.col("se_pp"), "high_pp": F.col("diff_pp") + Z_95 * F.col("se_pp"),
    })


def within_reviewer_effect(clean: DataFrame, reviewer: str = "author_steamid") -> DataFrame:
    """The mean difference between a reviewer's free and bought copies, in one row.

    Only reviewers with both count, each the same. Which of the two rates is higher is
    decided on whole numbers, so equal fractions are equal.
    """
    both = channel_counts(clean, reviewer).filter("free_n > 0 and bought_n > 0")
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    cross = exact("free_pos") * exact("bought_n") - exact("bought_pos") * exact("free_n")
    diff = 100 * (F.col("free_pos") / F.col("free_n") - F.col("bought_pos") / F.col("bought_n"))
    return both.withColumns({"cross": cross, "diff": diff}).agg(
        F.count(F.lit(1)).alias("reviewers"), F.coalesce(F.sum("free_n"), F.lit(0)).alias("free_n"),
        F.coalesce(F.sum("bought_n"), F.lit(0)).alias("bought_n"), F.avg("diff").alias("mean_diff_pp"),
        (F.stddev_samp("diff") / F.sqrt(F.count(F.lit(1)))).alias("se_pp"), F.count_if(F.col("cross") > 0).alias("free_higher"),
        F.count_if(F.col("cross") < 0).alias("bought_higher"), F.count_if(F.col("cross") == 0).alias("equal"),
    )


def store_score_history(clean: DataFrame, titles: DataFrame) -> DataFrame:
    """Each title's running recommendation percentage by month, with and without free copies.

    Rows are counted per title and month before anything is ordered, so a title's window
    holds a row for each of its months, however many reviews it has.
    """
    month = F.trunc(F.col("timestamp_created").cast("date"), "month").alias("month")
    running = Window.partitionBy("app_id").orderBy("month")
    sums = channel_counts(clean, "app_id", month).select("app_id", "month", *[F.sum(c).over(running).alias(c) for c in COUNTS])
    n = F.col("free_n") + F.col("bought_n")
    scored = sums.select(
        "app_id", "month", n.alias("n"), "bought_n", (100 * (F.col("free_pos") + F.col("bought_pos")) / n).alias("score"),
        F.try_divide(100 * F.col("bought_pos"), "bought_n").alias("bought_score"),
    )
    named = scored.join(titles.select("app_id", "app_name"), "app_id", "left")
    return named.select("app_id", "month", "app_name", "n", "bought_n", "score", "bought_score", (F.col("score") - F.col("bought_score")).alias("lift_pp"))
