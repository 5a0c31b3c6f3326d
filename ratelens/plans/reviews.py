"""Study queries over the review table (and the title catalogue).

Each function takes a SparkSession and the folder holding the Parquet tables and returns
a lazy DataFrame with the documented columns. Cleaning is shared through
``clean_reviews``; Catalyst prunes every query's scan to the columns it uses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators import audit, clean, effects, logit, propensity, rates, significance, subsets
from ratelens.session import work_folder
from ratelens.sources import ratetext
from ratelens.sources.tables import read_table


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "game_reviews")


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_reviews(_reviews(spark, folder))


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Valid review rows with the outcome indicator, parsed minutes and band."""
    return _clean(spark, folder).select(
        "row_index", "review_id", "app_id", "recommended", "received_for_free", "steam_purchase", "rec", "mins", "band"
    )


def flag_domain_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose outcome and exposure flags are exactly True or False."""
    return clean.flag_domain_filter(_reviews(spark, folder)).select("row_index", "recommended", "received_for_free")


def flag_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome as 1 or 0 for rows with a valid outcome flag."""
    return clean.flag_indicator(_reviews(spark, folder)).select("row_index", "rec")


def measure_parse_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with valid playtime, as minutes."""
    return clean.measure_parse_filter(_reviews(spark, folder)).select("row_index", "mins")


def band_left_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Left-closed playtime band of every row with valid playtime."""
    rows = clean.measure_parse_filter(_reviews(spark, folder))
    return clean.band_left_closed(rows).select("row_index", "mins", "band")


def band_right_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Right-closed hour band of every row, null where undefined."""
    return clean.band_right_closed(_reviews(spark, folder)).select("row_index", "mins", "hours", "band")


def retention_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Kept and skipped rows by first failed check."""
    return clean.retention_audit(_reviews(spark, folder))


def clean_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of valid review rows."""
    return clean.clean_count(_clean(spark, folder))


def band_scheme_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Left-closed against right-closed band counts on the valid rows."""
    return rates.band_scheme_comparison(_clean(spark, folder))


def repeated_review_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Review ids on several rows, with copies and distinct versions."""
    return audit.repeated_review_audit(_reviews(spark, folder))


def rate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Positives, totals and rate per exposure and band."""
    return rates.rate_table(_clean(spark, folder))


def rate_by_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Overall rate of free against bought copies."""
    return rates.rate_by_exposure(_clean(spark, folder))


def rate_by_band_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Free-against-bought rates within each band."""
    return rates.rate_by_band_exposure(_clean(spark, folder))


def rate_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Rate by playtime band."""
    return rates.rate_by_band(_clean(spark, folder))


def rate_by_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Rate by purchase channel."""
    return rates.rate_by_purchase(_clean(spark, folder))


def rate_by_exposure_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The overall rate answered in SQL over the view ``reviews``."""
    return rates.rate_by_exposure_sql(_clean(spark, folder), "reviews")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each outcome among the valid rows."""
    return rates.class_balance(_clean(spark, folder))


def ordered_result(spark: SparkSession, folder: str) -> DataFrame:
    """Per-band exposure rates in display order, first twenty."""
    return rates.ordered_result(rates.rate_by_band_exposure(_clean(spark, folder)))


def rate_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Overall, per-exposure, per-band and per-pair rates."""
    return rates.rate_grouping_sets(_clean(spark, folder))


def exposure_band_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Band distribution within each exposure group."""
    return rates.exposure_band_mix(_clean(spark, folder))


def exposure_purchase_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Free copies against purchase channel."""
    return rates.exposure_purchase_overlap(_clean(spark, folder))


def rate_table_right_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Rate table under the right-closed hour bands."""
    return rates.rate_table_right_closed(_reviews(spark, folder))


def rate_table_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Free-against-bought rates per title."""
    return rates.rate_table_by_app(_clean(spark, folder), read_table(spark, folder, "apps"))


def contingency_2x2(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure-by-outcome cells per band."""
    return significance.contingency_2x2(_clean(spark, folder)).select("band", "a", "b", "c", "d", "n")


def stratified_test(spark: SparkSession, folder: str) -> DataFrame:
    """Free-against-bought test overall and within each band."""
    return significance.stratified_test(_clean(spark, folder))


def purchase_test(spark: SparkSession, folder: str) -> DataFrame:
    """Overall test with external-key activations as exposed."""
    return significance.purchase_test(_clean(spark, folder))


def purchase_stratified_test(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase-channel test overall and within each band."""
    return significance.purchase_stratified_test(_clean(spark, folder))


def test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Display texts of the stratified test."""
    return significance.test_report(significance.stratified_test(_clean(spark, folder)))


def stratified_test_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Free-against-bought test within each title."""
    return significance.stratified_test_by_app(_clean(spark, folder), read_table(spark, folder, "apps"))


def stratified_test_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Free-against-bought test within each review language."""
    return significance.stratified_test_by_language(_clean(spark, folder))


def early_access_stratified_test(spark: SparkSession, folder: str) -> DataFrame:
    """Free-against-bought test overall and by early-access writing."""
    return significance.early_access_stratified_test(_clean(spark, folder))


def mantel_haenszel_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Free-against-bought effect pooled over playtime bands (Mantel-Haenszel)."""
    return significance.mantel_haenszel_test(_clean(spark, folder), "band")


def mantel_haenszel_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Free-against-bought effect pooled over titles, so no title dominates by volume."""
    return significance.mantel_haenszel_test(_clean(spark, folder), "app_id")


def rate_difference_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Free-against-bought test per year of writing."""
    return significance.rate_difference_by_year(_clean(spark, folder))


def adjusted_free_effect_logit(spark: SparkSession, folder: str) -> DataFrame:
    """Band-adjusted logistic effect of a free copy."""
    return logit.adjusted_free_effect_logit(_clean(spark, folder))


def title_clustered_test(spark: SparkSession, folder: str) -> DataFrame:
    """Free-against-bought difference with an interval that lets reviews of one title be alike."""
    return effects.title_clustered_test(_clean(spark, folder))


def within_reviewer_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Free copies against bought ones of the same reviewer."""
    return effects.within_reviewer_effect(_clean(spark, folder))


def store_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """How far free copies lift each title's store percentage, month by month."""
    return effects.store_score_history(_clean(spark, folder), read_table(spark, folder, "apps"))


def propensity_weighted_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of a free copy among reviews weighted to be comparable."""
    return propensity.propensity_weighted_effect(_clean(spark, folder))


def undisclosed_free_copy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each review resembles those of declared free copies."""
    return propensity.undisclosed_free_copy_scores(_clean(spark, folder))


def prefix_sensitivity(spark: SparkSession, folder: str, cutoffs=subsets.DEFAULT_CUTOFFS) -> DataFrame:
    """Overall difference on nested leading parts of the file."""
    return subsets.prefix_sensitivity(_reviews(spark, folder), cutoffs)


def prefix_stratified_sensitivity(spark: SparkSession, folder: str, cutoffs=subsets.DEFAULT_CUTOFFS) -> DataFrame:
    """Stratified test on nested leading parts of the file."""
    return subsets.prefix_stratified_sensitivity(_reviews(spark, folder), cutoffs)


def random_sample_sensitivity(spark: SparkSession, folder: str, sizes=subsets.DEFAULT_CUTOFFS, seed: int = 7) -> DataFrame:
    """Overall difference on uniform random samples of the prefix sizes."""
    return subsets.random_sample_sensitivity(_reviews(spark, folder), sizes, seed)


def sampled_rate_table(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 11) -> DataFrame:
    """Estimated rate table from a Bernoulli sample of the rows."""
    return subsets.sampled_rate_table(_reviews(spark, folder), fraction, seed)


# ---- transcribed count tables -------------------------------------------------------

def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "count_tables")


def rate_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Rate difference of every count table."""
    return significance.rate_difference(_counts(spark, folder))


def chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square of every count table."""
    return significance.chi_square(_counts(spark, folder))


def phi_effect_size(spark: SparkSession, folder: str) -> DataFrame:
    """Phi of every count table."""
    return significance.phi_effect_size(_counts(spark, folder))


def chi_square_p_value(spark: SparkSession, folder: str) -> DataFrame:
    """p-value of every count table."""
    return significance.chi_square_p_value(_counts(spark, folder))


def significance_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """All statistics of every count table in report formats."""
    return significance.significance_report(_counts(spark, folder))


# ---- the rate table as text ---------------------------------------------------------

def rate_table_sink(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Writes the rate table as tab-separated text and returns the lines read back.

    ``out_folder`` defaults to a fresh folder under the session's checkpoint folder.
    """
    out = out_folder or work_folder(spark, "rate_table")
    ratetext.rate_table_sink(rates.rate_table(_clean(spark, folder)), out)
    return ratetext.read_rate_table_text(spark, out)


def tests_from_rate_table(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """The overall and per-band tests computed from the written rate-table text only."""
    out = out_folder or work_folder(spark, "rate_table")
    ratetext.rate_table_sink(rates.rate_table(_clean(spark, folder)), out)
    parsed = ratetext.parse_rate_lines(ratetext.read_rate_table_text(spark, out))
    exposed = F.col("received_for_free") == "True"
    cells = parsed.groupBy("band").agg(
        F.sum(F.when(exposed, F.col("pos")).otherwise(0)).alias("a"),
        F.sum(F.when(exposed, F.col("n") - F.col("pos")).otherwise(0)).alias("b"),
        F.sum(F.when(~exposed, F.col("pos")).otherwise(0)).alias("c"),
        F.sum(F.when(~exposed, F.col("n") - F.col("pos")).otherwise(0)).alias("d"),
    ).withColumn("n", F.col("a") + F.col("b") + F.col("c") + F.col("d"))
    tests = significance.with_test_columns(significance.with_overall(cells, "band"))
    return tests.select("stratum", "a", "b", "c", "d", "n", "diff_pp", "chi2", "p", "phi")
