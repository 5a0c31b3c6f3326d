"""2x2 contingency tables and chi-square tests, for any number of strata in one job.

Cells are counted with one aggregation over the rows; the statistics are column
expressions over the cell counts, so they also apply to transcribed count tables.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions import (
    chi_square_expr,
    fixed_text,
    flag_filter,
    p_value_expr,
    p_value_text,
    phi_expr,
    sign_expr,
    signed_pp_text,
)
from ratelens.operators.clean import EXPOSURE, PURCHASE

CELLS = ("a", "b", "c", "d")


def cell_counts(rows: DataFrame, exposed: Column, positive: Column, by=()) -> DataFrame:
    """a, b, c, d and n per group of ``by``.

    a and b count exposed rows with a positive and a negative outcome, c and d the same
    for unexposed rows. Empty cells are 0. One pass, partial aggregation map-side.
    """
    ex = F.coalesce(exposed, F.lit(False))
    pos = F.coalesce(positive, F.lit(False))
    aggs = [
        F.count_if(ex & pos).alias("a"),
        F.count_if(ex & ~pos).alias("b"),
        F.count_if(~ex & pos).alias("c"),
        F.count_if(~ex & ~pos).alias("d"),
    ]
    out = rows.groupBy(*by).agg(*aggs)
    return out.withColumn("n", F.col("a") + F.col("b") + F.col("c") + F.col("d"))


def contingency_2x2(clean: DataFrame, exposure: str = EXPOSURE, exposed_value: str = "True", by=("band",)) -> DataFrame:
    """The exposure-by-outcome table per stratum: by, a, b, c, d, n."""
    return cell_counts(clean, F.col(exposure) == exposed_value, F.col("rec") == 1, by)


def with_test_columns(cells: DataFrame) -> DataFrame:
    """Adds rate_exposed, rate_unexposed, diff_pp, chi2, df, p and phi to a, b, c, d, n.

    Rates are unrounded; a rate is null when its group is empty, chi2 when any margin
    is 0, and p and phi follow chi2.
    """
    a, b, c, d = (F.col(x).cast("double") for x in CELLS)
    rate_exposed = F.when(a + b > 0, a / (a + b))
    rate_unexposed = F.when(c + d > 0, c / (c + d))
    return (
        cells.withColumn("rate_exposed", rate_exposed)
        .withColumn("rate_unexposed", rate_unexposed)
        .withColumn("diff_pp", F.lit(100.0) * (F.col("rate_exposed") - F.col("rate_unexposed")))
        .withColumn("chi2", chi_square_expr(*CELLS))
        .withColumn("df", F.lit(1).cast("int"))
        .withColumn("p", p_value_expr(F.col("chi2")))
        .withColumn("phi", phi_expr(F.col("chi2"), F.col("n")))
    )


def with_overall(cells: DataFrame, by: str, overall: str = "overall", name: str = "stratum") -> DataFrame:
    """Per-stratum cells plus one ``overall`` row summed from them.

    ``cells`` holds a handful of aggregated rows, so the sum is a tiny second aggregate
    rather than another pass over the data.
    """
    strata = cells.select(F.col(by).cast("string").alias(name), *CELLS, "n")
    total = cells.agg(*[F.sum(x).alias(x) for x in CELLS], F.sum("n").alias("n")).select(
        F.lit(overall).alias(name), *CELLS, "n"
    )
    return total.unionByName(strata)


def with_decision(tests: DataFrame, alpha: float = 0.05, name: str = "stratum", overall: str = "overall") -> DataFrame:
    """Adds reject_null (p < alpha) and same_sign (diff_pp sign equals the overall row's)."""
    overall_sign = F.max(F.when(F.col(name) == overall, sign_expr("diff_pp"))).over(Window.partitionBy())
    return tests.withColumn("reject_null", F.when(F.col("p").isNotNull(), F.col("p") < alpha)).withColumn(
        "same_sign", sign_expr("diff_pp") == overall_sign
    )


TEST_COLUMNS = (
    "stratum", "a", "b", "c", "d", "n", "rate_exposed", "rate_unexposed", "diff_pp",
    "chi2", "df", "p", "phi", "reject_null", "same_sign",
)


def stratified_test(
    clean: DataFrame,
    exposure: str = EXPOSURE,
    exposed_value: str = "True",
    strata: str = "band",
    alpha: float = 0.05,
) -> DataFrame:
    """Chi-square test over all rows (stratum ``overall``) and within each stratum."""
    cells = contingency_2x2(clean, exposure, exposed_value, by=(strata,))
    tests = with_test_columns(with_overall(cells, strata))
    return with_decision(tests, alpha).select(*TEST_COLUMNS)


def purchase_rows(clean: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Clean rows whose purchase flag is also valid."""
    return clean.filter(flag_filter(purchase))


def purchase_test(clean: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Overall test with external-key activations (purchase flag ``False``) as exposed."""
    cells = cell_counts(purchase_rows(clean, purchase), F.col(purchase) == "False", F.col("rec") == 1)
    return with_test_columns(cells).select(
        *CELLS, "n", "rate_exposed", "rate_unexposed", "diff_pp", "chi2", "df", "p", "phi"
    )


def purchase_stratified_test(clean: DataFrame, purchase: str = PURCHASE, alpha: float = 0.05) -> DataFrame:
    """The purchase-channel test overall and within each band."""
    return stratified_test(purchase_rows(clean, purchase), purchase, "False", "band", alpha).select(
        "stratum", *CELLS, "n", "diff_pp", "chi2", "p", "phi", "reject_null", "same_sign"
    )


def test_report(tests: DataFrame) -> DataFrame:
    """Display texts for each stratum in the study's formats."""
    return tests.select(
        "stratum",
        "n",
        fixed_text("rate_exposed", 4).alias("rate_exposed_text"),
        fixed_text("rate_unexposed", 4).alias("rate_unexposed_text"),
        signed_pp_text("diff_pp").alias("diff_text"),
        fixed_text("chi2", 2).alias("chi2_text"),
        p_value_text("p").alias("p_text"),
        fixed_text("phi", 5).alias("phi_text"),
    )


def stratified_test_by_app(clean: DataFrame, apps: DataFrame, exposure: str = EXPOSURE) -> DataFrame:
    """The free-against-bought test within each title, named from the catalogue.

    Cells are aggregated per title first (map-side partial aggregation absorbs the hot
    title), then joined to the catalogue one row per title.
    """
    cells = contingency_2x2(clean, exposure, "True", by=("app_id",))
    tests = with_test_columns(cells).join(apps.select("app_id", "app_name"), "app_id", "left")
    return tests.select("app_id", "app_name", *CELLS, "n", "diff_pp", "chi2", "p", "phi")


def stratified_test_by_language(clean: DataFrame, exposure: str = EXPOSURE, language: str = "language") -> DataFrame:
    """The free-against-bought test within each review language.

    Language groups differ both in how often they recommend and in how many free copies
    they hold, so a pooled difference can hide or invert per-language effects. Cells
    are aggregated per language in one pass; a null language is its own group.
    """
    cells = contingency_2x2(clean, exposure, "True", by=(language,))
    return with_test_columns(cells).select(language, *CELLS, "n", "diff_pp", "chi2", "p", "phi")


def early_access_stratified_test(
    clean: DataFrame, exposure: str = EXPOSURE, flag: str = "written_during_early_access", alpha: float = 0.05
) -> DataFrame:
    """The free-against-bought test overall and within reviews written during early
    access or not, a second confounder beside playtime.

    Only rows whose early-access flag is exactly ``True`` or ``False`` take part, in the
    overall row as well, so the strata add up to it.
    """
    rows = clean.filter(flag_filter(flag))
    return stratified_test(rows, exposure, "True", flag, alpha).select(
        "stratum", *CELLS, "n", "diff_pp", "chi2", "p", "phi", "reject_null", "same_sign"
    )


def rate_difference_by_year(clean: DataFrame, exposure: str = EXPOSURE, ts: str = "timestamp_created") -> DataFrame:
    """The free-against-bought test per calendar year of writing."""
    rows = clean.withColumn("year", F.year(ts).cast("int"))
    cells = contingency_2x2(rows, exposure, "True", by=("year",))
    return with_test_columns(cells).select("year", *CELLS, "n", "diff_pp", "chi2", "p")


def mantel_haenszel(cells: DataFrame) -> DataFrame:
    """Cochran-Mantel-Haenszel test of exposure against outcome, pooled over strata.

    ``cells`` holds a, b, c, d per stratum. One row: the number of strata used (those
    with at least two rows), n, chi2 (no continuity correction, one degree of freedom),
    p, the Mantel-Haenszel common odds ratio and the Mantel-Haenszel risk difference in
    percentage points. Each stratum adds its own terms, so the sums are one small
    aggregate over the cells; a hot stratum weighs by its size and nothing more.
    """
    a, b, c, d = (F.col(x).cast("double") for x in CELLS)
    n = a + b + c + d
    exposed, unexposed, positive, negative = a + b, c + d, a + c, b + d
    used = n >= 2
    terms = cells.select(
        F.when(used, F.lit(1)).alias("_k"),
        F.when(used, n).alias("_n"),
        F.when(used, a).alias("_a"),
        F.when(used, exposed * positive / n).alias("_e"),
        F.when(used, exposed * unexposed * positive * negative / (n * n * (n - 1))).alias("_v"),
        F.when(used, a * d / n).alias("_r"),
        F.when(used, b * c / n).alias("_s"),
        F.when(used, (a * unexposed - c * exposed) / n).alias("_dn"),
        F.when(used, exposed * unexposed / n).alias("_dw"),
    )
    sums = terms.agg(*[F.sum(x).alias(x) for x in ("_k", "_n", "_a", "_e", "_v", "_r", "_s", "_dn", "_dw")])
    dev = F.col("_a") - F.col("_e")
    chi2 = F.when(F.col("_v") > 0, dev * dev / F.col("_v"))
    return sums.select(
        F.coalesce(F.col("_k"), F.lit(0)).cast("long").alias("strata"),
        F.coalesce(F.col("_n"), F.lit(0.0)).cast("long").alias("n"),
        chi2.alias("chi2"),
        p_value_expr(chi2).alias("p"),
        F.when(F.col("_s") > 0, F.col("_r") / F.col("_s")).alias("odds_ratio"),
        F.when(F.col("_dw") > 0, F.lit(100.0) * F.col("_dn") / F.col("_dw")).alias("diff_pp"),
    )


def mantel_haenszel_test(clean: DataFrame, strata: str = "band", exposure: str = EXPOSURE) -> DataFrame:
    """The free-against-bought Mantel-Haenszel test with ``strata`` held fixed."""
    return mantel_haenszel(contingency_2x2(clean, exposure, "True", by=(strata,)))


# ---- transcribed count tables -------------------------------------------------------

def count_table_cells(tables: DataFrame) -> DataFrame:
    """Cells of transcribed count tables; a, b, c, d, n are null for an invalid row.

    A row is valid when its four counts are present and 0 <= pos <= n in both groups.
    """
    ep, en, up, un = (F.col(x) for x in ("exposed_pos", "exposed_n", "unexposed_pos", "unexposed_n"))
    valid = (
        ep.isNotNull() & en.isNotNull() & up.isNotNull() & un.isNotNull()
        & (ep >= 0) & (ep <= en) & (up >= 0) & (up <= un)
    )
    valid = F.coalesce(valid, F.lit(False))
    return tables.select(
        "*",
        valid.alias("valid"),
        F.when(valid, ep).alias("a"),
        F.when(valid, en - ep).alias("b"),
        F.when(valid, up).alias("c"),
        F.when(valid, un - up).alias("d"),
        F.when(valid, en + un).alias("n"),
    )


def count_table_tests(tables: DataFrame) -> DataFrame:
    """Rates, difference, chi-square, p and phi for every transcribed count table."""
    return with_test_columns(count_table_cells(tables))


def rate_difference(tables: DataFrame) -> DataFrame:
    """Exposed minus unexposed rate in percentage points, per count table."""
    return count_table_tests(tables).select("table_id", "study", "stratum", "rate_exposed", "rate_unexposed", "diff_pp")


def chi_square(tables: DataFrame) -> DataFrame:
    """Pearson chi-square and its degrees of freedom, per count table."""
    return count_table_tests(tables).select("table_id", "chi2", "df")


def phi_effect_size(tables: DataFrame) -> DataFrame:
    """The phi coefficient, per count table."""
    return count_table_tests(tables).select("table_id", "phi")


def chi_square_p_value(tables: DataFrame) -> DataFrame:
    """The one-degree-of-freedom upper-tail p-value, per count table."""
    return count_table_tests(tables).select("table_id", "chi2", "p")


def significance_report(tables: DataFrame) -> DataFrame:
    """Every count table's statistics in the report's text formats."""
    t = count_table_tests(tables)
    return t.select(
        "table_id",
        "study",
        "stratum",
        "a",
        "exposed_n",
        "c",
        "unexposed_n",
        "n",
        fixed_text("rate_exposed", 4).alias("rate_exposed_text"),
        fixed_text("rate_unexposed", 4).alias("rate_unexposed_text"),
        signed_pp_text("diff_pp").alias("diff_text"),
        fixed_text("chi2", 2).alias("chi2_text"),
        p_value_text("p").alias("p_text"),
        fixed_text("phi", 5).alias("phi_text"),
    )
