"""Chi-square, p-value, phi, rates and report formats against exact values."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratelens.functions import erfc_expr, p_value_text, rate_half_up, signed_pp_text
from ratelens.operators import significance
from ratelens.operators.significance import count_table_tests, with_overall, with_test_columns

# Saved per-band counts of the full study: band, free positives, free total, paid
# positives, paid total.
GOLDEN_COUNTS = [
    ("1_under1h", 35297, 49889, 434827, 658032),
    ("2_1to10h", 187268, 211014, 4209670, 4782407),
    ("3_10to100h", 261111, 280917, 8912676, 9827394),
    ("4_over100h", 126332, 145012, 4834260, 5767001),
]

# Exact statistics of those counts: stratum -> (diff_pp, chi2, p, phi); p None underflows.
GOLDEN_TESTS = {
    "overall": (1.3815, 1158.7767, 5.5514e-254, 0.00730),
    "1_under1h": (4.6712, 453.5921, 1.1923e-100, 0.02531),
    "2_1to10h": (0.7226, 100.3329, 1.2882e-23, 0.00448),
    "3_10to100h": (2.2574, 1658.6573, None, 0.01281),
    "4_over100h": (3.2921, 1135.3271, 6.9318e-249, 0.01386),
}


def _cells(spark, rows):
    return spark.createDataFrame(rows, "band string, a long, b long, c long, d long").withColumn(
        "n", F.col("a") + F.col("b") + F.col("c") + F.col("d")
    )


def test_study_goldens(spark):
    rows = [(b, fp, fn - fp, pp, pn - pp) for b, fp, fn, pp, pn in GOLDEN_COUNTS]
    tests = {r.stratum: r for r in with_test_columns(with_overall(_cells(spark, rows), "band")).collect()}
    assert tests["overall"].n == 686832 + 21034834
    for stratum, (diff, chi2, p, phi) in GOLDEN_TESTS.items():
        r = tests[stratum]
        assert round(r.diff_pp, 4) == diff
        assert round(r.chi2, 4) == chi2
        assert round(r.phi, 5) == phi
        if p is None:
            assert r.p < 1e-300
        else:
            assert float(f"{r.p:.4e}") == p


@pytest.mark.parametrize(
    "cells, diff, chi2, phi, p",
    [
        ((90, 10, 10, 90), 80.0, 128.0, 0.8, 1.1224e-29),
        ((10, 10, 10, 10), 0.0, 0.0, 0.0, 1.0),
        ((5, 0, 7, 0), 0.0, None, None, None),
        ((0, 0, 3, 4), None, None, None, None),
    ],
)
def test_small_tables(spark, cells, diff, chi2, phi, p):
    r = with_test_columns(_cells(spark, [("x",) + cells])).collect()[0]
    assert (r.diff_pp is None) == (diff is None) and (diff is None or math.isclose(r.diff_pp, diff, abs_tol=1e-9))
    assert (r.chi2 is None) == (chi2 is None) and (chi2 is None or math.isclose(r.chi2, chi2, abs_tol=1e-9))
    assert (r.phi is None) == (phi is None) and (phi is None or math.isclose(r.phi, phi, abs_tol=1e-12))
    assert (r.p is None) == (p is None) and (p is None or math.isclose(r.p, p, rel_tol=1e-4))


def test_erfc_matches_math_down_to_tiny_values(spark):
    points = [0.0, 1e-8, 0.1, 0.5, 1.0, 1.5, 1.999, 2.0, 2.5, 3.0, 5.0, 8.0, 12.0, 20.0, 26.0]
    df = spark.createDataFrame([(z,) for z in points], "z double").select("z", erfc_expr("z").alias("e"))
    for r in df.collect():
        assert math.isclose(r.e, math.erfc(r.z), rel_tol=1e-9), r.z


def test_billion_totals_do_not_overflow(spark):
    cells = (3_000_000_001, 1_000_000_007, 2_999_999_999, 1_000_000_011)
    r = with_test_columns(_cells(spark, [("x",) + cells])).collect()[0]
    a, b, c, d = cells
    n = a + b + c + d
    exact = n * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
    assert math.isclose(r.chi2, exact, rel_tol=1e-9)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 10_000)] * 4), min_size=1, max_size=5))
def test_swapping_groups_negates_difference_and_keeps_chi2(spark, tables):
    rows = [(str(i),) + t for i, t in enumerate(tables)]
    swapped = [(k, c, d, a, b) for k, a, b, c, d in rows]
    one = {r.band: r for r in with_test_columns(_cells(spark, rows)).collect()}
    two = {r.band: r for r in with_test_columns(_cells(spark, swapped)).collect()}
    for k, r in one.items():
        s = two[k]
        assert (r.diff_pp is None) == (s.diff_pp is None)
        if r.diff_pp is not None:
            assert math.isclose(r.diff_pp, -s.diff_pp, abs_tol=1e-9)
        assert (r.chi2 is None) == (s.chi2 is None)
        if r.chi2 is not None:
            assert math.isclose(r.chi2, s.chi2, rel_tol=1e-9, abs_tol=1e-12)
            assert 0.0 <= r.phi <= 1.0
            assert math.isclose(r.p, math.erfc(math.sqrt(r.chi2 / 2)), rel_tol=1e-9, abs_tol=1e-300)


def test_rates_round_half_up_on_exact_fractions(spark):
    df = spark.createDataFrame([(1, 32), (29, 20000), (7075, 10000), (1, 3), (2, 3), (0, 5), (5, 5), (3, 0)], "pos long, n long")
    got = [r.rate for r in df.select(rate_half_up("pos", "n").alias("rate")).collect()]
    assert got == [0.0313, 0.0015, 0.7075, 0.3333, 0.6667, 0.0, 1.0, None]


def test_report_formats(spark):
    df = spark.createDataFrame([(1.3815, 5.5514e-254), (-0.1234, 1.0), (0.0, 1e-301), (None, None)], "d double, p double")
    got = [tuple(r) for r in df.select(signed_pp_text("d"), p_value_text("p")).collect()]
    assert got == [("+1.38 pp", "5.551e-254"), ("-0.12 pp", "1.000e+00"), ("+0.00 pp", "< 1e-300"), (None, None)]
    tests = with_test_columns(_cells(spark, [("overall", 610008, 686832 - 610008, 18391433, 21034834 - 18391433)]))
    r = significance.test_report(tests.withColumnRenamed("band", "stratum")).collect()[0]
    assert (r.rate_exposed_text, r.rate_unexposed_text, r.diff_text, r.chi2_text, r.p_text, r.phi_text) == (
        "0.8881", "0.8743", "+1.38 pp", "1158.78", "5.551e-254", "0.00730"
    )


def test_count_tables_validity(spark):
    # Made-up count tables, one per validity case.
    rows = [
        (1, "s", "overall", 5, 10, 3, 10),
        (2, "s", "overall", 11, 10, 3, 10),  # more positives than rows
        (3, "s", None, None, 10, 3, 10),
        (4, "s", " 1_Under1h", 0, 0, 3, 10),
    ]
    df = spark.createDataFrame(
        rows, "table_id long, study string, stratum string, exposed_pos long, exposed_n long, unexposed_pos long, unexposed_n long"
    )
    got = {r.table_id: r for r in count_table_tests(df).collect()}
    assert math.isclose(got[1].diff_pp, 20.0)
    assert got[2].diff_pp is None and got[2].chi2 is None and got[2].n is None
    assert got[3].a is None and got[3].p is None
    assert got[4].rate_exposed is None and math.isclose(got[4].rate_unexposed, 0.3) and got[4].chi2 is None
    assert got[4].stratum == " 1_Under1h"


def test_mantel_haenszel_reduces_to_the_plain_test_on_one_stratum(spark):
    a, b, c, d = 90, 10, 30, 70
    one = significance.mantel_haenszel(_cells(spark, [("s", a, b, c, d)])).collect()[0]
    n = a + b + c + d
    pearson = n * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
    assert one.strata == 1 and one.n == n
    assert math.isclose(one.chi2, pearson * (n - 1) / n, rel_tol=1e-12)
    assert math.isclose(one.odds_ratio, a * d / (b * c), rel_tol=1e-12)
    assert math.isclose(one.diff_pp, 100 * (a / (a + b) - c / (c + d)), rel_tol=1e-12)
    assert math.isclose(one.p, math.erfc(math.sqrt(one.chi2 / 2)), rel_tol=1e-9)
    # Identical strata pool to the same odds ratio and difference.
    two = significance.mantel_haenszel(_cells(spark, [("s", a, b, c, d), ("t", a, b, c, d), ("u", 1, 0, 0, 0)])).collect()[0]
    assert two.strata == 2 and two.n == 2 * n
    assert math.isclose(two.odds_ratio, one.odds_ratio) and math.isclose(two.diff_pp, one.diff_pp)
