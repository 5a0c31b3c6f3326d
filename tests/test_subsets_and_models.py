"""Positions, prefixes, random samples and the logistic fit against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.operators import logit, subsets
from ratelens.operators.clean import clean_reviews
from ratelens.plans import reviews


def _rows(n, seed=3):
    """Made-up review rows with gaps in row_index and dirty flags and playtimes."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        out.append((
            i * 7 + rng.randint(0, 5),
            rng.choice(["True", "False", "False", "true", None]),
            rng.choice(["True", "False", "False", "False", "yes"]),
            rng.choice(["0", "75", "700", "9000", "abc", "-5", None]),
        ))
    rng.shuffle(out)
    return out


SCHEMA = "row_index long, recommended string, received_for_free string, author_playtime_at_review string"


@pytest.mark.parametrize("bins, max_candidates", [(4, 3), (16, 10), (1024, 50_000)])
def test_kth_keys_are_exact(spark, bins, max_candidates):
    df = spark.createDataFrame(_rows(500), SCHEMA).repartition(7)
    ordered = sorted(r[0] for r in _rows(500))
    ks = [1, 2, 77, 250, 499, 500, 501, 10_000]
    found = subsets.kth_keys(df, "row_index", "row_index", ks, bins, max_candidates)
    for k in ks:
        assert found[k] == ((ordered[k - 1], ordered[k - 1]) if k <= len(ordered) else None)


def test_kth_keys_break_ties_on_the_tie_column(spark):
    rows = [(i % 3, i) for i in range(300)]  # a third of the rows on each key value
    df = spark.createDataFrame(rows, "k long, t long")
    ordered = sorted(rows)
    found = subsets.kth_keys(df, "k", "t", [1, 100, 101, 250], bins=2, max_candidates=5)
    assert [found[k] for k in (1, 100, 101, 250)] == [ordered[k - 1] for k in (1, 100, 101, 250)]


def _brute_diff(rows):
    a = sum(1 for f, r in rows if f and r)
    b = sum(1 for f, r in rows if f and not r)
    c = sum(1 for f, r in rows if not f and r)
    d = sum(1 for f, r in rows if not f and not r)
    if a + b == 0 or c + d == 0:
        return None
    return 100 * (a / (a + b) - c / (c + d))


def _clean_pairs(rows):
    out = []
    for _, rec, free, play in rows:
        try:
            m = float(play) if play is not None and play.strip() not in ("",) else None
        except ValueError:
            m = None
        if rec in ("True", "False") and free in ("True", "False") and m is not None and m >= 0:
            out.append((free == "True", rec == "True"))
    return out


def test_prefix_sensitivity_matches_brute_force(spark):
    rows = _rows(400)
    df = spark.createDataFrame(rows, SCHEMA)
    cutoffs = (50, 120, 999)
    got = {r.sample: r for r in subsets.prefix_sensitivity(df, cutoffs).collect()}
    ordered = sorted(rows)
    full = _brute_diff(_clean_pairs(ordered))
    for c in cutoffs:
        pairs = _clean_pairs(ordered[:c])
        r = got[str(c)]
        assert r.cutoff == c and r.n == len(pairs)
        assert math.isclose(r.diff_pp, _brute_diff(pairs), abs_tol=1e-9)
        assert r.sign_reversed == (math.copysign(1, r.diff_pp) != math.copysign(1, full) if r.diff_pp else False)
    assert got["full"].sign_reversed is False and got["full"].cutoff is None


def test_random_samples_are_exact_in_size(spark):
    rows = _rows(300)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.size: r for r in subsets.random_sample_sensitivity(df, (10, 100, 1000), seed=5).collect()}
    clean_total = len(_clean_pairs(rows))
    assert got[1000].n == clean_total
    assert got[10].n <= got[100].n <= clean_total
    assert math.isclose(got[1000].diff_pp, got[1000].full_diff_pp)
    # The sample of 100 is exactly the 100 rows with the lowest seeded hash.
    keyed = df.withColumn("h", F.shiftrightunsigned(F.xxhash64("row_index", F.lit(5)), 2)).collect()
    chosen = sorted(keyed, key=lambda r: (r.h, r.row_index))[:100]
    assert got[100].n == len(_clean_pairs([(r.row_index, r.recommended, r.received_for_free, r.author_playtime_at_review) for r in chosen]))
    other = {r.size: r.n for r in subsets.random_sample_sensitivity(df, (10, 100, 1000), seed=6).collect()}
    assert other[1000] == clean_total


def test_sampled_rate_table_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.1"
    f = 0.2
    exact = {(r.received_for_free, r.band): r for r in reviews.rate_table(spark, folder).collect()}
    est = {(r.received_for_free, r.band): r for r in reviews.sampled_rate_table(spark, folder, fraction=f, seed=3).collect()}
    for k, e in exact.items():
        if f * e.n < 100:
            continue
        s = est[k]
        assert abs(s.n_est - e.n) <= 4 * math.sqrt(e.n * (1 - f) / f)
        assert abs(s.rate_est - e.rate) <= 4 * math.sqrt(e.rate * (1 - e.rate) / (f * e.n)) + 1e-4


def test_logit_solves_the_likelihood_on_raw_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    fit = {r.term: r.coefficient for r in reviews.adjusted_free_effect_logit(spark, folder).collect()}
    raw = clean_reviews(spark.read.parquet(f"{folder}/game_reviews.parquet")).select(
        "received_for_free", "band", "rec").toPandas()
    x = np.column_stack([
        np.ones(len(raw)),
        (raw.received_for_free == "True").astype(float),
        *[(raw.band == b).astype(float) for b in ("2_1to10h", "3_10to100h", "4_over100h")],
    ])
    beta = np.array([fit[t] for t in logit.TERMS])
    prob = 1 / (1 + np.exp(-(x @ beta)))
    gradient = x.T @ (raw.rec.to_numpy() - prob)
    assert np.max(np.abs(gradient)) < 1e-6
    odds = {r.term: r.odds_ratio for r in reviews.adjusted_free_effect_logit(spark, folder).collect()}
    assert all(math.isclose(odds[t], math.exp(fit[t])) for t in fit)
