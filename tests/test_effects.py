"""Propensity models against a fit on plain arrays, on made-up reviews."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.operators import logistic, propensity
from ratelens.operators.clean import clean_reviews

SCHEMA = (
    "row_index long, review_id long, app_id long, recommended string, received_for_free string, steam_purchase string, "
    "written_during_early_access string, author_playtime_at_review string, author_playtime_forever double, "
    "author_playtime_last_two_weeks double, author_num_games_owned long, author_num_reviews long, votes_helpful long, "
    "votes_funny long, comment_count long, weighted_vote_score double, timestamp_created timestamp_ntz, timestamp_updated timestamp_ntz"
)


def _reviews(n, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        played, owned = rng.randrange(5_000), rng.choice([None, -1, *range(0, 400, 7)])
        free = rng.random() < 1 / (1 + math.exp(2 - (owned or 0) / 150 + played / 4_000))
        good = rng.random() < 0.6 + 0.2 * free
        day = datetime(2011 + i % 9, 1 + i % 12, 3)
        rows.append((i, i // 2, rng.choice([10, 10, 10, 20, 30, i]), str(good), str(free), None if i % 11 == 0 else str(not free or i % 3 == 0), "",
                     str(played), float(played), None, owned, 1 + i % 40, i % 5, 0, None, 0.5, day, day + timedelta(days=i % 2)))
    return rows


def _expected(rows):
    rows = [r for r in rows if r[10] is not None and r[10] >= 0]
    apps = [r[2] for r in rows]
    x = np.array([[math.log1p(float(r[7])), math.log1p(r[10]), math.log1p(r[11]), math.log(apps.count(r[2])), r[16].year] for r in rows])
    y = np.array([r[4] == "True" for r in rows], float)
    z = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)])
    beta = np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ beta))
        beta += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z, z.T @ (y - p))
    p = 1 / (1 + np.exp(-z @ beta))
    w, values = np.where(y == 1, 1 / p, 1 / (1 - p)), np.column_stack([x, [r[3] == "True" for r in rows]])
    mean = lambda pick, w: np.average(values[pick], axis=0, weights=w[pick])
    return mean(y == 1, np.ones(len(y))) - mean(y == 0, np.ones(len(y))), mean(y == 1, w) - mean(y == 0, w)


def test_weighted_effect_matches_a_fit_on_arrays(spark):
    rows = _reviews(600)
    got = {r.variable: (r.diff, r.weighted_diff) for r in propensity.propensity_weighted_effect(clean_reviews(spark.createDataFrame(rows, SCHEMA))).collect()}
    plain, weighted = _expected(rows)
    for i, name in enumerate([*propensity.COVARIATES, "rec"]):
        assert got[name] == pytest.approx((plain[i], weighted[i]), abs=1e-6)


@pytest.mark.parametrize("case", ["no free rows", "one year", "separated", "empty"])
def test_no_weighted_effect_without_a_unique_fit(spark, case):
    rows = _reviews(200)
    if case == "no free rows":
        rows = [r for r in rows if r[4] == "False"]
    elif case == "one year":
        rows = [(*r[:16], datetime(2015, 1, 1), r[17]) for r in rows]
    elif case == "separated":
        rows = [(*r[:4], str(int(r[7]) > 2_000), *r[5:]) for r in rows]
    else:
        rows = []
    got = propensity.propensity_weighted_effect(clean_reviews(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(got) == 6 and all(r.weighted_diff is None for r in got)
    assert all((r.diff is None) == (case in ("no free rows", "empty")) for r in got)


def test_scores_ignore_the_review_s_own_flags(spark):
    rows = _reviews(600)
    scores = lambda rs: {r.row_index: r.score for r in propensity.undisclosed_free_copy_scores(clean_reviews(spark.createDataFrame(rs, SCHEMA))).collect()}
    before = scores(rows)
    assert len(before) == 600 and all(0 <= s <= 1 for s in before.values())
    flipped = [(*r[:4], str(r[4] == "False"), *r[5:]) if r[1] == 7 else r for r in rows]
    after = scores(flipped)
    assert after[14] == pytest.approx(before[14], abs=1e-12) and after[15] == pytest.approx(before[15], abs=1e-12)
    assert any(abs(after[i] - before[i]) > 1e-9 for i in before)
    free = [before[r[0]] for r in rows if r[4] == "True"]
    bought = [before[r[0]] for r in rows if r[4] == "False"]
    assert np.mean([(f > b) + (f == b) / 2 for f in free for b in bought]) > 0.75


def test_folds_are_left_out(spark):
    rows = spark.range(300).select((F.col("id") % 7).cast("double").alias("x"), (F.col("id") % 3 == 0).cast("int").alias("outcome"), (F.col("id") % 2).cast("int").alias("fold"))
    both = logistic.fit(rows, ["x"], 2)
    alone = logistic.fit(rows.filter("fold = 1").withColumn("fold", F.lit(-1)), ["x"])[0]
    assert both[0].weights["x"] == pytest.approx(alone.weights["x"], abs=1e-7) and both[0].intercept == pytest.approx(alone.intercept, abs=1e-7)
