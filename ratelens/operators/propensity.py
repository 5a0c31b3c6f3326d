"""How likely a review is one of a free copy, and what that is good for: an effect among
comparable reviews, and a search for free copies that were not declared."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.operators import logistic
from ratelens.operators.clean import EXPOSURE
from ratelens.session import stored

COVARIATES = ("ln_minutes", "ln_games_owned", "ln_reviews", "ln_title_rows", "year")


def propensity_weighted_effect(clean: DataFrame) -> DataFrame:
    """Free against bought rows before and after weighting them to be alike.

    A row weighs the inverse of the chance of its own channel, from a logistic model of
    playtime, reviewer, title and year. One row per ``variable``: for ``rec``, ``weighted_diff`` is the
    effect; for a covariate it tells how well the groups match. Rows without the
    reviewer's counts are left out. Differences are null where a channel has no rows, and
    weighted ones where no unique finite model exists.
    """
    known = clean.filter("author_num_games_owned >= 0 and author_num_reviews >= 0")
    titles = known.groupBy("app_id").agg(F.log(F.count(F.lit(1))).alias("ln_title_rows"))
    rows = stored(known.join(titles, "app_id").select(
        F.log1p("mins").alias("ln_minutes"), F.log1p("author_num_games_owned").alias("ln_games_owned"),
        F.log1p("author_num_reviews").alias("ln_reviews"), "ln_title_rows", F.year("timestamp_created").alias("year"), "rec",
        (F.col(EXPOSURE) == "True").cast("int").alias("outcome"), F.lit(-1).alias("fold"),
    ), "propensity")
    model = logistic.fit(rows, list(COVARIATES))[0]
    free = F.col("outcome") == 1
    if model is None:
        weight = F.lit(None).cast("double")
    else:
        odds = model.log_odds()
        weight = 1 + F.exp(F.when(free, -odds).otherwise(odds))
    weighed = rows.withColumn("weight", weight)

    def mean(variable: str, group: Column, weight: Column) -> Column:
        return F.try_divide(F.sum(F.when(group, weight * F.col(variable))), F.sum(F.when(group, weight)))

    variables = (*COVARIATES, "rec")
    diffs = weighed.agg(*[
        (mean(v, free, w) - mean(v, ~free, w)).alias(f"{v}_{name}") for v in variables for name, w in (("diff", F.lit(1.0)), ("weighted", F.col("weight")))
    ])
    return diffs.select(F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"{v}_diff").alias("diff"), F.col(f"{v}_weighted").alias("weighted_diff")) for v in variables
    ])))


FOLDS = 5
RIDGE = 1.0

# Text flags, of which anything but True and False counts as unknown, and counts that may
# be missing.
FLAGS = ("steam_purchase", "written_during_early_access")
AMOUNTS = ("mins", "author_playtime_forever", "author_playtime_last_two_weeks", "author_num_games_owned", "author_num_reviews",
           "votes_helpful", "votes_funny", "comment_count", "weighted_vote_score")


def undisclosed_free_copy_scores(clean: DataFrame, folds: int = FOLDS) -> DataFrame:
    """row_index, the declared channel and ``score`` of every row: how much it resembles rows
    of declared free copies, from 0 to 1.

    Reviews fall into folds by their id, and each is scored by a model of the other folds.
    So no flag of a review, in whichever of its rows, has a part in its score. Missing
    values count as such.
    """
    covariates = {}
    for c in FLAGS:
        covariates |= {f"{c}_true": F.coalesce(F.col(c) == "True", F.lit(False)), f"{c}_false": F.coalesce(F.col(c) == "False", F.lit(False))}
    for c in AMOUNTS:
        value = F.col(c).cast("double")
        known = F.coalesce((value >= 0) & (value < float("inf")), F.lit(False))
        covariates |= {f"{c}_ln": F.when(known, F.log1p(value)).otherwise(0.0), f"{c}_known": known}
    age = F.datediff("timestamp_updated", "timestamp_created")
    covariates |= {"year": F.coalesce(F.year("timestamp_created"), F.lit(2000)), "edited": F.coalesce(age > 0, F.lit(False))}
    rows = stored(clean.select(
        "row_index", EXPOSURE, *[c.cast("double").alias(name) for name, c in covariates.items()],
        (F.col(EXPOSURE) == "True").cast("int").alias("outcome"), F.pmod(F.xxhash64("review_id"), F.lit(folds)).cast("int").alias("fold"),
    ), "free-copy-features")
    models = logistic.fit(rows, list(covariates), folds, RIDGE)
    odds = reduce(lambda rest, im: F.when(F.col("fold") == im[0], im[1].log_odds() if im[1] else F.lit(0.0)).otherwise(rest),
                  enumerate(models), F.lit(0.0))
    return rows.select("row_index", EXPOSURE, (1 / (1 + F.exp(-odds))).alias("score"))
