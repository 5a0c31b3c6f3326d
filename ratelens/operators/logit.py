"""Logistic model of recommending on a free copy, adjusted for playtime band.

All predictors are categorical, so the exposure-by-band cell counts are sufficient
statistics for the likelihood. The rows are aggregated to those cells in one pass, and
Newton's method runs on the few cell rows inside one task; the fit never sees raw rows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions import BAND_LABELS
from ratelens.operators.clean import EXPOSURE

TERMS = ("intercept", "free") + tuple(f"band_{b}" for b in BAND_LABELS[1:])


def _fit(cells: pd.DataFrame) -> pd.DataFrame:
    x = np.zeros((len(cells), len(TERMS)))
    x[:, 0] = 1.0
    x[:, 1] = (cells["exposure"] == "True").to_numpy(dtype=float)
    for j, band in enumerate(BAND_LABELS[1:], start=2):
        x[:, j] = (cells["band"] == band).to_numpy(dtype=float)
    n = cells["n"].to_numpy(dtype=float)
    pos = cells["pos"].to_numpy(dtype=float)
    beta = np.zeros(len(TERMS))
    for _ in range(100):
        prob = 1.0 / (1.0 + np.exp(-(x @ beta)))
        grad = x.T @ (pos - n * prob)
        hess = (x * (n * prob * (1.0 - prob))[:, None]).T @ x
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            beta[:] = np.nan
            break
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return pd.DataFrame({"term": list(TERMS), "coefficient": beta, "odds_ratio": np.exp(beta)})


def adjusted_free_effect_logit(clean: DataFrame, exposure: str = EXPOSURE) -> DataFrame:
    """Maximum-likelihood coefficients and odds ratios: intercept, free and three bands.

    Coefficients are NaN when the likelihood has no unique maximum (a band missing an
    outcome or an exposure).
    """
    cells = clean.groupBy(F.col(exposure).alias("exposure"), "band").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rec").cast("long")).alias("pos")
    )
    return cells.groupBy(F.lit(0).alias("_model")).applyInPandas(
        lambda pdf: _fit(pdf), "term string, coefficient double, odds_ratio double"
    )
