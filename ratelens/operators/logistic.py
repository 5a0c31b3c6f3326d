"""Logistic regression over all rows of a table, one aggregation per Newton step.

Tasks reduce their rows to sums of the size of the model, so a step moves no rows. Several
models that each leave out one fold of the rows are fitted in the same passes.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 60

# A fit has converged when no coefficient, in standard deviations, moves by more than this.
TOLERANCE = 1e-8

# Curvature of the likelihood, relative to its largest or to that of even chances, below
# which it is taken as flat: covariates that determine each other, or the outcome.
FLAT = 1e-10


@dataclass
class Model:
    """Intercept and coefficients of the covariates as they are."""

    intercept: float
    weights: dict[str, float]

    def log_odds(self) -> Column:
        return reduce(Column.__add__, [F.col(c) * w for c, w in self.weights.items()], F.lit(self.intercept))


def _sums(batches, covariates, centre, scale, betas):
    """Per model: log-likelihood, slope and curvature over the task's rows, in one array."""
    size = len(covariates) + 1
    total = np.zeros((len(betas), 1 + size + size * size))
    for batch in batches:
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in covariates]
        x = np.column_stack([np.ones(batch.num_rows), *[(c - m) / s for c, m, s in zip(columns, centre, scale)]])
        y = batch.column("outcome").to_numpy(zero_copy_only=False).astype(float)
        fold = batch.column("fold").to_numpy(zero_copy_only=False)
        for i, beta in enumerate(betas):
            use = fold != i
            odds, xs, ys = x[use] @ beta, x[use], y[use]
            chance = 1 / (1 + np.exp(-odds))
            total[i, 0] += (ys * odds - np.logaddexp(0, odds)).sum()
            total[i, 1:1 + size] += xs.T @ (ys - chance)
            total[i, 1 + size:] += ((xs * (chance * (1 - chance))[:, None]).T @ xs).ravel()
    yield pa.RecordBatch.from_arrays([pa.array(range(len(betas)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["model", "sums"])


def fit(rows: DataFrame, covariates: list[str], folds: int = 1, ridge: float = 0.0) -> list[Model | None]:
    """Maximum-likelihood models of ``outcome`` (0 or 1) on the covariates, which are never null.

    Model i leaves out the rows whose ``fold`` is i; with one model and no such row it uses
    all. ``ridge`` penalises squared coefficients of standardised covariates. A model is None
    where no unique finite fit exists. ``rows`` is read once a step and should be stored.
    """
    moments = rows.agg(F.count(F.lit(1)), *[f(c).cast("double") for c in covariates for f in (F.avg, F.stddev_pop)]).first()
    n, size = moments[0], len(covariates) + 1
    if not n:
        return [None] * folds
    centre, scale = np.array(moments[1::2]), np.array([s or 1.0 for s in moments[2::2]])
    used, best = np.zeros((folds, size)), np.full(folds, -np.inf)
    tried, state = used.copy(), ["open"] * folds
    for _ in range(MAX_STEPS):
        if "open" not in state:
            break
        task = partial(_sums, covariates=covariates, centre=centre, scale=scale, betas=tried)
        parts = rows.select(*covariates, "outcome", "fold").mapInArrow(task, "model int, sums array<double>")
        sums = parts.select("model", F.posexplode("sums")).groupBy("model", "pos").agg(F.sum("col").alias("sum")).collect()
        total = np.zeros((folds, 1 + size + size * size))
        for r in sums:
            total[r["model"], r["pos"]] = r["sum"]
        for i in (i for i in range(folds) if state[i] == "open"):
            likelihood = total[i, 0] - ridge / 2 * tried[i] @ tried[i]
            if likelihood < best[i] - 1e-9 * abs(best[i]):
                tried[i] = (tried[i] + used[i]) / 2  # too far
                continue
            used[i], best[i] = tried[i], likelihood
            curve = total[i, 1 + size:].reshape(size, size) + ridge * np.eye(size)
            bends = np.linalg.eigvalsh(curve)
            if bends[0] <= FLAT * max(bends[-1], n / 4):
                state[i] = "none"
                continue
            step = np.linalg.solve(curve, total[i, 1:1 + size] - ridge * used[i])
            tried[i] = used[i] + step
            if np.abs(step).max() < TOLERANCE:
                state[i], used[i] = "fitted", tried[i]
    weights = used[:, 1:] / scale
    return [
        Model(float(used[i, 0] - weights[i] @ centre), dict(zip(covariates, weights[i].tolist()))) if state[i] == "fitted" else None
        for i in range(folds)
    ]
