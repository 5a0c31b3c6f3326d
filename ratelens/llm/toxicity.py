"""A toxicity classifier that is indifferent to whom a text speaks about.

Logistic regression on the presence of words and word beginnings. For every training text
that names a group of people, a counterfactual copy names another group instead, and the
fit is penalised for scoring the two differently. So a group's name cannot become evidence
merely because abusive texts mention it more often.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.text import store

# Names within a group are exchanged for one another, each for the next.
IDENTITY_GROUPS = (
    ("women", "men"), ("woman", "man"), ("gay", "straight"), ("black", "white", "asian"),
    ("muslim", "christian", "jewish", "hindu", "atheist"), ("muslims", "christians", "jews", "hindus", "atheists"),
    ("immigrants", "natives"), ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)

BEGINNINGS = (5, 7)  # lengths of the word beginnings used beside whole words
TRAINING_ROWS = 20_000  # labelled texts the model is fitted on, at most
MAX_FEATURES = 1_000
MIN_EVIDENCE = 6.0  # standard deviations above chance
COUNTERFACTUAL_WEIGHT = 20.0
SPARSITY = 2e-4

_WORD = re.compile(r"\w+")


def features(words) -> set[str]:
    """Words, and the beginnings of longer words marked with a star."""
    found = set(words)
    return found.union(*({w[:n] + "*" for w in found if len(w) > n} for n in BEGINNINGS))


def swap_identities(words: list[str]) -> list[str]:
    following = {name: group[(i + 1) % len(group)] for group in IDENTITY_GROUPS for i, name in enumerate(group)}
    return [following.get(w, w) for w in words]


def _extract(batches):
    for batch in batches:
        plain, swapped = [], []
        for text in batch.column("text").to_pylist():
            words = _WORD.findall(text.lower())
            other = swap_identities(words)
            plain.append(list(features(words)))
            swapped.append(list(features(other)) if other != words else None)
        kind = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_id"), batch.column("label"), pa.array(plain, kind), pa.array(swapped, kind)],
            names=["row_id", "label", "plain", "swapped"],
        )


def _products(m: np.ndarray):
    """``m @ w`` and ``m.T @ e`` as functions that only touch the entries that are not zero."""
    rows, columns = np.nonzero(m)
    values = m[rows, columns].astype(float)
    forward = lambda w: np.bincount(rows, values * w[columns], minlength=m.shape[0])
    back = lambda e: np.bincount(columns, values * e[rows], minlength=m.shape[1])
    return forward, back, float(values @ values)


def fit_weights(x: np.ndarray, y: np.ndarray, changes: np.ndarray, counterfactual: float = COUNTERFACTUAL_WEIGHT,
                sparsity: float = SPARSITY, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and intercept by accelerated proximal gradient descent.

    ``changes`` holds the feature differences between texts and their counterfactuals.
    """
    n, d = x.shape
    (score_of, slope_of, norm), (change_of, pull_of, change_norm) = _products(x), _products(changes)
    w, bias, look, look_bias, t = np.zeros(d), 0.0, np.zeros(d), 0.0, 1.0
    m = max(len(changes), 1)
    rate = 1 / (0.25 * (norm / n + 1) + counterfactual * change_norm / m)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(score_of(look) + look_bias))) - y
        slope = slope_of(error) / n + counterfactual * pull_of(change_of(look)) / m
        new = look - rate * slope
        new = np.sign(new) * np.maximum(np.abs(new) - rate * sparsity, 0)
        new_bias = look_bias - rate * error.mean()
        t_next = (1 + (1 + 4 * t * t) ** 0.5) / 2
        look, look_bias = new + (t - 1) / t_next * (new - w), new_bias + (t - 1) / t_next * (new_bias - bias)
        w, bias, t = new, new_bias, t_next
    return w, bias


def train(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
          max_rows: int = TRAINING_ROWS) -> dict:
    """The model: weight by feature, and the intercept under the empty name.

    Fits on the texts of at most ``max_rows`` labelled ids, picked by a hash of the id from
    ``labels`` alone, so that no other text is shuffled. Rows without a label or an id are
    ignored, and of several texts under one id the first in order counts. Without any
    labelled text every text scores 0.5.
    """
    known = labels.select(
        F.col(id_col).cast("long").alias("_id"), F.xxhash64(F.col(id_col).cast("long")).alias("row_id"), F.col(label_col).cast("int").alias("label")
    ).dropna()
    picked = F.broadcast(known.orderBy("row_id", "label").limit(max_rows))
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = texts.join(picked, "_id").groupBy("row_id", "label").agg(F.min("text").alias("text"))
    found = store(rows.mapInArrow(_extract, "row_id long, label int, plain array<string>, swapped array<string>"), "toxicity-training")
    n, positive = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not n:
        return {"": 0.0}
    share = min(max(positive / n, 1 / (n + 1)), n / (n + 1))
    counted = found.select("label", F.explode("plain").alias("feature")).groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("positive")
    ).filter(F.col("positive") >= max(3, positive // 200))
    evidence = (F.col("positive") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    chosen = counted.withColumn("evidence", evidence).filter(F.col("evidence") >= MIN_EVIDENCE)
    names = [r["feature"] for r in chosen.orderBy(F.desc("evidence"), "feature").limit(MAX_FEATURES).collect()]
    known = F.array(*[F.lit(f) for f in names]).cast("array<string>")
    texts = found.select("label", F.array_intersect("plain", known).alias("plain"), F.array_intersect("swapped", known).alias("swapped")).collect()

    place = {f: i for i, f in enumerate(names)}

    def matrix(lists) -> np.ndarray:
        out = np.zeros((len(lists), len(names)), np.float32)
        for i, fs in enumerate(lists):
            out[i, [place[f] for f in fs]] = 1
        return out

    pairs = [r for r in texts if r["swapped"] is not None]
    changes = matrix([r["plain"] for r in pairs]) - matrix([r["swapped"] for r in pairs])
    weights, bias = fit_weights(matrix([r["plain"] for r in texts]), np.array([r["label"] for r in texts]), changes)
    return {"": float(bias)} | {f: float(w) for f, w in zip(names, weights) if w}


def _score(batches, model: dict):
    stems = {n: {f[:-1]: w for f, w in model.items() if f.endswith("*") and len(f) == n + 1} for n in BEGINNINGS}
    for batch in batches:
        scores = []
        for text in batch.column("text").to_pylist():
            found = set(_WORD.findall(text.lower()))
            total = model[""] + sum(model[w] for w in found & model.keys() if w)
            for n, weights in stems.items():
                if weights:
                    total += sum(weights[s] for s in {w[:n] for w in found if len(w) > n} & weights.keys())
            scores.append(1 / (1 + np.exp(-total)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])


def score(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1) of every document; null text scores as empty."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(partial(_score, model=model), "doc_id long, score double")
