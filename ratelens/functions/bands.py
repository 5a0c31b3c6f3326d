"""Ordinal playtime bands. The digit prefix makes text order equal band order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels, lowest band first.
BAND_LABELS = ("1_under1h", "2_1to10h", "3_10to100h", "4_over100h")

# Left-closed band edges in minutes: [0, 60), [60, 600), [600, 6000), [6000, inf).
LEFT_CLOSED_EDGES = (60.0, 600.0, 6000.0)

# Right-closed bins in hours: (-1, 1], (1, 10], (10, 100], (100, 1e9].
RIGHT_CLOSED_BINS = (-1.0, 1.0, 10.0, 100.0, 1e9)


def band_left(mins: Column, edges=LEFT_CLOSED_EDGES, labels=BAND_LABELS) -> Column:
    """Left-closed band of a minute value; an edge value goes to the upper band."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = F.when(mins < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(mins < F.lit(edge), F.lit(label))
    return F.when(mins.isNotNull(), expr.otherwise(F.lit(labels[-1])))


def band_right(hours: Column, bins=RIGHT_CLOSED_BINS, labels=BAND_LABELS) -> Column:
    """Right-closed band of an hour value; null outside the bins or for null input."""
    if len(labels) != len(bins) - 1:
        raise ValueError("need one label per bin")
    expr = None
    for lo, hi, label in zip(bins[:-1], bins[1:], labels):
        cond = (hours > F.lit(lo)) & (hours <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
