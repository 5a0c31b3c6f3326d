"""Mixing sources to target weights by systematic sampling.

Within a source every document is expected in the mix the same number of times. Laid end
to end, the expected copies are cut at every integer after one random offset, and a
document is emitted once for each cut that falls into its stretch. Documents lie in order
of size, so the words taken come out near the target as well.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.llm.text import SPACED_WORD, store

WEIGHTS = (3, 1, 2)  # of the sources in order of their names, repeating
SHARE = 1.5  # words in the mix per word of the input
MAX_COPIES = 2.0  # no source or document is used more often

# Documents of a source are dealt to this many places within each size class, which
# bounds what any task has to put in order, also for the largest source.
PLACES = 256
SIZE_CLASSES_PER_DOUBLING = 8


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SPACED_WORD)).cast("long")


def targets(sources: DataFrame, weights=WEIGHTS, share: float = SHARE, max_copies: float = MAX_COPIES) -> DataFrame:
    """source, source_size and target of every source (``source``, ``source_size``).

    The total is shared out by weight. Sources that would exceed their limit stop there,
    and the excess goes to the others by weight, until none is above. Each round caps at
    least one more source and costs one aggregation of a table with a row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights))
    weighed = store(sources.withColumn("weight", weight), "mix-sources")
    limit = F.col("source_size") * max_copies
    total = (weighed.agg(F.sum("source_size")).first()[0] or 0) * share
    per_weight = 0.0
    while True:
        capped = limit <= F.col("weight") * per_weight
        left = weighed.agg(
            F.sum(F.when(capped, limit).otherwise(0.0)).alias("spent"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if not left["weight"]:
            break
        level = (total - left["spent"]) / left["weight"]
        if level <= per_weight * (1 + 1e-12):
            break
        per_weight = level
    return weighed.select("source", "source_size", F.least(limit, F.col("weight") * per_weight).alias("target"))


def mix(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id",
        keep: tuple | None = None, seed: int = 7, **weighing) -> DataFrame:
    """``row`` (the input row, or its ``keep`` columns), source, size (words), source_size,
    target and copies (how often the mix holds the document) of every document.

    A null source is a source of its own, ordered last. Empty texts have size 0. Repeated
    rows count as often as they occur. The same input and seed give the same mix. ``docs``
    is read twice, to count and to draw, and must hold the same rows both times.
    """
    rows = docs.select(F.struct("*").alias("row"))
    kept = F.struct(*[F.col("row")[c].alias(c) for c in keep]) if keep else F.col("row")
    size = word_count(F.col("row")[text_col])
    tie = F.xxhash64(F.lit(seed), F.col("row")[id_col])
    sized = rows.select(kept.alias("row"), F.col("row")[source_col].alias("source"), size.alias("size"), tie.alias("tie")).withColumns({
        "size_class": F.floor(F.log2(F.col("size") + 1.0) * SIZE_CLASSES_PER_DOUBLING).cast("int"),
        "place": F.pmod("tie", F.lit(PLACES)).cast("int"),
    })
    group = ["source", "size_class", "place"]
    counts = sized.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    counts = store(counts, "mix-counts")
    wanted = targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), **weighing)

    # Rank of a group's first document within its source, from counts alone.
    before = Window.partitionBy("source").orderBy("size_class", "place").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n", "words")
    named = {c: f"{c}_" for c in ("source", *group)}
    plan = starts.withColumnsRenamed(named).join(
        wanted.withColumnRenamed("source", "of"), F.col("source_").eqNullSafe(F.col("of"))
    ).drop("of")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(named[c])) for c in group])

    within = Window.partitionBy(*group).orderBy("size", "tie")
    rank = F.col("first") + F.row_number().over(within)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1_000_003)) / 1_000_003
    cuts = lambda r: F.floor(r * F.col("expected") + F.col("offset"))
    placed = sized.join(plan, same).withColumns({"rank": rank, "expected": expected, "offset": offset})
    return placed.select(
        "row", "source", "size", "source_size", "target",
        (cuts(F.col("rank")) - cuts(F.col("rank") - 1)).cast("int").alias("copies"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it was drawn, with its columns."""
    copies = mix(docs, **options).filter("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
