"""Leading parts and random samples of the review file.

The study's subsets are contiguous prefixes of the export, and the bias of prefixes is
itself the finding, so samples follow file order exactly. A sample of the k first rows
is "every row at or before the k-th in order", so only the order key of the k-th row is
needed, not every row's rank. That key is found by histogram refinement: each round is
one aggregation that counts the rows per bin of the current key range (at most
``bins`` rows per cutoff come back), and the bin holding the k-th row becomes the next
range. Once a bin holds few enough rows, those candidates are ranked exactly. No row
moves between tasks or to the driver; the final cells are one more aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.operators.clean import EXPOSURE, clean_reviews
from ratelens.operators.significance import CELLS, cell_counts, with_test_columns

# Prefix sizes of the study, in rows: 1, 5 and 10 million.
DEFAULT_CUTOFFS = (1_000_000, 5_000_000, 10_000_000)

# Bins per cutoff and refinement round, and the most candidate rows ranked at the end.
REFINE_BINS = 1024
MAX_CANDIDATES = 50_000


def kth_keys(df: DataFrame, key: str, tie: str, ks, bins: int = REFINE_BINS,
             max_candidates: int = MAX_CANDIDATES) -> dict:
    """For each 1-based k, the (key, tie) pair of the k-th row in (key, tie) order.

    ``key`` and ``tie`` are integer columns and ``tie`` is unique, so the order is
    total. A k beyond the row count maps to None, meaning "every row".
    """
    slim = df.select(F.col(key).cast("long").alias("_k"), F.col(tie).cast("long").alias("_t"))
    stats = slim.agg(F.count(F.lit(1)).alias("n"), F.min("_k").alias("lo"), F.max("_k").alias("hi")).first()
    result = {k: None for k in ks}
    pending = {k: (stats.lo, stats.hi, k) for k in set(ks) if k <= stats.n}
    while pending:
        specs = []
        for k, (lo, hi, r) in sorted(pending.items()):
            width = max(1, -(-(hi - lo + 1) // bins))
            specs.append((k, lo, hi, r, width))
        tagged = F.array(*[
            F.when((F.col("_k") >= F.lit(lo)) & (F.col("_k") <= F.lit(hi)),
                   F.struct(F.lit(k).alias("k"), _floor_div(F.col("_k") - F.lit(lo), width).alias("bin")))
            for k, lo, hi, r, width in specs
        ])
        hist = (
            slim.select(F.explode(tagged).alias("t")).filter(F.col("t").isNotNull())
            .groupBy(F.col("t.k").alias("k"), F.col("t.bin").alias("bin")).count().collect()
        )
        by_k = {}
        for row in hist:
            by_k.setdefault(row.k, []).append((row.bin, row["count"]))
        collect = {}
        for k, lo, hi, r, width in specs:
            seen = 0
            for b, c in sorted(by_k.get(k, [])):
                if seen + c >= r:
                    new_lo, new_hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
                    if c <= max_candidates:
                        collect[k] = (new_lo, new_hi, r - seen)
                        del pending[k]
                    elif new_lo == new_hi:
                        # One key value holds too many rows: rank them by the tie column.
                        inner = kth_keys(slim.filter(F.col("_k") == new_lo), "_t", "_t", [r - seen], bins, max_candidates)
                        result[k] = (new_lo, inner[r - seen][1])
                        del pending[k]
                    else:
                        pending[k] = (new_lo, new_hi, r - seen)
                    break
                seen += c
        if collect:
            cond = None
            for lo, hi, _ in collect.values():
                c = (F.col("_k") >= F.lit(lo)) & (F.col("_k") <= F.lit(hi))
                cond = c if cond is None else cond | c
            rows = sorted((row._k, row._t) for row in slim.filter(cond).collect())
            for k, (lo, hi, r) in collect.items():
                inside = [x for x in rows if lo <= x[0] <= hi]
                result[k] = inside[r - 1]
    return result


def _floor_div(value: Column, width: int) -> Column:
    """Exact floor division of a non-negative long column by a positive constant.

    ``value - pmod(value, width)`` is an exact multiple of ``width``, and the quotient is
    at most ``bins``, so rounding the double quotient recovers it exactly.
    """
    multiple = value - F.pmod(value, F.lit(width))
    return F.round(multiple / F.lit(width)).cast("long")


def _bucket_of(key: Column, tie: Column, thresholds) -> Column:
    """Index of the first threshold at or after the row in (key, tie) order; None covers all."""
    expr = None
    for i, t in enumerate(thresholds):
        cond = F.lit(True) if t is None else (key < F.lit(t[0])) | ((key == F.lit(t[0])) & (tie <= F.lit(t[1])))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(thresholds))) if expr is not None else F.lit(0)


def _nested_cells(cells_by_bucket: DataFrame, cutoffs, by=()) -> DataFrame:
    """Cumulative cells per cutoff (and per ``by``) plus the ``full`` sample.

    Each pre-aggregated bucket row counts toward its own cutoff, every later one and
    ``full``, so one explode and one aggregate over the few bucket rows give all
    samples. Without strata every sample has its row, zero cells when empty.
    """
    last = len(cutoffs)
    spread = cells_by_bucket.withColumn("_sample", F.explode(F.sequence(F.col("_bucket"), F.lit(last))))
    sums = [F.sum(x).cast("long").alias(x) for x in (*CELLS, "n")]
    nested = spread.groupBy("_sample", *by).agg(*sums)
    labels = [(i, str(c), int(c)) for i, c in enumerate(cutoffs)] + [(last, "full", None)]
    samples = cells_by_bucket.sparkSession.createDataFrame(labels, "_sample int, sample string, cutoff long")
    if by:
        out = nested.join(F.broadcast(samples), "_sample")
    else:
        out = F.broadcast(samples).join(nested, "_sample", "left").fillna(0, subset=[*CELLS, "n"])
    return out.select("sample", "cutoff", *by, *CELLS, "n")


def _bucketed_cells(reviews: DataFrame, key: Column, tie: Column, cutoffs, by=(), exposure: str = EXPOSURE):
    cutoffs = sorted(int(c) for c in cutoffs)
    keyed = reviews.withColumn("_key", key).withColumn("_tie", tie)
    found = kth_keys(keyed, "_key", "_tie", cutoffs)
    bucket = _bucket_of(F.col("_key"), F.col("_tie"), [found[c] for c in cutoffs])
    bucketed = clean_reviews(keyed.withColumn("_bucket", bucket))
    cells = cell_counts(bucketed, F.col(exposure) == "True", F.col("rec") == 1, by=("_bucket", *by))
    return _nested_cells(cells, cutoffs, by), cutoffs


def prefix_sensitivity(reviews: DataFrame, cutoffs=DEFAULT_CUTOFFS, order_col: str = "row_index") -> DataFrame:
    """The overall free-against-bought difference on nested leading parts of the file.

    sign_reversed flags samples whose difference has another sign than the full file's.
    """
    order = F.col(order_col)
    nested, _ = _bucketed_cells(reviews, order, order, cutoffs)
    tests = with_test_columns(nested)
    full_sign = F.max(F.when(F.col("sample") == "full", F.signum("diff_pp"))).over(Window.partitionBy())
    flag = F.when(F.col("sample") == "full", F.lit(False)).otherwise(F.signum("diff_pp") != full_sign)
    return tests.select("sample", "cutoff", "n", "diff_pp", flag.alias("sign_reversed"))


def prefix_stratified_sensitivity(reviews: DataFrame, cutoffs=DEFAULT_CUTOFFS, order_col: str = "row_index") -> DataFrame:
    """The stratified test on each leading part, with sign agreement against the full file."""
    order = F.col(order_col)
    nested, _ = _bucketed_cells(reviews, order, order, cutoffs, by=("band",))
    per_band = nested.select("sample", F.col("band").alias("stratum"), *CELLS, "n")
    overall = nested.groupBy("sample").agg(*[F.sum(x).alias(x) for x in CELLS], F.sum("n").alias("n")).select(
        "sample", F.lit("overall").alias("stratum"), *CELLS, "n"
    )
    tests = with_test_columns(overall.unionByName(per_band))
    full_sign = F.max(F.when(F.col("sample") == "full", F.signum("diff_pp"))).over(Window.partitionBy("stratum"))
    flag = F.when(F.col("sample") == "full", F.lit(False)).otherwise(F.signum("diff_pp") != full_sign)
    return tests.select("sample", "stratum", "n", "diff_pp", "chi2", "p", flag.alias("sign_reversed"))


def random_sample_sensitivity(
    reviews: DataFrame, sizes=DEFAULT_CUTOFFS, seed: int = 7, order_col: str = "row_index"
) -> DataFrame:
    """The difference on uniform random samples without replacement of each size.

    Rows are ordered by a seeded 62-bit hash of ``order_col`` (ties broken by
    ``order_col`` itself); a sample of size k is the k first rows of that order, so each
    sample is exact in size, and the samples are nested.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.col(order_col), F.lit(int(seed))), 2)
    nested, cutoffs = _bucketed_cells(reviews, key, F.col(order_col), sizes)
    tests = with_test_columns(nested)
    full = F.max(F.when(F.col("sample") == "full", F.col("diff_pp"))).over(Window.partitionBy())
    return tests.select(
        F.col("cutoff").alias("size"), "n", "diff_pp", full.alias("full_diff_pp"), "sample"
    ).filter(F.col("sample") != "full").drop("sample")


def sampled_rate_table(reviews: DataFrame, fraction: float = 0.01, seed: int = 11, exposure: str = EXPOSURE) -> DataFrame:
    """Estimated rate table from a Bernoulli sample: n_est = sample count / fraction."""
    sample = clean_reviews(reviews.sample(withReplacement=False, fraction=fraction, seed=seed))
    cells = sample.groupBy(exposure, "band").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("rec").cast("long")).alias("_pos")
    )
    return cells.select(
        exposure, "band", (F.col("_n") / F.lit(float(fraction))).alias("n_est"), (F.col("_pos") / F.col("_n")).alias("rate_est")
    )
