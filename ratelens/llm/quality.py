"""Quality rules whose thresholds follow the data.

Every document gets text statistics in one scan. Per language and source, mergeable
quantile sketches of those statistics give upper fences, so that a rule means "unusual
for this kind of text" rather than one fixed cutoff for all. The fences are joined back
to the documents to decide which stay.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.llm.text import SPACED_WORD, bind, store, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Upper fence: this quantile of the group's documents, plus ``FENCE_WIDTH`` times its
# distance from their median. Junk must stay rarer than the quantile leaves room for.
HIGH = 0.85
FENCE_WIDTH = 4.0

# The least distance assumed: where most documents of a group agree (many have no symbols
# at all), a single repeated line or sign must not count as unusual.
LEAST_SPREAD = {
    "symbol_rate": 0.02,
    "shout_rate": 0.02,
    "repeat_rate": 0.04,
    "dup_line_rate": 0.1,
    "word_length": 0.2,
}

# Groups with fewer documents use the merged sketch of their language, and languages with
# fewer that of the whole corpus.
MIN_GROUP = 200

SKETCH_SIZE = 1024


def _left(x: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", x, bits)


def _right(x: Column, bits: Column) -> Column:
    return F.call_function("shiftright", x, bits)


def _chars_left(text: Column, removed: str) -> Column:
    """Number of characters left after removing the runs that ``removed`` matches."""
    return F.length(F.regexp_replace(text, removed, "")).cast("long")


# Texts with fewer windows sort them as plain numbers, which keeps over 50 bits of each hash.
PACKED_WINDOWS = 4_096


def _repeated_words(ws: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice.

    Windows are sorted by their hash together with their place, so equal ones are
    neighbours and no window text is moved. Long texts keep the whole hash beside the
    place; in shorter ones both fit into one number, which sorts faster.
    """
    n = F.size(ws) - 2
    bits = F.length(F.bin(n))
    places = F.sequence(F.lit(0), n - 1)
    hashed = lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2))
    packed = F.transform(places, lambda i: _left(_right(hashed(i), bits), bits).bitwiseOR(i.cast("long")))
    pairs = F.transform(places, lambda i: F.struct(hashed(i).alias("hash"), i.alias("at")))

    def covered(keys: Column, hash_of, place_of) -> Column:
        matches = lambda x, j: F.coalesce(hash_of(F.get(keys, j)) == hash_of(x), F.lit(False))
        repeated = F.filter(keys, lambda x, i: matches(x, i + 1) | matches(x, i - 1))
        at = F.transform(repeated, place_of)
        return F.size(F.array_distinct(F.flatten(F.transform(at, lambda p: F.array(p, p + 1, p + 2)))))

    def of_packed(row: Column) -> Column:
        b = row["bits"]
        return covered(row["keys"], lambda x: _right(x, b), lambda x: (x - _left(_right(x, b), b)).cast("int"))

    short = bind(F.struct(F.sort_array(packed).alias("keys"), bits.alias("bits")), of_packed)
    long = bind(F.sort_array(pairs), lambda keys: covered(keys, lambda x: x["hash"], lambda x: x["at"]))
    return F.when(n < 2, 0).when(n < PACKED_WINDOWS, short).otherwise(long).cast("long")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (the whole input row) and statistics of its text, null counting as empty.

    n_words; word_chars: characters in words; n_symbols: of ``#*$%&|<>``; n_dup_lines:
    lines with a word that equal an earlier line; n_repeat_words: words in three-word
    windows found at least twice; n_shout: capitals and exclamation marks.
    """
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(SPACED_WORD))
    split = docs.select(F.struct("*").alias("row")).select("row", words(text, SPACED_WORD).alias("words"))
    return split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        _chars_left(text, r"[\x20\x09-\x0D]+").alias("word_chars"),
        _chars_left(text, r"[^#*$%&|<>]+").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        _chars_left(text, r"[^A-Z!]+").alias("n_shout"),
        F.size(F.split(text, "\n")).alias("n_lines"),
    )


def _rates() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbol_rate": F.col("n_symbols") / n,
        "shout_rate": F.col("n_shout") / n,
        "repeat_rate": F.col("n_repeat_words") / n,
        "dup_line_rate": F.col("n_dup_lines") / F.col("n_lines"),
        "word_length": F.col("word_chars") / n,
    }


def fences(rated: DataFrame) -> DataFrame:
    """lang, source and the upper fence of each rate (``max_<rate>``).

    One sketch per rate, language and source is built where the rows are and merged, so
    no group is gathered anywhere; coarser sketches are merged from the finer ones.
    """
    rates = list(LEAST_SPREAD)
    fine = rated.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(r, F.lit(SKETCH_SIZE)).alias(r) for r in rates]
    )
    fine = store(fine, "quality-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(r, F.lit(SKETCH_SIZE)).alias(r) for r in rates]]
    by_lang = fine.groupBy("lang").agg(*merged)
    overall = fine.groupBy().agg(*merged)

    def limits(df: DataFrame, prefix: str) -> DataFrame:
        cols = []
        for r, least in LEAST_SPREAD.items():
            middle, high = (F.kll_sketch_get_quantile_double(r, F.lit(q)) for q in (0.5, HIGH))
            cols.append((high + FENCE_WIDTH * F.greatest(high - middle, F.lit(least))).alias(r))
        keys = [k for k in ("lang", "source") if k in df.columns]
        return df.select(*keys, F.struct("n", *cols).alias(prefix))

    joined = (
        limits(fine, "own").alias("a")
        .join(F.broadcast(limits(overall, "all")))
        .join(limits(by_lang, "of_lang").withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")))
    )
    chosen = F.when(F.col("own.n") >= MIN_GROUP, F.col("own")).when(
        F.col("of_lang.n") >= MIN_GROUP, F.col("of_lang")
    ).otherwise(F.col("all"))
    return joined.select("lang", "source", chosen.alias("limit")).select(
        "lang", "source", *[F.col("limit")[r].alias(f"max_{r}") for r in rates]
    )


def judge(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
          keep: tuple | None = None) -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``row`` (the input row, or only its ``keep`` columns), the statistics of
    ``text_statistics``, base_failed (fewer than 50 words, or more than half of them in
    repeated windows) and kept (passes the base rules and stays within every fence of its
    language and source). A null language or source is a group of its own; repeated rows
    are judged alike. Columns of the input never clash, as they stay inside ``row``.
    """
    stats = text_statistics(docs, text_col)
    row = F.struct(*[F.col("row")[c].alias(c) for c in keep]) if keep else F.col("row")
    stats = stats.select(
        row.alias("row"), F.col("row")[lang_col].alias("lang"), F.col("row")[source_col].alias("source"),
        *[c for c in stats.columns if c != "row"],
    )
    rated = store(stats.withColumns(_rates()), "quality-statistics")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    limits = fences(rated.filter(~base_failed)).withColumnsRenamed({"lang": "l", "source": "s"})
    same_group = F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    within = F.lit(True)
    for r in LEAST_SPREAD:
        within = within & (F.col(r) <= F.col(f"max_{r}"))
    return (
        rated.join(limits, same_group, "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
        .drop("l", "s", *[f"max_{r}" for r in LEAST_SPREAD])
    )


def keep_good(docs: DataFrame, **columns) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge(docs, **columns).filter("kept").select("row.*")
