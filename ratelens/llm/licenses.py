"""License statements found by ordered signature rules.

A rule is a regular expression over a text's words with a label, a priority and keywords.
Only texts with one of its keywords are searched for a rule, so every match must contain
one of them as a whole word. Where detections overlap, one that
lies inside a detection of higher priority, or inside a longer one of equal priority, is
dropped, so that "GNU Lesser General Public License" isn't also reported as GPL.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.license_rules import LICENSES, SENTENCES
from ratelens.llm.text import ALNUM_WORD, lower_ascii, words

_TERMS = "(?:either )?(?:the |an? )?(?:terms (?:and conditions )?of (?:either )?(?:the )?)?"

# How a text speaks of a license: expression around its name, priority, confidence. The
# first is for SPDX identifiers, also later ones of an expression such as "MIT OR Apache-2.0".
TAG = ("(?:identifier|or|and) (?:{})(?<= spdx license identifier [^\\n]{{1,120}})", 1, 1.0)
STATEMENTS = (
    (f"(?:licen[cs]ed|released|distributed|published|available|provided|offered|modify (?:it|this document)) under {_TERMS}(?:{{}})(?: licen[cs]e)?", 2, 0.95),
    (f"(?:subject to|governed by|covered by|permission is (?:hereby )?granted under|use of this (?:work|software|file|code) is under) {_TERMS}(?:{{}})(?: licen[cs]e)?", 2, 0.9),
    ("licen[cs]e (?:is )?(?:the )?(?:{})", 3, 0.8),
    ("(?:{}) licen[cs]e", 4, 0.7),
)
NAME = (4, 0.7)  # priority and confidence of a clear name without any such words
SENTENCE = (2, 0.9)

# Notices that name no license in particular, and public-domain statements.
NOTICES = (
    ("public-domain", "domain", "(?:released into|dedicated to|in) the public domain", 2, 0.9),
    ("permissive-notice", "hereby", "permission is hereby granted free of charge to any person", 2, 0.9),
    ("no-warranty", "warranty", "without warranty of any kind", 4, 0.4),
    ("copyright-notice", "copyright", "copyright (?:c )?(?:19|20)[0-9]{2}", 4, 0.4),
)

# Phrases that are always reported under their labels, whatever else covers them.
PHRASES = (
    ("cc-by", "cc", "cc by", 0, 0.6),
    ("gpl", "general", "general public license", 0, 0.8),
    ("reserved", "reserved", "all rights reserved", 0, 0.5),
)


def all_rules() -> list[tuple[str, str, str, int, float]]:
    """label, keywords, pattern, priority (0 is never suppressed) and confidence."""
    rows = [*PHRASES, *NOTICES]
    for label, keywords, tag, clear, other in LICENSES:
        names = "|".join(n for n in (clear, other) if n)
        rows += [(label, keywords, form.format(names), p, c) for form, p, c in STATEMENTS]
        rows += [(label, keywords, TAG[0].format(tag), *TAG[1:])] if tag else []
        rows += [(label, keywords, clear, *NAME)] if clear else []
    return rows + [(*sentence, *SENTENCE) for sentence in SENTENCES]


def rules(spark: SparkSession) -> DataFrame:
    """``all_rules`` as a table."""
    names = ("label", "keywords", "pattern", "priority", "confidence")
    columns = [F.struct(*[F.lit(v).alias(k) for k, v in zip(names, r)]) for r in all_rules()]
    return spark.range(1).select(F.explode(F.array(*columns)).alias("rule")).select("rule.*")


def _n_blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def detections(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each match of each rule, and one without a label for other texts.

    Columns: row_id, doc_id, n_words, label, priority, confidence, first and last word.
    """
    lists = sorted({r[1] for r in all_rules()})
    keywords = sorted({k for each in lists for k in each.split()})
    lists_with = F.create_map(*[
        c for k in keywords for c in (F.lit(k), F.array(*[F.lit(each) for each in lists if k in each.split()]))
    ])
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"),
        words(lower_ascii(F.col(text_col)), ALNUM_WORD).alias("ws"),
    )
    gated = rows.withColumn("hits", F.array_intersect("ws", F.array(*[F.lit(k) for k in keywords]))).select(
        "row_id", "doc_id", F.size("ws").cast("long").alias("n_words"), "hits",
        F.when(F.size("hits") > 0, F.concat(F.lit(" "), F.array_join("ws", " "), F.lit(" "))).alias("line"),
    )
    # A text with several keywords of one rule is still searched for it once.
    searched = F.array_distinct(F.flatten(F.transform("hits", lambda k: F.element_at(lists_with, k))))
    tried = gated.select("row_id", "doc_id", "n_words", "line", F.explode_outer(searched).alias("keywords")).join(
        F.broadcast(rules(docs.sparkSession)), "keywords", "left"
    )
    # Whole words only: a blank on either side, left for the next match to use.
    whole = F.concat(F.lit("(?<= )(?:"), F.col("pattern"), F.lit(")(?= )"))
    matched = tried.withColumn("values", F.regexp_extract_all("line", whole, F.lit(0)))
    gaps = F.when(F.size("values") > 0, F.split("line", whole, -1))
    found = F.transform(
        F.arrays_zip(F.slice(gaps, F.lit(1), F.size("values")).alias("gap"), F.col("values").alias("value")),
        lambda m: F.struct(_n_blanks(m["gap"]).alias("gap"), _n_blanks(m["value"]).alias("more")),
    )
    each = matched.select(
        "row_id", "doc_id", "n_words", "pattern", "label", "priority", "confidence", F.posexplode_outer(found).alias("at", "m")
    )
    so_far = Window.partitionBy("row_id", "pattern").orderBy("at")
    last = F.sum(F.col("m.gap") + F.col("m.more")).over(so_far) - 1
    hit = lambda c: F.when(F.col("m").isNotNull(), F.col(c)).alias(c)
    return each.withColumn("last", last).select(
        "row_id", "doc_id", "n_words", hit("label"), hit("priority"), hit("confidence"),
        (F.col("last") - F.col("m.more")).cast("long").alias("first"), F.col("last").cast("long").alias("last"),
    )


def strongest(found: DataFrame) -> DataFrame:
    """``found`` without detections that lie inside a stronger one of the same text."""
    # In this order a stronger detection that covers a later one always comes before it.
    before = Window.partitionBy("row_id").orderBy("first", F.desc("last"), "priority", "label").rowsBetween(
        Window.unboundedPreceding, -1
    )
    levels = sorted({p for _, p, _ in (TAG, *STATEMENTS)} | {n[3] for n in NOTICES})
    reach = {p: F.max(F.when(F.col("priority").between(1, p), F.col("last"))).over(before) for p in levels}
    covered = F.lit(False)
    for p in levels:
        covered = covered | ((F.col("priority") == p) & (F.col(f"reach_{p}") >= F.col("last")))
    return found.withColumns({f"reach_{p}": r for p, r in reach.items()}).filter(
        F.col("label").isNull() | ~F.coalesce(covered, F.lit(False))
    ).drop(*[f"reach_{p}" for p in levels])


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """row_id, doc_id, n_words, found (label, priority, first, last of every detection that
    stands), labels and score (the highest confidence, 0 without any) of every document.

    Null and empty texts have no words and no labels; every input row gives one row.
    """
    span = F.when(F.col("label").isNotNull(), F.struct("first", "last", "label", "priority"))
    return strongest(detections(docs, id_col, text_col)).groupBy("row_id", "doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_list(span)).alias("found"),
        F.array_sort(F.collect_set("label")).alias("labels"), F.coalesce(F.max("confidence"), F.lit(0.0)).alias("score"),
    )
