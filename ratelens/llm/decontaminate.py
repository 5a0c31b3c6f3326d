"""Finding benchmark passages in training documents with a positional inverted index.

The index lists where each term of the benchmark stands in the training documents. It is
kept by document, so no list of a frequent word is ever gathered in one place. A passage
is looked up through its two rarest terms: their lists, shifted by the terms' offsets in
the passage, meet where the passage can begin. Only those places are compared word by
word, which finds exact phrases and those whose words are there but slightly moved.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.llm.text import ALNUM_WORD, bind, broadcast_within, lower_ascii, store, words

PHRASE_WORDS = 10

# Words by which a passage's words may be moved and still count as a near match.
SLOP = 1

# Term and phrase tables up to these sizes are broadcast: at most 16 bytes a term and a few
# hundred a phrase. Beyond them Spark joins by shuffling.
BROADCAST_TERMS = 4_000_000
BROADCAST_PHRASES = 200_000


def item_phrases(items: DataFrame, id_col: str, text_col: str, width: int = PHRASE_WORDS) -> DataFrame:
    """phrase_id, phrase (its words, one blank between), terms (their hashes) and items
    (the ids, as strings, of all items that hold it) of every run of ``width`` words.

    An item of fewer words is one phrase; an item without words has none.
    """
    def runs(ws: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(ws) - width + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.slice(ws, at, F.lit(width)))

    cut = items.select(
        F.col(id_col).cast("string").alias("item"),
        F.explode_outer(bind(words(lower_ascii(F.col(text_col)), ALNUM_WORD), runs)).alias("run"),
    ).filter(F.size("run") > 0)
    return cut.groupBy(F.array_join("run", " ").alias("phrase")).agg(
        F.first("run").alias("run"), F.collect_set("item").alias("items")
    ).select(
        F.xxhash64("phrase").alias("phrase_id"), "phrase",
        F.transform("run", lambda w: F.xxhash64(w)).alias("terms"), "items",
    )


def postings(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """term, doc_id and at (word position from 1) of every occurrence of ``terms``."""
    ws = words(lower_ascii(F.col(text_col)), ALNUM_WORD)
    # The outer form keeps Spark from splitting each text a second time to test for words.
    placed = docs.select(F.col(id_col).alias("doc_id"), F.posexplode_outer(ws).alias("at", "word")).select(
        "doc_id", (F.col("at") + 1).alias("at"), F.xxhash64("word").alias("term")
    )
    return placed.join(broadcast_within(terms, BROADCAST_TERMS), "term")


def rarest_terms(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """phrase_id, width, term, offset and rank (1, 2) of the two terms of each phrase that
    occur least often in the index. Phrases with a term that never occurs are left out."""
    frequency = store(index.groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term-frequencies")
    spread = phrases.select("phrase_id", F.size("terms").alias("width"), F.posexplode("terms").alias("offset", "term"))
    by_phrase = Window.partitionBy("phrase_id")
    counted = spread.join(broadcast_within(frequency, BROADCAST_TERMS), "term", "left").withColumns({
        "least": F.min(F.coalesce("n", F.lit(0))).over(by_phrase),
        "rank": F.row_number().over(by_phrase.orderBy("n", "offset")),
    })
    return counted.filter("least > 0 and rank <= 2").select("phrase_id", "width", "term", "offset", "rank")


def candidate_places(index: DataFrame, anchors: DataFrame, slop: int = SLOP) -> DataFrame:
    """doc_id, phrase_id and start wherever the lists of a phrase's rarest terms, shifted
    by their offsets, agree within ``slop`` words."""
    met = index.join(broadcast_within(anchors, BROADCAST_TERMS), "term").select(
        "doc_id", "phrase_id", "width", "rank", (F.col("at") - F.col("offset")).alias("start")
    )
    # The rarest term's list is the shortest, so it is the one to be widened.
    moved = F.when(F.col("rank") == 1, F.sequence(F.col("start") - slop, F.col("start") + slop)).otherwise(F.array("start"))
    ranks = met.select("doc_id", "phrase_id", "width", "rank", F.explode(moved).alias("start"))
    return (
        ranks.groupBy("doc_id", "phrase_id", "start", "width")
        .agg(F.bit_or(F.col("rank")).alias("ranks"))
        .filter((F.col("ranks") == 3) | (F.col("width") == 1))
        .select("doc_id", "phrase_id", "start")
    )


def _matched(places: Column, slop: int) -> Column:
    """The places whose phrase stands there exactly (``exact``) or nearly."""
    ws = F.col("ws")

    def judged(p: Column) -> Column:
        phrase = F.split(p["phrase"], " ")
        n = F.size(phrase)
        begin = F.greatest(p["start"] - slop, F.lit(1))
        around = F.slice(ws, begin, n + 2 * slop)
        exact = (p["start"] >= 1) & (F.array_join(F.slice(ws, F.greatest(p["start"], F.lit(1)), n), " ") == p["phrase"])
        return F.struct(
            p["start"].alias("start"), n.alias("n"), p["items"].alias("items"), exact.alias("exact"),
            F.when(exact, F.lit(True)).otherwise(F.size(F.array_except(phrase, around)) == 0).alias("found"),
        )

    return F.filter(F.transform(places, judged), lambda m: m["found"])


def find_overlaps(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", width: int = PHRASE_WORDS,
                  slop: int = SLOP) -> DataFrame:
    """What every document shares with the benchmark ``items``.

    Returns ``row`` (the input row), n_words, n_hit (words inside exact phrases), items
    (ids, as strings, of the items with exact phrases, sorted) and near: where phrases stand
    with their words moved by up to ``slop`` or others between them, as start (from 1),
    n (words of the phrase) and items, in order of place. Null texts have no words; rows that repeat
    an id are compared on their own texts; items without an id count as hits but cannot be
    named. Without items or documents nothing is found.
    """
    phrases = store(item_phrases(items, item_id, item_text, width), "benchmark-phrases")
    terms = phrases.select(F.explode("terms").alias("term")).distinct()
    index = store(postings(docs, terms, id_col, text_col), "positional-index")
    anchors = store(rarest_terms(phrases, index), "rarest-terms")
    places = candidate_places(index, anchors, slop).join(
        broadcast_within(phrases.select("phrase_id", "phrase", "items"), BROADCAST_PHRASES), "phrase_id"
    )
    by_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "phrase", "items")).alias("places"))
    by_doc = store(by_doc, "candidate-places").withColumnRenamed("doc_id", "of")

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id")).join(
        by_doc, F.col("id").eqNullSafe(F.col("of")), "left"
    )
    found = rows.select(
        "row", "places", words(lower_ascii(F.col("row")[text_col]), ALNUM_WORD).alias("ws")
    ).select("row", F.size("ws").cast("long").alias("n_words"),
             F.when(F.col("places").isNotNull(), _matched(F.col("places"), slop)).alias("matches"))
    none = F.array().cast("array<string>")
    exact = F.filter("matches", lambda m: m["exact"])
    hit = F.array_distinct(F.flatten(F.transform(exact, lambda m: F.sequence(m["start"], m["start"] + m["n"] - 1))))
    named = F.array_sort(F.array_distinct(F.flatten(F.transform(exact, lambda m: m["items"]))))
    moved = F.filter("matches", lambda m: ~m["exact"])
    near = F.array_sort(F.transform(moved, lambda m: F.struct(m["start"].alias("start"), m["n"].alias("n"), m["items"].alias("items"))))
    return found.select(
        "row", "n_words",
        F.when(F.col("matches").isNull(), 0).otherwise(F.size(hit)).cast("long").alias("n_hit"),
        F.coalesce(named, none).alias("items"),
        F.coalesce(near, F.array().cast("array<struct<start:bigint,n:int,items:array<string>>>")).alias("near"),
    )


def without_overlaps(docs: DataFrame, items: DataFrame, width: int = PHRASE_WORDS, **options) -> DataFrame:
    """The documents that hold no phrase of any item, with their columns.

    A phrase of full ``width`` also counts if its words are moved or have others between
    them; in shorter items that would be chance.
    """
    found = find_overlaps(docs, items, width=width, **options)
    return found.filter((F.col("n_hit") == 0) & ~F.exists("near", lambda m: m["n"] == width)).select("row.*")
