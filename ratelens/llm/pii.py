"""Personal data: fixed formats, and identifiers found by the company they keep.

E-mail addresses, IP addresses, card and phone numbers follow fixed formats, and secrets are
long random-looking values given to names like ``token`` or ``api_key``. These seeds teach
the rest: the words before them become patterns, patterns and the identifiers they introduce
form a graph, and scores pass back and forth between the two. A pattern is
trusted as far as its identifiers are, so one that mostly introduces known personal data
also vouches for unseen identifiers in other formats after the same words.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratelens.llm.text import store

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Formats by kind, in order of listing. Look-behinds and possessive quantifiers only spare
# the search hopeless starts inside a run; they match the same text as without.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Values of at least 20 characters, assigned to a name that ends like one of these.
SECRET_NAMES = "token|secret|password|passwd|pwd|key|auth|credentials?|bearer"
SECRET = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})"
    rf"(?<=(?i:{SECRET_NAMES})[\"']?[\x20\t]{{0,3}}[:=]{{1,2}}[\x20\t]{{0,3}}[\"']?)[A-Za-z0-9+/_-]++={{0,2}}"
)
# Random characters switch from digits to letters again and again; few names do.
RANDOM_LOOKING = r"(?:[0-9]++[+/_-]*+[A-Za-z][^0-9]*+){2}"

# Anything with a digit or an at sign between blanks may be an identifier.
MENTION = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"

# The last two words of a text, or its only one.
LAST_WORDS = r"(?<![^\x20\x09-\x0D])((?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++)?[^\x20\x09-\x0D]++)[\x20\x09-\x0D]*+\z"
AROUND_WORD = r"^\P{L}+(?=\p{L})|(?<=\p{L})\P{L}+$"  # punctuation, no part of the wording
IDENTIFIER = "0"  # stands for earlier identifiers in a context; plain words have no digits
LONG_WORD = 80  # characters; longer words are replaced by their digest in contexts

ROUNDS = 3
MIN_SEEDS = 3  # different seeds a pattern must have introduced
MIN_CONFIDENCE = 0.8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    n = F.length(digits)
    value = lambda i: F.substring(digits, n - i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 0, value(i)).otherwise(F.get(F.array(*[F.lit(2 * d - 9 * (d > 4)) for d in range(10)]), value(i)))
    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda total, i: total + doubled(i)) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = _digits(value)
    return (
        F.when(kind == "email", F.lit(True))
        .when(kind == "ip", value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(F.lit(False)))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .when(kind == "secret", value.rlike(RANDOM_LOOKING))
        .otherwise(F.lit(True))
    )


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """kind, value, gap (characters since the previous match) and context of each match.

    The context is the last two words since the previous match, for an ``id`` only.
    """
    gaps = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    near = lambda gap: F.regexp_extract(gap, LAST_WORDS, 1) if kind == "id" else F.lit(None).cast("string")
    return F.transform(
        F.arrays_zip(F.slice(gaps, F.lit(1), F.size(values)).alias("gap"), values.alias("value")),
        lambda m: F.struct(
            F.lit(kind).alias("kind"), m["value"].alias("value"), F.length(m["gap"]).alias("gap"), near(m["gap"]).alias("context")
        ),
    )


def _context(so_far: WindowSpec) -> Column:
    """The two words before an identifier, or the only one at the start of a text.

    Identifiers in a row before it count as one word, so those of a list share a context.
    """
    plain = F.filter(F.split(F.lower("context"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    plain = F.transform(plain, lambda w: F.regexp_replace(w, AROUND_WORD, ""))
    plain = F.transform(plain, lambda w: F.when(F.length(w) > LONG_WORD, F.md5(w)).otherwise(w))
    latest = F.last(F.get(plain, F.size(plain) - 1), ignorenulls=True).over(so_far)
    first = F.count("value").over(so_far) == 1
    return F.when(F.col("kind") == "id", F.when(first | (F.size(plain) == 2), F.array_join(plain, " "))
                  .when(F.size(plain) == 1, F.concat_ws(" ", F.lit(IDENTIFIER), F.get(plain, F.lit(0))))
                  .otherwise(F.concat_ws(" ", latest, F.lit(IDENTIFIER))))


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each match of each format, and one without a kind for texts without any.

    Columns: row_id, doc_id, kind (a format, ``secret``, or ``id`` for anything like an identifier),
    value, context (the two words before an ``id``), start and stop in code points.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<kind:string,value:string,gap:int,context:string>>")
    found = [F.when(text.contains("@"), _matches(text, "email", FORMATS["email"])).otherwise(none)]
    digit = text.rlike("[0-9]")
    found += [F.when(digit, _matches(text, k, FORMATS[k])).otherwise(none) for k in ("ip", "card")]
    found.append(F.when(text.contains("+"), _matches(text, "phone", FORMATS["phone"])).otherwise(none))
    assigned = text.contains("=") | text.contains(":")
    found.append(F.when(assigned & digit, _matches(text, "secret", SECRET)).otherwise(none))
    found.append(F.when(digit | text.contains("@"), _matches(text, "id", MENTION)).otherwise(none))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    listed = rows.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", F.concat(*found).alias("m"))
    each = listed.select("row_id", "doc_id", F.posexplode_outer("m").alias("at", "m")).select("row_id", "doc_id", "at", "m.*")
    so_far = Window.partitionBy("row_id", "kind").orderBy("at")
    stop = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return each.withColumns({"stop": stop, "context": _context(so_far)}).select(
        "row_id", "doc_id", "kind", "value", "context", (F.col("stop") - F.length("value")).alias("start"), "stop"
    ).filter("kind is null or kind = 'id' or length(value) > 0")


def pattern_scores(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """pattern and score of the contexts in ``mentions`` (pattern, instance, seed).

    An instance starts with 1 if a seed and 0 if not. A pattern's score is the mean over
    its different instances, damped for patterns with few; an instance's is then that of
    its best pattern. Counts are taken per pattern and instance first, so that frequent
    ones are small before anything is shuffled.
    """
    edges = store(mentions.groupBy("pattern", "instance").agg(F.max(F.col("seed").cast("int")).alias("seed")), "pattern-graph")
    known = edges.groupBy("instance").agg(F.max("seed").cast("double").alias("score"))
    for _ in range(rounds):
        scored = edges.join(known, "instance")
        patterns = scored.groupBy("pattern").agg(
            (F.sum("score") / (F.count(F.lit(1)) + 0.5)).alias("score"), F.sum("seed").alias("seeds")
        )
        best = edges.join(patterns.select("pattern", "score"), "pattern").groupBy("instance").agg(
            F.greatest(F.max("seed"), F.max("score")).alias("score")
        )
        known = store(best, "instance-scores")
    return patterns


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """row_id, doc_id and spans of every document.

    ``spans`` lists start, rank (of the kind), kind, stop and base (in one of ``FORMATS``) in
    order of place. Secrets and what only its context tells are not base. Null and empty
    texts have none; every input row gives one row, whatever its id.
    """
    spans = store(find_spans(docs, id_col, text_col), "identifier-spans")
    known = spans.filter(F.col("kind") != "id").filter(_valid(F.col("kind"), F.col("value")))
    known = known.select("row_id", "doc_id", "kind", "start", "stop", (F.col("kind") != "secret").alias("base"))

    # An identifier is a seed if a known span covers part of it. Later parts of a number
    # with blanks are left out: the words before the number introduce its first part only.
    taken = known.select("row_id", F.col("start").alias("b"), F.col("stop").alias("e"))
    ids = spans.filter(F.col("kind") == "id")
    overlap = (F.col("b") < F.col("stop")) & (F.col("e") > F.col("start"))
    seeds = ids.join(taken, "row_id").filter(overlap).groupBy("row_id", "start").agg(
        (F.max("b") < F.col("start")).alias("later_part"), F.lit(True).alias("seed")
    )
    mentions = ids.join(seeds, ["row_id", "start"], "left").filter(~F.coalesce("later_part", F.lit(False))).select(
        "row_id", "doc_id", "start", "stop", F.coalesce("seed", F.lit(False)).alias("seed"),
        F.col("context").alias("pattern"), F.xxhash64(F.lower("value")).alias("instance"),
    ).filter("pattern != ''")
    mentions = store(mentions, "identifier-mentions")
    trusted = pattern_scores(mentions).filter(
        (F.col("score") >= MIN_CONFIDENCE) & (F.col("seeds") >= MIN_SEEDS)
    ).select("pattern")
    learned = mentions.filter(~F.col("seed")).join(trusted, "pattern", "left_semi").select(
        "row_id", "doc_id", F.lit("id").alias("kind"), "start", "stop", F.lit(False).alias("base")
    )

    order = F.array_position(F.array(*[F.lit(k) for k in (*FORMATS, "secret", "id")]), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", order.alias("rank"), "kind", "stop", "base"))
    every = spans.select("row_id", "doc_id").distinct()
    every = every.select("row_id", "doc_id", *[F.lit(None).cast(t).alias(c) for c, t in known.dtypes[2:]])
    return known.unionByName(learned).unionByName(every).groupBy("row_id", "doc_id").agg(
        F.array_sort(F.collect_list(span)).alias("spans")
    )
