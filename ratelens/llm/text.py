"""Word splitting and match positions on text columns, in the JVM."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.session import NEW_ONLY, work_folder

# Words of letters and digits, where every character beyond ASCII counts as a letter.
# Applied to text whose A-Z are already lower-cased.
ALNUM_WORD = r"[0-9a-z\x80-\x{10FFFF}]+"

# Words of anything but ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column, pattern: str) -> Column:
    """All words of the text as array<string>; null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def bind(value: Column, f) -> Column:
    """``f(value)`` with ``value`` computed once, however often ``f`` uses it and whatever
    Spark does to merge projections."""
    return F.element_at(F.transform(F.array(value), f), 1)


def store(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a fresh folder under the cluster's checkpoint folder and reads it
    back, so later steps neither recompute it nor depend on the executors that made it."""
    path = work_folder(df.sparkSession, name)
    df.write.mode(NEW_ONLY).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_within(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as it is.

    Callers pass frames with rows of bounded width.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
