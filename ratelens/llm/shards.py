"""Placement of documents on shards by a permutation-filled lookup table.

Each shard has its own preference order over the slots of a prime-sized table. The shards
take turns, each claiming the first slot of its order that is still free, until the table
is full. A document's key hashes to a slot, and the slot names the shard: one lookup in a
broadcast table, evenly filled, that changes little when a shard is added or removed.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Number of slots; prime, so that every step size visits all slots.
TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The position in ``shards`` that owns each slot.

    The table's size is a constant, whatever the data. Shares differ by at most one slot.
    """
    if not 0 < len(shards) <= size:
        raise ValueError(f"between 1 and {size} shards are needed, not {len(shards)}")
    seeds = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(s[:8], "big") % size for s in seeds]
    step = [int.from_bytes(s[8:16], "big") % (size - 1) + 1 for s in seeds]
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owner[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % size
        owner[place[shard]] = shard
    return owner


def lookup_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """slot and shard of every slot."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*[F.lit(s) for s in shards])
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", F.get(names, F.col("owner").cast("int")).alias("shard")
    )


def slot_of(key: Column, text: Column, size: int = TABLE_SIZE) -> Column:
    """The slot a document's key hashes to; documents without a key go by their text."""
    return F.pmod(F.coalesce(F.xxhash64(key.cast("string")) * F.when(key.isNotNull(), 1), F.xxhash64(text)), F.lit(size)).cast("int")


def assign(docs: DataFrame, shards: list[str], key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (the input row), slot and shard of every document.

    Rows with equal keys share a shard. A null key is replaced by the text, so that such
    rows spread too. Nothing is shuffled.
    """
    rows = docs.select(F.struct("*").alias("row"))
    slots = rows.withColumn("slot", slot_of(F.col("row")[key_col], F.col("row")[text_col]))
    return slots.join(F.broadcast(lookup_table(docs.sparkSession, shards)), "slot").select("row", "slot", "shard")


def shard_names(n: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(n)]
