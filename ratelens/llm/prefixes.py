"""A prefix trie over conversations, from vertical bitmaps.

Conversations are dealt to shards of neighbouring ids. Within a shard, every (position,
turn) has a bitset of the conversations with that turn there. A depth-first walk starts
with all of them; the members of a node meet the postings of the next position, which
gives its children, and a bitset's population count gives a node's size. Nothing but
hashes of the turns is shuffled.

Shards then agree on the nodes they share: those are the top of the trie, and everything
below a node that only one shard holds is complete there. So a prefix that a third of all
conversations start with is one row a shard, never one group of conversations.
"""

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.rows import map_rows
from ratelens.llm.text import SPACED_WORD, store

# A shard ends after this many conversations or turns, whichever comes first.
SHARD_CONVERSATIONS = 4_096
SHARD_TURNS = 200_000

ROOT = b"\0" * 16
_SUMS = [("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_words", pa.int64())]
NODE = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                  ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_words", pa.int64()), ("ends", pa.string()), *_SUMS])
MERGED = pa.schema([("ends_sha256" if f.name == "ends" else f.name, f.type) for f in NODE] + [("shards", pa.int32())])


def _walk(shard: list[tuple[int, list]]):
    """Rows of all nodes of a shard: pairs of a conversation's id and its turns, by id."""
    postings, lengths, turn_words = [], {}, {}
    for i, (_, turns) in enumerate(shard):
        lengths[len(turns)] = lengths.get(len(turns), 0) | 1 << i
        postings += [{} for _ in range(len(turns) - len(postings))]
        for place, (turn, n_words) in zip(postings, turns):
            place[turn] = place.get(turn, 0) | 1 << i
            turn_words[turn] = n_words

    nodes, above = [], []
    todo = [(ROOT, None, None, 0, 0, (1 << len(shard)) - 1)]
    while todo:
        node, parent, parent_at, depth, n_words, members = todo.pop()
        first = shard[(members & -members).bit_length() - 1][0]
        ended = members & lengths.get(depth, 0)
        n_convs, ends = members.bit_count(), []
        left = members ^ ended
        while ended:
            lowest = ended & -ended
            ends.append(str(shard[lowest.bit_length() - 1][0]))
            ended ^= lowest
        parent_first = None if parent_at is None else nodes[parent_at][3]
        nodes.append([node, parent, depth, first, parent_first, n_convs, n_words, ",".join(ends), 0, 0, (n_convs - 1) * n_words])
        above.append(parent_at)
        while left:
            turn = shard[(left & -left).bit_length() - 1][1][depth][0]
            child = left & postings[depth][turn]
            key = hashlib.blake2b(node + turn, digest_size=16).digest()
            todo.append((key, node, len(nodes) - 1, depth + 1, turn_words[turn], child))
            left ^= child
    # Children follow their parents, so sums of whole subtrees run from the end.
    for row, parent_at in zip(reversed(nodes), reversed(above)):
        row[9] = row[9] or 1
        if parent_at is not None:
            parent = nodes[parent_at]
            parent[8] += 1
            parent[9] += row[9]
            parent[10] += row[10]
    return ((row, 100 + len(row[7])) for row in nodes)


def _shards(turns):
    """Nodes of the shards of one task's turns, which come by conversation and position."""
    shard, n_turns = [], 0
    for conv_id, rows in groupby(turns, lambda row: row[0]):
        own = [(key, n_words) for _, key, n_words in rows if key is not None]
        if shard and (len(shard) >= SHARD_CONVERSATIONS or n_turns + len(own) > SHARD_TURNS):
            yield from _walk(shard)
            shard, n_turns = [], 0
        shard.append((conv_id, own))
        n_turns += len(own)
    if shard:
        yield from _walk(shard)


def _merge(rows):
    """One row for each node, from its rows of all shards in order of their conversations."""
    for _, same in groupby(rows, lambda row: row[0]):
        merged, digest, shards, ended = None, hashlib.sha256(), 0, False
        for row in same:
            if row[7]:
                digest.update((("," if ended else "") + row[7]).encode())
                ended = True
            shards += 1
            if merged is None:
                merged = list(row)
            else:
                merged[5] += row[5]
        merged[7] = digest.hexdigest()
        yield (*merged, shards), 200


def _up_the_trie(shared: DataFrame) -> DataFrame:
    """Sums of n_leaves and saved_words over each node's subtree, for rows with node and parent.

    Every round doubles how far up a node's sums reach, so a trie of depth d takes log2(d)
    rounds, whatever its shape.
    """
    reached = store(shared.select("node", "parent", "n_leaves", "saved_words"), "trie-sums")
    while reached.filter("parent is not null").limit(1).count():
        gained = reached.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_words").alias("more_words")
        )
        further = reached.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        reached = store(
            reached.join(gained, "node", "left").join(further, "parent", "left").select(
                "node", F.col("next").alias("parent"), (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_words") + F.coalesce("more_words", F.lit(0))).alias("saved_words"),
            ), "trie-sums",
        )
    return reached.drop("parent")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """A row for every distinct sequence of first turns, the empty one included.

    Turns count in order of ``turn_col``, nulls first; turns of equal number in an order
    that depends on their content alone. They are equal if role and text are; null ones
    count as empty. ``members`` (``conv_col``) may name conversations that have no turns.
    Rows without a conversation id are left out. No conversations give no rows.

    ``conv_id`` is the smallest member and ``parent_conv_id`` the parent's; ``n_convs`` the
    number of members; ``n_leaves`` the nodes without children in the subtree, the node
    included; ``saved_words`` the words a cache of the subtree's turns saves: for each node,
    its last turn's words times the members beyond the first. ``ends_sha256`` is the digest
    of the ids of the conversations that end there, ascending and joined by commas. Ids
    are sorted and hashed as a stream. ``node`` and ``parent`` identify nodes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), key.alias("key"),
        F.regexp_count(text, F.lit(SPACED_WORD)).cast("long").alias("n_words"),
    )
    if members is not None:
        none = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "key", "n_words")]
        rows = rows.unionByName(members.select(F.col(conv_col).cast("long").alias("conv_id"), *none))
    rows = rows.filter("conv_id is not null")

    dealt = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "key")
    parts = store(map_rows(dealt.select("conv_id", "key", "n_words"), _shards, NODE), "trie-shards")
    by_node = parts.repartition("node").sortWithinPartitions("node", "conv_id")
    nodes = store(map_rows(by_node, _merge, MERGED), "trie-nodes")

    # What a shard says of a node's parent and subtree only holds for nodes it has alone.
    tops = nodes.filter("shards > 1").select(F.col("node").alias("parent"), F.col("conv_id").alias("top_conv_id"))
    below = nodes.join(tops, "parent", "left").withColumn("parent_conv_id", F.coalesce("top_conv_id", "parent_conv_id"))
    below = store(below, "trie-parents")
    alone = F.col("shards") == 1
    children = below.filter("top_conv_id is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum(F.when(alone, F.col("n_leaves")).otherwise(0)).alias("n_leaves"),
        F.sum(F.when(alone, F.col("saved_words")).otherwise(0)).alias("saved_words"),
    )
    own = (F.col("n_convs") - 1) * F.col("n_words")
    shared = store(below.filter(~alone).drop("n_children", "n_leaves", "saved_words").join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.coalesce("n_leaves", F.lit(1)),
        "saved_words": F.coalesce("saved_words", F.lit(0)) + own,
    }), "trie-tops")
    shared = shared.drop("n_leaves", "saved_words").join(_up_the_trie(shared), "node")
    columns = ["node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends_sha256"]
    return below.filter(alone).select(*columns).unionByName(shared.select(*columns))
