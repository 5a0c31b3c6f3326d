"""Near-duplicate documents by min-max hashing.

Every document is the set of its shingles, runs of a few words. Each of a few hash permutations gives
two signature values, the smallest and the largest hash in the set, so half as many
permutations are evaluated as with minima alone. Bands of values put similar documents
into common buckets. Documents that meet in a bucket are compared on their full sets,
and links join them into components.

Equal sets are one document from the start. Each bucket is led by its member of highest
priority, the same one in most buckets of a group, so a group of copies is examined
around a few leaders instead of in all pairs of all buckets. A group is compared in
blocks of bounded size, and pairs already connected are skipped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.llm.text import SPACED_WORD, bind, broadcast_within, lower_ascii, store, words

SIMILARITY_PERCENT = 80

# At a similarity of 0.8 a pair shares no band with probability (1 - 0.8^6)^40 = 5e-6.
BAND_WIDTH = 6
BANDS = 40

# Documents of one group compared in one task.
BLOCK = 1500

# Up to this many ids of grouped documents, 8 bytes each, are broadcast.
BROADCAST_MEMBERS = 2_000_000

WIDTH = 5  # words in a shingle

_SEED = 20_011


def shingles(text: Column, width: int) -> Column:
    """Distinct hashes of all runs of ``width`` words; of the whole of a shorter text."""

    def hashed(ws: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(ws) - width), lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(width)]))
        return F.when(F.size(ws) >= width, F.array_distinct(runs)).when(F.size(ws) > 0, F.array(F.xxhash64(F.array_join(ws, " ")))).otherwise(
            F.array().cast("array<long>")
        )

    return bind(words(lower_ascii(text), SPACED_WORD), hashed)


def _min_max_bands(sets: pa.ListArray, coefficients: np.ndarray) -> np.ndarray:
    """One row per non-empty set with its band keys; minima and maxima band separately."""
    offsets, values = sets.offsets.to_numpy(), sets.values.to_numpy().view(np.uint64)
    out = np.empty((len(sets), BANDS), np.uint64)
    for i in range(len(sets)):
        x = values[offsets[i]:offsets[i + 1]]
        lows = np.full(len(coefficients), np.iinfo(np.uint64).max, np.uint64)
        highs = np.zeros(len(coefficients), np.uint64)
        for part in range(0, len(x), 512):  # bounded memory for very long texts
            hashed = x[part:part + 512, None] * coefficients[:, 0] + coefficients[:, 1]
            np.minimum(lows, hashed.min(axis=0), out=lows)
            np.maximum(highs, hashed.max(axis=0), out=highs)
        values_of = np.concatenate([lows, highs]).reshape(BANDS, BAND_WIDTH)
        key = np.arange(1, BANDS + 1, dtype=np.uint64)
        for k in range(BAND_WIDTH):
            key = (key ^ (values_of[:, k] >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        out[i] = key
    return out


def _sign(batches):
    """mapInArrow body: replaces the shingles by the band keys, and passes on the rest."""
    rng = np.random.default_rng(_SEED)
    coefficients = rng.integers(0, 2**63, (BANDS * BAND_WIDTH // 2, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        keys = _min_max_bands(batch.column("shingles"), coefficients).view(np.int64)
        offsets = pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32))
        bands = pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1)))
        rest = [c for c in batch.schema.names if c != "shingles"]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], bands], names=[*rest, "bands"])


class _Groups:
    """Which members of a block are already connected."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, i: int, others: np.ndarray):
        old = np.unique(np.append(self.label[others], self.label[i]))
        self.label[np.isin(self.label, old)] = old[0]


def _linked(values, offsets, sizes, i, lookup):
    """Positions of all sets similar enough to set ``i``; exact."""
    lookup[values[offsets[i]:offsets[i + 1]]] = 1
    shared = np.add.reduceat(lookup[values], offsets[:-1])
    lookup[values[offsets[i]:offsets[i + 1]]] = 0
    return np.flatnonzero(100 * shared >= SIMILARITY_PERCENT * (sizes + sizes[i] - shared))


def _compare_block(table: pa.Table) -> pa.Table:
    """Links that connect the members of one block, given by doc_id and shingles.

    Every pair is compared unless a chain of links already connects it, so the components
    are those of all links.
    """
    ids = table.column("doc_id").to_numpy()
    sets = table.column("shingles").combine_chunks()
    values, offsets = sets.flatten().to_numpy(), sets.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    sizes, groups = np.diff(offsets), _Groups(len(ids))
    distinct, values = np.unique(values, return_inverse=True)
    lookup = np.zeros(len(distinct), np.int32)
    left, done = np.argsort(ids, kind="stable"), np.zeros(len(ids), bool)
    first, second = [], []
    while True:
        # Members of the largest group need no comparison of their own once all others
        # have been compared with everything.
        labels, counts = np.unique(groups.label, return_counts=True)
        largest = labels[np.argmax(counts)]
        if len(labels) == 1:
            break
        open_now = left[~done[left]]
        inside = open_now[groups.label[open_now] == largest]
        outside = open_now[groups.label[open_now] != largest]
        if not len(outside):
            break
        # A few members of the largest group first: each can connect many others at once.
        i = inside[0] if len(inside) and done.sum() < 8 else outside[0]
        done[i] = True
        near = _linked(values, offsets, sizes, i, lookup)
        new = near[groups.label[near] != groups.label[i]]
        if len(new):
            _, one_each = np.unique(groups.label[new], return_index=True)
            for j in new[one_each]:
                first.append(ids[i])
                second.append(ids[j])
            groups.join(i, new)
    return pa.table({"a": pa.array(first, pa.int64()), "b": pa.array(second, pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """id and component (smallest id reachable) of every id in the links ``a``, ``b``.

    Every id points at the smallest id known to be connected with it; each round follows
    the links once and then the pointers, until nothing changes.
    """
    both = store(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = store(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        seen = labels.join(near, F.col("id") == F.col("a"), "left").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        pointer = labels.select(F.col("id").alias("p"), F.col("component").alias("beyond"))
        moved = store(
            seen.join(pointer, F.col("component") == F.col("p"), "left").select(
                "id", "old", F.least("component", "beyond").alias("component")
            ), "components")
        labels = moved.select("id", "component")
        if moved.filter("component < old").isEmpty():
            return labels


def _signatures(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """doc_id, n_shingles, same_a and same_b (equal for equal sets only) and bands."""
    sets = docs.select(F.col(id_col).cast("long").alias("doc_id"), shingles(F.coalesce(text_col, F.lit("")), width).alias("shingles"))
    ordered = F.sort_array("shingles")
    named = sets.select(
        "doc_id", F.size("shingles").cast("long").alias("n_shingles"),
        F.xxhash64(ordered).alias("same_a"), F.xxhash64(F.lit(_SEED), ordered).alias("same_b"), "shingles",
    )
    return named.mapInArrow(_sign, "doc_id long, n_shingles long, same_a long, same_b long, bands array<bigint>")


def _groups(texts: DataFrame) -> DataFrame:
    """leader and member of every group of distinct texts that may be similar.

    A bucket's leader is the member whose id has the smallest hash; the hash, different for
    every id, stands for it. Members of several buckets with one leader are listed once.
    """
    members = texts.select("doc_id", F.explode("bands").alias("bucket"))
    led = members.groupBy("bucket").agg(F.min(F.xxhash64("doc_id")).alias("leader"), F.count(F.lit(1)).alias("n"))
    shared = led.filter("n > 1").select("bucket", "leader")
    return members.join(shared, "bucket").select("leader", F.col("doc_id").alias("member")).distinct()


def _links(docs: DataFrame, groups: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the members of each group, compared in blocks."""
    blocks = groups.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_blocks"))
    led = groups.join(blocks, "leader").groupBy("member").agg(F.collect_list(F.struct("leader", "n_blocks")).alias("leaders"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # Leaves most texts where they are: only those of some group are shuffled.
    members = broadcast_within(groups.select("member").distinct(), BROADCAST_MEMBERS)
    texts = texts.join(members, F.col("doc_id") == F.col("member"), "left_semi")
    sets = texts.join(led, F.col("doc_id") == F.col("member")).select(
        "doc_id", "leaders", shingles(F.coalesce("text", F.lit("")), width).alias("shingles")
    )
    placed = sets.select("doc_id", "shingles", F.explode("leaders").alias("g")).select(
        "doc_id", "shingles", "g.*", F.pmod(F.xxhash64("doc_id"), F.col("g.n_blocks")).alias("own")
    )
    # A block meets every other block of its group once, and so do all their members.
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    met = placed.select("doc_id", "shingles", "leader", "own", "n_blocks", other).filter("other != own or n_blocks = 1")
    pair = [F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")]
    return met.select("doc_id", "shingles", "leader", *pair).groupBy("leader", "i", "j").applyInArrow(
        _compare_block, "a long, b long"
    )


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked if their sets of ``width``-word shingles share at least 80% of their union;
    component_id is the smallest id reachable over links, and kept marks the document that
    has it. Texts without words are linked with nothing. Rows that repeat an id are one
    document to the links, and each is returned. A row without an id is linked with
    nothing: its component_id is null, and it is kept.
    """
    signed = store(_signatures(docs, id_col, text_col, width), "signatures")
    same = ["n_shingles", "same_a", "same_b"]
    texts = signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.count(F.lit(1)).alias("n")
    )
    texts = store(texts, "distinct-texts")
    groups = store(_groups(texts), "similar-groups")
    found = components(_links(docs, groups, id_col, text_col, width))
    labels = texts.filter("n > 1").select(*same, F.col("doc_id").alias("first")).alias("t")
    joined = signed.drop("bands").join(labels, same, "left").withColumn("first", F.coalesce("first", "doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first"))
    return joined.join(found, F.col("first") == F.col("id"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """One document of every component, with its columns; rows without an id all stay."""
    kept = link_documents(docs, id_col, text_col, width).filter("kept and doc_id is not null").select(F.col("doc_id").alias("kept_id"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"))
    one = rows.join(kept, F.col("id") == F.col("kept_id"), "left_semi").dropDuplicates(["id"])
    return one.unionByName(rows.filter("id is null")).select("row.*")
