"""The operators applied to whole tables: documents, benchmark, labels and pages.

Each function takes a session and the folder that holds the tables as Parquet.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm import decontaminate, infill, licenses, mixing, neardup, pieces, pii, quality, shards, tokens, toxicity, warc

N_SHARDS = 64
TOXIC_SCORE = 0.7


def _piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to passages of the benchmark, and of which."""
    found = decontaminate.find_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near").cast("long").alias("n_near"),
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return shards.assign(docs, shards.shard_names(N_SHARDS)).select(F.col("row.doc_id").alias("doc_id"), "slot", "shard")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether it is good enough to keep."""
    return quality.judge(_table(spark, folder, "documents"), keep=("doc_id",)).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and whether it represents it."""
    return neardup.link_documents(_table(spark, folder, "documents"), width=2)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in each document, by format and by context."""
    found = pii.find_personal_data(_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    base = F.filter("spans", lambda s: s["base"])
    number = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[number(k) for k in pii.FORMATS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in each document."""
    base = F.filter("found", lambda d: d["priority"] == 0)
    starts = F.transform(base, lambda d: d["first"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return licenses.scan(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(F.transform(base, lambda d: d["label"])).alias("base_labels"),
        joined(F.col("labels")).alias("labels"), "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with set shares of the sources."""
    return mixing.mix(_table(spark, folder, "documents"), keep=("doc_id",)).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model that never sees the held-out third's labels."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, folder, "labels").filter(~held_out).select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the WARC archives it was written to."""
    return warc.read_archives(warc.write_archives(_table(spark, folder, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and how much of it fits the limit."""
    return tokens.count_tokens(_table(spark, folder, "documents"), _piece_model()).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "n_fitting"
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's sentencepiece ids and of the text they decode to."""
    return pieces.encode_texts(_table(spark, folder, "documents"), _piece_model(), decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def infilled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as a fill-in-the-middle training text, and the original rebuilt from it."""
    arranged = infill.arrange(infill.store_frames(_table(spark, folder, "documents")))
    return infill.digests(arranged).withColumnRenamed("n_units", "n")
