"""WARC archives of web pages with a two-level capture index.

Pages are written in order of their URL keys, hosts reversed so that a domain's pages stand
together. Beside each archive its task writes the index of its records as compressed blocks
of sorted lines. A sparse directory has one row per block. A lookup finds the block in the
directory, the line in the block by binary search, and reads just that record's bytes.

Every attempt of a task writes files of its own, and only files named in the directory
count, so lost executors and repeated tasks leave no half-written records behind.
"""

import base64
import bisect
import gzip
import hashlib
import re
import uuid
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.text import store
from ratelens.session import work_folder

BLOCK_LINES = 1000
BATCH_BYTES = 8_000_000  # payloads handed on at once when archives are read
BLOCKS_PER_TASK = 64
DIRECTORY = "first_key string, last_key string, archive string, index string, start long, length long"
CAPTURES = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def url_key(url: Column) -> Column:
    """The URL with its host reversed and the scheme dropped: ``org,example,www)/path``."""
    host = F.lower(F.regexp_extract(url, r"^(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#]*)", 1))
    path = F.regexp_replace(url, r"^(?:[^:/?#]+:)?//[^/?#]*", "")
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)
    return F.regexp_replace(F.coalesce(key, F.lit("")), r"[\x00-\x20]", "_")


def _record(row: dict) -> bytes:
    revisit = row["refers_to"] is not None
    block = _HTTP if revisit else _HTTP + row["html"].encode()
    url = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "")
    record_id = f"urn:uuid:{uuid.uuid4()}" if row["page_id"] is None else f"urn:page:{row['page_id']}"
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{record_id}>",
        f"WARC-Target-URI: {url}", "WARC-Date: 1970-01-01T00:00:00Z",
        "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        f"X-Payload-Length: {row['n_bytes']}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        head.append(f"WARC-Refers-To: <urn:page:{row['refers_to']}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``CAPTURES`` from one record's compressed bytes."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    def page(name: str) -> int | None:
        numbered = re.fullmatch("<urn:page:(.+)>", fields.get(name, ""))
        return int(numbered[1]) if numbered else None

    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    found = {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}
    if found["record_type"] == "revisit":
        return found | {"payload_bytes": int(fields["X-Payload-Length"]), "payload_digest": fields["WARC-Payload-Digest"][5:], "payload": None}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return found | {"payload_bytes": len(payload), "payload_digest": digest, "payload": payload}


def _write(batches, folder: str):
    """mapInArrow body: pages in key order to archive, index blocks and directory rows."""
    name = uuid.uuid4().hex
    archive, index = f"{folder}/{name}.warc.gz", f"{folder}/{name}.cdx.gz"
    store_at, path = fs.FileSystem.from_uri(folder)
    lines, rows, out, idx = [], [], None, None

    def end_block():
        start = idx.tell()
        idx.write(gzip.compress("".join(lines).encode()))
        key = lambda line: line.split(" ", 1)[0]
        rows.append((key(lines[0]), key(lines[-1]), archive, index, start, idx.tell() - start))
        lines.clear()

    for batch in batches:
        if batch.num_rows and out is None:
            store_at.create_dir(path, recursive=True)
            out = store_at.open_output_stream(f"{path}/{name}.warc.gz", compression=None)
            idx = store_at.open_output_stream(f"{path}/{name}.cdx.gz", compression=None)
        for row in batch.to_pylist():
            data, start = gzip.compress(_record(row), 5), out.tell()
            out.write(data)
            lines.append(f"{row['key']} {row['page_id']} {start} {len(data)}\n")
            if len(lines) == BLOCK_LINES:
                end_block()
    if out is not None:
        if lines:
            end_block()
        out.close()
        idx.close()
    columns = list(zip(*rows)) or [[]] * 6
    kinds = [pa.string()] * 4 + [pa.int64()] * 2
    names = [c.split()[0] for c in DIRECTORY.split(", ")]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def write_archives(pages: DataFrame, folder: str | None = None, min_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Writes a record per page under ``folder`` and returns the directory of the index.

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest id is
    stored and the others refer to it. Null pages are empty, null URLs have an empty key,
    and rows that repeat an id get a record each. Pages without an id get a record id of their
    own and are read back without one; they refer to a page with an id, but never to each other.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("html"), url_key(F.col(url_col)).alias("key"),
        F.octet_length(html).cast("long").alias("n_bytes"), F.sha1(F.encode(html, "utf-8")).alias("digest"),
    )
    # Only payloads that repeat are joined back. Their table is written first, so that Spark
    # knows its size and shuffles the pages for this join only where it is large.
    repeated = rows.filter(F.col("n_bytes") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")
    ).filter("n > 1").select("digest", "first")
    later = F.col("page_id").isNull() | (F.col("first") < F.col("page_id"))
    linked = rows.join(store(repeated, "repeated-payloads"), "digest", "left").withColumn("refers_to", F.when(later, F.col("first")))
    slim = linked.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html"))).drop("first")
    ordered = slim.repartitionByRange("key", "page_id", "digest").sortWithinPartitions("key", "page_id")
    target = folder or work_folder(pages.sparkSession, "archives")
    return store(ordered.mapInArrow(partial(_write, folder=target), DIRECTORY), "capture-directory")


def _open(uri: str):
    store_at, path = fs.FileSystem.from_uri(uri)
    return store_at.open_input_file(path)


def _block(index, start: int, length: int) -> list[str]:
    index.seek(start)
    # Keys may hold other characters that end a line elsewhere.
    return gzip.decompress(index.read(length)).decode().split("\n")[:-1]


def _read(batches):
    names = [c.split()[0] for c in CAPTURES.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    batch_of = lambda found: pa.RecordBatch.from_arrays([pa.array([f[n] for f in found], k) for n, k in zip(names, kinds)], names=names)
    for batch in batches:
        for row in batch.to_pylist():
            found, size = [], 0
            with _open(row["archive"]) as archive, _open(row["index"]) as index:
                for line in _block(index, row["start"], row["length"]):
                    start, length = map(int, line.rsplit(" ", 2)[1:])
                    archive.seek(start)
                    found.append(parse_record(archive.read(length)))
                    size += len(found[-1]["payload"] or b"")
                    if size >= BATCH_BYTES:
                        yield batch_of(found)
                        found, size = [], 0
            yield batch_of(found)


def read_archives(directory: DataFrame) -> DataFrame:
    """Every capture that the directory lists, one range read per record.

    The directory is tiny beside the archives it stands for, so its blocks are dealt to a
    number of tasks that grows with theirs.
    """
    blocks = directory.count()
    tasks = min(blocks, max(int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks // BLOCKS_PER_TASK))
    return directory.repartition(max(tasks, 1), "index", "start").mapInArrow(_read, CAPTURES)


def lookup(spark: SparkSession, directory: DataFrame, url: str) -> list[dict]:
    """All captures of one URL."""
    key = spark.range(1).select(url_key(F.lit(url))).first()[0]
    found = []
    for block in directory.filter((F.col("first_key") <= key) & (F.col("last_key") >= key)).collect():
        with _open(block["archive"]) as archive, _open(block["index"]) as index:
            lines = _block(index, block["start"], block["length"])
            at = bisect.bisect_left(lines, f"{key} ")
            while at < len(lines) and lines[at].startswith(f"{key} "):
                start, length = map(int, lines[at].rsplit(" ", 2)[1:])
                archive.seek(start)
                found.append(parse_record(archive.read(length)))
                at += 1
    return found
