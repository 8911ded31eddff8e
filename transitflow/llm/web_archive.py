"""Web pages as WARC files with an index, read back by byte ranges.

Writing and indexing are one pass: every task writes one archive of gzip members, one per record,
and returns where each record begins, how long it is, its address and its payload's digest.
Readers choose records in the index first. The chosen ones are sorted by file and
offset, and neighbouring ranges are fetched in one read, so a few pages of a large crawl
cost a few short reads.

A payload that several pages have is stored once: the page with the highest id is the
response, the others are revisits that refer to it.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.joins import join_groups

# Ranges no further apart than GAP bytes are read together, up to about READ bytes at once.
GAP = 64 << 10
READ = 8 << 20
TASK_BYTES = 128 << 20  # of archives that one task reads
VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The date of a record whose page has none.
NO_DATE = "1970-01-01T00:00:00Z"
INDEX = "file string, offset long, length long, page_id string, url string, payload_digest string, record_type string"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(("s3" if scheme == "s3a" else scheme) + ":" + rest)


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record_name(page_id: str | None) -> str:
    """The record's URI; a page without an id has an empty name."""
    return f"<urn:page:{quote(page_id or '', safe='')}>"


def write_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A response with its payload, or a revisit with nothing but the headers of its response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_name(page_id), "WARC-Date": NO_DATE}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:?#[]@!$&'()*+,;=~")
    fields["WARC-Payload-Digest"] = f"sha1:{digest}"
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_name(refers_to)}
    block = http + payload if refers_to is None else http
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"{VERSION}\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def read_record(record: bytes) -> dict:
    """What a record says: its page, type, the page it refers to, and its payload with length and digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    name = lambda field: unquote(warc[field][len("<urn:page:"):-1]) if field in warc else None
    response = warc["warc-type"] == "response"
    return {"page_id": name("warc-record-id") or None, "record_type": warc["warc-type"], "refers_to": name("warc-refers-to"),
            "payload": payload if response else None,
            "payload_bytes": len(payload) if response else int(_fields(http)["content-length"]),
            "payload_digest": payload_digest(payload) if response else warc["warc-payload-digest"].removeprefix("sha1:")}


def write_archives(pages: DataFrame, path: str, smallest: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as ``path``/archives and their index as ``path``/index.

    Payloads are the html in UTF-8; null is an empty one. Payloads of fewer than ``smallest`` bytes
    are written again for every page. Pages with equal ids and payloads are responses each, and
    pages without an id are responses too. ``path`` must be new and one that pyarrow can open on the executors.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = rows.filter((F.length("payload") >= smallest) & F.col("page_id").isNotNull()).groupBy("digest").agg(F.max("page_id").alias("first"), F.min("page_id").alias("_least"))
    shared = shared.filter("_least < first").drop("_least")
    marked = join_groups(rows, shared, ["digest"], F.col("page_id"), "left")
    refers_to = F.when((F.length("payload") >= smallest) & (F.col("page_id") < F.col("first")), F.col("first"))
    records = marked.select(F.col("page_id").cast("string"), "url", "payload", refers_to.cast("string").alias("refers_to"))
    folder = f"{path}/archives"

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs again writes a file of its own; only the finished one's rows reach the index.
        system, inside = file_system(folder)
        system.create_dir(inside)
        name, out, offset = f"{uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            index = []
            for page_id, url, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                digest = payload_digest(payload)
                packer = zlib.compressobj(wbits=31)
                member = packer.compress(write_record(page_id, url, payload, digest, refers_to)) + packer.flush()
                out = out or system.open_output_stream(f"{inside}/{name}", compression=None)
                out.write(member)
                index.append((f"{folder}/{name}", offset, len(member), page_id, url, digest, "response" if refers_to is None else "revisit"))
                offset += len(member)
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), TYPES)], NAMES)
        if out:
            out.close()

    records.mapInArrow(archived, INDEX).write.parquet(f"{path}/index")


NAMES = [field.split()[0] for field in INDEX.split(", ")]
TYPES = [pa.int64() if field.endswith("long") else pa.string() for field in INDEX.split(", ")]


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Where every record lies, with its page, address, payload digest and type."""
    return spark.read.schema(INDEX).parquet(f"{path}/index")


def coalesced(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Sorted (offset, length) ranges as reads: first byte, end, and how many ranges a read covers."""
    first = end = count = 0
    for offset, length in ranges:
        if count and (offset - end > GAP or offset + length - first > READ):
            yield first, end, count
            count = 0
        if not count:
            first = offset
        end, count = max(end, offset + length) if count else offset + length, count + 1
    if count:
        yield first, end, count


def read_records(selected: DataFrame) -> DataFrame:
    """Read the records that the rows of an index name.

    Gives page_id, url, record_type, refers_to, payload (null for a revisit), payload_bytes and payload_digest,
    the last two always of the full payload. Rows named twice are read twice.
    """

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            rows = batch.to_pylist()
            at = 0
            while at < len(rows):
                if rows[at]["file"] != opened:
                    opened = rows[at]["file"]
                    system, inside = file_system(opened)
                    source = system.open_input_file(inside)
                stop = at
                while stop < len(rows) and rows[stop]["file"] == opened:
                    stop += 1
                for first, end, count in coalesced([(r["offset"], r["length"]) for r in rows[at:stop]]):
                    data = source.read_at(end - first, first)
                    found = []
                    for row in rows[at:at + count]:
                        member = data[row["offset"] - first:row["offset"] - first + row["length"]]
                        found.append(read_record(zlib.decompress(member, wbits=31)) | {"url": row["url"]})
                    at += count
                    yield pa.RecordBatch.from_pylist(found, schema=RECORD)

    size = selected.agg(F.sum("length")).first()[0] or 0
    ordered = selected.select("file", "offset", "length", "url").repartitionByRange(
        max(selected.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES), "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(fetched, "page_id string, url string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string")


RECORD = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
