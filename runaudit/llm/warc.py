"""WARC archives with a two-level capture index.

Archives hold one record per capture, written where the page was read. A payload
that another capture already has is stored once; the other records revisit it.
Only the index is sorted, by a key with the host's parts reversed, so that the
captures of a site lie together. It has two levels: compressed blocks of index
lines, and a sparse directory with the first and last key of each block. A look-up
picks blocks by the directory, searches the lines of a block by bisection, and
then reads just the byte range of each record, file by file.

All files lie in the folder that the caller names. NULL pages have an empty
payload; NULL urls have the empty key.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from io import BytesIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.sources.store import write_part

#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED = 100
BLOCK_LINES = 3_000
#: Bytes of records that a task holds while reading.
BATCH_BYTES = 4_000_000
#: Records of an archive file. Files are read as streams, so their size is no matter of memory.
FILE_RECORDS = 2_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = "page_id string, url string, record_type string, refers_to string, payload_bytes long, " \
         "payload_digest string, payload binary"


def url_key(url: str | None) -> str:
    """``http://www.a.org:80/x?q`` as ``org,a)/x?q``: sites and their parts sort together."""
    text = re.sub(r"\s", lambda m: quote(m[0]), url or "")
    try:
        parts = urlsplit(text)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return text
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + rest if host else text


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` as WARC files into ``folder``.

    The capture with the smallest id among equal payloads holds it. Spark's own
    text writer stores the records, so any file system will do and the output
    of a lost task is replaced by its next attempt.
    """
    rows = pages.select(F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("order"),
                        F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("body")) \
        .withColumn("size", F.octet_length("body")).withColumn("digest", F.sha2(F.col("body").cast("binary"), 256))
    shared = write_part(rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest")
                        .agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared")
    rows = rows.join(shared, "digest", "left").withColumn("again", F.coalesce(F.col("order") > F.col("first"), F.lit(False)))
    block = F.when(F.col("again"), F.lit("")).otherwise(F.concat(F.lit(HTTP), "body"))
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce("id", F.lit("")), F.lit(f">\r\nWARC-Date: {date}"),
        F.lit("\r\nWARC-Target-URI: "), address, F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(F.col("again"), F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"),
                                         F.lit(f">\r\nWARC-Profile: {PROFILE}")))
        .otherwise(""),
        F.lit("\r\nPayload-Length: "), F.col("size").cast("string"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def _open(uri: str):
    if uri.startswith("file:") or "://" not in uri:
        return open(re.sub(r"^file:/*", "/", uri), "rb")
    # Spark's names of the S3 connector; pyarrow knows only the service's own
    system, path = pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return system.open_input_file(path)


def _headers(file) -> tuple[dict[str, str], int]:
    """A record's named fields and their size in bytes; none at the end of the file. Reads on from where the file stands."""
    data = b""
    while (end := data.find(b"\r\n\r\n")) < 0:
        more = file.read(max(1_024, len(data)))
        if not more:
            return {}, 0
        data += more
    lines = data[:end].decode().split("\r\n")
    return dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:]), end + 4


def write_index(archives: str, folder: str, spark) -> DataFrame:
    """Index the archives of a folder: sorted, compressed blocks and their first and last keys."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            found, at = [], 0
            with _open(path) as file:
                while True:
                    file.seek(at)
                    head, size = _headers(file)
                    if not head:
                        break
                    length = size + int(head["Content-Length"])
                    found.append({"key": f"{url_key(head['WARC-Target-URI'])} {head['WARC-Record-ID'][10:-1]}",
                                  "file": path, "offset": at, "length": length})
                    at += length + 4
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(archives).select("path")
    entries = write_part(files.mapInArrow(scan, "key string, file string, offset long, length long"), "captures")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_LINES):
                part = batch.slice(at, BLOCK_LINES).to_pydict()
                text = "\n".join("\t".join(map(str, row)) for row in zip(*part.values(), strict=True))
                yield pa.RecordBatch.from_pydict({
                    "first_key": [part["key"][0]], "last_key": [part["key"][-1]], "lines": [len(part["key"])],
                    "block": [zlib.compress(text.encode())]})

    entries.repartitionByRange("key").sortWithinPartitions("key") \
        .mapInArrow(compress, "first_key string, last_key string, lines long, block binary").write.parquet(folder)
    return spark.read.parquet(folder)


def _record(data: bytes) -> dict:
    head, body = _headers(BytesIO(data))
    payload = data[body:].partition(b"\r\n\r\n")[2] if head["WARC-Type"] == "response" else None
    if payload is not None and hashlib.sha256(payload).hexdigest() != head["WARC-Payload-Digest"][7:]:
        raise ValueError(f"payload of {head['WARC-Record-ID']} does not match its digest")
    return {"page_id": head["WARC-Record-ID"][10:-1] or None, "url": head["WARC-Target-URI"],
            "record_type": head["WARC-Type"], "refers_to": head["WARC-Refers-To"][10:-1] if payload is None else None,
            "payload_bytes": int(head["Payload-Length"]), "payload_digest": head["WARC-Payload-Digest"][7:],
            "payload": payload}


def read_records(index: DataFrame, urls: list[str] | None = None, payload: bool = True) -> DataFrame:
    """Records by way of the index: all, or the captures of the given urls.

    With urls, the directory's key bounds choose the blocks (a filter that
    parquet applies to whole row groups) and bisection finds the lines.
    """
    wanted = None if urls is None else sorted({f"{url_key(u)} " for u in urls})
    if wanted is not None:
        bounds = F.lit(False)
        for key in wanted:  # captures of one url: all keys that start with it
            bounds |= (F.col("first_key") < key + "\U0010ffff") & (F.col("last_key") >= key)
        index = index.where(bounds)
    schema = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.column(0).to_pylist()):
            lines = zlib.decompress(block).decode().split("\n")
            if wanted is not None:
                lines = [x for key in wanted for x in lines[bisect_left(lines, key):bisect_left(lines, key + "\U0010ffff")]]
            places = [line.rsplit("\t", 3)[1:] for line in lines]
            yield pa.RecordBatch.from_pydict({"file": [p[0] for p in places], "offset": [int(p[1]) for p in places],
                                              "length": [int(p[2]) for p in places]}, place)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, rows, held = None, None, [], 0
        for name, offset, length in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            if name != path:
                if file:
                    file.close()
                path, file = name, _open(name)
            file.seek(offset)
            rows.append(_record(file.read(length)))
            if not payload:
                rows[-1]["payload"] = None
            held += length if payload else 500
            if held > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        if file:
            file.close()
        yield pa.RecordBatch.from_pylist(rows, schema)

    place = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # the lines are few bytes, what they lead to is not
    return index.select("block").mapInArrow(locate, "file string, offset long, length long") \
        .repartition(tasks, "file").sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)
