"""Web archives in WARC files with a two-level capture index.

Pages with equal payloads are archived once; the others become revisit records. The index sorts all
captures by URL key, host reversed, into compressed blocks, and a small directory keeps each block's
first and last key. A lookup searches the directory, then the lines of one block, and reads one byte
range of an archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import store

SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
CAPTURES = "key string, page_id long, path string, offset long, length long"
DIRECTORY = "first_key string, last_key string, path string, offset long, length long, captures long, record_bytes long"
RECORDS = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
)


def url_key(url: str | None) -> str:
    """A URL in sort order: host from its end, then port, path and query, in com,example)/path form."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port and parts.port not in (80, 443) else ""
    except ValueError:  # not a URL; it sorts by its own text
        return (url or "").strip()
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(url: str | None, date: str, payload: bytes | None, size: int, digest: str, page_id: int | None, refers_to: int | None) -> bytes:
    """One WARC record, compressed by itself; with refers_to, a revisit, which needs no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>",
        "WARC-Date": date,
        # As in JSON strings, so that no character of a URL can end the line.
        "WARC-Target-URI": json.dumps(url or "")[1:-1],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if page_id is not None:
        fields["X-Page-ID"] = str(page_id)
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "X-Refers-To-Page-ID": str(refers_to)}
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", 5, mtime=0)


def parse(data: bytes) -> dict:
    """The columns of RECORDS from one compressed record; a response's digest is computed anew."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    own, of = fields.get("X-Page-ID"), fields.get("X-Refers-To-Page-ID")
    return {
        "page_id": own and int(own),
        "url": json.loads(f'"{fields["WARC-Target-URI"]}"'),
        "payload_bytes": len(payload) if response else int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest_of(payload) if response else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"],
        "refers_to": of and int(of),
        "payload": payload if response else None,
    }


def write_archives(pages: DataFrame, folder: str, date: str, max_bytes: int = 1_000_000_000, block: int = 3000) -> None:
    """Archive pages (page_id, url, html) with their index in a new folder; other columns are ignored.

    A null html is an empty payload. Of pages with equal payloads, that with the largest page_id is the
    response, and so are rows that repeat it; others revisit it. date: the capture's, as 2020-01-31T12:00:00Z.
    An archive is closed once it holds max_bytes; an index block holds block captures.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("sha", F.unhex(F.sha1("payload")))
    # Which page is the response is settled without payloads, which only responses need. The stored
    # sides let Spark split the partition of a payload that very many pages have.
    seen = store.stored(rows.select("page_id", "url", "sha", F.length("payload").alias("size")), "payload-digests")
    last = store.stored(seen.groupBy("sha").agg(F.max("page_id").alias("last")), "responses")
    own = F.col("page_id").eqNullSafe(F.col("last"))
    revisits = seen.join(last, "sha").filter(~own).select("page_id", "url", F.lit(None).cast("binary").alias("payload"), "size", "sha", "last")
    responses = rows.join(last, (rows["sha"] == last["sha"]) & own, "left_semi").select(
        "page_id", "url", "payload", F.length("payload").alias("size"), "sha", F.lit(None).cast("long").alias("last")
    )

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, at = store.filesystem(folder)
        fs.create_dir(at, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            found = {"key": [], "page_id": [], "path": [], "offset": [], "length": []}
            for page_id, url, payload, size, sha, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or offset >= max_bytes:
                    if out:
                        out.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{at}/{name}", compression=None)
                data = record(url, date, payload, size, base64.b32encode(sha).decode(), page_id, refers_to)
                out.write(data)
                for column, value in zip(found, (url_key(url), page_id, f"{folder}/{name}", offset, len(data)), strict=True):
                    found[column].append(value)
                offset += len(data)
            found["page_id"] = pa.array(found["page_id"], pa.int64())
            yield pa.record_batch(found)
        if out:
            out.close()

    captures = store.stored(responses.unionByName(revisits).mapInArrow(archive, CAPTURES), "captures")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, at = store.filesystem(folder)
        name, offset, held = f"index-{uuid.uuid4().hex}.gz", 0, []
        with fs.open_output_stream(f"{at}/{name}", compression=None) as out:

            def close(lines: list[dict]) -> pa.RecordBatch:
                nonlocal offset
                data = gzip.compress("\n".join(map(json.dumps, lines)).encode(), mtime=0)
                out.write(data)
                held_bytes = sum(line["length"] for line in lines)
                row = (lines[0]["key"], lines[-1]["key"], f"{folder}/{name}", offset, len(data), len(lines), held_bytes)
                offset += len(data)
                names = ["first_key", "last_key", "path", "offset", "length", "captures", "record_bytes"]
                return pa.record_batch([[x] for x in row], names)

            for batch in batches:
                held += batch.to_pylist()
                while len(held) >= block:
                    yield close(held[:block])
                    held = held[block:]
            if held:
                yield close(held)

    ordered = captures.repartitionByRange("key").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(index, DIRECTORY).write.parquet(f"{folder}/directory")


def read_range(path: str, offset: int, length: int) -> bytes:
    fs, at = store.filesystem(path)
    with fs.open_input_file(at) as source:
        return source.read_at(length, offset)


def lines_of(path: str, offset: int, length: int) -> list[dict]:
    """The captures of one index block."""
    return [json.loads(line) for line in gzip.decompress(read_range(path, offset, length)).decode().split("\n")]


def lookup(spark: SparkSession, folder: str, url: str) -> list[dict]:
    """All captures of a URL, with the columns of RECORDS; reads one index block unless more hold its key."""
    key = url_key(url)
    directory = spark.read.schema(DIRECTORY).parquet(f"{folder}/directory")
    found = []
    for row in directory.filter((F.col("first_key") <= key) & (F.col("last_key") >= key)).toLocalIterator():
        lines = lines_of(row["path"], row["offset"], row["length"])
        at = bisect_left(lines, key, key=lambda line: line["key"])
        while at < len(lines) and lines[at]["key"] == key:
            found.append(parse(read_range(*(lines[at][k] for k in ("path", "offset", "length")))))
            at += 1
    return found


def read_archives(spark: SparkSession, folder: str, task_bytes: int = 64_000_000, stretch_bytes: int = 1_000_000) -> DataFrame:
    """Every record that the index names, with the columns of RECORDS.

    A task reads about task_bytes of compressed records, less where that leaves cores idle. Archives are
    dealt to tasks in stretches of stretch_bytes, each read in its own order.
    """

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lines = lines_of(row["path"], row["offset"], row["length"])
                yield pa.record_batch({k: [line[k] for line in lines] for k in ("path", "offset", "length")})

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, source = None, None
        kinds = {"page_id": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
        for batch in batches:
            for k in range(0, len(batch), 1000):
                found = []
                for row in batch[k : k + 1000].to_pylist():
                    if row["path"] != now:
                        fs, at = store.filesystem(now := row["path"])
                        source = fs.open_input_file(at)
                    found.append(parse(source.read_at(row["length"], row["offset"])))
                yield pa.record_batch({c: pa.array([f[c] for f in found], kinds.get(c)) for c in found[0]})

    directory = spark.read.schema(DIRECTORY).parquet(f"{folder}/directory")
    size = directory.agg(F.sum("record_bytes")).first()[0] or 0
    # A stated number of tasks: by the size of the captures alone Spark would read all archives in one.
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // task_bytes))
    found = directory.select("path", "offset", "length").mapInArrow(captures, "path string, offset long, length long")
    dealt = found.repartition(tasks, "path", F.floor(F.col("offset") / stretch_bytes))
    return dealt.sortWithinPartitions("path", "offset").mapInArrow(records, RECORDS)
