"""Deterministic sharded WARC archives of crawled pages.

Records are sorted by page number and dealt to shards of about equally many; a shard rolls over to a new file at a
compressed size. Headers and digests are made anew from the page, so the same pages always give the same bytes. A file
is written under a temporary name and renamed when it is complete, and the manifest, committed by Spark once all
tasks are done, lists the files that count: what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerline.llm.common import in_id_ranges, staged

FILE_BYTES = 1 << 30
SHARD_ROWS = 5_000
MIN_REVISIT_BYTES = 100
DATE = "2026-01-15T00:00:00Z"
MANIFEST = pa.schema({"file": pa.string(), "records": pa.int64(), "bytes": pa.int64(), "sha256": pa.string()})
RECORD = pa.schema({
    "page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
    "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.string()})


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI (a bare path is local) and the path in it."""
    return fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")


def plan_records(pages: DataFrame) -> DataFrame:
    """Decide for each page (``page_id``, ``url``, ``html``) whether its record holds the payload or revisits another.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the smallest ``page_id`` is the
    response; a NULL ``page_id`` counts as largest. Adds ``digest``, ``size`` and ``refers_to``.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumns({"digest": F.sha2("html", 256), "size": F.octet_length("html").cast("long")})
    first = staged(
        rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
        .select("digest", "first_id"), "repeated_payloads")
    repeats = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return rows.join(first, "digest", "left").withColumn("refers_to", F.when(repeats, F.col("first_id"))).drop(
        "first_id")


def _header_url(url: str) -> str:
    """The URL with spaces and control characters escaped, so that it fits on one header line."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)


def record_bytes(page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record as a gzip member of its own, so that readers can seek to it."""
    payload = b"" if refers_to is not None else html.encode()
    kind = "response" if refers_to is None else "revisit"
    head = [
        "WARC/1.1", f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}')}>",
        f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{digest if refers_to is None else hashlib.sha256(b'').hexdigest()}",
        f"X-Payload-Length: {len(html.encode())}", "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(payload)}",
    ]
    if page_id is not None:
        head.append(f"X-Page-Id: {page_id}")
    if url is not None:
        head.append(f"WARC-Target-URI: {_header_url(url)}")
    if refers_to is not None:
        head += [f"X-Refers-To-Page-Id: {refers_to}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    made = zlib.compressobj(6, zlib.DEFLATED, 31)
    return made.compress("\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n") + made.flush()


class _File:
    """An archive being written under a temporary name."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str):
        self.store, self.name, self.path = store, name, f"{folder}/{name}"
        self.temporary = f"{folder}/.{name}.{uuid.uuid4().hex}"
        self.out, self.sha256 = store.open_output_stream(self.temporary, compression=None), hashlib.sha256()
        self.records = self.size = 0

    def add(self, data: bytes) -> None:
        self.out.write(data)
        self.sha256.update(data)
        self.records += 1
        self.size += len(data)

    def close(self) -> dict:
        self.out.close()
        if self.store.get_file_info(self.path).type == fs.FileType.NotFound:
            self.store.move(self.temporary, self.path)
        else:  # an earlier attempt of the task has finished the same bytes
            self.store.delete_file(self.temporary)
        return {"file": self.name, "records": self.records, "bytes": self.size, "sha256": self.sha256.hexdigest()}


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES,
                   shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``.

    ``folder`` is a URI that driver and executors share and pyarrow can open (file, hdfs, s3, gs). Files are named
    ``<shard>-<number>.warc.gz`` and hold up to about ``file_bytes`` compressed bytes. Returns the manifest: ``file``,
    ``records``, ``bytes``, ``sha256``. An empty table gives an empty manifest. NULL html is an empty payload, a NULL
    url leaves the header out, and rows without ``page_id`` go to shards of their own; repeated rows are written as
    often as they occur.
    """
    rows = plan_records(pages)
    store, root = _open(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = _open(folder)
        last, number, out, done = None, 0, None, []
        for batch in batches:
            for shard, *record in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out and (shard != last or out.size >= file_bytes):
                    done.append(out.close())
                    number, out = number + 1 if shard == last else 0, None
                if not out:
                    last, out = shard, _File(target, base, f"{shard + 1:06d}-{number:05d}.warc.gz")
                out.add(record_bytes(*record))
        if out:
            done.append(out.close())
        yield pa.RecordBatch.from_pylist(done, MANIFEST)

    sharded = in_id_ranges(rows, "page_id", F.xxhash64("digest", "url"), shard_rows, "shard")
    shards = (sharded.agg(F.max("shard")).first()[0] or 0) + 1
    ready = sharded.repartitionById(shards, "shard").sortWithinPartitions("shard", "page_id", "digest", "url")
    return staged(ready.select("shard", "page_id", "url", "html", "digest", "refers_to").mapInArrow(
        write, from_arrow_schema(MANIFEST)), "archive_manifest")


def _members(stream, size: int = 1 << 20) -> Iterator[bytes]:
    """The gzip members of a file, one by one."""
    data, member, parts = b"", zlib.decompressobj(31), []
    while data or (data := stream.read(size)):
        parts.append(member.decompress(data))
        data = member.unused_data
        if member.eof:
            yield b"".join(parts)
            member, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends within a record")


def read_archives(spark: SparkSession, folder: str, manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records of the files that ``manifest`` lists, checking every payload against its digest.

    Returns the columns of ``RECORD``; ``payload`` is NULL for revisits, and for all if ``payloads`` is false. Each
    file is read by one task as a stream.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{base}/{name}", compression=None) as stream:
                for record in _members(stream):
                    rows.append(_parsed(record, name, payloads))
                    held += len(record) * payloads + 300
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD)

    tasks = max(1, spark.sparkContext.defaultParallelism)
    return manifest.select("file").repartition(tasks, "file").mapInArrow(read, from_arrow_schema(RECORD))


def _parsed(record: bytes, name: str, payloads: bool) -> dict:
    top, _, rest = record.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
    body, kind = rest[:int(head["Content-Length"])], head["WARC-Type"]
    digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and hashlib.sha256(body).hexdigest() != digest:
        raise ValueError(f"damaged payload in {name}")
    page_id, refers_to = (int(head[key]) if key in head else None for key in ("X-Page-Id", "X-Refers-To-Page-Id"))
    return {"page_id": page_id, "url": head.get("WARC-Target-URI"), "payload_bytes": int(head["X-Payload-Length"]),
            "payload_digest": digest, "record_type": kind, "refers_to": refers_to,
            "payload": body.decode() if payloads and kind == "response" else None}
