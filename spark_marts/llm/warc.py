"""Web archives (WARC) written and read by Spark tasks, in chunks.

A payload is cut into chunks before it reaches a task, and comes back as rows (record, chunk number, bytes). No
task holds a whole record, so payloads may be larger than a worker's memory. Each chunk row carries the digest of the payload up to
its end: the last one is the record's digest, and a broken record shows at the first chunk that differs.

Of records with equal payloads one is written in full, as a ``response``. The others
become ``revisit`` records, which name it and hold no payload.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .storage import small_batches, written

CHUNK = 1 << 20
FILE_BYTES = 1 << 30
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, chunk_no long, data binary, digest string, last boolean"
ARROW_CHUNKS = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
                          ("payload_digest", pa.string()), ("chunk_no", pa.int64()), ("data", pa.binary()), ("digest", pa.string()), ("last", pa.bool_())])


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def with_revisits(records: DataFrame, least: int = 0) -> DataFrame:
    """Decide which of ``records`` (``id``, ``url``, ``payload``) are written in full: adds ``size``, ``sha1`` (hex) and ``first``.

    ``first`` is the smallest id with an equal payload for the others of its kind, null for that id itself, for unique payloads and for
    those under ``least`` bytes. A null payload is an empty one. Only digests and ids are compared and shuffled.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    told = records.select("id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("size"), F.sha1(payload).alias("sha1"))
    many = written(told.where(F.col("size") >= least).groupBy("sha1").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeats")
    return told.join(many, "sha1", "left").withColumn("first", F.when(F.col("id") != F.col("first"), F.col("first")))


def write_archives(records: DataFrame, folder: str, chunk: int = CHUNK, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write rows of ``with_revisits`` as gzipped WARC files below ``folder``; returns the list of files: (``path``, ``records``).

    ``folder`` is a place that all executors reach. Each task writes files of its own under new names, and a file counts only if it
    is in the returned list, so a task that is run again after a failure leaves no record twice.
    """
    pieces = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.floor((F.col("size") - 1) / chunk)).cast("long"))).alias("chunk_no")
    full = F.when(F.col("first").isNull(), F.col("payload"))
    rows = small_batches(records).select("*", pieces).where("first is null or chunk_no = 0").select(
        F.col("id").cast("string"), "url", F.col("first").cast("string"), "size", "sha1", "chunk_no",
        F.substring(full, (F.col("chunk_no") * chunk + 1).cast("int"), F.lit(chunk)).alias("data"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        writer, path, count, written_files = None, "", 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk_no"] == 0:
                    if writer and writer.file.tell() >= file_bytes:
                        writer.close()
                        written_files.append((path, count))
                        writer = None
                    if not writer:
                        path, count = posixpath.join(top, f"{uuid.uuid4().hex}.warc.gz"), 0
                        writer = ArchiveWriter(store.open_output_stream(path, compression=None))
                    count += 1
                    writer.begin(row["id"], row["url"], row["first"], row["size"], base32(bytes.fromhex(row["sha1"])))
                writer.add(row["data"] or b"")
        if writer:
            writer.close()
            written_files.append((path, count))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in written_files], pa.string()), pa.array([n for _, n in written_files], pa.int64())], names=["path", "records"])

    return written(rows.mapInArrow(run, "path string, records long"), "archive-list")


class ArchiveWriter:
    """Writes records to a WARC file, each as a gzip member of its own, from payloads that arrive in chunks."""

    def __init__(self, file: BinaryIO):
        self.file, self.member = file, None

    def begin(self, record: str, url: str | None, first: str | None, size: int, digest: str) -> None:
        """Start a record; with ``first``, it repeats that record's payload and gets none itself."""
        self.finish()
        reply = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
        fields = {"WARC-Type": "revisit" if first else "response", "WARC-Record-ID": f"<urn:record:{record}>", "WARC-Date": "1970-01-01T00:00:00Z",
                  "WARC-Target-URI": re.sub(r"\s", "", url or ""), "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
        if first:
            fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:record:{first}>"}
        fields["Content-Length"] = str(len(reply) + (0 if first else size))
        self.member = zlib.compressobj(1, zlib.DEFLATED, 31)
        self.add("".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v), "\r\n"]).encode() + reply)

    def add(self, data: bytes) -> None:
        self.file.write(self.member.compress(data))

    def finish(self) -> None:
        if self.member:
            self.file.write(self.member.compress(b"\r\n\r\n") + self.member.flush())
            self.member = None

    def close(self) -> None:
        self.finish()
        self.file.close()


class _Stream:
    """Reads a gzipped or plain file member by member, holding a little more than what is asked for."""

    def __init__(self, file: BinaryIO, size: int = 1 << 16):
        self.file, self.size, self.held = file, size, b""
        head = file.read(size)
        self.raw, self.inflate = head, zlib.decompressobj(31) if head[:2] == b"\x1f\x8b" else None

    def _more(self) -> bool:
        if not self.raw:
            self.raw = self.file.read(self.size)
        if not self.raw:
            return False
        if self.inflate is None:
            self.held, self.raw = self.held + self.raw, b""
        else:
            if self.inflate.eof:
                self.inflate = zlib.decompressobj(31)
            self.held += self.inflate.decompress(self.raw, self.size)
            self.raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        return True

    def line(self) -> bytes:
        """The next line without its end; empty at the end of the file."""
        while b"\n" not in self.held and self._more():
            pass
        line, _, self.held = self.held.partition(b"\n")
        return line.rstrip(b"\r")

    def ended(self) -> bool:
        while not self.held and self._more():
            pass
        return not self.held

    def take(self, n: int) -> bytes:
        """Up to ``n`` bytes; fewer at the end of the file only."""
        parts, have = [self.held], len(self.held)
        while have < n:
            self.held = b""
            if not self._more():
                break
            parts.append(self.held)
            have += len(self.held)
        data = b"".join(parts)
        self.held = data[n:]
        return data[:n]


def _fields(stream: _Stream) -> dict[str, str]:
    fields = {}
    while line := stream.line():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def record_chunks(file: BinaryIO, chunk: int = CHUNK) -> Iterator[dict]:
    """The records of a WARC file as rows like those of ``read_archives``, one chunk at a time."""
    stream = _Stream(file)
    while not stream.ended():
        if not stream.line().startswith(b"WARC/"):
            continue  # blank lines between records
        fields = _fields(stream)
        left, size = int(fields.get("content-length", 0)), None
        if "application/http" in fields.get("content-type", ""):
            before = len(status := stream.line()) + 2
            reply = _fields(counting := _Counting(stream))
            left -= before + counting.read
            size = int(reply.get("content-length", left)) if status else None
        kind = fields.get("warc-type", "")
        own = {"record_id": _name(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"), "record_type": kind, "refers_to": _name(fields.get("warc-refers-to")),
               "payload_bytes": size if kind == "revisit" and size is not None else left, "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or None}
        digest, number = hashlib.sha1(), 0
        while True:
            data = stream.take(min(chunk, left))
            digest.update(data)
            left -= len(data)
            last = not left or not data
            yield own | {"chunk_no": number, "data": data, "digest": base32(digest.digest()), "last": last}
            number += 1
            if last:
                break


class _Counting:
    """Lines of a stream, with the bytes they took."""

    def __init__(self, stream: _Stream):
        self.stream, self.read = stream, 0

    def line(self) -> bytes:
        line = self.stream.line()
        self.read += len(line) + 2
        return line


def _name(uri: str | None) -> str | None:
    return uri.strip("<>").removeprefix("urn:record:") if uri else None


def read_archives(files: DataFrame, folder: str, with_data: bool = True, chunk: int = CHUNK) -> DataFrame:
    """The records of the WARC files in column ``path`` as rows of at most ``chunk`` payload bytes.

    Columns: ``record_id``; ``url``; ``record_type``; ``refers_to``, the record whose payload a revisit repeats;
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) as the record's head states them, of the full payload also for a revisit;
    ``chunk_no`` from 0; ``data``, null without ``with_data``; ``digest`` of the payload so far; ``last``. An empty payload has one empty
    chunk. ``folder`` is any path on the store that holds the files. Each file is read by one task, front to back.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        held, size = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(path, compression=None) as file:
                    for row in record_chunks(file, chunk):
                        held.append(row if with_data else row | {"data": None})
                        size += 200 + len(held[-1]["data"] or b"")
                        if size >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, ARROW_CHUNKS)
                            held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, ARROW_CHUNKS)

    spread = files.select("path").repartition(max(1, files.count()))
    return spread.mapInArrow(run, CHUNKS)


def archived(records: DataFrame, record_id: Column, url: Column, payload: Column, least: int = 0, with_data: bool = False) -> DataFrame:
    """Write every row of ``records`` to new archives and read them back: the rows of ``read_archives``.

    Payloads may be text (stored as UTF-8), binary or null (stored empty). Ids should be unique; rows that repeat an id become a record each.
    """
    folder = new_run_dir(records.sparkSession, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    told = with_revisits(records.select(record_id.alias("id"), url.alias("url"), payload.alias("payload")), least)
    return read_archives(write_archives(told, folder), folder, with_data)
