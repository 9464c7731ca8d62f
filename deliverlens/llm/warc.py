"""WARC archives compressed with Zstandard: writer and reader.

An archive begins with a skippable frame that holds the compression
dictionary; after it every record is a frame of its own, so a reader can
start at any record.  Archives are files of bounded size, written and read
by the tasks themselves in a folder that all executors share.

A payload that occurs more than once is stored once: the page with the
largest id is a ``response`` record and the others are ``revisit`` records
that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F

from deliverlens.sources.sinks import scratch_dir

#: Magic number of the skippable frame that carries a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Payload bytes after which a task begins a new archive.
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 32 << 10
READ_BYTES = 1 << 20
DATE = "1970-01-01T00:00:00Z"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")

RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, payload binary, problem string"


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC 1.1 record; with ``refers_to``, a revisit without the payload."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: {digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        lines.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """Fields of ``RECORD`` from one decoded frame; ``problem`` says what is wrong with it."""
    out = dict.fromkeys((c.split()[0] for c in RECORD.split(", ")))
    head, _, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not version.startswith("WARC/1."):
        return out | {"problem": "no WARC version line"}
    if missing := [name for name in REQUIRED if name not in fields]:
        return out | {"problem": "missing " + ", ".join(missing)}
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "content length doesn't match the record"}
    number = lambda name: fields.get(name, "").strip("<>").rpartition(":")[2]
    page_of = lambda name: int(number(name)) if number(name) else None
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
    digest = base64.b32decode(fields.get("warc-payload-digest", "sha1:").partition(":")[2]).hex()
    kind, problem = fields["warc-type"], None
    if kind == "response" and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        problem = "payload doesn't match its length or digest"
    return out | {
        "page_id": page_of("warc-record-id"), "payload_bytes": length, "payload_digest": digest, "record_type": kind,
        "refers_to": page_of("warc-refers-to"), "url": fields.get("warc-target-uri"),
        "payload": payload if kind == "response" else None, "problem": problem,
    }


def frames(stream) -> Iterator[bytes]:
    """Decoded frames of an archive, one record each; the file is read piece by piece."""
    data = stream.read(8)
    known = None
    if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_FRAME:
        size = struct.unpack("<II", data)[1]
        content = stream.read(size)
        if len(content) != size:
            raise ValueError("the archive ends inside its dictionary")
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        known = zstandard.ZstdCompressionDict(content) if content else None
        data = b""
    decoder = zstandard.ZstdDecompressor(dict_data=known) if known else zstandard.ZstdDecompressor()
    data = data or stream.read(READ_BYTES)
    while data:
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on some records, or made of the first one if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(samples[0][:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def digest() -> Column:
    """SHA-1 of a page's payload; null html is an empty one."""
    return F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary"))


def duplicates(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of payloads that a page with a larger id has too."""
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    digests = pages.where(size >= least_bytes).select("page_id", digest().alias("digest"))
    newest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    return digests.distinct().join(newest, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Writes a record per row of ``pages`` (``page_id``, ``url``, ``html``) and returns the archives' list.

    Payloads shorter than ``least_bytes`` are never revisits; null html is
    an empty payload.  Rows with one ``page_id`` are pages of their own, each
    with its own payload, and a row without ``page_id`` is always a response.
    Columns: ``path``, ``records``.  The list is saved
    beside the archives and names only files of tasks that succeeded, so a
    file that a lost executor left behind is never read.
    """
    spark = pages.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        sink, encoder, path, records, size = None, None, "", 0, 0
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256).to_pylist()
                raw = [record(r["page_id"], r["url"], (r["html"] or "").encode(), r["refers_to"]) for r in rows]
                if sink is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    path, sink, records, size = os.path.join(folder, name), store.open_output_stream(f"{root}/{name}", compression=None), 0, 0
                    known = dictionary(raw)
                    content = known.as_bytes()
                    sink.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
                    encoder = zstandard.ZstdCompressor(dict_data=known)
                for x in raw:
                    sink.write(encoder.compress(x))
                    size += len(x)
                records += len(raw)
                if size >= ARCHIVE_BYTES:
                    sink.close()
                    sink = None
                    yield pa.record_batch([pa.array([path]), pa.array([records])], names=["path", "records"])
        if sink is not None:
            sink.close()
            yield pa.record_batch([pa.array([path]), pa.array([records])], names=["path", "records"])

    marked = pages.select("page_id", "url", "html", digest().alias("digest")).join(duplicates(pages, least_bytes), ["page_id", "digest"], "left")
    marked.mapInArrow(run, "path string, records bigint").write.parquet(os.path.join(folder, "list"))
    return spark.read.parquet(os.path.join(folder, "list"))


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives at ``path``, with the columns of ``RECORD``.

    A record whose headers, length or digest are wrong has a ``problem``;
    an archive that ends inside a record fails the read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORD.split(", "))]
        )
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows: list[dict] = []
                with store.open_input_stream(name, compression=None) as stream:
                    for raw in frames(stream):
                        rows.append(parse(raw))
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").repartition("path").mapInArrow(run, RECORD)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Writes all ``pages`` to archives in the checkpoint folder and reads them back.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to``, ``problem``.
    """
    archives = write_archives(pages, scratch_dir(pages.sparkSession, "archives"))
    return read_archives(archives).drop("url", "payload")
