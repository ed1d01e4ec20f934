"""Web archives: WARC records in Zstandard frames behind a shared dictionary.

An archive starts with a skippable frame that holds a dictionary.  Every record
after it is a frame of its own, compressed with that dictionary, so single records
can be read without the rest.  A page whose payload is archived already becomes a
revisit record that refers to the response with it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import land, run_dir
from ..tables import load

DICTIONARY_MAGIC = 0x184D2A5D
# Payload and records after which a task starts the next archive.
ARCHIVE_BYTES, ARCHIVE_RECORDS = 64 << 20, 200_000
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 4 << 20  # the dictionary is trained on an archive's first records
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def build_record(page_id: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One record; ``original`` is the page whose response has the same payload, for a revisit."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else record_name(page_id)[1:-1],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        block += payload
    else:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_name(original)}
    headers["Content-Length"] = len(block)
    return b"\r\n".join([b"WARC/1.1", *(f"{k}: {v}".encode() for k, v in headers.items()), b"", block, b"", b""])


def write_archive(stream, records: Iterable[bytes]) -> None:
    """Write the dictionary frame and one frame per record."""
    records, first, size = iter(records), [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first)
    except zstandard.ZstdError:  # too few or too uniform records: the archive does without
        dictionary = None
    if dictionary:
        data = dictionary.as_bytes()
        stream.write(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for part in (first, records):
        for record in part:
            stream.write(compressor.compress(record))


def read_frames(stream, chunk: int = 1 << 16) -> Iterator[bytes]:
    """Content of each frame of an archive, after loading its dictionary if the archive starts with one."""
    data = stream.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<II", data)[1]
        content = stream.read(size)
        if len(content) != size:
            raise ValueError("the archive ends within its dictionary")
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or stream.read(chunk):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            data = stream.read(chunk)
            if not data:
                raise ValueError("the archive ends within a record")
        data = frame.unused_data
        yield b"".join(parts)


def parse_headers(head: bytes, version: bytes) -> dict[str, str]:
    first, *lines = head.split(b"\r\n")
    if not first.startswith(version):
        raise ValueError(f"not a {version.decode()} header: {first[:40]!r}")
    return {k.strip().lower(): v.strip() for k, _, v in (line.decode().partition(":") for line in lines)}


def parse_record(record: bytes) -> tuple[int, int, str, str, int | None]:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of a record, or ValueError if it is damaged."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = parse_headers(head, b"WARC/1.")
    size = int(headers["content-length"])
    block, end = rest[:size], rest[size:]
    if len(block) != size or end != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: the record's length is wrong")
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(parse_headers(http, b"HTTP/1.")["content-length"])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    page = int(headers["warc-record-id"].removeprefix("<urn:page:").removesuffix(">"))
    if headers["warc-type"] == "revisit":
        return page, length, digest, "revisit", int(headers["warc-refers-to"].removeprefix("<urn:page:").removesuffix(">"))
    if len(payload) != length or payload_digest(payload) != digest:
        raise ValueError(f"{headers['warc-record-id']}: the payload does not match its length or digest")
    return page, length, digest, headers["warc-type"], None


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive every row of ``pages`` (integer ``page_id``, ``url``, ``html``) under ``folder``; returns ``path, records``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest ``page_id`` is the response.  ``folder`` is a URI or path that all executors
    reach.  A task that runs again writes new archives, and only those listed count.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    digest = F.sha2("payload", 256)
    originals = (rows.where(F.length("payload") >= min_revisit_bytes).groupBy(digest.alias("digest"))
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches, written):
        for batch in batches:
            for row in batch.to_pylist():
                written["records"] += 1
                written["bytes"] += len(row["payload"])
                original = row["original"] if row["original"] != row["page_id"] else None
                yield build_record(row["page_id"], row["url"], row["payload"], original, date)

    def until_full(source, first, written):
        yield first
        while (written["bytes"] < ARCHIVE_BYTES and written["records"] < ARCHIVE_RECORDS
               and (record := next(source, None)) is not None):
            yield record

    def write(batches):
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        written: Counter = Counter()
        source = records(batches, written)
        while (first := next(source, None)) is not None:
            path = f"{base}/{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(path, compression=None) as stream:
                write_archive(stream, until_full(source, first, written))
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([written["records"]], pa.int64())], ["path", "records"])
            written.clear()

    small = F.length("payload") < min_revisit_bytes
    named = rows.withColumn("digest", F.when(~small, digest)).join(originals, "digest", "left").drop("digest")
    return named.mapInArrow(write, "path string, records long")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives in ``archives`` (``path``), every record validated."""

    def read(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(path, compression=None) as stream:
                    found = [parse_record(record) for record in read_frames(stream)]
                pages, sizes, digests, kinds, originals = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pages, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests), pa.array(kinds),
                     pa.array(originals, pa.int64())],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return archives.select("path").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in ``folder`` and read them back.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per row
    of ``pages``.  A null ``html`` is an empty payload, and a null ``url`` is replaced by
    the record's name.  Of repeated rows each gets its record; those with the largest
    id are all responses.  An empty table gives no archives and an empty result.
    """
    archives = land(write_archives(pages, folder, min_revisit_bytes), "archive-list")
    # A fixed number of partitions: a list of paths is so small that it would be put into one task otherwise.
    return read_archives(archives.repartition(max(1, archives.count()), "path"), folder)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the ``pages`` table through archives in the shared folder."""
    return archive_pages(load(spark, tables_dir, "pages"), run_dir(spark, "archives"))
