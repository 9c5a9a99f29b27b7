"""Web archives in seekable Zstandard bundles.

Pages are written as WARC records. Records are gathered into frames of about a
megabyte, each compressed on its own, and a bundle ends with a seek table that
lists the frames' sizes. An index maps each record to its bundle, its frame and
its place in the frame, so one record is read by decompressing one frame. Any
Zstandard reader can also read a bundle from start to end.

Of pages with equal payloads the one with the smallest id is stored in full; the
others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.llm.words import read_table, whole_text
from threadrank.session import cut, scratch_path

FRAME_BYTES = 1 << 20
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id string, bundle string, frame int, offset int, length int"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A WARC record: a response with its payload, or a revisit with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{quote(record_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{record_id}", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{quote(refers_to)}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


class BundleWriter:
    """Writes one bundle; every record's frame and place are known once it is added."""

    def __init__(self, out, level: int = 3):
        self.out, self.frames, self.open, self.size = out, [], [], 0
        self.pack = zstandard.ZstdCompressor(level=level).compress

    def add(self, data: bytes) -> tuple[int, int]:
        """Add a record; returns its frame number and its offset in the uncompressed frame."""
        if self.size and self.size + len(data) > FRAME_BYTES:
            self._close_frame()
        place = len(self.frames), self.size
        self.open.append(data)
        self.size += len(data)
        return place

    def _close_frame(self) -> None:
        packed = self.pack(b"".join(self.open))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.open, self.size = [], 0

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self.size:
            self._close_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, file):
        self.file, self.at, self.frame = file, None, b""
        size = file.size()
        frames, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        sizes = list(struct.iter_unpack("<II", file.read_at(8 * frames, size - 9 - 8 * frames)))
        self.places, start = [], 0
        for packed, size in sizes:
            self.places.append((start, packed, size))
            start += packed

    def read(self, frame: int, offset: int, length: int) -> bytes:
        """The record at ``offset`` of a frame; the last frame stays decompressed."""
        if frame != self.at:
            start, packed, size = self.places[frame]
            self.at, self.frame = frame, zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=size)
        return self.frame[offset : offset + length]


def store_address(folder: str) -> str:
    """The address by which pyarrow knows a folder: Spark's names for Amazon S3 all mean ``s3``."""
    scheme, mark, rest = folder.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else folder


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(store_address(folder))
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"  # a task that runs again writes a file of its own
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            bundle = BundleWriter(out)
            for batch in batches:
                rows = []
                for record_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    data = record(record_id, url, html.encode(), refers_to, date)
                    rows.append((record_id, name, *bundle.add(data), len(data)))
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                kinds = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["record_id", "bundle", "frame", "offset", "length"])
            bundle.finish()

    return run


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url: str = "url", html: str = "html", least_revisit_bytes: int = 0
) -> DataFrame:
    """Write all pages into bundles under ``folder`` and return the index of their records.

    ``folder`` must be on storage that all executors share: a mounted folder, or
    HDFS, S3, Google or Azure (``abfss``) storage. The index has one row
    per page: ``record_id, bundle, frame, offset, length``. Payloads are the pages'
    UTF-8 text, empty for null. Pages with equal payloads of at least
    ``least_revisit_bytes`` refer to the one with the smallest id; rows that share
    that id, and rows without an id, are stored in full.
    """
    body = whole_text(F.col(html))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url).cast("string").alias("url"), body.alias("html"), F.sha1(body.cast("binary")).alias("sha"))
    keys = rows.where(F.octet_length("html") >= least_revisit_bytes).select("id", "sha")
    first = keys.groupBy("sha").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keys.join(first, "sha").where("id != first").distinct()
    text = [F.coalesce(F.col("id").cast("string"), F.lit("")), F.col("url"), F.col("html"), F.col("first").cast("string")]
    written = rows.join(revisits, ["id", "sha"], "left").select(*text).mapInArrow(_write(folder, f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"), INDEX)
    return cut(written, "archive-index")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(store_address(folder))
        name, bundle = None, None
        for batch in batches:
            rows = []
            for record_id, file, frame, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != name:
                    name, bundle = file, BundleReader(store.open_input_file(f"{path}/{file}"))
                fields, http, payload = read_record(bundle.read(frame, offset, length))
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
                    raise ValueError(f"{file}: the payload of record {record_id} does not match its digest")
                refers_to = unquote(fields.get("WARC-Refers-To", "<urn:page:>")[len("<urn:page:") : -1])
                rows.append((record_id, int(http["Content-Length"]), digest, fields["WARC-Type"], refers_to or None, payload))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["record_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"],
            )

    return run


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records of an index, or of any part of it, read back from the bundles.

    Returns ``record_id, payload_bytes, payload_digest, record_type, refers_to,
    payload``; size and digest are those of the full payload, which a revisit
    record itself does not hold.
    """
    kinds = "record_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a set number: the index is small, what it points to is not
    return index.repartition(tasks, "bundle").sortWithinPartitions("bundle", "frame", "offset").mapInArrow(_read(folder), kinds)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all crawled pages, then read the archives back and list what each record holds."""
    pages, folder = read_table(spark, data_dir, "pages"), scratch_path(spark, "archives")
    kind = dict(pages.dtypes)["page_id"]
    return read_archives(write_archives(pages, folder), folder).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )
