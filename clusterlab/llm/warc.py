"""Web archives: WARC files compressed with Zstandard, one frame for each record.

An archive may begin with a skippable frame that holds the dictionary for all its records. The
first record with a payload is a response; later ones with the same payload are revisits that
refer to it and carry no body. Archives are written next to Spark's checkpoints, or to a folder
of the caller's, by the tasks that hold the pages, and read back as a stream of frames.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.llm import common
from clusterlab.session import reliable_checkpoint, work_dir

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
ARCHIVE_BYTES = 256 << 20
DICTIONARY_PAGES = 256
_READ_BYTES = 1 << 20


class ArchiveError(ValueError):
    """An archive that breaks the format."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """A response, or a revisit of page ``first``, which keeps the length but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if first is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(body)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    out = {}
    for line in block.decode("utf-8").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ArchiveError(f"not a header: {line[:80]!r}")
        out[name.strip().lower()] = value.strip()
    return out


def parse(data: bytes) -> dict[str, Any]:
    """The fields of a record whose headers, lengths and digest all agree."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1.") or not gap:
        raise ArchiveError("a record has to start with a WARC header")
    fields = _headers(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ArchiveError(f"missing headers: {sorted(missing)}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ArchiveError("a record's length differs from its header")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length, digest = int(_headers(http)["content-length"]), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload) != length or payload_digest(payload) != digest):
        raise ArchiveError("a payload differs from its length or digest")
    page = lambda name: (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) and int(m[1])
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "payload_bytes": length, "payload_digest": digest,
            "record_type": fields["warc-type"], "refers_to": page("warc-refers-to"),
            "payload": payload if fields["warc-type"] == "response" else None}


def dictionary_frame(dictionary: bytes) -> bytes:
    return struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary


def read_records(stream) -> Iterator[dict[str, Any]]:
    """The records of an archive, one frame at a time."""
    data = stream.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:])[0]
        held = stream.read(size)
        if len(held) != size:
            raise ArchiveError("the dictionary is cut short")
        if held.startswith(ZSTD_FRAME):
            held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
        dictionary, data = zstandard.ZstdCompressionDict(held), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while data := data or stream.read(_READ_BYTES):
        frame, parts = reader.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data
                break
            data = stream.read(_READ_BYTES)
            if not data:
                raise ArchiveError("the last frame is cut short")
        yield parse(b"".join(parts))


def train_dictionary(payloads: list[bytes], size: int = 16 << 10) -> bytes:
    """A dictionary for payloads like these, or nothing if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, payloads, level=3).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; returns the archives' paths.

    Of pages with the same payload of at least ``least_bytes`` bytes, the smallest id is the
    response. Null payloads count as empty. Each archive is a new file under ``folder``.
    """
    spark = pages.sparkSession
    folder = folder or work_dir(spark, "archives")
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "html", F.sha1(body).alias("sha1"))
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first"))
    sample = [(r["html"] or "").encode()[:65536] for r in pages.select("html").limit(DICTIONARY_PAGES).collect()]
    dictionary = train_dictionary(sample)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor(level=3)
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, written, paths, counts = None, 0, [], []
        for batch in batches:
            for page_id, url, html, earliest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or written > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    paths.append(f"{base}/{uuid.uuid4().hex}.warc.zst")
                    counts.append(0)
                    out, written = store.open_output_stream(paths[-1], compression=None), 0
                    if dictionary:
                        out.write(dictionary_frame(dictionary))
                payload = (html or "").encode()
                again = len(payload) >= least_bytes and earliest is not None and page_id != earliest
                frame = pack.compress(record(page_id, url, payload, earliest if again else None))
                out.write(frame)
                written += len(frame)
                counts[-1] += 1
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(counts, pa.int64())], ["path", "records"])

    joined = rows.join(first, "sha1").select("page_id", "url", "html", "first")
    # The list is stored so that reading the archives never writes them again.
    return reliable_checkpoint(joined.mapInArrow(write, "path string, records long")).withColumn("folder", F.lit(folder))


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all archives (``path`` within the file system of ``folder``)."""
    names = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, _ = fs.FileSystem.from_uri(folder)
                with store.open_input_stream(path, compression=None) as stream:
                    held, size = [], 0
                    for found in read_records(stream):
                        held.append(found)
                        size += found["payload_bytes"]
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(held, pa.schema(list(names.items())))
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, pa.schema(list(names.items())))

    parts = common.shuffle_partitions(archives.sparkSession)
    return (archives.select("folder", "path").repartition(parts, "path")
            .mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                              "record_type string, refers_to long, payload binary"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive record tells it, after writing and reading back all archives."""
    archives = write_archives(common.table(spark, data_dir, "pages"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
