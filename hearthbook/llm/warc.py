"""WARC archives in seekable Zstandard bundles.

A bundle is a row of independent Zstandard frames, each holding some whole
WARC records, and ends with a seek table in a skippable frame, as in the
public seekable format. Any Zstandard tool can unpack it; with the seek table
a reader fetches single frames. An index maps each record to its bundle,
frame and the offset inside the unpacked frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.shipping import ship_by_value
from hearthbook.llm.storage import bound_batches, materialize, open_folder
from hearthbook.session import new_output_dir

ship_by_value(__name__)

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 30
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, length: int,
                 refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the full length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{ID}{refers_to}>"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes, int]]:
    """Offset, header fields, payload and its full length of each record in an unpacked frame."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at:body - 4].decode("utf-8", "surrogatepass").split("\r\n")[1:])
        end = body + int(fields["Content-Length"])
        start = data.index(b"\r\n\r\n", body) + 4
        length = int(re.search(rb"Content-Length: (\d+)", data[body:start])[1])
        yield at, fields, data[start:end], length
        at = end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Skippable frame with the packed and unpacked size of every frame."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    return struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, SEEKABLE)


def read_seek_table(file) -> list[tuple[int, int, int]]:
    """Start, packed size and unpacked size of every frame of an open bundle."""
    size = file.size()
    count, flags, mark = struct.unpack("<IBI", file.read_at(9, size - 9))
    if mark != SEEKABLE or flags:
        raise ValueError("no seek table that this reader knows")
    table, start, out = file.read_at(8 * count, size - 9 - 8 * count), 0, []
    for packed, unpacked in struct.iter_unpack("<II", table):
        out.append((start, packed, unpacked))
        start += packed
    return out


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z",
                   frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the index.

    The payload is the html in UTF-8; null counts as empty. Of records with
    equal payloads of at least ``min_revisit_bytes`` bytes the one with the
    largest page_id is a response and the others revisit it. Rows that repeat
    both page_id and payload are responses alike, and so are equal payloads
    without any page_id.

    Returns page_id, bundle, frame_start, frame_length, offset and length.
    """
    bound_batches(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload")
                        ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    largest = rows.groupBy("content").agg(F.max("page_id").alias("keep_id"))
    revisits = (F.length("payload") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("keep_id"))
    marked = (rows.join(largest, "content")
              .select("page_id", "url", "payload", F.when(revisits, F.col("keep_id")).alias("refers_to")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        fs, base = open_folder(folder)
        out = name = None
        frames, records, held, held_bytes = [], [], [], 0

        def close_frame() -> pa.RecordBatch:
            nonlocal records, held, held_bytes
            packed = packer.compress(b"".join(held))
            start = sum(f[0] for f in frames)
            out.write(packed)
            frames.append((len(packed), held_bytes))
            ids, offsets, lengths = zip(*records)
            index = pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([name] * len(ids)), pa.array([start] * len(ids), pa.int64()),
                 pa.array([len(packed)] * len(ids), pa.int64()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64())],
                names=["page_id", "bundle", "frame_start", "frame_length", "offset", "length"])
            records, held, held_bytes = [], [], 0
            return index

        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    fs.create_dir(base, recursive=True)
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    out, frames = fs.open_output_stream(f"{base}/{name}", compression=None), []
                record = record_bytes(page_id, url, payload, payload_digest(payload), len(payload), refers_to, date)
                records.append((page_id, held_bytes, len(record)))
                held.append(record)
                held_bytes += len(record)
                if held_bytes >= frame_bytes:
                    yield close_frame()
                    if sum(f[0] for f in frames) >= bundle_bytes:
                        out.write(seek_table(frames))
                        out.close()
                        out = None
        if out is not None:
            if held:
                yield close_frame()
            out.write(seek_table(frames))
            out.close()

    return materialize(marked.mapInArrow(run, "page_id long, bundle string, frame_start long, frame_length long, "
                                              "offset long, length long"), "warc-index")


def archive_frames(index: DataFrame, folder: str) -> DataFrame:
    """All frames of the bundles named in ``index``, taken from their seek tables."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_folder(folder)
        for batch in batches:
            for bundle in batch.column("bundle").to_pylist():
                with fs.open_input_file(f"{base}/{bundle}") as file:
                    table = read_seek_table(file)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bundle] * len(table)), pa.array([t[0] for t in table], pa.int64()),
                     pa.array([t[1] for t in table], pa.int64())], names=["bundle", "frame_start", "frame_length"])

    return index.select("bundle").distinct().mapInArrow(run, "bundle string, frame_start long, frame_length long")


def read_frames(frames: DataFrame, folder: str) -> DataFrame:
    """The records in the given frames: page_id, url, offset, payload_bytes,
    payload_digest, record_type, refers_to and payload (null for a revisit).

    Length and digest are those of the full payload. The digest of each payload
    found is computed again and must agree with the record.
    """
    def number(uri: str | None) -> int | None:
        text = (uri or "").strip("<>").removeprefix(ID)
        return int(text) if text else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_folder(folder)
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for bundle, start, length in zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame_start", "frame_length"))):
                with fs.open_input_file(f"{base}/{bundle}") as file:
                    data = unpacker.decompress(file.read_at(length, start))
                rows = []
                for offset, fields, payload, size in parse_records(data):
                    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and (payload_digest(payload) != digest or len(payload) != size):
                        raise ValueError(f"damaged record at {offset} in frame {start} of {bundle}")
                    rows.append((number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), offset, size, digest,
                                 kind, number(fields.get("WARC-Refers-To")), payload if kind == "response" else None))
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    names=["page_id", "url", "offset", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    width = int(frames.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (frames.repartition(width, "bundle", "frame_start")
            .mapInArrow(run, "page_id long, url string, offset long, payload_bytes long, payload_digest string, "
                             "record_type string, refers_to long, payload binary"))


def fetch_records(index: DataFrame, folder: str, page_ids: DataFrame) -> DataFrame:
    """The records of the given page_id values, reading only the frames that hold them."""
    wanted = index.join(page_ids.select("page_id").distinct(), "page_id")
    frames = wanted.select("bundle", "frame_start", "frame_length").distinct()
    return read_frames(frames, folder).join(page_ids.select("page_id").distinct(), "page_id", "left_semi")


def archive_report(pages: DataFrame) -> DataFrame:
    """Write all pages to archives, read them back, and list each record."""
    folder = new_output_dir(pages.sparkSession, "warc")
    index = write_archives(pages, folder)
    return (read_frames(archive_frames(index, folder), folder)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
