"""Token ids in binary files with constant-time access by document key.

A file holds the ids of a range of documents one after the other, then an
index. The index is a minimal perfect hash: levels of bit arrays in which each
key finds a bit of its own; the number of bits set before it is the key's
entry. An entry stores a fingerprint that tells unknown keys apart and the
key's first record. All integers are little-endian.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.shipping import ship_by_value
from hearthbook.llm.slices import LOWEST, Slices, order_key, slices_of
from hearthbook.llm.storage import bound_batches, materialize, open_folder
from hearthbook.llm.tokens import WordEncoder, tokenizer_path
from hearthbook.llm.words import mix
from hearthbook.session import new_output_dir

ship_by_value(__name__)

# Bytes per id, number of ids, records, keys, levels, length of the bit arrays in bytes, format mark.
FOOTER = "<6Q8s"
MARK = b"tokids01"
READ_BYTES = 4 << 20


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, 1000) >> np.uint64(32)).astype("<u4")


class PerfectHash:
    """Maps n different keys to the numbers 0 to n - 1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(bits, dtype=np.int64) for bits in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            size = 2 * len(left) + 1
            places = (_hash(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[places]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Entry of each key; a key that was not in the set gets any entry or -1."""
        out, before, open_ = np.full(len(keys), -1, np.int64), 0, np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            places = (_hash(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[places]
            out[open_[hit]] = before + ranks[places[hit]] - 1
            before, open_ = before + int(ranks[-1]), open_[~hit]
        return out


def index_bytes(keys: np.ndarray, lengths: np.ndarray, width: int) -> bytes:
    """Index and footer for records in ascending order of their keys, which may repeat."""
    unique, first = np.unique(keys, return_index=True)
    table = PerfectHash.build(unique)
    order = np.argsort(table(unique))
    bits = [np.packbits(level).tobytes() for level in table.levels]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    sizes = np.array([len(level) for level in table.levels], "<u8")
    return b"".join([
        starts.astype("<u8").tobytes(), first[order].astype("<u8").tobytes(),
        np.diff(np.append(first, len(keys)))[order].astype("<u4").tobytes(), _fingerprint(unique[order]).tobytes(),
        sizes.tobytes(), *bits,
        struct.pack(FOOTER, width, int(starts[-1]), len(keys), len(unique), len(sizes), sum(map(len, bits)), MARK)])


class TokenFile:
    """A written file, open for access by key."""

    def __init__(self, folder: str, name: str):
        fs, base = open_folder(folder)
        self.file = fs.open_input_file(f"{base}/{name}")
        size, foot = self.file.size(), struct.calcsize(FOOTER)
        width, tokens, records, keys, levels, bit_bytes, mark = struct.unpack(
            FOOTER, self.file.read_at(foot, size - foot))
        if mark != MARK:
            raise ValueError(f"{name} is not a token file")
        self.type = np.dtype(f"<u{width}")
        data = self.file.read_at(size - foot - tokens * width, tokens * width)
        at = 0

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, count, at)
            at += out.nbytes
            return out

        self.starts, self.first = take("<u8", records + 1).astype(np.int64), take("<u8", keys).astype(np.int64)
        self.copies, self.prints = take("<u4", keys), take("<u4", keys)
        bits = []
        for length in take("<u8", levels):
            bits.append(np.unpackbits(take("u1", (int(length) + 7) // 8), count=int(length)).astype(bool))
        self.table = PerfectHash(bits)
        self.held, self.held_at = b"", 0

    def records(self, keys: np.ndarray) -> list[range]:
        """The records of each key, none for a key that isn't in the file."""
        entries = self.table(keys)
        known = (entries >= 0) & (self.prints[entries] == _fingerprint(keys)) if len(self.first) else entries >= 0
        return [range(self.first[e], self.first[e] + self.copies[e]) if ok else range(0)
                for e, ok in zip(entries, known)]

    def ids(self, record: int) -> np.ndarray:
        """Token ids of one record; neighbours are read along with it."""
        a, b = (int(x) * self.type.itemsize for x in self.starts[record:record + 2])
        if a < self.held_at or b > self.held_at + len(self.held):
            end = int(self.starts[-1]) * self.type.itemsize
            self.held, self.held_at = self.file.read_at(min(max(b - a, READ_BYTES), end - a), a), a
        return np.frombuffer(self.held, self.type, (b - a) // self.type.itemsize, a - self.held_at)


def write_token_files(docs: DataFrame, folder: str, slices: Slices, tokenizer: str | None = None,
                      end_id: int = 0) -> DataFrame:
    """Write the ids of all texts in ascending order of doc_id and return the list of files.

    Each text is encoded whole and followed by ``end_id``; a null text has only
    that. One task writes one file for each of the ``slices`` of doc_id. Rows without a
    doc_id come first; rows that repeat one are records of their own.

    Returns slice, file, n_tokens and start (ids in all earlier files).
    """
    bound_batches(docs.sparkSession)
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")
    rows = (docs.select(order_key("doc_id").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("slice", slices.of(F.col("key")))
            .repartitionById(slices.count, F.col("slice")).sortWithinPartitions("key", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        part = first.column("slice")[0].as_py()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex[:12]}.bin"
        encoder, keys, lengths = WordEncoder.shared(path), [], []
        fs, base = open_folder(folder)
        fs.create_dir(base, recursive=True)
        with fs.open_output_stream(f"{base}/{name}", compression=None) as out:
            batch = first
            while batch is not None:
                for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                    ids = np.append(encoder.ids(text), encoder.type.type(end_id))
                    out.write(ids.tobytes())
                    keys.append(key)
                    lengths.append(len(ids))
                batch = next(batches, None)
            out.write(index_bytes(np.array(keys, np.int64), np.array(lengths, np.int64), encoder.type.itemsize))
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([name]),
                                          pa.array([sum(lengths)], pa.int64())], names=["slice", "file", "n_tokens"])

    files = materialize(rows.mapInArrow(run, "slice int, file string, n_tokens long"), "token-file-list")
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).cast("long"))


def read_token_files(keys: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Look up every doc_id of ``keys`` in the files and return its records.

    ``keys`` has doc_id and slice, the range that holds it. A repeated doc_id is
    looked up once and gives all its records; an unknown one gives none.
    Returns doc_id, start (ids of all documents before it), n_tokens and ids.
    """
    placed = (keys.select(order_key("doc_id").alias("key"), "slice")
              .join(files.select("slice", "file", "start"), "slice")
              .repartition(int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")), "slice")
              .sortWithinPartitions("slice", "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, tokens, last = None, None, None
        for batch in batches:
            own = batch.column("key").to_numpy()
            names, bases = batch.column("file").to_pylist(), batch.column("start").to_pylist()
            edges = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if names[a] != name:
                    name, tokens, last = names[a], TokenFile(folder, names[a]), None
                new = np.unique(own[a:b])
                new = new if last is None else new[new > last]
                last = own[b - 1]
                found = [(int(k), r) for k, rs in zip(new, tokens.records(new)) for r in rs]
                for i in range(0, len(found), 500):
                    part = found[i:i + 500]
                    ids = [tokens.ids(r).astype("<u4").tobytes() for _, r in part]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([None if k == LOWEST else k for k, _ in part], pa.int64()),
                         pa.array([bases[a] + int(tokens.starts[r]) for _, r in part], pa.int64()),
                         pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    return placed.select("key", "file", "start").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_report(docs: DataFrame) -> DataFrame:
    """Write all documents' token ids, then look each document up: where its ids start, how many, their checksum."""
    folder = new_output_dir(docs.sparkSession, "token-files")
    slices = slices_of(docs, "doc_id")
    files = write_token_files(docs, folder, slices)
    keys = docs.select("doc_id", slices.of(order_key("doc_id")).alias("slice"))
    return (read_token_files(keys, files, folder)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
