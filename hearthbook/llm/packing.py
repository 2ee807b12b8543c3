"""Pack documents into training sequences of fixed length with little padding.

Best fit decreasing: a document longer than a window is first cut into full
windows; the rests are placed from the longest to the shortest, each into the
open window with the least room that still holds it. A segment tree over the
possible amounts of room finds that window. Windows that stay partly empty are
filled with pieces cut from the emptiest ones, so at most one window is left
with room. That one is cut into sequences whose lengths are powers of two,
which need no padding, unless so little room is left that cutting would cost
more than it saves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.shipping import ship_by_value
from hearthbook.llm.storage import bound_batches
from hearthbook.llm.tokens import WordEncoder, tokenizer_path

ship_by_value(__name__)

# Tokens packed together. The documents of one group are held in memory.
GROUP_TOKENS = 4 << 20
# A window is padded when at most one token in so many is missing.
PADDED = 256


class RoomTree:
    """Counts open windows by remaining room and finds the least room that is enough."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, index: int) -> None:
        self.windows[room].append(index)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``need``."""
        node = need + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.windows[room].pop()


def fill_rooms(windows: list[list[tuple[int, int, int]]], window: int) -> list[list[tuple[int, int, int]]]:
    """The same tokens in windows (lists of document, start, length) of which at most one has room.

    The fullest windows are filled first, with pieces from the end of the emptiest.
    """
    used = [sum(length for _, _, length in held) for held in windows]
    order = sorted((i for i, n in enumerate(used) if n < window), key=lambda i: (-used[i], i))
    first, last = 0, len(order) - 1
    while first < last:
        to, of = order[first], order[last]
        doc, start, length = windows[of].pop()
        part = min(length, window - used[to])
        if part < length:
            windows[of].append((doc, start, length - part))
        windows[to].append((doc, start + length - part, part))
        used[to] += part
        first += used[to] == window
        last -= not windows[of]
    return [held for held in windows if held]


def pack(lengths: list[int], window: int = 4096) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with the given lengths.

    Every token lies in one piece. Sequences are filled from offset 0 without
    gaps, and all but those of the last tokens have the full length. Empty
    documents have no piece.
    """
    full, rests = [], []
    for doc, length in enumerate(lengths):
        whole = length // window * window
        full += [[(doc, start, window)] for start in range(0, whole, window)]
        if length > whole:
            rests.append((length - whole, doc, whole))
    rests.sort(key=lambda r: (-r[0], r[1]))
    tree, windows = RoomTree(window), []
    for length, doc, start in rests:
        room, index = tree.take(length) or (window, len(windows))
        if index == len(windows):
            windows.append([])
        windows[index].append((doc, start, length))
        if room > length:
            tree.add(room - length, index)
    pieces, sequence = [], 0
    for held in [*full, *fill_rooms(windows, window)]:
        used = sum(length for _, _, length in held)
        sizes = [window] if window - used <= window // PADDED else [1 << b for b in reversed(range(used.bit_length())) if used >> b & 1]
        offset = 0
        for doc, start, length in held:
            while length:
                part = min(length, sizes[0] - offset)
                pieces.append((doc, start, part, sequence, offset))
                start, length, offset = start + part, length - part, offset + part
                if offset == sizes[0]:
                    sizes, sequence, offset = sizes[1:], sequence + 1, 0
        if offset:
            sequence += 1
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, window: int = 4096,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most ``window`` tokens.

    A document's tokens are the ids of its whole text and ``end_id``; a null
    text has only the latter. Documents are packed in groups of about
    ``group_tokens`` tokens in the order in which a task reads them, so nothing
    is shuffled and memory depends neither on the partition nor on a source.
    Rows that repeat a doc_id are packed as documents of their own.

    Returns doc_id, start, length, doc_tokens, sequence_id, offset and ids
    (little-endian unsigned 32-bit numbers), one row for each piece.
    """
    bound_batches(docs.sparkSession)
    path = tokenizer or tokenizer_path("word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(path)
        sequence = TaskContext.get().partitionId() << 40
        names, ids, tokens = [], [], 0

        def flush(sequence: int) -> tuple[int, Iterator[pa.RecordBatch]]:
            pieces = pack([len(x) for x in ids], window)
            after = sequence + (pieces[-1][3] + 1 if pieces else 0)

            def out() -> Iterator[pa.RecordBatch]:
                for i in range(0, len(pieces), 500):
                    doc, start, length, own, offset = zip(*pieces[i:i + 500])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([names[d] for d in doc], pa.int64()), pa.array(start, pa.int64()),
                         pa.array(length, pa.int64()), pa.array([len(ids[d]) for d in doc], pa.int64()),
                         pa.array([sequence + s for s in own], pa.int64()), pa.array(offset, pa.int64()),
                         pa.array([ids[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length)],
                                  pa.binary())],
                        names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

            return after, out()

        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                names.append(name)
                ids.append(np.append(encoder.ids(text or ""), encoder.type.type(end_id)))
                tokens += len(ids[-1])
                if tokens >= group_tokens:
                    sequence, out = flush(sequence)
                    yield from out
                    names, ids, tokens = [], [], 0
        if ids:
            yield from flush(sequence)[1]

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packing_report(docs: DataFrame) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return (pack_documents(docs)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
