"""Exact deduplication of texts by recipes of content-defined chunks.

A text is cut where a rolling hash of its last 32 bytes meets a condition, so
equal passages give equal chunks wherever they stand. A chunk is known by its
digest once the bytes of all chunks with that digest were found equal. Texts
are equal when their ordered lists of chunk identifiers are equal, so whole
documents are never moved to be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.shipping import ship_by_value
from hearthbook.llm.filtering import drop_marked
from hearthbook.llm.storage import bound_batches, materialize

ship_by_value(__name__)

MIN_CHUNK, MEAN_BITS, MAX_CHUNK = 4096, 13, 65536
WINDOW_STEPS = 5  # the rolling hash covers 2 ** 5 bytes
# One fixed random number for each byte value.
GEAR = np.frombuffer(b"".join(hashlib.blake2b(bytes([i]), digest_size=4).digest() for i in range(256)), np.uint32)


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``; a text of up to MIN_CHUNK bytes is one chunk."""
    if len(data) <= MIN_CHUNK:
        return [len(data)]
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    for step in range(WINDOW_STEPS):
        span = 1 << step
        rolling[span:] += rolling[:-span] << np.uint32(span)
    marks = np.flatnonzero(rolling >> np.uint32(32 - MEAN_BITS) == 0) + 1
    ends, start = [], 0
    while len(data) - start > MIN_CHUNK:
        i = int(np.searchsorted(marks, start + MIN_CHUNK))
        end = int(marks[i]) if i < len(marks) else len(data)
        start = min(end, start + MAX_CHUNK, len(data))
        ends.append(start)
    return ends if start == len(data) and ends else [*ends, len(data)]


def chunks(data: bytes) -> list[bytes]:
    ends = cut_points(data)
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def distinct_chunks(docs: DataFrame, digest_bytes: int) -> DataFrame:
    """Digest and bytes of every different chunk of the normalised texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list({c for t in batch.column("text").cast(pa.binary()).to_pylist() for c in chunks((t or b"").lower())})
            digests = [hashlib.blake2b(c, digest_size=digest_bytes).digest() for c in parts]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(parts, pa.binary())],
                                             names=["digest", "content"])

    return docs.select("text").mapInArrow(run, "digest binary, content binary").distinct()


def recipes(docs: DataFrame, digest_bytes: int) -> DataFrame:
    """doc_id, text_hash, text_sha256 (of the normalised text) and recipe, its list of chunk identifiers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or b"").lower() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            lists = [[hashlib.blake2b(c, digest_size=digest_bytes).digest() for c in chunks(t)] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                 pa.array(lists, pa.list_(pa.binary()))], names=["doc_id", "text_hash", "text_sha256", "recipe"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(run, "doc_id long, text_hash long, text_sha256 string, recipe array<binary>"))


def verified_digest_bytes(docs: DataFrame, digest_bytes: int = 16) -> int:
    """The digest length, doubled until no two different chunks share a digest."""
    while True:
        clash = (distinct_chunks(docs, digest_bytes).groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
                 .where("n > 1").limit(1).count())
        if not clash:
            return digest_bytes
        if digest_bytes >= 64:
            raise ValueError("different chunks share a 64-byte digest")
        digest_bytes = min(64, 2 * digest_bytes)


def text_recipes(docs: DataFrame, digest_bytes: int = 16) -> DataFrame:
    """The stored ``recipes`` of all rows, with chunk identifiers known to be unique."""
    bound_batches(docs.sparkSession)
    return materialize(recipes(docs, verified_digest_bytes(docs, digest_bytes)), "recipes")


def duplicate_groups(docs: DataFrame, digest_bytes: int = 16) -> DataFrame:
    """For each row of ``docs``, the row that stays among those with the same text.

    Texts are equal when they are identical after lower-casing A-Z; null
    counts as empty. The largest doc_id stays. Rows that repeat both doc_id
    and text are copies of one document: they count in group_size and have the
    same keep_id and kept. A group without any doc_id has a null keep_id and
    all its rows stay.

    Returns doc_id, keep_id, group_size, kept and text_sha256.
    """
    table = text_recipes(docs, digest_bytes)
    groups = table.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (table.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text: that with the largest doc_id.

    Texts are equal as in ``duplicate_groups``. A row without a doc_id stays
    only if no row with that text has one. Of rows that repeat both doc_id and
    text one stays.
    """
    table = text_recipes(docs)
    last = table.groupBy("recipe").agg(F.max(F.struct("doc_id", "text_hash")).alias("last"))
    return drop_marked(docs, table.join(last, "recipe").select(
        "doc_id", "text_hash", F.struct("doc_id", "text_hash").eqNullSafe(F.col("last")).alias("stays")))
