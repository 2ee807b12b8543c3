"""Document fingerprints (SimHash) and the search for near ones.

The terms of a text are its pairs of neighbouring words. Each term's hash
votes for or against every bit with the length of its words as weight, so
long, telling words count more than short, common ones. Similar texts get
fingerprints that differ in few bits.

The search cuts a fingerprint into blocks and makes a table for each choice
of blocks, with the chosen blocks moved to the front as its key. With
``blocks - radius`` blocks in the key, two fingerprints within the radius
have the same key in at least one table, so no pair is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.shipping import ship_by_value
from hearthbook.llm.slices import order_key, slices_of
from hearthbook.llm.storage import bound_batches, materialize
from hearthbook.llm.words import WordHashes, shingle_hashes

ship_by_value(__name__)

BITS = 64
# Terms turned into votes at once, which bounds memory for very long texts.
VOTE_STEP = 1 << 15


def fingerprint(text: str, hashes: WordHashes) -> int:
    """64-bit SimHash of a whole text; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    terms = shingle_hashes(hashes.of(words), 2)
    weights = np.fromiter(map(len, words), np.float32, len(words))
    if len(words) > 1:
        weights = weights[:-1] + weights[1:]
    votes = np.zeros(BITS)
    for i in range(0, len(terms), VOTE_STEP):
        bits = np.unpackbits(terms[i:i + VOTE_STEP].view(np.uint8)).reshape(-1, BITS)
        votes += weights[i:i + VOTE_STEP] @ bits.astype(np.float32)
    signs = np.packbits(votes * 2 > weights.sum(dtype=np.float64))
    return int.from_bytes(signs.tobytes(), "big")


def likeness(a: int, b: int) -> float:
    """Share of equal bits."""
    return 1 - (a ^ b).bit_count() / BITS


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def with_fingerprints(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` plus ``fingerprint`` (long) of the whole ``text``; a null text counts as empty."""
    bound_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            prints = [_signed(fingerprint(t or "", hashes)) for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints, pa.int64())],
                                             names=[*batch.schema.names, "fingerprint"])

    keep = df.drop("fingerprint")
    return keep.mapInArrow(run, keep.select("*", F.lit(0).cast("long").alias("fingerprint")).schema)


def successor_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its successor's and an edited text made of both.

    The edit replaces the last quarter of a text by the start of the next
    document's text in order of doc_id; the last document is followed by the
    first. Comparing the three shows how well fingerprints tell an edited
    copy from another text. Rows without a doc_id come first, rows with the
    same doc_id follow each other by text, a null text is empty, and a table
    of one row follows itself. Texts move once, into ranges of doc_id whose
    tasks keep two texts in memory; each range also gets the next one's first
    document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint
    (long), near_edited and near_next.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), order_key("doc_id").alias("key"),
                       F.coalesce("text", F.lit("")).alias("text"))
    slices = slices_of(docs, "doc_id")
    own = slices.of(F.col("key"))
    ahead = F.pmod(own - 1, F.lit(slices.count)).cast("int")
    starts = F.col("key").isin(slices.starts) if slices.starts else F.lit(False)
    places = F.when(starts, F.array(F.struct(own.alias("slice"), F.lit(False).alias("ahead")),
                                    F.struct(ahead.alias("slice"), F.lit(True).alias("ahead")))
                    ).otherwise(F.array(F.struct(own.alias("slice"), F.lit(False).alias("ahead"))))
    placed = (rows.select("doc_id", "key", "text", F.explode(places).alias("at"))
              .select("doc_id", "key", "text", "at.slice", "at.ahead")
              .repartitionById(slices.count, F.col("slice"))
              .sortWithinPartitions("ahead", "key", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, done = WordHashes(), None, False
        for batch in batches:
            out = []
            for doc_id, text, is_ahead in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "ahead"))):
                if done:
                    break
                this = (doc_id, text, fingerprint(text, hashes))
                if last:
                    cut = len(last[1]) // 4
                    edited = last[1][:len(last[1]) - cut] + text[:cut]
                    changed = fingerprint(edited, hashes) if cut else last[2]
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    out.append((last[0], len(last[1]), digest, _signed(last[2]), _signed(changed),
                                likeness(last[2], changed), likeness(last[2], this[2])))
                last, done = this, is_ahead
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.int64(),
                                                                pa.int64(), pa.float64(), pa.float64()))],
                    names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                           "near_edited", "near_next"])

    return placed.drop("slice", "key").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint long, edited_fingerprint long, "
             "near_edited double, near_next double")


def block_masks(blocks: int, radius: int) -> list[int]:
    """A bit mask for each choice of ``blocks - radius`` blocks of a fingerprint."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def near_fingerprints(prints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """For each distinct ``fingerprint``: how many rows have one within ``radius`` bits.

    Returns fingerprint, n_equal (rows that share it) and n_near (rows with
    another fingerprint within the radius). Equal fingerprints are merged
    first, so copies cost nothing. A pair that several tables find counts in
    the first of them, so no pairs are written or compared again. Rows with a
    null fingerprint are left out.
    """
    spark = prints.sparkSession
    masks = block_masks(blocks, radius)
    distinct = prints.where("fingerprint is not null").groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n_equal"))
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("block"))
                       for i, m in enumerate(masks)])
    blocked = (distinct.select("fingerprint", "n_equal", F.explode(tables).alias("t"))
               .select("fingerprint", "n_equal", "t.table", "t.block"))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compare(prints: np.ndarray, rows: np.ndarray, table: int) -> np.ndarray:
        near = np.zeros(len(prints), np.int64)
        step = max(1, (1 << 22) // len(prints))
        for i in range(0, len(prints), step):
            differ = prints[i:i + step, None] ^ prints[None, :]
            hit = (np.bitwise_count(differ) <= radius) & (differ != 0)
            for mask in masks[:table]:
                hit &= (differ & np.uint64(mask)) != 0
            near[i:i + step] = hit @ rows
        return near

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def flush(table, prints, rows):
            near = np.zeros(len(prints), np.int64)
            blocks_ = prints & np.array(masks, np.uint64)[table]
            edges = np.flatnonzero(np.r_[True, (blocks_[1:] != blocks_[:-1]) | (table[1:] != table[:-1]), True])
            for a, b in zip(edges[:-1][np.diff(edges) > 1], edges[1:][np.diff(edges) > 1]):
                near[a:b] = compare(prints[a:b], rows[a:b], int(table[a]))
            hit = near > 0
            return pa.RecordBatch.from_arrays([pa.array(prints[hit].view(np.int64)), pa.array(near[hit])],
                                              names=["fingerprint", "n_near"])

        for batch in batches:
            now = [batch.column("table").to_numpy(zero_copy_only=False).astype(np.int64),
                   batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64),
                   batch.column("n_equal").to_numpy(zero_copy_only=False)]
            held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
            table, prints = held[0], held[1]
            if not len(table):
                continue
            key = prints & np.array(masks, np.uint64)[table]
            same = (key == key[-1]) & (table == table[-1])
            cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
            if cut:
                yield flush(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
        if held is not None and len(held[0]):
            yield flush(*held)

    found = (blocked.repartition(width, "table", "block").sortWithinPartitions("table", "block")
             .select("table", "fingerprint", "n_equal").mapInArrow(run, "fingerprint long, n_near long")
             .groupBy("fingerprint").agg(F.sum("n_near").alias("n_near")))
    return (distinct.join(found, "fingerprint", "left")
            .select("fingerprint", "n_equal", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")))


def fingerprint_report(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Fingerprints of all documents, their likeness to an edit and to the next text, and near documents.

    ``near_documents`` counts the other documents whose fingerprint lies within
    ``radius`` bits, copies included. Within 3 bits lie mostly copies with few
    changes: of 48 pairs of different texts with 80 % or more of their five-word
    runs in common, among 9,042 texts of 20 words or more, 16 did, and 47 lay
    within 10 bits.
    """
    prints = materialize(successor_edits(docs), "fingerprints")
    near = near_fingerprints(prints, radius)
    to_hex = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return (prints.join(near, "fingerprint")
            .select("doc_id", "n_chars", "edited_sha256", to_hex("fingerprint").alias("fingerprint"),
                    to_hex("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next",
                    (F.col("n_equal") - 1 + F.col("n_near")).alias("near_documents")))
