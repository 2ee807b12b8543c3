"""Draw the documents that look most like a target text collection.

Importance resampling on hashed word runs: runs of one to three words fall into
buckets, and a bucket's gain is the logarithm of its share in the target over
its share in the corpus. A document's weight is the sum of its gains, read from
an array. Random noise of the right shape (Gumbel) on top of the weights makes
"the highest scores" a random draw without replacement in proportion to them.

The lowest score drawn is found by selection, not by sorting all documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.shipping import ship_by_value
from hearthbook.llm.slices import order_key, slices_of
from hearthbook.llm.storage import bound_batches, materialize
from hearthbook.operators.ranking import positions

ship_by_value(__name__)

BUCKETS = 10_000
# Everything but 0-9, a-z, A-Z and characters beyond ASCII separates words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Selection ends by sorting the keys that are left once there are so few.
FEW_KEYS = 10_000


def _shift_tables(longest: int) -> np.ndarray:
    """For each number of zero bytes and byte of a checksum: what the byte turns into when they follow."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    tables = [np.arange(256, dtype=np.uint32) << np.uint32(8 * np.arange(4, dtype=np.uint32)[:, None])]
    for _ in range(longest):
        tables.append((tables[-1] >> np.uint32(8)) ^ step[tables[-1] & 255])
    return np.array(tables, np.uint32)


LONGEST = 64
SHIFTS = _shift_tables(LONGEST)


def joined(head: np.ndarray, tail: np.ndarray, length: np.ndarray) -> np.ndarray:
    """crc32 of two byte strings in a row, from that of each and the length of the second."""
    out, left, open_ = head, length, slice(None)
    while True:
        part = np.minimum(left, LONGEST)
        now = out[open_]
        moved = (SHIFTS[part, 0, now & 255] ^ SHIFTS[part, 1, now >> 8 & 255]
                 ^ SHIFTS[part, 2, now >> 16 & 255] ^ SHIFTS[part, 3, now >> 24])
        if isinstance(open_, slice):
            out = moved
        else:
            out[open_] = moved
        if not (more := left > LONGEST).any():
            return out ^ tail
        open_ = np.flatnonzero(more) if isinstance(open_, slice) else open_[more]
        left = left[more] - LONGEST


def feature_buckets(texts: list[bytes | None]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Words of each text, and for runs of one, two and three words: buckets and the place of the first word.

    A run's bucket is the crc32 of its words joined by one space. Places count
    the words of all texts; no run crosses the end of a text.
    """
    words = [(t or b"").translate(WORD_BYTES).split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    total = int(counts.sum())
    one = np.fromiter(map(zlib.crc32, chain.from_iterable(words)), np.uint32, total)
    length = np.fromiter(map(len, chain.from_iterable(words)), np.int64, total)
    spaced = joined(np.full(total, zlib.crc32(b" "), np.uint32), one, length)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(total)  # words up to the end of the text
    runs, places = [one], [np.arange(total)]
    for size in (2, 3):
        at = np.flatnonzero(left >= size)
        before = runs[-1][np.searchsorted(places[-1], at)] if size > 2 else one[at]
        runs.append(joined(before, spaced[at + size - 1], length[at + size - 1] + 1))
        places.append(at)
    return counts, [(r % np.uint32(BUCKETS)).astype(np.int64) for r in runs], places


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in column ``text`` of all rows."""
    bound_batches(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in feature_buckets(batch.column("text").cast(pa.binary()).to_pylist())[1]:
                total += np.bincount(buckets, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    sums = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in sums.collect():  # at most BUCKETS rows
        out[bucket] = n
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Logarithm of target share over corpus share in thousandths, with one count added to every bucket."""
    t, s = int(target.sum()) + BUCKETS, int(corpus.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log(float((a + 1) * s) / float((b + 1) * t)))
                     for a, b in zip(target.tolist(), corpus.tolist())], np.int64)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths that depends on ``seed`` and ``key`` only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(share))).cast("long")


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = 42) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every row; a null text has no words."""
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, places = feature_buckets(batch.column("text").cast(pa.binary()).to_pylist())
            by_word = np.zeros(int(counts.sum()) + 1, np.int64)
            for buckets, at in zip(runs, places):
                by_word[at + 1] += gains[buckets]
            ends = np.concatenate([[0], np.cumsum(counts)])
            weights = np.diff(np.cumsum(by_word)[ends])
            features = counts + np.maximum(counts - 1, 0) + np.maximum(counts - 2, 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (counts, features, weights))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")
    return scored.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))


def weighted_median(keys: list[tuple[int, int]], weights: list[int]) -> tuple[int, int]:
    """The first key, in order, at which half of the weight is reached."""
    reached, half = 0, sum(weights) / 2
    for key, weight in sorted(zip(keys, weights)):
        reached += weight
        if reached >= half:
            return key
    raise ValueError("no keys")


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key per task with at least a quarter of the task's keys on either side, and the number of keys."""
    keys, sizes = [], []
    for batch in batches:
        a, b = batch.column("low").to_numpy(), batch.column("id").to_numpy()
        if len(a):
            middle = np.lexsort((b, a))[(len(a) - 1) // 2]
            keys.append((int(a[middle]), int(b[middle])))
            sizes.append(len(a))
    if keys:
        low, id_ = weighted_median(keys, sizes)
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (low, id_, sum(sizes))], names=["low", "id", "n"])


def nth_key(keys: DataFrame, n: int, few: int = FEW_KEYS) -> tuple[int, int]:
    """The ``n``-th smallest (low, id) among the rows of ``keys``, counted from 1; there must be so many.

    Each round takes the weighted median of all tasks' medians as a pivot. At
    least an eighth of the remaining keys lies on either side of it, so whole
    sides drop out until few keys are left. Only one key per task reaches the
    driver in a round, and ``few`` at the end.
    """
    def after(key: tuple[int, int]) -> Column:
        return (F.col("low") > key[0]) | ((F.col("low") == key[0]) & (F.col("id") > key[1]))

    left = keys
    while True:
        medians = left.mapInArrow(_medians, "low long, id long, n long").collect()
        if sum(m.n for m in medians) <= few:
            return tuple(sorted(map(tuple, left.select("low", "id").collect()))[n - 1])
        pivot = weighted_median([(m.low, m.id) for m in medians], [m.n for m in medians])
        equal = (F.col("low") == pivot[0]) & (F.col("id") == pivot[1])
        same, above = left.agg(F.count_if(equal), F.count_if(after(pivot))).first()
        below = sum(m.n for m in medians) - same - above
        if n <= below:
            left = left.where(~after(pivot) & ~equal)
        elif n <= below + same:
            return pivot
        else:
            left, n = left.where(after(pivot)), n - below - same


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those most like ``target`` preferred.

    Both tables have a column text. The highest scores are drawn; of equal ones
    the smaller doc_id, a missing one first. Rows that repeat a doc_id and a text
    have equal scores and are drawn one by one. A null text has no words, so it
    is never drawn. Returns doc_id, n_words, n_features, weight, score and rank
    for every row; rank counts the drawn ones from the highest score and is null for others.
    """
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs))
    scored = (materialize(score_documents(docs, gains, seed), "document-scores")
              .withColumns({"low": -F.col("score"), "id": order_key("doc_id")}))
    long_enough = F.col("n_words") >= min_words
    count = scored.where(long_enough).count() * percent // 100
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    if not count:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    low, last = nth_key(scored.where(long_enough).select("low", "id"), count)
    drawn = long_enough & ((F.col("low") < low) | ((F.col("low") == low) & (F.col("id") <= last)))
    winners = scored.where(drawn)
    ranked = positions(winners, [], ["low", "id"], [slices_of(winners, "low").of(F.col("low"))], name="place")
    return (ranked.select(*columns, F.when(F.col("place") <= count, F.col("place")).alias("rank"))
            .unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))))


def resampling_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document's likeness to the benchmark texts and its rank in a draw of 5 %."""
    return resample(docs, benchmark).select("doc_id", "n_features", "weight", "score", "rank")
