"""Assign rows to shards by jump consistent hashing of a stable key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.shipping import ship_by_value

ship_by_value(__name__)

# Rows of a shard are numbered in this many independent parts.
PARTS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key (Lamping and Veach, 2014).

    A key's jumps depend on the key alone; it stays in the last shard it
    reaches below ``shards``. Hence one more shard takes 1/(shards + 1) of all
    keys and moves no others.
    """
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    going = np.arange(len(keys))
    while len(going):
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        step = (1 << 31) / ((state[going] >> np.uint64(33)).astype(np.float64) + 1)
        after = np.floor((shard[going] + 1) * step)
        inside = after < shards
        going, after = going[inside], after[inside]
        shard[going] = after.astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards`` - 1) of a key of any type; equal keys and all null keys share a shard."""
    @F.pandas_udf("int")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(jump_hash(batch.to_numpy(np.int64), shards).astype(np.int32))

    return run(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int = 16) -> DataFrame:
    """``rows`` plus shard, slot and grown_shard.

    ``grown_shard`` is the row's shard if there were one more. ``slot`` numbers
    a shard's rows from 0 without gaps. A shard is numbered in parts given by a
    hash of the row's key, each starting after the rows of earlier parts, so no
    task sorts a whole shard. Rows that repeat a key get slots of their own in
    any order. Columns of these names in ``rows`` are replaced.
    """
    rows = (rows.drop("shard", "slot", "grown_shard")
            .withColumn("shard", shard_of(F.col(key), shards))
            .withColumn("grown_shard", shard_of(F.col(key), shards + 1))
            .withColumn("_part", F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(PARTS)).cast("int")))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select("shard", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key))
    return (rows.withColumn("_place", place).join(before, ["shard", "_part"])
            .withColumn("slot", (F.col("_before") + F.col("_place") - 1).cast("long"))
            .drop("_part", "_place", "_before"))


def shard_report(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every document with the size and checksum of its text; a null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    return (assign_shards(sized, "doc_id", shards)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))
