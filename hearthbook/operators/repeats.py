"""Ledger rows that repeat an earlier row, as left by a file imported twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.schemas import LEDGER_COLUMNS


def repeated_rows(ledger: DataFrame) -> DataFrame:
    """Every row that equals one with a smaller txn_id in all other columns, plus kept_txn_id, that row's id.

    Nulls are equal to each other and differ from 0; texts must match exactly. Groups are found
    by a 128-bit digest of the content, so no texts are shuffled to count
    them; copies are combined before the shuffle, however many there are.
    """
    content = [c for c in LEDGER_COLUMNS if c not in ("txn_id", "user_id")]

    def digest(seed: int) -> F.Column:
        # The hash passes over nulls, so which columns are null is hashed too.
        return F.xxhash64(F.lit(seed), *content, *[F.isnull(c) for c in content])

    keys = ["user_id", "digest_1", "digest_2"]
    rows = ledger.select(*LEDGER_COLUMNS, digest(1).alias("digest_1"), digest(2).alias("digest_2"))
    groups = (rows.groupBy(*keys).agg(F.min("txn_id").alias("kept_txn_id"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    return rows.join(groups, keys).where("txn_id > kept_txn_id").select(*LEDGER_COLUMNS, "kept_txn_id")
