"""Undo imported uploads, as if they had never arrived.

Every upload, and the ledger stored before them, is a piece that is part of
the ledger for one stretch of the undo requests: from the request that undoes
the last later replacing upload (or from the start) until the request that
undoes the piece itself. These two bounds come from one window per
household over its uploads; lines and ledger rows are only summed per piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.columns import money, zero_money

START, NEVER = -1, (1 << 63) - 1


def ledger_pieces(requests: DataFrame, uploads: DataFrame, stored: DataFrame) -> DataFrame:
    """user_id, upload_id (null for the stored ledger), rows, amount, back_at and undone_at.

    ``uploads`` (user_id, upload_id, mode, uploaded_at, rows, amount) are those that were imported, ``stored``
    (user_id, rows, amount) the ledgers before them. A piece counts from
    request ``back_at`` up to, but without, request ``undone_at``.
    """
    undone = requests.groupBy("user_id", "upload_id").agg(F.min("undo_id").alias("undone_at"))
    pieces = (uploads.join(undone, ["user_id", "upload_id"], "left")
              .withColumn("undone_at", F.coalesce("undone_at", F.lit(NEVER)))
              .unionByName(stored.withColumn("undone_at", F.lit(NEVER)), allowMissingColumns=True))
    later = (Window.partitionBy("user_id").orderBy(F.asc_nulls_first("uploaded_at"), F.asc_nulls_first("upload_id"))
             .rowsBetween(1, Window.unboundedFollowing))
    hidden = F.max(F.when(F.col("mode") == "replace", F.col("undone_at"))).over(later)
    return pieces.select("user_id", "upload_id", "rows", "amount", F.coalesce(hidden, F.lit(START)).alias("back_at"), "undone_at")


def undo_outcomes(requests: DataFrame, pieces: DataFrame) -> DataFrame:
    """Per request: whether it undid its upload, rows taken out and brought back, and the ledger right after it."""
    shown = F.col("back_at") < F.col("undone_at")
    leaves = F.struct(F.col("undone_at").alias("at"), F.col("rows").alias("removed"), F.lit(0).cast("long").alias("restored"),
                      (-F.col("amount")).cast("decimal(38,2)").alias("amount"))
    comes = F.struct(F.col("back_at").alias("at"), F.lit(0).cast("long").alias("removed"), F.col("rows").alias("restored"),
                     F.col("amount").cast("decimal(38,2)").alias("amount"))
    moves = (pieces.where(shown).select("user_id", F.inline(F.array(leaves, comes))).where(F.col("at") < NEVER)
             .groupBy("user_id", "at").agg(*[F.sum(c).alias(c) for c in ("removed", "restored", "amount")]))
    done = pieces.where(F.col("undone_at") < NEVER).select(F.col("user_id"), F.col("undone_at").alias("at"), F.lit(True).alias("undone"))
    start = moves.where(F.col("at") == START).select("user_id", F.col("restored").alias("first_rows"), F.col("amount").alias("first_amount"))
    so_far = Window.partitionBy("user_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    none = F.lit(0).cast("long")
    return (requests.withColumnRenamed("undo_id", "at").join(moves, ["user_id", "at"], "left").join(done, ["user_id", "at"], "left")
            .join(start, "user_id", "left")
            .withColumns({"removed": F.coalesce("removed", none), "restored": F.coalesce("restored", none)})
            .select(F.col("at").alias("undo_id"), "user_id", "upload_id", F.coalesce("undone", F.lit(False)).alias("undone"),
                    F.col("removed").alias("removed_rows"), F.col("restored").alias("restored_rows"),
                    (F.coalesce("first_rows", none) + F.sum(F.col("restored") - F.col("removed")).over(so_far)).alias("ledger_rows_after"),
                    money(F.coalesce("first_amount", zero_money()) + F.sum(F.coalesce("amount", zero_money())).over(so_far))
                    .alias("ledger_amount_after")))
