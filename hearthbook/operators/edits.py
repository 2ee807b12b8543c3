"""Grid edits and deletions applied to the stored ledger.

Edits of one household apply in edit_id order, and an insert takes the id
after the household's current largest id, which earlier deletes can lower.
The largest stored id that no edit removes is a floor: new ids lie above it, so
updates and deletes of ids up to the floor depend only on earlier edits of the
same row and are decided with windows by row. Only inserts and edits above
the floor are replayed in order per household; that sees edit rows, never the
ledger. Rewriting the ledger is then an anti join and a union.
"""

from __future__ import annotations

import heapq
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hearthbook.functions.columns import clean_ledger, money, parse_amount, parse_iso_time
from hearthbook.functions.groups import map_groups
from hearthbook.schemas import LEDGER_COLUMNS
from hearthbook.functions.shipping import ship_by_value

ship_by_value(__name__)

OUTCOME_SCHEMA = StructType([
    StructField("edit_id", LongType()), StructField("user_id", StringType()),
    StructField("outcome", StringType()), StructField("txn_id", LongType()),
    StructField("final_image", LongType()), StructField("kind_edit", LongType()),
])


def _replay(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay the inserts of whole households and their edits above the floor in order.

    Input columns: edit_id, user_id, action, txn_id, ts_ok, exists, floor.
    Ids come as text, because pandas turns integers into inexact floats
    where some are missing.
    On an output row, ``final_image`` is the txn_id whose final content this
    edit supplies and ``kind_edit`` the insert whose kind that row keeps
    (null for stored rows, which keep their stored kind).
    """
    ordered = pdf.sort_values(["user_id", "edit_id"]).itertuples(index=False)
    rows = [row for _, own in groupby(ordered, key=lambda r: r.user_id) for row in _replay_household(list(own))]
    edit_ids, users, outcomes, ids, images, kinds = zip(*rows)
    exact = lambda values: pd.array(list(values), dtype="Int64")
    return pd.DataFrame({"edit_id": edit_ids, "user_id": users, "outcome": outcomes, "txn_id": exact(ids),
                         "final_image": exact(images), "kind_edit": exact(kinds)})


def _replay_household(edits: list[tuple]) -> list[tuple]:
    """Output rows for one household's edits, given in order."""
    floor = int(edits[0].floor)
    stored = {int(r.txn_id) for r in edits if r.exists and r.txn_id is not None}
    largest = [-t for t in stored]    # ids that are or were in the ledger, the largest first
    heapq.heapify(largest)
    gone: set[int] = set()            # stored ids deleted or removed
    inserted: dict[int, int] = {}     # live inserted id -> inserting edit
    image: dict[int, int] = {}        # live id -> edit holding its content
    rows = []

    def alive(t: int) -> bool:
        return t in inserted or (t in stored and t not in gone)

    def current_max() -> int:
        while largest and not alive(-largest[0]):
            heapq.heappop(largest)
        return max(floor, -largest[0]) if largest else floor

    def drop(t: int) -> None:
        gone.add(t)
        inserted.pop(t, None)
        image.pop(t, None)

    for r in edits:
        tid = None if r.txn_id is None else int(r.txn_id)
        if r.action == "insert":
            new_id = current_max() + 1
            if r.ts_ok:
                heapq.heappush(largest, -new_id)
                inserted[new_id] = r.edit_id
                image[new_id] = r.edit_id
                rows.append((r.edit_id, r.user_id, "inserted", new_id))
            else:
                rows.append((r.edit_id, r.user_id, "removed", new_id))
        elif tid is None or not alive(tid):
            rows.append((r.edit_id, r.user_id, "rejected", None))
        elif r.action == "delete":
            drop(tid)
            rows.append((r.edit_id, r.user_id, "deleted", tid))
        elif r.ts_ok:
            image[tid] = r.edit_id
            rows.append((r.edit_id, r.user_id, "updated", tid))
        else:
            drop(tid)
            rows.append((r.edit_id, r.user_id, "removed", tid))
    by_edit = {e: t for t, e in image.items()}
    return [(*r, image_id, inserted.get(image_id)) for r in rows for image_id in [by_edit.get(r[0])]]


def _decided(edits: DataFrame) -> DataFrame:
    """Outcome of updates and deletes of stored rows whose ids are never given anew.

    The first edit that takes a row out ends it; later ones are rejected. The
    last update of a row that stays holds its final content.
    """
    row = Window.partitionBy("user_id", "txn_id")
    before = row.orderBy("edit_id").rowsBetween(Window.unboundedPreceding, -1)
    ended = F.coalesce(F.max("takes_out").over(before), F.lit(False)) | ~F.col("exists")
    outcome = (F.when(ended, "rejected").when(F.col("action") == "delete", "deleted")
               .when(F.col("ts_ok"), "updated").otherwise("removed"))
    last = F.max(F.when(F.col("outcome") == "updated", F.col("edit_id"))).over(row)
    return (edits.withColumn("outcome", outcome)
            .withColumn("final_image", F.when((last == F.col("edit_id")) & ~F.max("takes_out").over(row), F.col("txn_id")))
            .select("edit_id", "user_id", "outcome", F.when(F.col("outcome") != "rejected", F.col("txn_id")).alias("txn_id"),
                    "final_image", F.lit(None).cast("long").alias("kind_edit")))


def replay_edits(edits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Outcome of every edit: updated, inserted, deleted, removed or rejected."""
    ts_ok = parse_iso_time(F.col("ts")).isNotNull()
    asked = edits.select("edit_id", "user_id", "action", "txn_id", ts_ok.alias("ts_ok")).withColumn(
        "takes_out", F.coalesce((F.col("action") == "delete") | ((F.col("action") == "update") & ~F.col("ts_ok")), F.lit(False)))
    named = asked.where(F.col("txn_id").isNotNull()).groupBy("user_id", "txn_id").agg(F.max("takes_out").alias("named_out"))
    ids = ledger.select("user_id", "txn_id").join(named, ["user_id", "txn_id"], "left")
    floors = ids.where(~F.coalesce("named_out", F.lit(False))).groupBy("user_id").agg(F.max("txn_id").alias("floor"))
    exists = ids.where(F.col("named_out").isNotNull()).select("user_id", "txn_id", F.lit(True).alias("exists")).distinct()
    prepared = (asked.join(exists, ["user_id", "txn_id"], "left").join(floors, "user_id", "left")
                .withColumns({"exists": F.coalesce("exists", F.lit(False)), "floor": F.coalesce("floor", F.lit(0))}))
    inserts = F.col("action") == "insert"
    on_row = F.col("action").isin("update", "delete") & F.col("txn_id").isNotNull()
    above = F.col("txn_id") > F.col("floor")
    missing = F.lit(None).cast("long")
    refused = (prepared.where(F.coalesce(~inserts & ~on_row, F.lit(True)))
               .select("edit_id", "user_id", F.lit("rejected").alias("outcome"), missing.alias("txn_id"),
                       missing.alias("final_image"), missing.alias("kind_edit")))
    in_order = map_groups(prepared.where(inserts | (on_row & above)).drop("takes_out").withColumns(
        {"txn_id": F.col("txn_id").cast("string"), "floor": F.col("floor").cast("string")}),
        ["user_id"], ["edit_id"], _replay, OUTCOME_SCHEMA)
    return refused.unionByName(_decided(prepared.where(on_row & ~above))).unionByName(in_order)


def edited_ledger(edits: DataFrame, ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The ledger after the edits: removed and deleted rows go, updated rows
    take the edit's fields (kind kept), inserted rows are added."""
    touched = outcomes.where(F.col("outcome").isin("deleted", "removed", "updated")).select(
        "user_id", "txn_id").distinct()
    kept = ledger.join(touched, ["user_id", "txn_id"], "left_anti")
    images = (outcomes.where(F.col("final_image").isNotNull())
              .select("edit_id", F.col("final_image").alias("image_id"), "kind_edit")
              .join(edits.drop("txn_id"), "edit_id"))
    stored_kind = ledger.select("user_id", F.col("txn_id").alias("image_id"), F.col("kind").alias("stored_kind"))
    insert_kind = edits.select(F.col("edit_id").alias("kind_edit"), F.col("kind").alias("insert_kind"))
    new_rows = (images.join(insert_kind, "kind_edit", "left")
                .join(stored_kind, ["user_id", "image_id"], "left")
                .select(F.col("image_id").alias("txn_id"), "user_id", parse_iso_time(F.col("ts")).alias("ts"),
                        F.when(F.col("kind_edit").isNotNull(), F.col("insert_kind"))
                        .otherwise(F.col("stored_kind")).alias("kind"),
                        "category", "account",
                        money(F.coalesce(parse_amount(F.col("amount")), F.lit(0))).alias("amount"),
                        "description", "member", "destination", "recurring", "frequency"))
    return kept.select(*LEDGER_COLUMNS).unionByName(new_rows.select(*LEDGER_COLUMNS))


def ledger_deletions(edits: DataFrame, transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete requests applied across households: (per-household counts,
    cleaned remaining ledger). A request removes a row only of its own household."""
    requests = edits.where(F.col("action") == "delete").select("user_id", "txn_id")
    hit = requests.distinct().join(transactions.select("user_id", "txn_id"), ["user_id", "txn_id"], "left_semi")
    counts = (requests.groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))
              .join(hit.groupBy("user_id").agg(F.count(F.lit(1)).alias("removed")), "user_id", "left")
              .select("user_id", "requests", F.coalesce("removed", F.lit(0)).cast("long").alias("removed")))
    remaining = clean_ledger(transactions.join(hit, ["user_id", "txn_id"], "left_anti"))
    return counts, remaining
