"""Category and member lists that households edited and saved as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.sources.sinks import replace_tenant_rows


def saved_rows(saved_lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(households and targets with a saved list, the rows of their newest lists).

    Items without a name, and categories without a kind, are left out; a
    member has no kind. Repeats and all texts are kept as they are.
    """
    newest = (saved_lists.where(F.col("target").isin("category", "member"))
              .groupBy("user_id", "target").agg(F.max_by("items", "save_id").alias("items")))
    rows = (newest.select("user_id", "target", F.inline("items"))
            .where(F.col("name").isNotNull() & ((F.col("target") == "member") | F.col("kind").isNotNull()))
            .withColumn("kind", F.when(F.col("target") == "category", F.col("kind"))))
    return newest.select("user_id", "target"), rows


def save_edited_lists(saved_lists: DataFrame, categories: DataFrame,
                      members: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(changes, categories, members) once every household's newest lists are stored.

    ``changes`` has one row per name whose number of stored rows changed.
    Lists are compared with repeats and without order, in one aggregate over
    stored and saved rows; only households whose list differs get new rows. An
    empty list clears the household's rows.
    """
    lists, after = saved_rows(saved_lists)
    stored = (categories.select("user_id", F.lit("category").alias("target"), "kind", "name")
              .unionByName(members.select("user_id", F.lit("member").alias("target"), F.lit(None).cast("string").alias("kind"), "name"))
              .join(lists, ["user_id", "target"], "left_semi"))
    counted = (stored.withColumn("saved", F.lit(False)).unionByName(after.withColumn("saved", F.lit(True)))
               .groupBy("user_id", "target", "kind", "name")
               .agg(F.count_if(~F.col("saved")).alias("rows_before"), F.count_if("saved").alias("rows_after")))
    changes = counted.where("rows_before <> rows_after")
    changed = changes.select("user_id", "target").distinct()
    rows = after.join(changed, ["user_id", "target"], "left_semi")

    def replaced(table: DataFrame, target: str) -> DataFrame:
        mine = F.col("target") == target
        return replace_tenant_rows(table, rows.where(mine), changed.where(mine))

    return changes, replaced(categories, "category"), replaced(members, "member")
