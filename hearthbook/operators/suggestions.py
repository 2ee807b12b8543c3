"""Suggested categories for ledger rows, learned from the household's other rows.

The evidence is counted, not modelled per row: how often each registered
category goes with the row's description in the household, blended with how
often the household uses the category at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.columns import is_expense, is_income
from hearthbook.operators.defaults import tenant_categories
from hearthbook.operators.repair import likeness
from hearthbook.schemas import FALLBACK_CATEGORY

# Rows with the same description weigh against this many rows of the household's usual mix.
PRIOR_ROWS = 5
# One known row in so many checks the suggestions and is never learned from.
CHECK_EVERY = 10


def category_suggestions(households: DataFrame, ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """A category for each income or expense row without one, and for the
    check rows, whose own category is returned as ``actual``.

    Each candidate scores (rows with this description and category + PRIOR_ROWS
    x the category's share of the household's rows) / (rows with this
    description + PRIOR_ROWS); the best score is the confidence. Without any
    row to learn from, the first registered name is suggested with confidence
    0, and ``Otros`` where the household has no list for the kind.
    """
    rows = (ledger.where(is_income() | is_expense())
            .select("txn_id", "user_id", "kind", "category", likeness(F.coalesce("description", F.lit(""))).alias("words")))
    registered = tenant_categories(households, categories).withColumnRenamed("name", "category")
    known = rows.join(registered, ["user_id", "kind", "category"], "left_semi")
    is_check = F.col("txn_id") % CHECK_EVERY == 0
    counts = (known.where(~is_check).groupBy("user_id", "kind", "words", "category")
              .agg(F.count(F.lit(1)).alias("n")))

    usual = counts.groupBy("user_id", "kind", "category").agg(F.sum("n").alias("n"))
    totals = usual.groupBy("user_id", "kind").agg(F.sum("n").alias("total"))
    shares = (usual.join(totals, ["user_id", "kind"])
              .select("user_id", "kind", "category", (F.col("n") / F.col("total")).alias("share")))
    # Ties go to the name that sorts last.
    top = shares.groupBy("user_id", "kind").agg(F.max(F.struct("share", "category")).alias("usual"))

    described = counts.where(F.col("words") != "")
    with_words = described.groupBy("user_id", "kind", "words").agg(F.sum("n").alias("seen"))
    by_words = (described.join(shares, ["user_id", "kind", "category"])
                .groupBy("user_id", "kind", "words")
                .agg(F.max(F.struct((F.col("n") + PRIOR_ROWS * F.col("share")).alias("weight"), "category")).alias("best"))
                .join(with_words, ["user_id", "kind", "words"]))
    first_name = registered.groupBy("user_id", "kind").agg(F.min("category").alias("first_name"))

    asked = (rows.where(F.col("category").isNull()).unionByName(known.where(is_check))
             .join(by_words, ["user_id", "kind", "words"], "left").join(top, ["user_id", "kind"], "left")
             .join(first_name, ["user_id", "kind"], "left"))
    # A category never seen with the description keeps its prior weight alone.
    from_words = F.coalesce(F.col("best.weight") >= PRIOR_ROWS * F.col("usual.share"), F.lit(False))
    weight = F.when(from_words, F.col("best.weight")).otherwise(PRIOR_ROWS * F.col("usual.share"))
    return asked.select(
        "txn_id", "user_id", "kind", F.col("category").alias("actual"),
        F.coalesce(F.when(from_words, F.col("best.category")), "usual.category", "first_name",
                   F.lit(FALLBACK_CATEGORY)).alias("suggestion"),
        F.coalesce(weight / (F.coalesce("seen", F.lit(0)) + PRIOR_ROWS), F.lit(0.0)).alias("confidence"))
