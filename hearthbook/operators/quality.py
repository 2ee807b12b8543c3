"""Data-quality views of the stored ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.columns import day_of, is_expense, is_income
from hearthbook.operators.imports import registered_accounts
from hearthbook.schemas import (
    DEFAULT_ACCOUNT, DEFAULT_EXPENSE_CATEGORIES, DEFAULT_INCOME_CATEGORIES, EXPENSE, INCOME, KINDS,
    LEDGER_COLUMNS, NONE_MARK,
)


def ledger_quality_report(households: DataFrame, transactions: DataFrame, accounts: DataFrame,
                          as_of: dt.date) -> DataFrame:
    """Per household counts of stored rows the reports skip or treat specially.

    One scan: rows are first grouped by a 128-bit digest of their content except
    txn_id (copies combine map-side, and each group's extra copies are repeats),
    so no texts are shuffled, then folded per (household, account) so the
    account check joins one row per account name, then per household.
    """
    content = [c for c in LEDGER_COLUMNS if c != "txn_id"]
    marks = {
        "null_ts": F.col("ts").isNull(), "null_amount": F.col("amount").isNull(),
        "odd_kind": F.coalesce(~F.col("kind").isin(KINDS), F.lit(True)),
        "null_category": (is_income() | is_expense()) & F.col("category").isNull(),
        "future": day_of() > F.lit(as_of).cast("date")}

    def digest(seed: int) -> F.Column:
        # The hash passes over nulls, so which columns are null is hashed too.
        return F.xxhash64(F.lit(seed), *content, *[F.isnull(c) for c in content])

    copies = (transactions.groupBy("user_id", "account", *[F.coalesce(m, F.lit(False)).alias(name) for name, m in marks.items()],
                                   digest(1).alias("digest_1"), digest(2).alias("digest_2"))
              .agg(F.count(F.lit(1)).alias("c")))
    n = F.col("c")
    per_account = copies.groupBy("user_id", "account").agg(
        F.sum(n).alias("rows"), *[F.sum(F.when(F.col(name), n).otherwise(F.lit(0))).alias(name) for name in marks],
        F.sum(n - 1).alias("repeats"))
    known = (registered_accounts(households.select("user_id"), accounts).distinct()
             .select("user_id", F.col("name").alias("account"), F.lit(True).alias("_known")))
    cols = ["rows", "null_ts", "null_amount", "odd_kind", "null_category", "future", "repeats"]
    per_user = (per_account.join(known, ["user_id", "account"], "left").groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in cols],
        F.sum(F.when(F.col("_known").isNull(), F.col("rows")).otherwise(F.lit(0))).alias("unlisted_account")))
    order = ["rows", "null_ts", "null_amount", "odd_kind", "null_category", "unlisted_account", "future", "repeats"]
    return (households.select("user_id").join(per_user, "user_id", "left")
            .select("user_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in order]))


def unregistered_references(ledger: DataFrame, accounts: DataFrame, goals: DataFrame, members: DataFrame,
                            categories: DataFrame) -> DataFrame:
    """Names the ledger uses that are not registered, with how many rows use them.

    One scan: each row lists its references (member; account; destination unless
    it is the account; category of income and expense rows), and they are
    counted per (household, target, kind, name). All checks run on the counted
    names: destinations that are goals, registered names, and the defaults of
    households that store no account or no category.
    """
    none = F.lit(None).cast("string")

    def ref(target: str, kind, name, is_destination: bool = False) -> F.Column:
        return F.struct(F.lit(target).alias("target"), kind.cast("string").alias("kind"), name.alias("name"),
                        F.lit(is_destination).alias("is_destination"))

    other_account = F.when(~F.col("destination").eqNullSafe(F.col("account")), F.col("destination"))
    refs = F.array(
        ref("member", none, F.col("member")),
        ref("account", none, F.col("account")),
        ref("account", none, other_account, is_destination=True),
        ref("category", F.col("kind"), F.when(F.col("kind").isin(INCOME, EXPENSE), F.col("category"))))
    counted = (ledger.select("user_id", F.inline(refs)).where(F.col("name").isNotNull() & (F.col("name") != NONE_MARK))
               .groupBy("user_id", "target", "kind", "name")
               .agg(F.count_if("is_destination").alias("as_destination"), F.count_if(~F.col("is_destination")).alias("direct")))
    goal_names = goals.select("user_id", "name", F.lit(True).alias("_goal")).distinct()
    used = (counted.join(goal_names, ["user_id", "name"], "left")
            .withColumn("uses", F.col("direct") + F.when(F.col("_goal").isNull(), F.col("as_destination")).otherwise(0))
            .where(F.col("uses") > 0).select("user_id", "target", "kind", "name", "uses"))
    stored = (members.select("user_id", F.lit("member").alias("target"), none.alias("kind"), "name")
              .unionByName(accounts.select("user_id", F.lit("account").alias("target"), none.alias("kind"), "name"))
              .unionByName(categories.select("user_id", F.lit("category").alias("target"), "kind", "name"))
              .distinct())
    unknown = used.join(stored, (used["user_id"] == stored["user_id"]) & (used["target"] == stored["target"])
                        & used["kind"].eqNullSafe(stored["kind"]) & (used["name"] == stored["name"]), "left_anti")
    has_acc = accounts.select("user_id").distinct().withColumn("_has_acc", F.lit(True))
    has_cat = categories.select("user_id").distinct().withColumn("_has_cat", F.lit(True))
    default_account = (F.col("target") == "account") & F.col("_has_acc").isNull() & (F.col("name") == DEFAULT_ACCOUNT[0])
    default_category = (F.col("target") == "category") & F.col("_has_cat").isNull() & (
        ((F.col("kind") == INCOME) & F.col("name").isin(DEFAULT_INCOME_CATEGORIES))
        | ((F.col("kind") == EXPENSE) & F.col("name").isin(DEFAULT_EXPENSE_CATEGORIES)))
    return (unknown.join(has_acc, "user_id", "left").join(has_cat, "user_id", "left")
            .where(~default_account & ~F.coalesce(default_category, F.lit(False)))
            .select("user_id", "target", "kind", "name", "uses"))
