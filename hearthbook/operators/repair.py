"""Repair ledger kinds and names that differ from registered ones only by
letter case or white space at the ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.defaults import category_rows, tenant_accounts
from hearthbook.schemas import EXPENSE, INCOME, KINDS, LEDGER_COLUMNS, NONE_MARK

NAMES = ["category", "account", "member", "destination"]


def likeness(col: Column) -> Column:
    """Text without white space at the ends, in lower case; accents stay."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def _repaired_kind() -> Column:
    kind = F.col("kind")
    same = [F.when(likeness(kind) == name.lower(), F.lit(name)) for name in KINDS]
    return F.coalesce(*same, kind)


def name_repairs(ledger: DataFrame, households: DataFrame, accounts: DataFrame, goals: DataFrame,
                 members: DataFrame, categories: DataFrame) -> DataFrame:
    """Names in use that are like exactly one registered name but not equal to
    it: (user_id, field, kind, used, name), kind only for categories.

    ``ledger`` has repaired kinds. Each distinct name is checked once.
    """
    def rows(df: DataFrame, field: str, kind: Column, name: str) -> DataFrame:
        return df.select("user_id", F.lit(field).alias("field"), kind.alias("kind"), F.col(name).alias("name"))

    none = F.lit("")
    own_accounts = tenant_accounts(households, accounts)
    registered = (rows(own_accounts, "account", none, "name").unionByName(rows(own_accounts, "destination", none, "name"))
                  .unionByName(rows(goals, "destination", none, "name"))
                  .unionByName(rows(members, "member", none, "name"))
                  .unionByName(rows(category_rows(households, categories), "category", F.col("kind"), "name")))
    single = (registered.groupBy("user_id", "field", "kind", likeness(F.col("name")).alias("like"))
              .agg(F.min("name").alias("name"), F.max("name").alias("other"))
              .where(F.col("name") == F.col("other")).drop("other"))
    category_kind = F.col("kind").isin(INCOME, EXPENSE)
    uses = F.array(*[F.struct(F.lit(c).alias("field"), (F.col("kind") if c == "category" else none).alias("kind"),
                              (F.when(category_kind, F.col(c)) if c == "category" else F.col(c)).alias("used"))
                     for c in NAMES])
    used = (ledger.select("user_id", F.inline(uses)).where(F.col("used").isNotNull() & (F.col("used") != NONE_MARK))
            .distinct().withColumn("like", likeness(F.col("used"))))
    return (used.join(single, ["user_id", "field", "kind", "like"]).where(F.col("used") != F.col("name"))
            .select("user_id", "field", "kind", "used", "name"))


def repaired_ledger(transactions: DataFrame, households: DataFrame, accounts: DataFrame, goals: DataFrame,
                    members: DataFrame, categories: DataFrame) -> DataFrame:
    """Every stored row, repaired, with ``repaired`` true where anything changed.

    Rows without a readable date stay as they are.
    """
    dated = F.col("ts").isNotNull()
    rows = (transactions.select(*LEDGER_COLUMNS).withColumn("stored_kind", F.col("kind"))
            .withColumn("kind", F.when(dated, _repaired_kind()).otherwise(F.col("kind"))))
    repairs = name_repairs(rows.where(dated), households, accounts, goals, members, categories)
    changed = F.col("kind") != F.col("stored_kind")
    for c in NAMES:
        names = repairs.where(F.col("field") == c).select(
            F.col("user_id").alias("of_user"), F.col("kind").alias("of_kind"), F.col("used"),
            F.col("name").alias(f"new_{c}"))
        same = dated & (F.col("user_id") == F.col("of_user")) & (F.col(c) == F.col("used"))
        if c == "category":
            same = same & (F.col("kind") == F.col("of_kind"))
        rows = rows.join(names, same, "left").drop("of_user", "of_kind", "used")
        changed = changed | F.col(f"new_{c}").isNotNull()
    return rows.select(*[F.coalesce(f"new_{c}", c).alias(c) if c in NAMES else F.col(c) for c in LEDGER_COLUMNS],
                       changed.alias("repaired"))
