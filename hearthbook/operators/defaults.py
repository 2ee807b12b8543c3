"""Per-household dimension views with the app's defaults applied.

A household with no stored row of a kind uses the defaults; a single stored
row suppresses them all. Defaults are attached per household row with an
``explode`` of a literal array, so no join or broadcast is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.columns import money
from hearthbook.schemas import (
    DEFAULT_ACCOUNT, DEFAULT_EXPENSE_CATEGORIES, DEFAULT_INCOME_CATEGORIES, EXPENSE, INCOME,
    MONEY_OUT,
)


def households_without(households: DataFrame, rows: DataFrame) -> DataFrame:
    """Households that have no row in ``rows``."""
    return households.select("user_id").join(rows.select("user_id"), "user_id", "left_anti")


def tenant_accounts(households: DataFrame, accounts: DataFrame) -> DataFrame:
    """Registered accounts of every listed household, or the default cash account.

    Repeated names stay; an unreadable opening balance counts 0.
    """
    stored = (accounts.join(households.select("user_id"), "user_id", "left_semi")
              .select("user_id", "name", "account_type",
                      money(F.coalesce("opening_balance", F.lit(0))).alias("opening_balance")))
    name, kind, opening = DEFAULT_ACCOUNT
    default = households_without(households, accounts).select(
        "user_id", F.lit(name).alias("name"), F.lit(kind).alias("account_type"),
        F.lit(opening).cast(MONEY_OUT).alias("opening_balance"))
    return stored.unionByName(default)


def default_category_rows() -> F.Column:
    """The default income and expense categories as an array of (kind, name)."""
    return F.array(
        *[F.struct(F.lit(INCOME).alias("kind"), F.lit(n).alias("name")) for n in DEFAULT_INCOME_CATEGORIES],
        *[F.struct(F.lit(EXPENSE).alias("kind"), F.lit(n).alias("name")) for n in DEFAULT_EXPENSE_CATEGORIES])


def category_rows(households: DataFrame, categories: DataFrame) -> DataFrame:
    """Category rows of every listed household, repeats kept, or the defaults."""
    stored = categories.join(households.select("user_id"), "user_id", "left_semi").select(
        "user_id", "kind", "name")
    default = households_without(households, categories).select(
        "user_id", F.inline(default_category_rows()))
    return stored.unionByName(default)


def tenant_categories(households: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct (kind, name) per household, defaults when none are stored."""
    return category_rows(households, categories).dropDuplicates(["user_id", "kind", "name"])


def tenant_category_map(households: DataFrame, categories: DataFrame) -> DataFrame:
    """kind -> names sorted by code point (repeats kept), one row per household.

    The per-(household, kind) lists are built with a partial aggregate, so a
    household's list never needs more than its own names in one task.
    """
    lists = (category_rows(households, categories)
             .groupBy("user_id", "kind").agg(F.sort_array(F.collect_list("name")).alias("names")))
    return lists.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("kind", "names"))).alias("categories"))


def tenant_member_list(households: DataFrame, members: DataFrame) -> DataFrame:
    """Member names sorted by code point, repeats kept; empty for none."""
    lists = members.groupBy("user_id").agg(F.sort_array(F.collect_list("name")).alias("members"))
    return (households.select("user_id").join(lists, "user_id", "left")
            .select("user_id", F.coalesce("members", F.array().cast("array<string>")).alias("members")))


def categories_from_map(category_map: DataFrame) -> DataFrame:
    """Rows (user_id, kind, name) of a kind -> names map, for storing it."""
    return (category_map.select("user_id", F.explode("categories").alias("kind", "names"))
            .select("user_id", "kind", F.explode("names").alias("name")))


def members_from_lists(member_lists: DataFrame) -> DataFrame:
    """Rows (user_id, name) of per-household member lists, for storing them."""
    return member_lists.select("user_id", F.explode("members").alias("name"))


def category_options(households: DataFrame, categories: DataFrame) -> DataFrame:
    """Income names then expense names (each list sorted), numbered from 1."""
    m = tenant_category_map(households, categories)
    empty = F.array().cast("array<string>")
    joined = F.concat(F.coalesce(F.col("categories")[INCOME], empty),
                      F.coalesce(F.col("categories")[EXPENSE], empty))
    return (m.select("user_id", F.posexplode(joined).alias("pos", "name"))
            .select("user_id", (F.col("pos") + 1).cast("int").alias("position"), "name"))


def destination_options(households: DataFrame, accounts: DataFrame, goals: DataFrame) -> DataFrame:
    """Distinct account names (defaults applied), goal names and N/A, numbered
    in code-point order per household."""
    from pyspark.sql import Window
    names = (tenant_accounts(households, accounts).select("user_id", "name")
             .unionByName(goals.join(households.select("user_id"), "user_id", "left_semi")
                          .select("user_id", "name"))
             .unionByName(households.select("user_id", F.lit("N/A").alias("name")))
             .where(F.col("name").isNotNull())
             .distinct())
    w = Window.partitionBy("user_id").orderBy("name")
    return names.select("user_id", F.row_number().over(w).cast("int").alias("position"), "name")


def unconfigured_tenants(households: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Households with no stored account and no ledger row at all."""
    return (households.select("user_id")
            .join(accounts.select("user_id"), "user_id", "left_anti")
            .join(transactions.select("user_id"), "user_id", "left_anti"))
