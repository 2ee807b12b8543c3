"""Coercion of stored rows whose values could not be read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.columns import clean_ledger, money

__all__ = ["clean_ledger", "clean_goals", "clean_accounts"]


def clean_goals(goals: DataFrame) -> DataFrame:
    """Unreadable amounts become 0; unreadable dates stay null; every row kept."""
    return goals.select("user_id", "name",
                        money(F.coalesce("target_amount", F.lit(0))).alias("target_amount"),
                        money(F.coalesce("contributed", F.lit(0))).alias("contributed"), "target_date")


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """An unreadable opening balance becomes 0; negative balances stay."""
    return accounts.select("user_id", "name", "account_type",
                           money(F.coalesce("opening_balance", F.lit(0))).alias("opening_balance"))
