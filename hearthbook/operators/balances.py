"""Account balances from opening balances and all ledger flows.

The ledger is turned into signed legs per (household, name) and summed
*before* it meets the accounts table, so the join sees one row per name
however many ledger rows a household has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.columns import is_expense, is_income, is_transfer, money, zero_money
from hearthbook.operators.defaults import tenant_accounts
from hearthbook.operators.goals import goal_progress


def account_flows(ledger: DataFrame, *keys: str) -> DataFrame:
    """Net flow per (user_id, name) and any further ledger columns ``keys``: income in,
    expenses and transfers out of the source account, transfers in to the
    destination name. Other kinds move nothing."""
    amt = F.col("amount")
    out_leg = F.struct(F.col("account").alias("name"),
                       F.when(is_income(), amt).when(is_expense() | is_transfer(), -amt).alias("flow"))
    in_leg = F.struct(F.col("destination").alias("name"), F.when(is_transfer(), amt).alias("flow"))
    legs = ledger.select("user_id", *keys, F.inline(F.array(out_leg, in_leg)))
    return (legs.where(F.col("name").isNotNull() & F.col("flow").isNotNull())
            .groupBy("user_id", *keys, "name").agg(F.sum("flow").alias("flow")))


def account_balances(households: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Balance of every account row (defaults applied); repeated names each get
    the full flow, flows on unlisted names are ignored."""
    acc = tenant_accounts(households, accounts)
    return (acc.join(account_flows(ledger), ["user_id", "name"], "left")
            .select("user_id", "name", "account_type", "opening_balance",
                    money(F.col("opening_balance") + F.coalesce("flow", zero_money())).alias("balance")))


def balance_change(balances: DataFrame) -> DataFrame:
    """How far each balance moved from its opening balance, and whether it fell."""
    change = money(F.col("balance") - F.col("opening_balance"))
    return balances.select("user_id", "name", "opening_balance", "balance",
                           change.alias("change"), (change < 0).alias("fell"))


def overdrawn_accounts(balances: DataFrame) -> DataFrame:
    return balances.where(F.col("balance") < 0)


def household_net_worth(households: DataFrame, balances: DataFrame, goals: DataFrame,
                        ledger: DataFrame) -> DataFrame:
    """Sum of account balances and of goal contributions per household."""
    acc = balances.groupBy("user_id").agg(F.sum("balance").alias("accounts_total"))
    saved = (goal_progress(goals, ledger).groupBy("user_id")
             .agg(F.sum("contributed").alias("goals_total")))
    return (households.select("user_id").join(acc, "user_id", "left").join(saved, "user_id", "left")
            .select("user_id", money(F.coalesce("accounts_total", zero_money())).alias("accounts_total"),
                    money(F.coalesce("goals_total", zero_money())).alias("goals_total")))
