"""Headline figures per household, computed from one pass over the ledger.

The ledger is reduced once to one row per (household, day) carrying income,
expense and the recurring yearly sums; household totals and the budget
period spend are both derived from those day rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.columns import (
    day_of, is_expense, is_income, is_transfer, money, monthly_scaled, per_month, zero_money,
)
from hearthbook.operators.defaults import tenant_accounts
from hearthbook.operators.budgets import figure_columns, in_period
from hearthbook.operators.settings import budget_settings


def household_days(ledger: DataFrame) -> DataFrame:
    """One row per household and day: income, expense and recurring yearly sums."""
    yearly = monthly_scaled()
    rec = F.col("recurring")
    return ledger.groupBy("user_id", day_of().alias("day")).agg(
        F.sum(F.when(is_income(), F.col("amount"))).alias("income"),
        F.sum(F.when(is_expense(), F.col("amount"))).alias("expense"),
        F.sum(F.when(rec & is_income(), yearly)).alias("y_in"),
        F.sum(F.when(rec & is_expense(), yearly)).alias("y_out"))


def kpi_summary(households: DataFrame, config: DataFrame, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Net balance, recurring surplus and budget figures per household.

    The per-day rows meet each household's single settings row on user_id,
    and one aggregate yields totals, recurring sums and the period spend.
    """
    settings = budget_settings(households, config, as_of)
    periods = settings.select("user_id", "period_start", "period_end")
    totals = household_days(ledger).join(periods, "user_id", "left").groupBy("user_id").agg(
        F.sum("income").alias("income"), F.sum("expense").alias("expense"),
        F.sum("y_in").alias("y_in"), F.sum("y_out").alias("y_out"),
        F.sum(F.when(in_period(), F.col("expense"))).alias("spent"))
    inc = money(F.coalesce("income", zero_money()))
    exp = money(F.coalesce("expense", zero_money()))
    y_in = F.coalesce("y_in", zero_money())
    y_out = F.coalesce("y_out", zero_money())
    return (settings.join(totals, "user_id", "left").select(
        "user_id", inc.alias("income"), exp.alias("expense"), money(inc - exp).alias("net"),
        per_month(y_in).alias("monthly_income"), per_month(y_out).alias("monthly_expense"),
        per_month(y_in - y_out).alias("surplus"), *figure_columns(as_of))
        .withColumn("net_ok", F.col("net") >= 0)
        .withColumn("surplus_ok", F.col("surplus") > 0))


def ledger_rollup(ledger: DataFrame) -> DataFrame:
    """One pass over the ledger, aggregated two ways with GROUPING SETS.

    Each row contributes an outgoing leg (its account) and an incoming leg
    (its destination). Rows grouped by (user_id, day) carry income, expense
    and the recurring yearly sums, counted on outgoing legs only; rows
    grouped by (user_id, name) carry the net flow of the name and the
    transfers received by it. ``by_day`` tells the two apart.
    """
    amt = F.col("amount")
    legs = ledger.select(
        "user_id", day_of().alias("day"), "kind", "amount", "recurring", "frequency",
        F.inline(F.array(F.struct(F.lit(True).alias("out"), F.col("account").alias("name")),
                         F.struct(F.lit(False).alias("out"), F.col("destination").alias("name")))))
    out, incoming = F.col("out"), ~F.col("out")
    yearly = monthly_scaled()
    flow = (F.when(out & is_income(), amt).when(out & (is_expense() | is_transfer()), -amt)
            .when(incoming & is_transfer(), amt))
    return (legs.groupingSets([["user_id", "day"], ["user_id", "name"]], "user_id", "day", "name").agg(
        F.sum(F.when(out & is_income(), amt)).alias("income"),
        F.sum(F.when(out & is_expense(), amt)).alias("expense"),
        F.sum(F.when(out & F.col("recurring") & is_income(), yearly)).alias("y_in"),
        F.sum(F.when(out & F.col("recurring") & is_expense(), yearly)).alias("y_out"),
        F.sum(flow).alias("flow"),
        F.sum(F.when(incoming & is_transfer(), amt)).alias("transferred"),
        (F.grouping("name") == 1).alias("by_day")))


def dashboard_figures(households: DataFrame, accounts: DataFrame, goals: DataFrame, config: DataFrame,
                      rollup: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """(headlines, goals with recomputed contributions) from ``ledger_rollup``.

    Headlines: kpi figures plus account count, total balance and goal count
    per household. Both outputs read the rollup; materialize it first so the
    ledger is scanned once.
    """
    days = rollup.where("by_day").select("user_id", "day", "income", "expense", "y_in", "y_out")
    names = rollup.where(~F.col("by_day") & F.col("name").isNotNull()).select("user_id", "name", "flow", "transferred")
    settings = budget_settings(households, config, as_of)
    periods = settings.select("user_id", "period_start", "period_end")
    totals = days.join(periods, "user_id", "left").groupBy("user_id").agg(
        F.sum("income").alias("income"), F.sum("expense").alias("expense"),
        F.sum("y_in").alias("y_in"), F.sum("y_out").alias("y_out"),
        F.sum(F.when(in_period(), F.col("expense"))).alias("spent"))
    bal = (tenant_accounts(households, accounts).join(names, ["user_id", "name"], "left")
           .groupBy("user_id").agg(
               F.count(F.lit(1)).alias("accounts"),
               F.sum(F.col("opening_balance") + F.coalesce("flow", zero_money())).alias("total_balance")))
    goal_n = goals.groupBy("user_id").agg(F.count(F.lit(1)).alias("goals"))
    inc = money(F.coalesce("income", zero_money()))
    exp = money(F.coalesce("expense", zero_money()))
    y_in = F.coalesce("y_in", zero_money())
    y_out = F.coalesce("y_out", zero_money())
    headlines = (settings.join(totals, "user_id", "left").join(bal, "user_id", "left").join(goal_n, "user_id", "left")
                 .select("user_id", inc.alias("income"), exp.alias("expense"), money(inc - exp).alias("net"),
                         per_month(y_in - y_out).alias("surplus"), *figure_columns(as_of),
                         F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
                         money(F.coalesce("total_balance", zero_money())).alias("total_balance"),
                         F.coalesce("goals", F.lit(0)).cast("long").alias("goals")))
    refreshed = (goals.join(names.select("user_id", "name", "transferred"), ["user_id", "name"], "left")
                 .select("user_id", "name", money(F.coalesce("target_amount", F.lit(0))).alias("target_amount"),
                         money(F.coalesce("transferred", zero_money())).alias("contributed"), "target_date"))
    return headlines, refreshed
