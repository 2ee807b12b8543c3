"""Period budget, category limits and their comparison with spending.

Expenses are first summed per (household, day) or (household, category,
day) so the range condition of a household's period is applied to at most
one row per day, not to every ledger row of a busy household.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.columns import day_of, is_expense, money, zero_money
from hearthbook.operators.defaults import category_rows
from hearthbook.operators.settings import budget_settings, category_limits
from hearthbook.schemas import EXPENSE


def daily_expense(ledger: DataFrame, *keys: str) -> DataFrame:
    return (ledger.where(is_expense())
            .groupBy("user_id", *keys, day_of().alias("day"))
            .agg(F.sum("amount").alias("spent")))


def in_period() -> F.Column:
    return F.col("day").between(F.col("period_start"), F.col("period_end"))


def figure_columns(as_of: dt.date) -> list[F.Column]:
    """remaining, days_left and daily from the columns period_start,
    period_end, budget_amount and spent of the same row.

    remaining = amount - spend; days left is 0 after the period, its whole
    length before it, else end - as_of + 1; a negative amount makes all
    three 0.
    """
    as_of_c = F.lit(as_of).cast("date")
    start, end, amount = F.col("period_start"), F.col("period_end"), F.col("budget_amount")
    remaining = money(amount - F.coalesce("spent", zero_money()))
    days_left = (F.when(as_of_c > end, F.lit(0))
                 .when(as_of_c < start, F.datediff(end, start) + 1)
                 .otherwise(F.datediff(end, as_of_c) + 1))
    negative = amount < 0
    return [F.when(negative, zero_money()).otherwise(remaining).alias("remaining"),
            F.when(negative, F.lit(0)).otherwise(days_left).cast("int").alias("days_left"),
            F.when(negative | (days_left == 0), F.lit(0.0))
            .otherwise(remaining.cast("double") / days_left).alias("daily")]


def budget_figures(settings: DataFrame, day_spend: DataFrame, as_of: dt.date) -> DataFrame:
    """Budget figures per household from its settings row and per-day expense
    rows (user_id, day, spent).

    Settings hold one row per household, so each household's day rows are
    attached with an equi-join on user_id and summed when inside the period:
    no range join, no fan-out, and each input is read once.
    """
    keys = ["user_id", "period_start", "period_end", "budget_amount"]
    per_user = (settings.select(*keys).join(day_spend, "user_id", "left")
                .groupBy(*keys).agg(F.sum(F.when(in_period(), F.col("spent"))).alias("spent")))
    return per_user.select("user_id", *figure_columns(as_of))


def daily_budget(households: DataFrame, config: DataFrame, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Remaining budget, days left and daily allowance per household as of a day."""
    return budget_figures(budget_settings(households, config, as_of), daily_expense(ledger), as_of)


def category_day_spend(ledger: DataFrame) -> DataFrame:
    """Expense per (household, category, day), categories present only."""
    return daily_expense(ledger.where(F.col("category").isNotNull()), "category")


def limits_vs_spend(households: DataFrame, config: DataFrame, cat_days: DataFrame,
                    as_of: dt.date) -> DataFrame:
    """Each positive limit with the spend of its category inside the
    household's period, from per-day category spend rows."""
    settings = budget_settings(households, config, as_of).select("user_id", "period_start", "period_end")
    limits = (category_limits(config).where(F.col("budget_limit") > 0)
              .join(settings, "user_id"))
    out = (limits.join(cat_days, ["user_id", "category"], "left")
           .groupBy("user_id", "category", "budget_limit")
           .agg(F.sum(F.when(in_period(), F.col("spent"))).alias("spent"))
           .select("user_id", "category", money("budget_limit").alias("budget_limit"),
                   money(F.coalesce("spent", zero_money())).alias("spent")))
    return out.select(
        "*", (F.col("spent").cast("double") / F.col("budget_limit").cast("double") * 100.0).alias("percent"),
        (F.col("spent") > F.col("budget_limit")).alias("exceeded"))


def budget_vs_actual(households: DataFrame, config: DataFrame, ledger: DataFrame,
                     as_of: dt.date) -> DataFrame:
    """Period spend against each positive category limit."""
    return limits_vs_spend(households, config, category_day_spend(ledger), as_of)


def alerts_from(comparison: DataFrame) -> DataFrame:
    return (comparison.where("exceeded")
            .select("user_id", "category", "budget_limit", "spent",
                    money(F.col("spent") - F.col("budget_limit")).alias("over")))


def budget_alerts(households: DataFrame, config: DataFrame, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Limits exceeded in the current period, with the overspend."""
    return alerts_from(budget_vs_actual(households, config, ledger, as_of))


def budget_sheet(households: DataFrame, categories: DataFrame, config: DataFrame) -> DataFrame:
    """Each expense category of a household with its limit, or 0."""
    expense = (category_rows(households, categories).where(F.col("kind") == EXPENSE)
               .select("user_id", F.col("name").alias("category")).distinct())
    limits = category_limits(config)
    return expense.join(limits, ["user_id", "category"], "left").select(
        "user_id", "category", money(F.coalesce("budget_limit", zero_money())).alias("budget_limit"))



def budget_pace(households: DataFrame, config: DataFrame, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Spending so far in the budget period against a straight-line pace.

    elapsed_days = days of the period up to and including as_of (0 before it,
    the whole length after it); spent_to_date sums expenses from the start to
    the earlier of as_of and the end; expected_to_date = amount x elapsed /
    length (null for an empty or reversed period); over_pace is true when
    spending is above that line.
    """
    settings = budget_settings(households, config, as_of)
    as_of_c = F.lit(as_of).cast("date")
    keys = ["user_id", "period_start", "period_end", "budget_amount"]
    to_date = F.col("day").between(F.col("period_start"), F.least(F.col("period_end"), as_of_c))
    spent = (settings.select(*keys).join(daily_expense(ledger), "user_id", "left")
             .groupBy(*keys).agg(F.sum(F.when(to_date, F.col("spent"))).alias("spent")))
    length = F.datediff("period_end", "period_start") + 1
    elapsed = F.least(F.greatest(F.datediff(as_of_c, F.col("period_start")) + 1, F.lit(0)), F.greatest(length, F.lit(0)))
    expected = F.when(length > 0, F.col("budget_amount").cast("double") * elapsed / length)
    spent_c = money(F.coalesce("spent", zero_money()))
    return spent.select(*keys, elapsed.cast("int").alias("elapsed_days"), spent_c.alias("spent_to_date"),
                        expected.alias("expected_to_date"),
                        (spent_c.cast("double") > expected).alias("over_pace"))
