"""Income, expense and cash-flow reports over the cleaned ledger.

Every report is a partial + final hash aggregate keyed on user_id first, so a
household that owns a large share of the ledger is combined map-side before
the shuffle. Windows run over the aggregated rows (one per day or category),
never over raw ledger rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.columns import (
    day_of, in_day_range, is_expense, is_income, money, monthly_scaled, per_month,
    safe_ratio_pct, signed_sum, zero_money,
)
from hearthbook.schemas import EXPENSE, INCOME, WEEKDAY_LABELS


def net_balance(households: DataFrame, ledger: DataFrame) -> DataFrame:
    """Total income, expense and net per household over all dates (zeros when none)."""
    sums = ledger.groupBy("user_id").agg(signed_sum(INCOME).alias("income"),
                                         signed_sum(EXPENSE).alias("expense"))
    return (households.select("user_id").join(sums, "user_id", "left")
            .select("user_id", money(F.coalesce("income", zero_money())).alias("income"),
                    money(F.coalesce("expense", zero_money())).alias("expense"))
            .withColumn("net", money(F.col("income") - F.col("expense"))))


def monthly_equivalents(ledger: DataFrame) -> DataFrame:
    """Recurring rows with amount x payments a year / 12."""
    return (ledger.where(F.col("recurring"))
            .select("txn_id", "user_id", "kind", "category", "frequency", money("amount").alias("amount"),
                    per_month(monthly_scaled()).alias("monthly_amount")))


def fixed_surplus(households: DataFrame, ledger: DataFrame) -> DataFrame:
    """Monthly recurring income and expense per household, summed exactly and
    divided by 12 once."""
    rec = ledger.where(F.col("recurring")).withColumn("yearly", monthly_scaled())
    sums = rec.groupBy("user_id").agg(
        F.sum(F.when(is_income(), F.col("yearly"))).alias("y_in"),
        F.sum(F.when(is_expense(), F.col("yearly"))).alias("y_out"))
    y_in = F.coalesce("y_in", zero_money())
    y_out = F.coalesce("y_out", zero_money())
    return (households.select("user_id").join(sums, "user_id", "left")
            .select("user_id", per_month(y_in).alias("monthly_income"),
                    per_month(y_out).alias("monthly_expense"),
                    per_month(y_in - y_out).alias("surplus")))


def recurring_commitments_by_category(ledger: DataFrame) -> DataFrame:
    """Monthly recurring amounts per household, kind and category."""
    rec = ledger.where(F.col("recurring") & (is_income() | is_expense()))
    return (rec.groupBy("user_id", "kind", "category")
            .agg(F.sum(monthly_scaled()).alias("y"), F.count(F.lit(1)).alias("rows"))
            .select("user_id", "kind", "category", per_month(F.col("y")).alias("monthly"), "rows"))


def weekday_pattern(ledger: DataFrame) -> DataFrame:
    """Mean expense per expense row for each weekday, Monday = 1."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    by_day = (ledger.where(is_expense())
              .groupBy("user_id", (F.weekday(day_of()) + 1).alias("weekday_no"))
              .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n")))
    return by_day.select("user_id", F.col("weekday_no").cast("int").alias("weekday_no"),
                         F.element_at(labels, F.col("weekday_no")).alias("label"),
                         (F.col("total").cast("double") / F.col("n")).alias("mean_expense"))


def daily_cash_flow(ledger: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Income, expense and net per household and day with income or expense rows."""
    rows = ledger.where((is_income() | is_expense()) & in_day_range(start, end))
    return (rows.groupBy("user_id", day_of().alias("day"))
            .agg(signed_sum(INCOME).alias("income"), signed_sum(EXPENSE).alias("expense"))
            .withColumn("net", money(F.col("income") - F.col("expense"))))


def cumulative_balance(daily: DataFrame) -> DataFrame:
    """Running total of daily net from 0, per household in day order.

    The window runs over one row per household-day, which is bounded by the
    calendar rather than by the number of ledger rows.
    """
    w = (Window.partitionBy("user_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("user_id", "day", "net", money(F.sum("net").over(w)).alias("cumulative"))


def monthly_cash_flow(ledger: DataFrame) -> DataFrame:
    """Income, expense and net per household and calendar month."""
    rows = ledger.where(is_income() | is_expense())
    return (rows.groupBy("user_id", F.trunc(day_of(), "month").alias("month"))
            .agg(signed_sum(INCOME).alias("income"), signed_sum(EXPENSE).alias("expense"))
            .withColumn("net", money(F.col("income") - F.col("expense"))))


def monthly_category_spend(ledger: DataFrame) -> DataFrame:
    """Expense total and row count per household, month and category."""
    rows = ledger.where(is_expense() & F.col("category").isNotNull())
    return (rows.groupBy("user_id", F.trunc(day_of(), "month").alias("month"), "category")
            .agg(money(F.sum("amount")).alias("total"), F.count(F.lit(1)).alias("rows")))


def _category_totals(ledger: DataFrame, kind: str, start, end) -> DataFrame:
    rows = ledger.where((F.col("kind") == kind) & F.col("category").isNotNull() & in_day_range(start, end))
    return rows.groupBy("user_id", "category").agg(money(F.sum("amount")).alias("total"))


def category_distribution(ledger: DataFrame, kind: str, start: dt.date | None = None,
                          end: dt.date | None = None) -> DataFrame:
    """Total and percent share per category of one kind; null share when the
    household's total is 0. The household total is a window over category
    rows only."""
    totals = _category_totals(ledger, kind, start, end)
    base = F.sum("total").over(Window.partitionBy("user_id"))
    return totals.select("user_id", "category", "total", safe_ratio_pct(F.col("total"), base).alias("share"))


def expense_distribution(ledger: DataFrame, start=None, end=None) -> DataFrame:
    return category_distribution(ledger, EXPENSE, start, end)


def income_distribution(ledger: DataFrame, start=None, end=None) -> DataFrame:
    return category_distribution(ledger, INCOME, start, end)


def top_expense_categories(ledger: DataFrame, k: int = 5, start=None, end=None) -> DataFrame:
    """The k largest expense categories per household; ties go to the name
    that sorts first."""
    totals = _category_totals(ledger, EXPENSE, start, end)
    w = Window.partitionBy("user_id").orderBy(F.col("total").desc(), F.col("category").asc())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("user_id", "rank", "category", "total"))


def member_expense_breakdown(ledger: DataFrame, start=None, end=None) -> DataFrame:
    """Expense total and row count per household, member and category."""
    rows = ledger.where(is_expense() & F.col("category").isNotNull() & in_day_range(start, end))
    return (rows.groupBy("user_id", "member", "category")
            .agg(money(F.sum("amount")).alias("total"), F.count(F.lit(1)).alias("count")))


def category_spend_trend(ledger: DataFrame) -> DataFrame:
    """Each month's expense per category next to the previous calendar month's.

    The previous month is found with an equi-join on (household, category,
    month), so a month without spending counts as 0 and no window has to
    hold a category's whole history.
    """
    spend = monthly_category_spend(ledger).select("user_id", "month", "category", "total")
    before = spend.select("user_id", "category", F.add_months("month", 1).alias("month"),
                          F.col("total").alias("previous"))
    joined = spend.join(before, ["user_id", "category", "month"], "left")
    previous = F.coalesce("previous", zero_money())
    return joined.select(
        "user_id", "month", "category", "total", money(previous).alias("previous_total"),
        money(F.col("total") - previous).alias("change"),
        safe_ratio_pct(F.col("total") - previous, previous).alias("change_pct"))


def monthly_savings_rate(ledger: DataFrame) -> DataFrame:
    """Income, expense, savings and savings rate per household and month."""
    months = monthly_cash_flow(ledger)
    return months.select("user_id", "month", "income", "expense", F.col("net").alias("savings"),
                         safe_ratio_pct(F.col("net"), F.col("income")).alias("savings_rate"))


def member_balance_share(ledger: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Income and expense per household and member value with their percent of
    the household's; a share is null when that total is 0. Null and N/A are
    members of their own."""
    sums = (ledger.where((is_income() | is_expense()) & in_day_range(start, end)).groupBy("user_id", "member")
            .agg(signed_sum(INCOME).alias("income"), signed_sum(EXPENSE).alias("expense")))
    household = Window.partitionBy("user_id")
    return sums.select("*", safe_ratio_pct(F.col("income"), F.sum("income").over(household)).alias("income_share"),
                       safe_ratio_pct(F.col("expense"), F.sum("expense").over(household)).alias("expense_share"))
