"""The dashboard's charts over each household's own default date window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.columns import day_of, is_expense, is_income, money, safe_ratio_pct, zero_money

CATEGORY_SECTIONS = ["expense_category", "income_category"]


def _leg(section: str, label: Column, amount: Column) -> Column:
    return F.struct(F.lit(section).alias("section"), label.cast("string").alias("label"), amount.alias("amount"))


def period_dashboard(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Category shares and day series of every household as (section, label) rows.

    A household's window runs from its first day, or 30 days before ``as_of``
    if that is later, to its last day. Sections: expense_category and
    income_category (largest first, with percent shares), income_day,
    expense_day and balance_day (in day order, the last a running total from
    the start of the window). The ledger is read once and reduced to one row
    per household, day, kind and category before anything else.
    """
    household = Window.partitionBy("user_id")
    cells = (ledger.groupBy("user_id", day_of().alias("day"), "kind", "category").agg(F.sum("amount").alias("amount"))
             .withColumn("first", F.min("day").over(household)).withColumn("last", F.max("day").over(household)))
    start = F.greatest("first", F.date_sub(F.lit(as_of).cast("date"), 30))
    amount, day, category = F.col("amount"), F.col("day"), F.col("category")
    income = F.when(is_income(), amount).otherwise(zero_money())
    expense = F.when(is_expense(), amount).otherwise(zero_money())
    legs = F.array(_leg("expense_category", F.when(is_expense(), category), amount),
                   _leg("income_category", F.when(is_income(), category), amount),
                   _leg("income_day", day, income), _leg("expense_day", day, expense),
                   _leg("balance_day", day, income - expense))
    sums = (cells.where((is_income() | is_expense()) & day.between(start, F.col("last")))
            .select("user_id", F.inline(legs)).where(F.col("label").isNotNull())
            .groupBy("user_id", "section", "label").agg(F.sum("amount").alias("amount")))
    section = Window.partitionBy("user_id", "section")
    by_category = F.col("section").isin(CATEGORY_SECTIONS)
    ranked = section.orderBy(F.when(by_category, F.col("amount")).desc(), "label")
    so_far = section.orderBy("label").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sums.select(
        "user_id", "section", "label", F.row_number().over(ranked).cast("int").alias("position"),
        money(F.when(F.col("section") == "balance_day", F.sum("amount").over(so_far)).otherwise(amount)).alias("amount"),
        F.when(by_category, safe_ratio_pct(amount, F.sum("amount").over(section))).alias("share"))
