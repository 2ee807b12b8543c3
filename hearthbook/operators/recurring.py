"""Due dates of recurring ledger rows and the balance they lead to.

Due dates start on the day of the row and go on by its frequency. Months
count from the first date, so a bill of 31 January is due on the last day of
February and again on 31 March.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.columns import day_of, in_day_range, is_expense, is_income, money, signed_sum
from hearthbook.operators.balances import account_balances
from hearthbook.operators.defaults import tenant_accounts
from hearthbook.schemas import EXPENSE, HALF_MONTHLY, INCOME, MONTHS_BETWEEN_PAYMENTS, WEEKLY


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _months_between_payments(frequency: Column) -> Column:
    steps = F.create_map(*[F.lit(x) for pair in MONTHS_BETWEEN_PAYMENTS.items() for x in pair])
    return F.try_element_at(steps, frequency)


def due_dates(first: Column, frequency: Column, start: Column, end: Column) -> Column:
    """All due dates from ``start`` to ``end`` (both included) of a row dated
    ``first``, as an array; null for a frequency without due dates."""
    since = F.greatest(first, start)
    weeks = F.sequence(F.floor(F.datediff(since, first) / 7).cast("int"),
                       F.floor(F.datediff(end, first) / 7).cast("int") + 1)
    weekly = F.transform(weeks, lambda n: F.date_add(first, n * 7))
    step = _months_between_payments(frequency)
    # One payment earlier than the month of ``since``: its second half may still be due.
    steps = F.sequence(F.floor((_month_number(since) - _month_number(first)) / step).cast("int") - 1,
                       F.floor((_month_number(end) - _month_number(first)) / step).cast("int") + 1)
    monthly = F.transform(F.filter(steps, lambda n: n >= 0),
                          lambda n: F.add_months(first, (n * step).cast("int")))
    halves = F.concat(monthly, F.transform(monthly, lambda day: F.date_add(day, 15)))
    dates = (F.when(frequency == WEEKLY, weekly).when(frequency == HALF_MONTHLY, halves)
             .when(step.isNotNull(), monthly))
    return F.filter(dates, lambda day: day.between(since, end))


def recurring_calendar(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Every recurring row with its first due date on or after ``as_of``."""
    today, first = F.lit(as_of).cast("date"), day_of()
    # The next payment is never further away than one step between payments.
    horizon = F.add_months(F.greatest(first, today), F.coalesce(_months_between_payments(F.col("frequency")), F.lit(1)))
    return (ledger.where("recurring")
            .select("txn_id", "user_id", "kind", "category", "account", "description", money("amount").alias("amount"),
                    "frequency", F.array_min(due_dates(first, F.col("frequency"), today, horizon)).alias("next_due")))


def cash_forecast(households: DataFrame, accounts: DataFrame, ledger: DataFrame, as_of: dt.date,
                  days: int = 90) -> DataFrame:
    """Total balance of each household on every day of the next ``days`` on
    which recurring income or expense is due.

    Rows equal in kind, category, account, member, description and frequency
    are one commitment; its latest row gives the amount and the due dates. Only
    rows up to ``as_of`` and commitments on registered accounts count.
    """
    past = ledger.where(in_day_range(end=as_of))
    registered = tenant_accounts(households, accounts).select("user_id", F.col("name").alias("account")).distinct()
    commitments = (past.where(F.col("recurring") & (is_income() | is_expense()))
                   .groupBy("user_id", "kind", "category", "account", "member", "description", "frequency")
                   .agg(F.max_by(F.struct("ts", "amount"), F.struct("ts", "txn_id")).alias("last"))
                   .join(registered, ["user_id", "account"], "left_semi"))
    today = F.lit(as_of).cast("date")
    due = commitments.select(
        "user_id", "kind", F.col("last.amount").alias("amount"),
        F.explode(due_dates(F.to_date("last.ts"), F.col("frequency"), F.date_add(today, 1), F.date_add(today, days)))
        .alias("day"))
    by_day = due.groupBy("user_id", "day").agg(signed_sum(INCOME).alias("income"), signed_sum(EXPENSE).alias("expense"))
    now = account_balances(households, accounts, past).groupBy("user_id").agg(F.sum("balance").alias("now"))
    so_far = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (by_day.withColumn("moved", F.sum(F.col("income") - F.col("expense")).over(so_far)).join(now, "user_id")
            .select("user_id", "day", "income", "expense", money(F.col("now") + F.col("moved")).alias("balance")))
