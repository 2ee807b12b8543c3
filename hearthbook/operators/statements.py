"""Account balances at the end of past months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.columns import day_of, money, zero_money
from hearthbook.operators.balances import account_flows
from hearthbook.operators.defaults import tenant_accounts


def month_end_balances(households: DataFrame, accounts: DataFrame, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Balance of every account row at the end of each month from the household's
    first ledger month to the last month that ended before ``as_of``.

    A back-dated row counts from its own month on, and months without movement
    carry the balance forward. The ledger is summed per name and month
    first; running totals then cover one row per account and month.
    """
    last = dt.date(as_of.year, as_of.month, 1) - dt.timedelta(days=1)
    dated = ledger.where(day_of() <= F.lit(last)).withColumn("month_end", F.last_day(day_of()))
    first = dated.groupBy("user_id").agg(F.min("month_end").alias("first"))
    every_month = F.sequence(F.trunc("first", "month"), F.lit(last.replace(day=1)), F.expr("interval 1 month"))
    months = first.select("user_id", F.explode(F.transform(every_month, F.last_day)).alias("month_end"))
    acc = tenant_accounts(households, accounts)
    so_far = Window.partitionBy("user_id", "name").orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = ["user_id", "name", "month_end"]
    totals = (acc.select("user_id", "name").distinct().join(months, "user_id")
              .join(account_flows(dated, "month_end"), keys, "left")
              .select(*keys, F.coalesce(F.sum("flow").over(so_far), zero_money()).alias("moved")))
    return (acc.join(totals, ["user_id", "name"])
            .select("user_id", "month_end", "name", "account_type", money(F.col("opening_balance") + F.col("moved")).alias("balance")))
