"""Expected expense per category and month, learned from the months before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.columns import amount_or_zero, is_expense, money, zero_money

# Months with expenses, counted back from the forecast month, that a forecast is learned from.
HISTORY = 12


def expense_forecast(transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """Forecast and actual expense of each household and category, by month up to that of ``as_of``.

    A month has a forecast if each of the three months before it has expenses
    in the category: the middle one (the lower of two) of up to ``HISTORY`` earlier monthly sums, or 0 if that is
    negative. A few unusual months so leave the forecast alone. The month of ``as_of`` isn't
    over and has no actual. Windows run over monthly sums, not ledger rows.
    """
    last = F.lit(as_of.year * 12 + as_of.month - 1)
    number = F.year("ts") * 12 + F.month("ts") - 1
    months = (transactions.where(F.col("ts").isNotNull() & is_expense() & F.col("category").isNotNull())
              .groupBy("user_id", "category", number.alias("at")).agg(money(F.sum(amount_or_zero())).alias("spent")))
    order = Window.partitionBy("user_id", "category").orderBy("at")
    recent = F.sort_array(F.collect_list("spent").over(order.rowsBetween(1 - HISTORY, 0)))
    following = F.when(F.lead("at").over(order) == F.col("at") + 1, F.lead("spent").over(order))
    middle = F.element_at("recent", F.floor((F.size("recent") + 1) / 2).cast("int"))
    month = F.col("at") + 1
    return (months.withColumns({"recent": recent, "third": F.lag("at", 2).over(order), "following": following})
            .where((F.col("third") == F.col("at") - 2) & (month <= last))
            .select("user_id", "category", F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).alias("month"),
                    money(F.greatest(middle, zero_money())).alias("forecast"),
                    F.when(month < last, F.coalesce("following", zero_money())).alias("actual")))
