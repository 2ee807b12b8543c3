"""A household's spending beside that of all others."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.columns import amount_or_zero, day_of, is_expense, money

# Totals are whole cents, so a band of this width holds at most 100,000 different ones.
BAND = 1000


def spending_benchmark(transactions: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                       min_households: int = 5) -> DataFrame:
    """Per household and category: its total, the median of all households taking part and the
    percent of them with a smaller total.

    Categories with fewer than ``min_households`` are left out, so that no single
    household's figures show through. Ranks come from the number of households
    per different total, added up in bands of totals, so no task sorts all
    households of a common category.
    """
    counted = transactions.where(F.col("ts").isNotNull() & is_expense() & F.col("category").isNotNull())
    if start:
        counted = counted.where(day_of() >= F.lit(start))
    if end:
        counted = counted.where(day_of() <= F.lit(end))
    totals = counted.groupBy("user_id", "category").agg(money(F.sum(amount_or_zero())).alias("total"))
    spread = (totals.groupBy("category", "total").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("band", F.floor(F.col("total") / BAND)))
    lower = Window.partitionBy("category").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = (spread.groupBy("category", "band").agg(F.sum("n").alias("in_band"))
             .withColumns({"under_band": F.coalesce(F.sum("in_band").over(lower), F.lit(0)),
                           "households": F.sum("in_band").over(Window.partitionBy("category"))})
             .where(F.col("households") >= min_households).drop("in_band"))
    inside = Window.partitionBy("category", "band").orderBy("total").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (spread.withColumn("under", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(bands, ["category", "band"])
              .withColumn("under", F.col("under") + F.col("under_band")))

    def at(rank: F.Column) -> F.Column:
        return F.max(F.when((F.col("under") < rank) & (rank <= F.col("under") + F.col("n")), F.col("total")))

    middle = ranked.groupBy("category").agg(at(F.floor((F.col("households") + 1) / 2)).alias("low"),
                                            at(F.floor((F.col("households") + 2) / 2)).alias("high"))
    return (totals.join(ranked.select("category", "total", "under", "households"), ["category", "total"]).join(middle, "category")
            .select("user_id", "category", "total", "households",
                    ((F.col("low") + F.col("high")).cast("double") / 2).alias("median"),
                    (100 * F.col("under") / F.col("households")).cast("double").alias("below")))
