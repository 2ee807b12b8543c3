"""Savings goals: contributions recomputed from the ledger, status and risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.columns import is_transfer, money, zero_money


def transfers_in(ledger: DataFrame) -> DataFrame:
    """Total transferred to each destination name, per household."""
    return (ledger.where(is_transfer() & F.col("destination").isNotNull())
            .groupBy("user_id", F.col("destination").alias("name"))
            .agg(F.sum("amount").alias("transferred")))


def goal_progress(goals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every goal row with ``contributed`` recomputed as the sum of transfers to
    its exact name; the stored value is ignored."""
    return with_contributions(goals, transfers_in(ledger))


def with_contributions(goals: DataFrame, transfers: DataFrame) -> DataFrame:
    """Every goal row with the total of ``transfers`` (user_id, name, transferred) to it."""
    return (goals.join(transfers, ["user_id", "name"], "left")
            .select("user_id", "name",
                    money(F.coalesce("target_amount", F.lit(0))).alias("target_amount"),
                    money(F.coalesce("transferred", zero_money())).alias("contributed"),
                    "target_date"))


def goal_status(goals: DataFrame, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Percent of target (0 for a zero target), capped percent, days left
    (floored at 0, 0 without a date) and gap (a target <= 0 counts as 1)."""
    p = goal_progress(goals, ledger)
    target, got = F.col("target_amount"), F.col("contributed")
    percent = F.when(target == 0, F.lit(0.0)).otherwise(got.cast("double") / target.cast("double") * 100.0)
    days = F.greatest(F.datediff(F.col("target_date"), F.lit(as_of).cast("date")), F.lit(0))
    return p.select(
        "user_id", "name", "contributed", "target_amount",
        percent.alias("percent"),
        F.least(percent, F.lit(100.0)).alias("percent_capped"),
        F.coalesce(days, F.lit(0)).cast("int").alias("days_left"),
        money(got - F.when(target <= 0, F.lit(1)).otherwise(target)).alias("gap"))


def goals_at_risk(goals: DataFrame, ledger: DataFrame, as_of: dt.date, horizon_days: int = 30) -> DataFrame:
    """Unreached goals due between as_of and as_of + horizon_days."""
    p = goal_progress(goals, ledger)
    as_of_c = F.lit(as_of).cast("date")
    due = F.col("target_date").between(as_of_c, F.date_add(as_of_c, horizon_days))
    return (p.where(F.col("target_date").isNotNull() & due & (F.col("target_amount") > 0)
                    & (F.col("contributed") < F.col("target_amount")))
            .select("user_id", "name", "target_date", "target_amount", "contributed",
                    money(F.col("target_amount") - F.col("contributed")).alias("missing"),
                    F.datediff("target_date", as_of_c).cast("int").alias("days_left")))


def goal_contribution_drift(goals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Goal rows whose stored contributed differs from the ledger's figure."""
    joined = goals.join(transfers_in(ledger), ["user_id", "name"], "left").select(
        "user_id", "name",
        money(F.coalesce("contributed", F.lit(0))).alias("stored"),
        money(F.coalesce("transferred", zero_money())).alias("recomputed"))
    return (joined.where(F.col("stored") != F.col("recomputed"))
            .withColumn("drift", money(F.col("stored") - F.col("recomputed"))))
