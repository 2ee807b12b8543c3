"""Setup-wizard submissions seed households that have nothing stored yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.columns import trimmed
from hearthbook.operators.defaults import default_category_rows, unconfigured_tenants
from hearthbook.schemas import (
    DEFAULT_ACCOUNT, INCOME, LIMITS_KEY,
    MONEY_OUT, NONE_MARK, SETUP_ACCOUNT_TYPE, SETUP_DEFAULT_FREQUENCY, SETUP_DEFAULT_MEMBER,
    SETUP_FREQUENCIES, SETUP_INCOME_CATEGORY, SETUP_INCOME_DESCRIPTION,
)


def setup_decisions(signups: DataFrame, households: DataFrame, accounts: DataFrame,
                    transactions: DataFrame) -> DataFrame:
    """The earliest submission of each household with nothing stored, checked.

    Rejected when income < 0.01, the frequency is not offered (null means
    Quincenal), the opening balance is negative, the goal target < 1 or the
    goal is due in less than a day. Accepted submissions get members (trimmed
    non-blank lines, or Titular Principal, sorted), the income member (kept
    when listed, else the first one typed) and the goal date.
    """
    fresh = unconfigured_tenants(households, accounts, transactions)
    cols = [c for c in signups.columns if c != "user_id"]
    s = (signups.join(fresh, "user_id", "left_semi").groupBy("user_id")
         .agg(F.min_by(F.struct(*cols), F.struct("submitted_at", "signup_id")).alias("s"))
         .select("user_id", "s.*"))
    freq = F.coalesce(F.col("income_frequency"), F.lit(SETUP_DEFAULT_FREQUENCY))
    bad = ((F.col("income_amount") < 0.01) | ~freq.isin(SETUP_FREQUENCIES) | (F.col("opening_balance") < 0)
           | (F.col("goal_target") < 1) | (F.col("goal_days") < 1))
    typed = F.filter(F.transform(F.split(F.coalesce("members_text", F.lit("")), "\n"), lambda x: trimmed(x)),
                     lambda x: x != "")
    typed = F.when(F.size(typed) > 0, typed).otherwise(F.array(F.lit(SETUP_DEFAULT_MEMBER)))
    accepted = ~F.coalesce(bad, F.lit(True))
    return s.select(
        "signup_id", "user_id", "submitted_at", "income_amount", "account_name", "opening_balance",
        "goal_name", "goal_target", freq.alias("frequency"),
        accepted.alias("accepted"),
        F.when(accepted, F.array_sort(typed)).alias("members"),
        F.when(accepted, F.when(F.array_contains(typed, F.col("income_member")), F.col("income_member"))
               .otherwise(F.element_at(typed, 1))).alias("income_member"),
        F.when(accepted, F.date_add(F.to_date("submitted_at"), F.col("goal_days"))).alias("goal_date"))


def setup_tables(decisions: DataFrame) -> dict[str, DataFrame]:
    """Rows to store for the accepted submissions, one frame per table."""
    ok = decisions.where("accepted")
    name, kind, opening = DEFAULT_ACCOUNT
    members = ok.select("user_id", F.explode("members").alias("name"))
    accounts = ok.select("user_id", F.inline(F.array(
        F.struct(F.lit(name).alias("name"), F.lit(kind).alias("account_type"),
                 F.lit(opening).cast(MONEY_OUT).alias("opening_balance")),
        F.struct(F.col("account_name").alias("name"), F.lit(SETUP_ACCOUNT_TYPE).alias("account_type"),
                 F.col("opening_balance").cast(MONEY_OUT).alias("opening_balance")))))
    income = ok.select(
        F.lit(1).cast("long").alias("txn_id"), "user_id", F.col("submitted_at").alias("ts"),
        F.lit(INCOME).alias("kind"), F.lit(SETUP_INCOME_CATEGORY).alias("category"),
        F.col("account_name").alias("account"), F.col("income_amount").cast(MONEY_OUT).alias("amount"),
        F.lit(SETUP_INCOME_DESCRIPTION).alias("description"), F.col("income_member").alias("member"),
        F.lit(NONE_MARK).alias("destination"), F.lit(True).alias("recurring"), "frequency")
    goals = ok.select("user_id", F.col("goal_name").alias("name"),
                      F.col("goal_target").cast(MONEY_OUT).alias("target_amount"),
                      F.lit(0).cast(MONEY_OUT).alias("contributed"), F.col("goal_date").alias("target_date"))
    categories = ok.select("user_id", F.inline(default_category_rows()))
    config = ok.select("user_id", F.lit(LIMITS_KEY).alias("key"), F.lit("{}").alias("value"))
    return {"members": members, "accounts": accounts, "transactions": income, "goals": goals,
            "categories": categories, "config": config}
