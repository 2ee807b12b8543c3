"""Decoding of per-household settings stored as JSON text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.schemas import (
    BUDGET_KEY, DEFAULT_BUDGET_AMOUNT, DEFAULT_BUDGET_DAYS, LIMITS_KEY, MONEY_OUT,
)

NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"
ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"


def config_values(config: DataFrame, key: str) -> DataFrame:
    """One stored value per household for ``key``.

    Stored rows that share (user_id, key) are exact copies, so a distinct on
    the value (a hash aggregate) leaves one row each.
    """
    return config.where(F.col("key") == key).select("user_id", "value").distinct()


def config_lookup(households: DataFrame, config: DataFrame, key: str, default: str | None) -> DataFrame:
    """The stored text for ``key`` per household, or ``default``; ``found`` says which."""
    values = config_values(config, key).withColumn("found", F.lit(True))
    return (households.select("user_id").join(values, "user_id", "left")
            .select("user_id", F.coalesce("value", F.lit(default).cast("string")).alias("value"),
                    F.coalesce("found", F.lit(False)).alias("found")))


def _is_number(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike(NUMBER_TYPES), F.lit(False))


def _json_date(doc: Column, field: str) -> Column:
    text = F.try_variant_get(doc, f"$.{field}", "string")
    return F.when(text.rlike(ISO_DAY), text.try_cast("date"))


def budget_settings(households: DataFrame, config: DataFrame, as_of: dt.date) -> DataFrame:
    """Budget period and amount per household.

    No row or JSON that is not an object gives as_of .. as_of + 15 and 1000
    (``is_default``). A missing, unreadable or impossible date resets both
    dates to that default period while the amount stays; a missing or
    non-numeric amount is 1000. Negative amounts and reversed periods stay.
    """
    doc = F.try_parse_json(F.col("value"))
    values = config_values(config, BUDGET_KEY).select(
        "user_id", doc.alias("doc"))
    is_object = F.coalesce(F.schema_of_variant(F.col("doc")).startswith("OBJECT"), F.lit(False))
    start, end = _json_date(F.col("doc"), "period_start"), _json_date(F.col("doc"), "period_end")
    amount_v = F.try_variant_get(F.col("doc"), "$.budget_amount", "variant")
    amount = F.when(_is_number(amount_v), F.try_variant_get(amount_v, "$", "decimal(38,2)"))
    as_of_c = F.lit(as_of).cast("date")
    default_end = F.date_add(as_of_c, DEFAULT_BUDGET_DAYS)
    both = start.isNotNull() & end.isNotNull()
    decoded = households.select("user_id").join(values, "user_id", "left").select(
        "user_id",
        F.when(is_object & both, start).otherwise(as_of_c).alias("period_start"),
        F.when(is_object & both, end).otherwise(default_end).alias("period_end"),
        F.when(is_object, F.coalesce(amount, F.lit(DEFAULT_BUDGET_AMOUNT).cast(MONEY_OUT)))
        .otherwise(F.lit(DEFAULT_BUDGET_AMOUNT).cast(MONEY_OUT)).cast(MONEY_OUT).alias("budget_amount"),
        (~is_object).alias("is_default"))
    return decoded


def category_limits(config: DataFrame) -> DataFrame:
    """One row per numeric entry of each household's stored limits object.

    Keys are kept exactly as written; non-numeric values are left out and a
    value that is not a JSON object gives no rows. Of a repeated key the last
    value counts.
    """
    parsed = (config_values(config, LIMITS_KEY)
              .select("user_id", F.from_json("value", "map<string, variant>", {"mode": "PERMISSIVE"}).alias("m"))
              .select("user_id", F.map_keys("m").alias("names"), F.map_values("m").alias("values")))
    last = F.size("names") - F.array_position(F.reverse("names"), F.col("category"))
    entries = (parsed.select("user_id", "names", "values", F.posexplode("names").alias("i", "category"))
               .where(F.col("i") == last)
               .select("user_id", "category", F.element_at("values", F.col("i") + 1).alias("v")))
    return (entries.where(_is_number(F.col("v")))
            .select("user_id", "category",
                    F.try_variant_get("v", "$", "decimal(38,2)").alias("budget_limit"))
            .where(F.col("budget_limit").isNotNull()))
