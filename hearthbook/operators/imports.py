"""Uploaded CSV ledger lines: validation, normalization and discovered names.

An uploads table holds one row per data line with every cell as raw text.
Redelivered lines (same upload and line number) are copies and count once;
dropping them is a hash aggregate, combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.columns import (
    null_token, parse_trimmed_amount, parse_trimmed_flag, parse_trimmed_time, trimmed,
)
from hearthbook.operators.defaults import category_rows, tenant_accounts
from hearthbook.schemas import (
    DEFAULT_ACCOUNT, DEFAULT_EXPENSE_CATEGORIES, DEFAULT_INCOME_CATEGORIES, EXPENSE, IMPORT_OPTIONAL,
    IMPORT_REQUIRED, IMPORTED_ACCOUNT_TYPE, INCOME, MONEY_OUT, NONE_MARK, ONE_OFF,
)

CELLS = IMPORT_REQUIRED + IMPORT_OPTIONAL
NORMALIZED_COLUMNS = ["upload_id", "line_no", "user_id", "ts", "kind", "category", "account", "amount",
                      "description", "member", "destination", "recurring", "frequency"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["upload_id", "line_no"])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line with its parsed fields and ``reason`` (null when valid)."""
    return classify_cells(distinct_lines(lines), ["upload_id", "line_no", "user_id", "mode", "uploaded_at"])


def classify_cells(lines: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` of every line with its parsed fields and ``reason`` (null when valid).

    Checks in order: bad_date, bad_amount, no_kind. Cells are tokenized and
    trimmed in one projection and parsed in the next, so each regular
    expression runs once per cell.
    """
    cells = lines.select(
        *keys,
        *[null_token(F.col(c)).alias(c) for c in CELLS])
    prepared = cells.select(
        "*", trimmed(F.col("fecha")).alias("_fecha"), trimmed(F.col("monto")).alias("_monto"),
        F.lower(trimmed(F.col("recurrente"))).alias("_flag"))
    parsed = prepared.select(
        "*", parse_trimmed_time(F.col("_fecha")).alias("_ts"), parse_trimmed_amount(F.col("_monto")).alias("_amount"))
    reason = (F.when(F.col("_ts").isNull(), F.lit("bad_date"))
              .when(F.col("_amount").isNull(), F.lit("bad_amount"))
              .when(F.col("tipo").isNull(), F.lit("no_kind")))
    return parsed.select(
        *keys,
        F.col("_ts").alias("ts"), F.col("tipo").alias("kind"), F.col("categoria").alias("category"),
        F.col("cuenta").alias("account"), F.col("_amount").cast(MONEY_OUT).alias("amount"),
        F.coalesce(F.col("descripcion"), F.lit("")).alias("description"),
        F.coalesce(F.col("miembro"), F.lit(NONE_MARK)).alias("member"),
        F.coalesce(F.col("destino"), F.lit(NONE_MARK)).alias("destination"),
        parse_trimmed_flag(F.col("recurrente"), F.col("_flag")).alias("recurring"),
        F.coalesce(F.col("frecuencia"), F.lit(ONE_OFF)).alias("frequency"),
        reason.alias("reason"))


def import_normalize(lines: DataFrame) -> DataFrame:
    """Valid lines as typed ledger rows."""
    return classify_lines(lines).where(F.col("reason").isNull()).select(*NORMALIZED_COLUMNS)


def import_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be imported, with the first failing check."""
    return (classify_lines(lines).where(F.col("reason").isNotNull())
            .select("upload_id", "line_no", "user_id", "reason"))


def _count_reason(reason: str | None) -> Column:
    cond = F.col("reason").isNull() if reason is None else (F.col("reason") == reason)
    return F.count_if(cond).cast("long")


def import_report(lines: DataFrame) -> DataFrame:
    """Per upload: distinct lines, valid lines and rejected lines by reason."""
    return classify_lines(lines).groupBy("upload_id").agg(
        F.max("user_id").alias("user_id"), F.max("mode").alias("mode"),
        F.count(F.lit(1)).alias("lines"), _count_reason(None).alias("valid_rows"),
        _count_reason("bad_date").alias("bad_date"), _count_reason("bad_amount").alias("bad_amount"),
        _count_reason("no_kind").alias("no_kind"))


def upload_header_check(lines: DataFrame) -> DataFrame:
    """Per upload, the columns absent from the file (null on every line).

    A column holding a missing-value token such as N/A is present.
    """
    present = lines.groupBy("upload_id").agg(
        F.max("user_id").alias("user_id"),
        *[F.bool_or(F.col(c).isNotNull()).alias(c) for c in CELLS])

    def absent(cols: list[str]) -> Column:
        return F.array_compact(F.array(*[F.when(~F.col(c), F.lit(c)) for c in cols]))

    return present.select("upload_id", "user_id", absent(IMPORT_REQUIRED).alias("missing_required"),
                          absent(IMPORT_OPTIONAL).alias("missing_optional")) \
        .withColumn("ok", F.size("missing_required") == 0)


# ------------------------------------------------------------- discovered names

def registered_accounts(batch_households: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account names per household, with the default cash account for
    households that store none."""
    return tenant_accounts(batch_households, accounts).select("user_id", "name")


def registered_categories(batch_households: DataFrame, categories: DataFrame) -> DataFrame:
    """(kind, name) per household, the default lists for households with none."""
    return category_rows(batch_households, categories)


def new_members(batch: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct member names of a batch that are not N/A and not registered."""
    used = batch.select("user_id", F.col("member").alias("name")).where(
        F.col("name").isNotNull() & (F.col("name") != NONE_MARK)).distinct()
    return used.join(members.select("user_id", "name"), ["user_id", "name"], "left_anti")


def new_accounts(batch: DataFrame, accounts: DataFrame, goals: DataFrame) -> DataFrame:
    """Source accounts and non-goal destinations of a batch that are not
    registered accounts; each becomes an imported account opening at 0.

    The default cash account counts as registered for households that store
    no account, which a per-household flag decides after the anti join.
    """
    dest = (batch.select("user_id", F.col("destination").alias("name"))
            .join(goals.select("user_id", "name"), ["user_id", "name"], "left_anti"))
    used = (batch.select("user_id", F.col("account").alias("name")).unionByName(dest)
            .where(F.col("name").isNotNull() & (F.col("name") != NONE_MARK)).distinct())
    has_acc = accounts.select("user_id").distinct().withColumn("_has_acc", F.lit(True))
    unknown = (used.join(accounts.select("user_id", "name"), ["user_id", "name"], "left_anti")
               .join(has_acc, "user_id", "left")
               .where(F.col("_has_acc").isNotNull() | (F.col("name") != DEFAULT_ACCOUNT[0])))
    return unknown.select("user_id", "name", F.lit(IMPORTED_ACCOUNT_TYPE).alias("account_type"),
                          F.lit(0).cast(MONEY_OUT).alias("opening_balance"))


def new_categories(batch: DataFrame, categories: DataFrame) -> DataFrame:
    """Income and expense categories of a batch not registered for their kind
    (the default lists count for households that store no category)."""
    used = (batch.where(F.col("kind").isin(INCOME, EXPENSE) & F.col("category").isNotNull()
                        & (F.col("category") != NONE_MARK))
            .select("user_id", "kind", F.col("category").alias("name")).distinct())
    has_cat = categories.select("user_id").distinct().withColumn("_has_cat", F.lit(True))
    in_defaults = (F.when(F.col("kind") == INCOME, F.col("name").isin(DEFAULT_INCOME_CATEGORIES))
                   .otherwise(F.col("name").isin(DEFAULT_EXPENSE_CATEGORIES)))
    return (used.join(categories.select("user_id", "kind", "name"), ["user_id", "kind", "name"], "left_anti")
            .join(has_cat, "user_id", "left")
            .where(F.col("_has_cat").isNotNull() | ~in_defaults)
            .select("user_id", "kind", "name"))


def metadata_additions(batch: DataFrame, members: DataFrame, accounts: DataFrame, goals: DataFrame,
                       categories: DataFrame) -> DataFrame:
    """All names a batch would register: (target, user_id, kind, name)."""
    nm = new_members(batch, members).select(F.lit("member").alias("target"), "user_id",
                                            F.lit(None).cast("string").alias("kind"), "name")
    na = new_accounts(batch, accounts, goals).select(F.lit("account").alias("target"), "user_id",
                                                     F.lit(None).cast("string").alias("kind"), "name")
    nc = new_categories(batch, categories).select(F.lit("category").alias("target"), "user_id", "kind", "name")
    return nm.unionByName(na).unionByName(nc)


def sync_tables(additions: DataFrame, members: DataFrame, accounts: DataFrame,
                categories: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The member, account and category tables with additions appended.

    A household that gains accounts while on the default account stores the
    default too; likewise for default categories. Nothing is removed.
    """
    add_m = additions.where(F.col("target") == "member").select("user_id", "name")
    add_a = additions.where(F.col("target") == "account").select(
        "user_id", "name", F.lit(IMPORTED_ACCOUNT_TYPE).alias("account_type"),
        F.lit(0).cast(MONEY_OUT).alias("opening_balance"))
    add_c = additions.where(F.col("target") == "category").select("user_id", "kind", "name")
    gaining_a = add_a.select("user_id").distinct().join(accounts.select("user_id"), "user_id", "left_anti")
    name, kind, opening = DEFAULT_ACCOUNT
    default_a = gaining_a.select("user_id", F.lit(name).alias("name"), F.lit(kind).alias("account_type"),
                                 F.lit(opening).cast(MONEY_OUT).alias("opening_balance"))
    gaining_c = add_c.select("user_id").distinct()
    default_c = registered_categories(gaining_c, categories).join(
        categories.select("user_id"), "user_id", "left_anti")
    new_members_t = members.select("user_id", "name").unionByName(add_m)
    new_accounts_t = (accounts.select("user_id", "name", "account_type",
                                      F.col("opening_balance").cast(MONEY_OUT).alias("opening_balance"))
                      .unionByName(default_a).unionByName(add_a))
    new_categories_t = categories.select("user_id", "kind", "name").unionByName(default_c).unionByName(add_c)
    return new_members_t, new_accounts_t, new_categories_t
