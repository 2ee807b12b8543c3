"""Column expressions: money, ledger cleaning, frequencies and lenient parsing.

Everything here composes ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.schemas import (
    EXPENSE, INCOME, MONEY_OUT, NULL_TOKENS, PAYMENTS_PER_YEAR, TRANSFER,
)


def money(col: Column | str) -> Column:
    """A money value as DECIMAL(38,2)."""
    return (F.col(col) if isinstance(col, str) else col).cast(MONEY_OUT)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_OUT)


def amount_or_zero(col: str = "amount") -> Column:
    """An unreadable (null) amount counts as 0."""
    return F.coalesce(F.col(col), F.lit(0)).cast(MONEY_OUT)


def clean_ledger(tx: DataFrame) -> DataFrame:
    """The ledger as every report reads it: rows without a readable date are
    dropped and an unreadable amount becomes 0; all else passes unchanged."""
    return tx.where(F.col("ts").isNotNull()).withColumn("amount", amount_or_zero())


def day_of(col: str = "ts") -> Column:
    return F.to_date(F.col(col))


def in_day_range(start=None, end=None, col: str = "ts") -> Column:
    """Inclusive day bounds; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day_of(col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (day_of(col) <= F.lit(end).cast("date"))
    return cond


def signed_sum(kind: str, col: str = "amount") -> Column:
    """Sum of ``col`` over rows of one kind, 0 when there are none."""
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(col))), F.lit(0)).cast(MONEY_OUT)


def is_income() -> Column:
    return F.col("kind") == INCOME


def is_expense() -> Column:
    return F.col("kind") == EXPENSE


def is_transfer() -> Column:
    return F.col("kind") == TRANSFER


def payments_per_year(col: str = "frequency") -> Column:
    """Payments a year of a recurring frequency; unknown or null text gives 0."""
    lookup = F.create_map(*[x for k, v in PAYMENTS_PER_YEAR.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, F.col(col)), F.lit(0))


def monthly_scaled(col: str = "amount", freq: str = "frequency") -> Column:
    """amount x payments-per-year, exact; divide by 12 once after summing."""
    return (F.col(col) * payments_per_year(freq)).cast(MONEY_OUT)


def per_month(exact_yearly: Column) -> Column:
    """An exact yearly total as a monthly DOUBLE."""
    return exact_yearly.cast("double") / F.lit(12.0)


def safe_ratio_pct(num: Column, den: Column) -> Column:
    """num / den * 100 as DOUBLE, null when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double") * F.lit(100.0))


# ---------------------------------------------------------------- lenient parsing

def null_token(col: Column) -> Column:
    """Null when the whole cell is one of the reader's missing-value tokens."""
    return F.when(col.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def trimmed(col: Column) -> Column:
    """Strip all leading and trailing whitespace, tabs and carriage returns included."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}:?\d{2})?$"
US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"


def parse_ledger_time(col: Column) -> Column:
    """ISO date or date-time (T or space; a UTC offset is dropped and the wall
    time kept), else M/d/yyyy; null when unreadable or impossible."""
    return parse_trimmed_time(trimmed(col))


def parse_trimmed_time(s: Column) -> Column:
    """``parse_ledger_time`` of text that is already trimmed."""
    iso_day = F.regexp_extract(s, ISO_DATETIME, 1)
    iso_time = F.regexp_extract(s, ISO_DATETIME, 2)
    iso_text = F.when(iso_time == "", iso_day).otherwise(F.concat_ws(" ", iso_day, iso_time))
    return (F.when(s.rlike(ISO_DATETIME), iso_text.try_cast("timestamp_ntz"))
            .when(s.rlike(US_DATE), F.try_to_timestamp(s, F.lit("M/d/yyyy")).cast("timestamp_ntz")))


AMOUNT_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def parse_amount(col: Column) -> Column:
    """Optional sign, digits and an optional decimal point, rounded half up to
    cents; separators, currency signs, inf and other text give null."""
    return parse_trimmed_amount(trimmed(col))


def parse_trimmed_amount(s: Column) -> Column:
    """``parse_amount`` of text that is already trimmed."""
    return F.when(s.rlike(AMOUNT_TEXT), s.try_cast(MONEY_OUT))


TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]
# A cast alone would also take a type suffix, as in 0f or 0d.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?$"


def parse_flag(col: Column) -> Column:
    """Null is false; true/t/yes/y/1 and false/f/no/n/0 by word; another
    number is true unless 0; any other text is true."""
    return parse_trimmed_flag(col, F.lower(trimmed(col)))


def parse_trimmed_flag(col: Column, w: Column) -> Column:
    """``parse_flag`` given the cell and its trimmed lower-case text ``w``."""
    num = F.when(w.rlike(PLAIN_NUMBER), w.try_cast("double"))
    return (F.when(col.isNull(), F.lit(False))
            .when(w.isin(TRUE_WORDS), F.lit(True))
            .when(w.isin(FALSE_WORDS), F.lit(False))
            .when(num.isNotNull(), num != 0)
            .otherwise(F.lit(True)))


def parse_iso_time(col: Column) -> Column:
    """ISO date or date-time only; null when empty, unreadable or impossible."""
    s = trimmed(col)
    iso_day = F.regexp_extract(s, ISO_DATETIME, 1)
    iso_time = F.regexp_extract(s, ISO_DATETIME, 2)
    iso_text = F.when(iso_time == "", iso_day).otherwise(F.concat_ws(" ", iso_day, iso_time))
    return F.when(s.rlike(ISO_DATETIME), iso_text.try_cast("timestamp_ntz"))
