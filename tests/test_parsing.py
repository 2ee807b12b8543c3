"""Lenient cell parsing agrees with a plain Python reading of the same rules."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthbook.functions.columns import parse_amount, parse_flag, parse_ledger_time

AMOUNT = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)")
ISO = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}:?\d{2})?")
US = re.compile(r"\d{1,2}/\d{1,2}/\d{4}")


def py_amount(cell):
    if cell is None:
        return None
    s = cell.strip(" \t")
    if not AMOUNT.fullmatch(s):
        return None
    return Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def py_time(cell):
    if cell is None:
        return None
    s = cell.strip(" \t")
    m = ISO.fullmatch(s)
    try:
        if m:
            day = dt.date.fromisoformat(m.group(1))
            if not m.group(2):
                return dt.datetime(day.year, day.month, day.day)
            t = dt.time.fromisoformat(m.group(2)[:15])
            return dt.datetime.combine(day, t)
        if US.fullmatch(s):
            return dt.datetime.strptime(s, "%m/%d/%Y")
    except ValueError:
        return None
    return None


def py_flag(cell):
    if cell is None:
        return False
    w = cell.strip(" \t").lower()
    if w in ("true", "t", "yes", "y", "1"):
        return True
    if w in ("false", "f", "no", "n", "0"):
        return False
    try:
        return float(w) != 0
    except ValueError:
        return True


# Generated cells are made up for the test and mostly malformed on purpose.
amount_text = st.from_regex(r"[ \t]?[+-]?[0-9]{0,4}[.,]?[0-9]{0,3}[a$]?[ ]?", fullmatch=True)
day_text = st.builds(
    lambda y, m, d, sep, time, off: f"{y:04d}-{m:02d}-{d:02d}" + (f"{sep}{time}" if time else "") + off,
    st.integers(2020, 2026), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["T", " "]),
    st.sampled_from(["", "08:30", "23:59:59", "24:00:00", "07:05:03.250"]), st.sampled_from(["", "Z", "+01:00", "-0530"]))
us_text = st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 13), st.integers(0, 32), st.integers(1999, 2026))
flag_text = st.sampled_from(["true", " TRUE", "t", "Yes", "y", "1", "false", "F", "no", "N", "0", "0.0", "-0", "2",
                             "sí", "nope", "", " ", "1e3"])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(amounts=st.lists(st.one_of(st.none(), amount_text), min_size=1, max_size=60),
       times=st.lists(st.one_of(st.none(), day_text, us_text, st.text(max_size=6)), min_size=1, max_size=60),
       flags=st.lists(st.one_of(st.none(), flag_text), min_size=1, max_size=30))
def test_parsers_match_plain_python(spark, amounts, times, flags):
    df = spark.createDataFrame([(a,) for a in amounts], "c string")
    assert [r.v for r in df.select(parse_amount(F.col("c")).alias("v")).collect()] == [py_amount(a) for a in amounts]
    df = spark.createDataFrame([(t,) for t in times], "c string")
    got = [r.v for r in df.select(parse_ledger_time(F.col("c")).alias("v")).collect()]
    assert got == [py_time(t) for t in times]
    df = spark.createDataFrame([(f,) for f in flags], "c string")
    assert [r.v for r in df.select(parse_flag(F.col("c")).alias("v")).collect()] == [py_flag(f) for f in flags]
