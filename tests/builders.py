"""Small tables built inside tests with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hearthbook.schemas import TABLE_SCHEMAS


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def T(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


def DAY(s: str | None) -> dt.date | None:
    return None if s is None else dt.date.fromisoformat(s)


def table(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def ledger_rows(user: str, rows: list[tuple]) -> list[tuple]:
    """(txn_id, ts, kind, category, account, amount, member, destination, recurring, frequency)
    -> full transaction rows with empty descriptions."""
    out = []
    for txn_id, ts, kind, cat, acc, amt, mem, dest, rec, freq in rows:
        out.append((txn_id, user, T(ts), kind, cat, acc, D(amt), "", mem, dest, rec, freq))
    return out
