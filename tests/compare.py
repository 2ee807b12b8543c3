"""Compare a Spark result with expected rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["households", "transactions", "accounts", "goals", "categories", "members", "config", "signups",
          "ledger_imports", "entries", "ledger_edits", "catalog_requests", "upload_undos", "saved_lists"]


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("z", "")
    return ("s", str(v))


def _key(row):
    return tuple((k, round(v, 4) if k == "n" and not math.isnan(v) else v) for k, v in row)


def same_rows(spark_rows: list[tuple], ref_rows: list[tuple]) -> str | None:
    """None when equal as multisets (numbers within 1e-6 relative), else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for (kx, vx), (ky, vy) in zip(x, y):
            if kx == "n" and ky == "n":
                if not math.isclose(vx, vy, rel_tol=1e-6, abs_tol=1e-6):
                    return f"value {x} != {y}"
            elif (kx, vx) != (ky, vy):
                return f"row {x} != {y}"
    return None
