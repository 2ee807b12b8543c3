"""Uploaded CSV lines: parsing rules, header check, ordered append/replace."""

import datetime as dt
from decimal import Decimal

import pytest

from hearthbook.functions.columns import clean_ledger
from hearthbook.operators import imports
from hearthbook.plans.imports import applied_uploads, imported_rows, surviving_rows, upload_outcomes
from tests.builders import T, ledger_rows, table


def line(upload, user, mode, at, no, fecha, tipo, cat, cuenta, monto, desc=None, miembro=None, destino=None,
         rec=None, freq=None):
    return (upload, user, mode, T(at), no, fecha, tipo, cat, cuenta, monto, desc, miembro, destino, rec, freq)


# Made-up uploaded lines for the test, deliberately dirty: bad dates, junk amounts, null tokens.
DIRTY = [
    line(1, "u1", "append", "2024-02-01 00:00:00", 2, "2024-01-02T08:00:00", "Gasto", "Comida", "Efectivo", "12.50", miembro=""),
    line(1, "u1", "append", "2024-02-01 00:00:00", 3, "2024-01-03T08:00:00", "Transferencia", "N/A", "Banco", "20", miembro="N/A"),
    line(1, "u1", "append", "2024-02-01 00:00:00", 4, " 2024-01-04T08:00:00+01:00", "Ajuste", "Comida", None, "-5",
         miembro="Ana", rec="sí"),
    line(1, "u1", "append", "2024-02-01 00:00:00", 5, "2024-02-30T08:00:00", "Gasto", "Comida", "Banco", "7"),
    line(1, "u1", "append", "2024-02-01 00:00:00", 6, "2024-01-05T08:00:00", "Ingreso", "Salario", "Banco", "1,234.50"),
    line(1, "u1", "append", "2024-02-01 00:00:00", 7, "1/6/2024", "NULL", "Comida", "Banco", "9"),
    line(1, "u1", "append", "2024-02-01 00:00:00", 7, "1/6/2024", "NULL", "Comida", "Banco", "9"),  # redelivered copy
    line(1, "u1", "append", "2024-02-01 00:00:00", 8, "1/7/2024", "Gasto", "Comida", "Banco", " 3.005 ", rec="0"),
]


def test_dirty_lines(spark):
    cls = {r.line_no: r for r in imports.classify_lines(table(spark, "ledger_imports", DIRTY)).collect()}
    assert len(cls) == 7
    assert cls[2].reason is None and cls[2].member == "N/A" and cls[2].amount == Decimal("12.50")
    assert cls[3].category is None                      # the N/A token is missing, not refilled
    assert cls[4].reason is None and cls[4].account is None and cls[4].amount == Decimal("-5.00")
    assert cls[4].ts == dt.datetime(2024, 1, 4, 8, 0) and cls[4].recurring is True and cls[4].kind == "Ajuste"
    assert cls[5].reason == "bad_date"
    assert cls[6].reason == "bad_amount"
    assert cls[7].reason == "no_kind" and cls[7].ts == dt.datetime(2024, 1, 6)
    assert cls[8].amount == Decimal("3.01") and cls[8].recurring is False and cls[8].frequency == "Única/N/A"


def test_header_check(spark):
    rows = [line(1, "u1", "append", "2024-02-01 00:00:00", 2, "2024-01-02", "Gasto", "Comida", None, "1", rec="N/A"),
            line(1, "u1", "append", "2024-02-01 00:00:00", 3, "2024-01-03", "Gasto", None, None, "1")]
    r = imports.upload_header_check(table(spark, "ledger_imports", rows)).collect()[0]
    assert r.missing_required == ["cuenta"] and r.ok is False
    assert r.missing_optional == ["descripcion", "miembro", "destino", "frecuencia"]


def test_uploads_apply_in_order(spark):
    stored = table(spark, "transactions", ledger_rows("u1", [
        (10, "2024-01-01 00:00:00", "Gasto", "Comida", "Banco", 5, "Ana", "N/A", False, "Única/N/A"),
        (11, "2024-01-02 00:00:00", "Gasto", "Comida", "Banco", 5, "Ana", "N/A", False, "Única/N/A")]))
    ok = dict(cat="Comida", cuenta="Banco")
    lines = [
        line(1, "u1", "append", "2024-03-01 00:00:00", 2, "2024-02-01", "Gasto", ok["cat"], ok["cuenta"], "1"),
        line(2, "u1", "replace", "2024-03-02 00:00:00", 2, "2024-02-02", "Gasto", ok["cat"], ok["cuenta"], "2"),
        line(2, "u1", "replace", "2024-03-02 00:00:00", 3, "2024-02-03", "Gasto", ok["cat"], ok["cuenta"], "3"),
        line(3, "u1", "replace", "2024-03-03 00:00:00", 2, "bad", "Gasto", ok["cat"], ok["cuenta"], "4"),  # no valid row
        line(4, "u1", "append", "2024-03-04 00:00:00", 2, "2024-02-04", "Gasto", None, ok["cuenta"], "5"),  # no categoria column
        line(5, "u1", "append", "2024-03-05 00:00:00", 2, "2024-02-05", "Gasto", ok["cat"], ok["cuenta"], "6"),
    ]
    lines_t = table(spark, "ledger_imports", lines)
    cls = imports.classify_lines(lines_t)
    out = upload_outcomes(applied_uploads(cls, imports.upload_header_check(lines_t)), clean_ledger(stored))
    got = {r.upload_id: (r.valid_rows, r.dropped_rows, r.ledger_rows_after) for r in out.collect()}
    assert got == {1: (1, 0, 3), 2: (2, 0, 2), 3: (0, 1, 2), 4: (0, 1, 2), 5: (1, 0, 3)}
    kept, valid = surviving_rows(cls, stored, out)
    assert kept.count() == 0
    assert sorted((r.txn_id, str(r.amount)) for r in imported_rows(valid, stored).collect()) == [(12, "2.00"), (13, "3.00"), (14, "6.00")]
