"""Hand-worked cases of due dates, forecasts, charts, suggestions, overlap and repair."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthbook.functions.columns import clean_ledger
from hearthbook.operators import charts, overlap, recurring, repair, reports, suggestions
from tests.builders import D, DAY, T, ledger_rows, table


@pytest.mark.parametrize("first, frequency, as_of, due", [
    ("2024-01-31", "Mensual", "2024-02-01", "2024-02-29"),
    ("2024-01-31", "Mensual", "2024-03-01", "2024-03-31"),
    ("2024-01-31", "Quincenal", "2024-02-10", "2024-02-15"),
    ("2024-01-31", "Quincenal", "2024-03-01", "2024-03-15"),
    ("2024-01-20", "Quincenal", "2024-02-01", "2024-02-04"),
    ("2024-01-01", "Semanal", "2024-01-09", "2024-01-15"),
    ("2024-01-01", "Semanal", "2024-01-08", "2024-01-08"),
    ("2020-02-29", "Anual", "2024-02-29", "2024-02-29"),
    ("2020-02-29", "Anual", "2024-03-01", "2025-02-28"),
    ("2024-05-05", "Trimestral", "2024-02-01", "2024-05-05"),
    ("2024-01-15", "Bimensual", "2024-03-16", "2024-05-15"),
    ("2024-01-15", "Diaria", "2024-03-16", None),
    ("2024-01-15", None, "2024-03-16", None)])
def test_next_due(spark, first, frequency, as_of, due):
    rows = table(spark, "transactions", ledger_rows("u", [
        (1, first, "Gasto", "Comida", "Banco", 1, "N/A", "N/A", True, frequency)]))
    assert recurring.recurring_calendar(rows, dt.date.fromisoformat(as_of)).first().next_due == DAY(due)


def test_forecast_uses_latest_row_of_a_commitment(spark):
    salary = ("Ingreso", "Salario", "Efectivo")
    tx = clean_ledger(table(spark, "transactions", ledger_rows("u", [
        (1, "2024-05-01", *salary, 100, "Ana", "N/A", True, "Mensual"),
        (2, "2024-06-03", *salary, 120, "Ana", "N/A", True, "Mensual"),
        (3, "2024-06-10", "Gasto", "Comida", "Efectivo", 50, "Ana", "N/A", True, "Semanal"),
        (4, "2024-06-10", "Gasto", "Comida", "Cerrada", 50, "Ana", "N/A", True, "Semanal"),
        (5, "2024-07-01", *salary, 999, "Ana", "N/A", True, "Mensual")])))
    households = table(spark, "households", [("u", T("2024-01-01"))])
    got = recurring.cash_forecast(households, table(spark, "accounts", []), tx, dt.date(2024, 6, 30), days=8)
    assert [tuple(r)[1:] for r in got.orderBy("day").collect()] == [
        (DAY("2024-07-01"), D(0), D(50), D(120)), (DAY("2024-07-03"), D(120), D(0), D(240)),
        (DAY("2024-07-08"), D(0), D(50), D(190))]


def test_member_shares(spark):
    tx = clean_ledger(table(spark, "transactions", ledger_rows("u", [
        (1, "2024-05-01", "Gasto", "Comida", "Banco", 30, "Ana", "N/A", False, None),
        (2, "2024-05-01", "Gasto", "Comida", "Banco", 10, None, "N/A", False, None)])))
    got = {r.member: (r.expense_share, r.income_share) for r in reports.member_balance_share(tx).collect()}
    assert got == {"Ana": (75.0, None), None: (25.0, None)}


def test_charts_cover_the_last_30_days(spark):
    tx = clean_ledger(table(spark, "transactions", ledger_rows("u", [
        (1, "2024-05-01", "Gasto", "Comida", "Banco", 99, "Ana", "N/A", False, None),
        (2, "2024-06-01", "Gasto", "Comida", "Banco", 30, "Ana", "N/A", False, None),
        (3, "2024-06-02", "Gasto", "Ropa", "Banco", 10, "Ana", "N/A", False, None),
        (4, "2024-06-02", "Ingreso", None, "Banco", 50, "Ana", "N/A", False, None)])))
    rows = charts.period_dashboard(tx, dt.date(2024, 6, 30)).collect()
    got = {(r.section, r.position): (r.label, r.amount, r.share) for r in rows}
    assert got == {
        ("expense_category", 1): ("Comida", D(30), 75.0), ("expense_category", 2): ("Ropa", D(10), 25.0),
        ("income_day", 1): ("2024-06-01", D(0), None), ("income_day", 2): ("2024-06-02", D(50), None),
        ("expense_day", 1): ("2024-06-01", D(30), None), ("expense_day", 2): ("2024-06-02", D(10), None),
        ("balance_day", 1): ("2024-06-01", D(-30), None), ("balance_day", 2): ("2024-06-02", D(10), None)}


def test_suggestions_follow_descriptions(spark):
    # Made-up descriptions: buses are always transport, all else is mostly food.
    rows = [(i, "u", T("2024-05-01"), "Gasto", "Transporte" if i % 3 == 0 else "Comida", "Banco", D(1),
             "Bus" if i % 3 == 0 else "pan", "N/A", "N/A", False, None) for i in range(1, 90)]
    rows += [(1001, "u", T("2024-05-01"), "Gasto", None, "Banco", D(1), " bus", "N/A", "N/A", False, None),
             (1002, "u", T("2024-05-01"), "Gasto", None, "Banco", D(1), None, "N/A", "N/A", False, None),
             (1003, "v", T("2024-05-01"), "Ingreso", None, "Banco", D(1), None, "N/A", "N/A", False, None)]
    got = suggestions.category_suggestions(
        table(spark, "households", [("u", T("2024-01-01")), ("v", T("2024-01-01"))]), table(spark, "transactions", rows),
        table(spark, "categories", [("v", "Gasto", "Comida")])).collect()
    new = {r.txn_id: r.suggestion for r in got if r.actual is None}
    assert new == {1001: "Transporte", 1002: "Comida", 1003: "Otros"}
    checks = [r for r in got if r.actual is not None]
    assert sorted(r.txn_id for r in checks) == list(range(10, 90, 10))
    assert all(r.actual == r.suggestion and 0 <= r.confidence <= 1 for r in checks)


def test_overlap_counts_each_line_once(spark):
    def line(upload, day, number, amount):
        return (upload, "u", "append", T(f"2024-06-0{day}"), number, "2024-05-01", "Gasto", "", "", amount,
                None, None, None, None, None)

    lines = table(spark, "ledger_imports", [line(1, 1, 2, "5"), line(1, 1, 3, "5"), line(1, 1, 3, "5"), line(2, 2, 2, "5.00"),
                                            line(2, 2, 3, "6"), line(2, 2, 4, "7"), line(3, 3, 2, "x")])
    stored = table(spark, "transactions", [(i, "u", T("2024-05-01"), "Gasto", "A", None, D(6), "", "N/A", "N/A", False, None)
                                           for i in (1, 2)])
    got = [tuple(r) for r in overlap.import_overlap(lines, stored).orderBy("upload_id").collect()]
    assert got == [(1, "u", 2, 0, 0, 2), (2, "u", 3, 1, 1, 1), (3, "u", 0, 0, 0, 0)]


def test_repair_is_final_and_leaves_doubtful_names(spark):
    tables = [table(spark, "households", [("u", T("2024-01-01"))]),
              table(spark, "accounts", [("u", "Banco", "Banco", D(0)), ("u", "Caja", "Otro", D(0)), ("u", "caja", "Otro", D(0))]),
              table(spark, "goals", [("u", "Viaje", D(1), D(0), None)]), table(spark, "members", [("u", "Ana")]),
              table(spark, "categories", [])]
    tx = table(spark, "transactions", ledger_rows("u", [
        (1, "2024-05-01", " gasto", "COMIDA ", "banco ", 1, "ana", "N/A", False, None),
        (2, "2024-05-01", "Transferencia", "comida", "CAJA", 1, "Ana", "viaje", False, None),
        (3, "2024-05-01", "Gasto", "Comida", "Banco", 1, None, "N/A", False, None),
        (4, None, "gasto", "comida", "banco", 1, "ana", "N/A", False, None)]))
    once = repair.repaired_ledger(tx, *tables)
    got = {r.txn_id: (r.kind, r.category, r.account, r.member, r.destination) for r in once.where("repaired").collect()}
    assert got == {1: ("Gasto", "Comida", "Banco", "Ana", "N/A"), 2: ("Transferencia", "comida", "CAJA", "Ana", "Viaje")}
    assert once.count() == 4
    assert repair.repaired_ledger(once.drop("repaired"), *tables).where(F.col("repaired")).count() == 0
