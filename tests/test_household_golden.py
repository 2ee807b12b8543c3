"""One small household whose answers were worked out by hand, plus an empty one."""

import datetime as dt

import pytest

from hearthbook.functions.columns import clean_ledger
from hearthbook.operators import balances, budgets, dashboard, defaults, goals, quality, reports
from tests.builders import D, DAY, ledger_rows, table

AS_OF = dt.date(2024, 1, 20)

# A made-up household for the test; its figures were worked out by hand.
GOLDEN = ledger_rows("h1", [
    (1, "2024-01-01 09:00:00", "Ingreso", "Salario", "Banco", 1200, "Ana", "N/A", True, "Quincenal"),
    (2, "2024-01-01 12:00:00", "Gasto", "Alquiler", "Banco", 700, "Ana", "N/A", True, "Mensual"),
    (3, "2024-01-08 10:00:00", "Gasto", "Comida", "Efectivo", 60, "Luis", "N/A", True, "Semanal"),
    (4, "2024-01-10 00:00:00", "Gasto", "Comida", "Efectivo", 40, "Luis", "N/A", False, "Única/N/A"),
    (5, "2024-01-11 10:00:00", "Transferencia", "N/A", "Banco", 100, "Ana", "Efectivo", False, "Única/N/A"),
    (6, "2024-01-12 10:00:00", "Transferencia", "N/A", "Banco", 300, "Ana", "Fondo", False, "Única/N/A"),
    (7, "2024-01-13 10:00:00", "Transferencia", "N/A", "Banco", 25, "Ana", "Externa", False, "Única/N/A"),
    (8, "2024-01-15 10:00:00", "Ingreso", "Bono", "Billetera", 300, "Sol", "N/A", False, "Única/N/A"),
    (9, "2024-01-25 23:59:59", "Gasto", "Transporte", "Efectivo", 30, "N/A", "N/A", False, "Única/N/A"),
    (10, "2024-01-26 00:00:00", "Gasto", "Servicios", "Banco", 120, "Ana", "N/A", True, "Anual"),
    (11, "2024-01-26 08:00:00", "Gasto", "Mascotas", "Banco", 30, "Luis", "N/A", True, "Diaria"),
    (12, "2024-01-28 10:00:00", "Gasto", "Deudas", "Banco", 90, "Ana", "N/A", True, "Trimestral"),
])


@pytest.fixture(scope="module")
def book(spark):
    return {
        "households": table(spark, "households", [("h1", None), ("h0", None)]),
        "transactions": table(spark, "transactions", GOLDEN),
        "accounts": table(spark, "accounts", [("h1", "Efectivo", "Efectivo", D(50)), ("h1", "Banco", "Banco", D(1000)),
                                              ("h1", "Reserva", "Otro", D(500))]),
        "goals": table(spark, "goals", [("h1", "Fondo", D(250), D(999), DAY("2024-03-01")),
                                        ("h1", "Viaje", D(0), None, DAY("2024-01-10"))]),
        "members": table(spark, "members", [("h1", "Ana"), ("h1", "Luis"), ("h1", "Noa")]),
        "categories": table(spark, "categories", []),
        "config": table(spark, "config", [
            ("h1", "budget_config", '{"period_start": "2024-01-10", "period_end": "2024-01-25", "budget_amount": 370}'),
            ("h1", "category_budgets", '{"Comida": 40, "Transporte": 20, "Servicios": 100, "Alquiler": 0}')]),
    }


def by_user(df, *cols):
    return {r["user_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_net_balance(book):
    out = by_user(reports.net_balance(book["households"], clean_ledger(book["transactions"])),
                  "income", "expense", "net")
    assert out == {"h1": (D(1500), D(1070), D(430)), "h0": (D(0), D(0), D(0))}


def test_account_balances(book):
    rows = balances.account_balances(book["households"], book["accounts"], clean_ledger(book["transactions"]))
    got = {(r.user_id, r.name): r.balance for r in rows.collect()}
    assert got == {("h1", "Efectivo"): D(20), ("h1", "Banco"): D(835), ("h1", "Reserva"): D(500),
                   ("h0", "Efectivo"): D(0)}
    change = {r.name: (r.change, r.fell) for r in balances.balance_change(rows).where("user_id = 'h1'").collect()}
    assert change == {"Efectivo": (D(-30), True), "Banco": (D(-165), True), "Reserva": (D(0), False)}


def test_goal_status(book):
    rows = {r.name: r for r in goals.goal_status(book["goals"], clean_ledger(book["transactions"]), AS_OF).collect()}
    fondo, viaje = rows["Fondo"], rows["Viaje"]
    assert (fondo.contributed, fondo.percent, fondo.percent_capped, fondo.days_left, fondo.gap) == (
        D(300), 120.0, 100.0, 41, D(50))
    assert (viaje.contributed, viaje.percent, viaje.percent_capped, viaje.days_left, viaje.gap) == (
        D(0), 0.0, 0.0, 0, D(-1))


def test_fixed_surplus(book):
    out = by_user(reports.fixed_surplus(book["households"], clean_ledger(book["transactions"])),
                  "monthly_income", "monthly_expense", "surplus")
    assert out == {"h1": (2400.0, 1000.0, 1400.0), "h0": (0.0, 0.0, 0.0)}


@pytest.mark.parametrize("as_of, expected", [
    (AS_OF, (D(300), 6, 50.0)),
    (dt.date(2024, 1, 5), (D(300), 16, 18.75)),
    (dt.date(2024, 1, 26), (D(300), 0, 0.0)),
])
def test_daily_budget(book, as_of, expected):
    out = by_user(budgets.daily_budget(book["households"], book["config"], clean_ledger(book["transactions"]), as_of),
                  "remaining", "days_left", "daily")
    assert out["h1"] == expected
    assert out["h0"] == (D(1000), 16, 62.5)


def test_budget_vs_actual(book):
    rows = budgets.budget_vs_actual(book["households"], book["config"], clean_ledger(book["transactions"]), AS_OF)
    got = {r.category: (r.spent, r.percent, r.exceeded) for r in rows.collect()}
    assert got == {"Comida": (D(40), 100.0, False), "Transporte": (D(30), 150.0, True),
                   "Servicios": (D(0), 0.0, False)}


def test_top_expense_categories_tie_goes_to_first_name(book):
    rows = reports.top_expense_categories(clean_ledger(book["transactions"]), 5).orderBy("rank").collect()
    assert [(r.category, r.total) for r in rows] == [
        ("Alquiler", D(700)), ("Servicios", D(120)), ("Comida", D(100)), ("Deudas", D(90)), ("Mascotas", D(30))]


def test_weekday_pattern(book):
    rows = reports.weekday_pattern(clean_ledger(book["transactions"])).collect()
    assert {r.label: r.mean_expense for r in rows} == {
        "Lunes": 380.0, "Miércoles": 40.0, "Jueves": 30.0, "Viernes": 75.0, "Domingo": 90.0}


def test_cumulative_balance(book):
    daily = reports.daily_cash_flow(clean_ledger(book["transactions"]))
    rows = reports.cumulative_balance(daily).orderBy("day").collect()
    assert [(r.day.day, r.cumulative) for r in rows] == [
        (1, D(500)), (8, D(440)), (10, D(400)), (15, D(700)), (25, D(670)), (26, D(520)), (28, D(430))]


def test_income_distribution(book):
    rows = reports.income_distribution(clean_ledger(book["transactions"])).collect()
    assert {r.category: r.share for r in rows} == {"Salario": 80.0, "Bono": 20.0}


def test_unregistered_references(book):
    rows = quality.unregistered_references(clean_ledger(book["transactions"]), book["accounts"], book["goals"],
                                           book["members"], book["categories"]).collect()
    got = {(r.target, r.kind, r.name) for r in rows}
    assert got == {("member", None, "Sol"), ("account", None, "Billetera"), ("account", None, "Externa"),
                   ("category", "Ingreso", "Bono"), ("category", "Gasto", "Mascotas")}


def test_defaults_for_empty_household(book):
    acc = defaults.tenant_accounts(book["households"], book["accounts"]).where("user_id = 'h0'").collect()
    assert [(r.name, r.account_type, r.opening_balance) for r in acc] == [("Efectivo", "Efectivo", D(0))]
    unconfigured = defaults.unconfigured_tenants(book["households"], book["accounts"], book["transactions"])
    assert [r.user_id for r in unconfigured.collect()] == ["h0"]


def test_kpi_summary_matches_parts(book):
    led = clean_ledger(book["transactions"])
    kpi = by_user(dashboard.kpi_summary(book["households"], book["config"], led, AS_OF),
                  "net", "surplus", "remaining", "days_left", "daily", "net_ok", "surplus_ok")
    assert kpi["h1"] == (D(430), 1400.0, D(300), 6, 50.0, True, True)
    assert kpi["h0"] == (D(0), 0.0, D(1000), 16, 62.5, True, False)


def test_dashboard_figures_agree_with_separate_reports(book):
    led = clean_ledger(book["transactions"])
    headlines, refreshed = dashboard.dashboard_figures(book["households"], book["accounts"], book["goals"],
                                                       book["config"], dashboard.ledger_rollup(led), AS_OF)
    h = by_user(headlines, "net", "surplus", "remaining", "days_left", "accounts", "total_balance", "goals")
    assert h["h1"] == (D(430), 1400.0, D(300), 6, 3, D(1355), 2)
    assert h["h0"] == (D(0), 0.0, D(1000), 16, 1, D(0), 0)
    want = goals.goal_progress(book["goals"], led)
    assert sorted(tuple(r) for r in refreshed.collect()) == sorted(tuple(r) for r in want.collect())


def test_budget_pace(book):
    rows = by_user(budgets.budget_pace(book["households"], book["config"], clean_ledger(book["transactions"]), AS_OF),
                   "elapsed_days", "spent_to_date", "expected_to_date", "over_pace")
    assert rows["h1"] == (11, D(40), 254.375, False)
    assert rows["h0"] == (1, D(0), 62.5, False)


def test_quality_report_counts_exact_repeats_only(spark):
    """Rows that differ only in which name is missing are no repeats of each other."""
    def row(txn_id, category, member):
        return (txn_id, "2024-01-01 00:00:00", "Gasto", category, "Efectivo", 5, member, "N/A", False, "Única/N/A")
    ledger = table(spark, "transactions", ledger_rows("h1", [
        row(1, "x", None), row(2, None, "x"), row(3, "x", None), row(4, "x", None),
        (5, None, "otro", "c", "Nadie", None, "x", "N/A", False, "Única/N/A")]))
    got = quality.ledger_quality_report(table(spark, "households", [("h1", None), ("h0", None)]), ledger,
                                        table(spark, "accounts", []), AS_OF)
    assert {r.user_id: tuple(r)[1:] for r in got.collect()} == {"h1": (5, 1, 1, 1, 1, 1, 0, 2), "h0": (0,) * 8}


def test_goal_reports(book):
    goals_t, ledger = book["goals"], clean_ledger(book["transactions"])
    drift = goals.goal_contribution_drift(goals_t, ledger).collect()
    assert [(r.name, r.stored, r.recomputed, r.drift) for r in drift] == [("Fondo", D(999), D(300), D(699))]
    raised = table(goals_t.sparkSession, "goals", [
        ("h1", "Fondo", D(400), None, DAY("2024-02-19")), ("h1", "Fondo", D(300), None, DAY("2024-01-20")),
        ("h1", "Viaje", D(10), None, DAY("2024-02-20")), ("h1", "Moto", D(10), None, None), ("h0", "Fondo", D(1), None, DAY("2024-01-20"))])
    risk = goals.goals_at_risk(raised, ledger, AS_OF).collect()
    assert sorted((r.user_id, r.name, r.missing, r.days_left) for r in risk) == [("h0", "Fondo", D(1), 0), ("h1", "Fondo", D(100), 30)]
