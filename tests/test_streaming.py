"""Stream jobs equal their batch reports after several files and a restart."""

import os

from hearthbook.functions.columns import clean_ledger
from hearthbook.operators import balances, reports
from hearthbook.streaming import jobs
from tests.builders import D, ledger_rows, table
from tests.compare import same_rows

FILES = [
    ledger_rows("u1", [(1, "2024-01-01 09:00:00", "Ingreso", "Salario", "Banco", 100, "Ana", "N/A", True, "Mensual"),
                       (2, "2024-01-02 09:00:00", "Gasto", "Comida", "Banco", 10, "Ana", "N/A", False, "Única/N/A")]),
    ledger_rows("u1", [(3, "2024-01-03 09:00:00", "Transferencia", "N/A", "Banco", 30, "Ana", "Caja", False, "Única/N/A"),
                       (4, None, "Gasto", "Comida", "Banco", 99, "Ana", "N/A", False, "Única/N/A")]),
    # back-dated rows arriving after newer ones
    ledger_rows("u1", [(5, "2023-12-01 09:00:00", "Gasto", "Comida", "Caja", 4, "Ana", "N/A", False, "Única/N/A"),
                       (6, "2024-01-02 18:00:00", "Ingreso", "Bono", "Banco", None, "Ana", "N/A", False, "Única/N/A")]),
]


def write_file(spark, folder, i):
    table(spark, "transactions", FILES[i]).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "transactions.parquet", f"part{i}"))


def test_balances_and_daily_flow_survive_restart(spark, tmp_path):
    base = str(tmp_path / "tables")
    stream_in = str(tmp_path / "incoming")
    households = table(spark, "households", [("u1", None), ("u2", None)])
    accounts = table(spark, "accounts", [("u1", "Banco", "Banco", D(5)), ("u1", "Caja", "Efectivo", D(0)),
                                         ("u1", "Caja", "Efectivo", D(1))])
    households.write.parquet(f"{base}/households.parquet")
    accounts.write.parquet(f"{base}/accounts.parquet")
    out_bal, out_day = str(tmp_path / "bal"), str(tmp_path / "day")
    write_file(spark, stream_in, 0)
    write_file(spark, stream_in, 1)
    jobs.streaming_balances(spark, base, out_dir=out_bal, stream_dir=stream_in)
    jobs.streaming_daily_cash_flow(spark, base, out_dir=out_day, stream_dir=stream_in)
    write_file(spark, stream_in, 2)
    bal = jobs.streaming_balances(spark, base, out_dir=out_bal, stream_dir=stream_in)
    day = jobs.streaming_daily_cash_flow(spark, base, out_dir=out_day, stream_dir=stream_in)

    ledger = clean_ledger(table(spark, "transactions", [r for f in FILES for r in f]))
    want_bal = balances.account_balances(households, accounts, ledger)
    want_day = reports.daily_cash_flow(ledger)
    assert same_rows([tuple(r) for r in bal.collect()], [tuple(r) for r in want_bal.collect()]) is None
    assert same_rows([tuple(r) for r in day.collect()], [tuple(r) for r in want_day.collect()]) is None
    assert sorted((r.name, r.balance) for r in bal.collect() if r.user_id == "u1") == [
        ("Banco", D(65)), ("Caja", D(26)), ("Caja", D(27))]


def test_goal_budget_and_alert_streams_survive_restart(spark, tmp_path):
    import datetime as dt

    from hearthbook.operators import budgets, goals
    base = str(tmp_path / "tables")
    stream_in = str(tmp_path / "incoming")
    households = table(spark, "households", [("u1", None)])
    goals_t = table(spark, "goals", [("u1", "Caja", D(50), D(999), None)])
    config = table(spark, "config", [
        ("u1", "budget_config", '{"period_start": "2023-11-01", "period_end": "2024-01-31", "budget_amount": 20}'),
        ("u1", "category_budgets", '{"Comida": 12}')])
    households.write.parquet(f"{base}/households.parquet")
    goals_t.write.parquet(f"{base}/goals.parquet")
    config.write.parquet(f"{base}/config.parquet")
    as_of = dt.date(2024, 1, 10)
    outs = {n: str(tmp_path / n) for n in ("goals", "budget", "alerts")}

    def run():
        return (jobs.streaming_goal_progress(spark, base, out_dir=outs["goals"], stream_dir=stream_in),
                jobs.streaming_daily_budget(spark, base, as_of=as_of, out_dir=outs["budget"], stream_dir=stream_in),
                jobs.streaming_budget_alerts(spark, base, as_of=as_of, out_dir=outs["alerts"], stream_dir=stream_in))

    write_file(spark, stream_in, 0)
    write_file(spark, stream_in, 1)
    run()
    write_file(spark, stream_in, 2)
    got_goals, got_budget, got_alerts = run()
    ledger = clean_ledger(table(spark, "transactions", [r for f in FILES for r in f]))
    for got, want in [(got_goals, goals.goal_progress(goals_t, ledger)),
                      (got_budget, budgets.daily_budget(households, config, ledger, as_of)),
                      (got_alerts, budgets.budget_alerts(households, config, ledger, as_of))]:
        assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
    assert [r.contributed for r in got_goals.collect()] == [D(30)]
    assert [(r.category, r.spent) for r in got_alerts.collect()] == [("Comida", D(14))]


def test_newest_row_of_each_key(spark, tmp_path, monkeypatch):
    """Changes read alone, and together with a stored state of all keys."""
    monkeypatch.setattr(jobs.snapshots, "WHOLE_EVERY", 3)
    folder, schema = str(tmp_path / "totals"), "name string, total long"
    state = {}
    for batch, changed in enumerate([{"a": 1, "b": 1}, {"a": 2}, {"c": 5}, {"b": 7, "d": None}, {}]):
        rows = spark.createDataFrame(list(changed.items()), schema)
        jobs.snapshots.write_changes(rows, folder, ["name"], batch)
        state |= changed
        assert dict(map(tuple, jobs.snapshots.current_rows(spark, folder, rows.schema, ["name"]).collect())) == state
    assert jobs.snapshots.versions(spark, f"{folder}/whole") == [2]
