"""Change jobs one after the other, and the ledger's way through CSV files."""

import os

import pytest

from hearthbook.plans import daily, imports, maintenance, reports
from hearthbook.schemas import TABLE_SCHEMAS
from hearthbook.sources.tables import Store
from hearthbook.streaming import jobs as streams
from tests.builders import D, T, ledger_rows, table
from tests.compare import same_rows


def store_tables(spark, base, **rows):
    for name in TABLE_SCHEMAS:
        table(spark, name, rows.get(name, [])).write.parquet(f"{base}/{name}.parquet")
    return base


BILL = ("2024-06-01 00:00:00", "Gasto", "Comida", "Banco", 10, "N/A", "N/A", False, "Única/N/A")


@pytest.fixture()
def base(spark, tmp_path):
    entry = lambda i, account: (i, "u", T("2024-06-02 00:00:00"), T("2024-06-02 00:00:00"), "Gasto", "Comida", account,
                                D(5), "", "N/A", "N/A", False, None)
    return store_tables(
        spark, str(tmp_path / "base"), households=[("u", T("2024-01-01"))],
        accounts=[("u", "Banco", "Banco", D(100))], transactions=ledger_rows("u", [(1, *BILL)]),
        entries=[entry(1, "Banco"), entry(2, "Caja")],
        catalog_requests=[(1, "u", T("2024-06-01"), "account", "add", None, "Caja", None, "Otro", D(20), None, None, None)])


def test_second_job_sees_what_the_first_stored(spark, base, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    maintenance.account_requests_apply(spark, base, out_dir=first)
    result = maintenance.entry_registration(spark, first, out_dir=second)
    assert [(r.accepted, r.txn_id) for r in result.orderBy("entry_id").collect()] == [(True, 2), (True, 3)]
    after = {r["name"]: r.balance for r in reports.account_balances(spark, second).collect()}
    assert after == {"Banco": D(85), "Caja": D(15)}
    # The added rows lie beside the stored ledger, which is not written again.
    assert len(Store(spark, second).paths["transactions"]) == 2
    before = {r["name"]: r.balance for r in reports.account_balances(spark, base).collect()}
    assert before == {"Banco": D(90)}


def test_unfinished_run_is_not_readable(spark, base, tmp_path):
    out = str(tmp_path / "broken")
    table(spark, "accounts", []).write.parquet(f"{out}/accounts")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        reports.account_balances(spark, out).collect()


def test_daily_update_applies_requests_before_entries(spark, base, tmp_path):
    out = str(tmp_path / "day")
    result = daily.daily_book_update(spark, base, out_dir=out)
    assert {r["name"]: r.balance for r in result.collect()} == {"Banco": D(85), "Caja": D(15)}
    # Every table that the update doesn't change still has its rows, so the next day can start from it.
    changed = {"transactions": 3, "accounts": 2}
    for day in (out, str(tmp_path / "next")):
        if day != out:
            daily.daily_book_update(spark, out, out_dir=day)
            changed = {"transactions": 5, "accounts": 3}
        counts = {name: Store(spark, day).table(name).count() for name in TABLE_SCHEMAS}
        assert counts == {name: changed.get(name, Store(spark, base).table(name).count()) for name in TABLE_SCHEMAS}


STREAMS = [
    (streams.streaming_balances, reports.account_balances), (streams.streaming_daily_cash_flow, reports.daily_cash_flow),
    (streams.streaming_goal_progress, reports.goal_progress), (streams.streaming_daily_budget, reports.daily_budget),
    (streams.streaming_budget_alerts, reports.budget_alerts), (streams.streaming_ledger_import, imports.import_normalize),
    (streams.streaming_entry_registration, maintenance.entry_registration)]


def test_streams_follow_every_folder_of_a_run(spark, sf001, tmp_path):
    """On a run folder whose ledger lies in several places each stream equals its report, and so it does
    when it goes on after a restart with what a later run added."""
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    maintenance.entry_registration(spark, sf001, out_dir=first)
    maintenance.entry_registration(spark, first, out_dir=second)
    assert len(Store(spark, second).paths["transactions"]) == 3
    for stream, report in STREAMS:
        for base in (first, second):
            if base == second and report is maintenance.entry_registration:
                continue  # Its ids continue from the ledger at its first start.
            got = stream(spark, base, out_dir=str(tmp_path / stream.__name__))
            want = report(spark, base, None, None) if report is reports.daily_cash_flow else report(spark, base)
            assert same_rows(*[[tuple(r) for r in df.select(*want.columns).collect()] for df in (got, want)]) is None, stream.__name__


def test_stream_of_a_missing_table(spark, base, tmp_path):
    with pytest.raises(FileNotFoundError, match="transactions"):
        streams.streaming_balances(spark, str(tmp_path / "nowhere"))


def test_ledger_survives_csv_files(spark, tmp_path):
    # Made-up texts with everything a CSV cell can hold.
    texts = [' "Café", té ', "dos\nlíneas", "fin\r\n", "\\n", "", "NULL", "a,b;c", "'"]
    rows = [(i, "u", T("2024-06-01 10:00:00"), "Gasto", "Comida", "Banco", D(i), text, "N/A", "N/A", True, "Mensual")
            for i, text in enumerate(texts)]
    rows += [rows[0][:1] + ("v",) + rows[0][2:]] * 2
    base = store_tables(spark, str(tmp_path / "base"), transactions=rows)
    out = str(tmp_path / "out")
    exported = imports.ledger_csv_export(spark, base, out_dir=out).collect()
    assert sorted((r.user_id, r.descripcion) for r in exported) == sorted((r[1], r[7]) for r in rows)
    assert {f.split("=")[1] for f in os.listdir(f"{out}/ledger_csv") if "=" in f} == {"u", "v"}
    restored = imports.ledger_csv_restore(spark, base, out_dir=str(tmp_path / "restored")).collect()
    read = [(r.user_id, "" if t == "NULL" else t) for r, t in ((r, r.description) for r in restored)]
    assert sorted(read) == sorted((r[1], "" if r[7] == "NULL" else r[7]) for r in rows)
    assert Store(spark, str(tmp_path / "restored")).accounts.count() == 4
