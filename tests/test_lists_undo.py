"""Saved lists, undone uploads, edits replayed apart and reports on month-ends, against plain versions."""

import datetime as dt
import random

import pytest

from hearthbook.functions.columns import clean_ledger
from hearthbook.operators import comparison, edits, forecast, lists, repeats, statements, undo
from hearthbook.plans import imports, maintenance, reports
from hearthbook.sources.tables import Store
from tests.builders import D, T, ledger_rows, table
from tests.test_edits import edit_rows
from tests.test_run_chain import BILL, store_tables


def test_saved_lists_replace_only_what_changed(spark, tmp_path):
    """An emptied list, a repeated name, a reordered list and items without name or kind."""
    item = lambda name, kind="Gasto": {"kind": kind, "name": name}
    base = store_tables(
        spark, str(tmp_path / "base"),
        categories=[("a", "Gasto", "Comida"), ("a", "Ingreso", "Salario"), ("b", "Gasto", "Ocio"), ("b", "Gasto", "Comida")],
        members=[("a", "Ana"), ("a", "Ana"), ("c", "Luz")],
        saved_lists=[(1, "a", "category", [item("Old")]), (3, "a", "category", [item("Comida"), item("Comida"), item(" Comida"), item(None), item("x", None)]),
                     (2, "b", "category", [item("Comida"), item("Ocio")]), (4, "a", "member", []), (5, "c", "Member", []),
                     (6, "d", "member", [item("Eva", None), item("Eva"), item("")])])
    out = str(tmp_path / "out")
    got = {tuple(r) for r in maintenance.edited_lists_save(spark, base, out_dir=out).collect()}
    assert got == {("a", "category", "Gasto", "Comida", 1, 2), ("a", "category", "Gasto", " Comida", 0, 1),
                   ("a", "category", "Ingreso", "Salario", 1, 0), ("a", "member", None, "Ana", 2, 0),
                   ("d", "member", None, "Eva", 0, 2), ("d", "member", None, "", 0, 1)}
    after = Store(spark, out)
    assert sorted(map(tuple, after.members.collect())) == [("c", "Luz"), ("d", ""), ("d", "Eva"), ("d", "Eva")]
    assert sorted(r.name for r in after.categories.where("user_id = 'a'").collect()) == [" Comida", "Comida", "Comida"]
    assert lists.save_edited_lists(after.saved_lists, after.categories, after.members)[0].count() == 0


def plain_ledger(stored, uploads, gone):
    held = list(stored)
    for upload_id, mode, amounts in uploads:
        if upload_id not in gone and amounts:
            held = [*(held if mode == "append" else []), *((upload_id, a) for a in amounts)]
    return held


@pytest.mark.parametrize("seed", range(4))
def test_undone_uploads_equal_a_replay_without_them(spark, seed):
    rnd = random.Random(seed)
    stored, uploads, asked, want = {}, {}, [], {}
    for user in "abcdef":
        stored[user] = [(None, rnd.randint(1, 9)) for _ in range(rnd.randint(0, 4))]
        uploads[user] = [(10 * ord(user) + i, rnd.choice(["append", "append", "replace"]), [rnd.randint(1, 9) for _ in range(rnd.randint(0, 3))])
                         for i in range(rnd.randint(0, 7))]
    for undo_id in range(40):
        user = rnd.choice("abcdef")
        asked.append((undo_id, user, rnd.choice([u[0] for u in uploads[rnd.choice([user, user, "a"])]] or [5])))
    gone = {user: set() for user in uploads}
    for undo_id, user, upload_id in asked:
        before = plain_ledger(stored[user], uploads[user], gone[user])
        known = {u: amounts for u, _, amounts in uploads[user]}
        done = bool(known.get(upload_id)) and upload_id not in gone[user]
        if done:
            gone[user].add(upload_id)
        after = plain_ledger(stored[user], uploads[user], gone[user])
        removed = sum(u == upload_id for u, _ in before) if done else 0
        want[undo_id] = (user, upload_id, done, removed, len(after) - len(before) + removed, len(after), D(sum(a for _, a in after)))
    rows = [(user, u, mode, T("2024-01-01"), len(a), D(sum(a))) for user in uploads for u, mode, a in uploads[user] if a]
    before = [(user, len(held), D(sum(a for _, a in held))) for user, held in stored.items() if held]
    requests = table(spark, "upload_undos", asked)
    pieces = undo.ledger_pieces(
        requests, spark.createDataFrame(rows, "user_id string, upload_id long, mode string, uploaded_at timestamp_ntz, rows long, amount decimal(38,2)"),
        spark.createDataFrame(before, "user_id string, rows long, amount decimal(38,2)"))
    assert {r[0]: tuple(r)[1:] for r in undo.undo_outcomes(requests, pieces).collect()} == want


def test_undo_job_writes_the_ledger_without_the_upload(spark, tmp_path):
    line = lambda upload, mode, n, amount: (upload, "u", mode, T(f"2024-06-0{upload}"), n, "2024-06-01", "Gasto", "Comida", "Banco",
                                            amount, None, None, None, None, None)
    base = store_tables(
        spark, str(tmp_path / "base"), transactions=ledger_rows("u", [(1, *BILL)]), goals=[("u", "Viaje", D(5), None, None)],
        ledger_imports=[line(1, "append", 2, "3"), line(2, "replace", 2, "4"), line(3, "append", 2, "5"), line(3, "append", 3, "bad")],
        upload_undos=[(1, "u", 2), (2, "u", 3), (3, "u", 2)])
    out = str(tmp_path / "out")
    got = sorted(tuple(r) for r in imports.upload_undo(spark, base, out_dir=out).collect())
    assert got == [(1, "u", 2, True, 1, 2, 3, D(18)), (2, "u", 3, True, 1, 0, 2, D(13)), (3, "u", 2, False, 0, 0, 2, D(13))]
    assert sorted(r.amount for r in Store(spark, out).transactions.collect()) == [D(3), D(10)]


def plain_replay(stored, asked):
    held, out = set(stored), {}
    for edit_id, _, action, txn_id, ts, *_ in asked:
        if action == "insert":
            new = max(held, default=0) + 1
            out[edit_id] = ("inserted" if ts else "removed", new)
            held |= {new} if ts else set()
        elif action not in ("update", "delete") or txn_id not in held:
            out[edit_id] = ("rejected", None)
        else:
            out[edit_id] = ("deleted" if action == "delete" else "updated" if ts else "removed", txn_id)
            held -= set() if action == "update" and ts else {txn_id}
    return out, held


@pytest.mark.parametrize("seed", range(3))
def test_edits_equal_a_plain_replay(spark, seed):
    """Many deletes of the newest rows, so that ids are given again and edited again."""
    rnd = random.Random(seed)
    stored = {user: sorted(rnd.sample(range(1, 15), rnd.randint(0, 10))) for user in "abcde"}
    asked = {user: [] for user in stored}
    for edit_id in range(300):
        user = rnd.choice("abcde")
        action = rnd.choice(["insert", "update", "update", "delete", "delete", "Update"])
        asked[user].append((edit_id, user, action, None if action == "insert" or rnd.random() < .05 else rnd.randint(1, 18),
                            rnd.choice(["2024-02-01", "2024-02-01", ""]), "Gasto", str(edit_id)))
    ledger = clean_ledger(table(spark, "transactions", [r for u, ids in stored.items() for r in ledger_rows(u, [(i, *BILL) for i in ids])]))
    requests = table(spark, "ledger_edits", edit_rows([e for own in asked.values() for e in own]))
    outcomes = edits.replay_edits(requests, ledger).cache()
    got = {r.edit_id: (r.outcome, r.txn_id) for r in outcomes.collect()}
    want = {user: plain_replay(stored[user], own) for user, own in asked.items()}
    assert got == {k: v for out, _ in want.values() for k, v in out.items()}
    after = [(r.user_id, r.txn_id, r.amount) for r in edits.edited_ledger(requests, ledger, outcomes).collect()]
    assert sorted(r[:2] for r in after) == sorted((u, i) for u, (_, held) in want.items() for i in held)
    content = {(u, i): D(10) for u in stored for i in stored[u]}
    for user, (out, _) in want.items():
        content |= {(user, i): D(edit_id) for edit_id, (outcome, i) in out.items() if outcome in ("inserted", "updated")}
    assert all(content[u, i] == amount for u, i, amount in after)


def test_many_inserts_of_one_household(spark):
    """Ids are given in a time that doesn't grow with the inserts before."""
    import pandas as pd
    n = 60_000
    rows = pd.DataFrame({"edit_id": range(n), "user_id": "u", "action": "insert", "txn_id": None, "ts_ok": True, "exists": False, "floor": "7"})
    assert edits._replay(rows)["txn_id"].tolist() == list(range(8, n + 8))


def test_month_end_balances_end_at_the_current_balance(spark, sf001):
    s = Store(spark, sf001)
    ledger = clean_ledger(s.transactions)
    last = dt.date(2024, 3, 31)
    until = ledger.where("ts < '2024-04-01'")
    got = statements.month_end_balances(s.households, s.accounts, ledger, dt.date(2024, 4, 1)).where(f"month_end = '{last}'")
    from hearthbook.operators.balances import account_balances
    want = account_balances(s.households, s.accounts, until).join(until.select("user_id").distinct(), "user_id", "left_semi")
    columns = ["user_id", "name", "account_type", "balance"]
    assert sorted(map(repr, got.select(*columns).collect())) == sorted(map(repr, want.select(*columns).collect()))


def test_forecast_learns_from_earlier_rows_only(spark, sf001):
    ledger = Store(spark, sf001).transactions
    key = lambda df: sorted((r.user_id, r.category, r.month, r.forecast) for r in df.where("month <= '2024-01-01'").collect())
    whole = key(forecast.expense_forecast(ledger, reports.REPORT_DATE))
    assert whole and whole == key(forecast.expense_forecast(ledger.where("ts < '2024-01-01'"), reports.REPORT_DATE))


def test_benchmark_bands_and_few_households(spark):
    """Equal, negative and very different totals; a category of four households is not shown."""
    totals = [-2500, 0, 0, 999.99, 1000, 52000.5]
    rows = [r for i, t in enumerate(totals) for r in ledger_rows(f"u{i}", [(i, *BILL[:4], t, *BILL[5:]), (50 + i, *BILL[:2], f"c{i // 4}", "Banco", 1, *BILL[5:])])]
    got = {r.user_id: (r.median, round(r.below, 6)) for r in comparison.spending_benchmark(table(spark, "transactions", rows)).collect()}
    assert got == {f"u{i}": (499.995, round(100 * b / 6, 6)) for i, b in enumerate([0, 1, 1, 3, 4, 5])}


def test_repeats_keep_the_first_row(spark):
    rows = ledger_rows("u", [(5, *BILL), (3, *BILL), (9, *BILL), (4, *BILL[:4], None, *BILL[5:]), (6, *BILL[:4], 0, *BILL[5:])]) + ledger_rows("v", [(7, *BILL)])
    got = repeats.repeated_rows(table(spark, "transactions", rows))
    assert sorted((r.txn_id, r.kept_txn_id) for r in got.collect()) == [(5, 3), (9, 3)]
