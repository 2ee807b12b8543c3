"""Grid edits replayed in order, checked against hand-worked outcomes."""

from hearthbook.functions.columns import clean_ledger
from hearthbook.operators import edits
from tests.builders import ledger_rows, table


def edit_rows(rows):
    """(edit_id, user, action, txn_id, ts, kind, amount)"""
    return [(eid, user, action, txn, ts, kind, "Comida", "Banco", amount, "", "Ana", "N/A", False, "Única/N/A")
            for eid, user, action, txn, ts, kind, amount in rows]


def test_replay_in_order(spark):
    # Made-up ledger and edits for the test, including invalid ones.
    ledger = clean_ledger(table(spark, "transactions", ledger_rows("u1", [
        (1, "2024-01-01 00:00:00", "Gasto", "Comida", "Banco", 5, "Ana", "N/A", False, "Única/N/A"),
        (2, "2024-01-02 00:00:00", "Gasto", "Comida", "Banco", 6, "Ana", "N/A", False, "Única/N/A"),
        (3, "2024-01-03 00:00:00", "Ingreso", "Salario", "Banco", 7, "Ana", "N/A", False, "Única/N/A"),
    ]) + ledger_rows("u2", [
        (9, "2024-01-01 00:00:00", "Gasto", "Comida", "Banco", 5, "Ana", "N/A", False, "Única/N/A")])))
    e = table(spark, "ledger_edits", edit_rows([
        (1, "u1", "update", 3, "2024-02-01 10:00:00", "Gasto", "doce"),   # kind stays Ingreso, amount 0
        (2, "u1", "delete", 3, None, None, None),                          # the largest id goes
        (3, "u1", "insert", None, "2024-02-02 00:00:00", "Gasto", "8.50"),  # takes 2 + 1 = 3
        (4, "u1", "update", 9, "2024-02-01 10:00:00", "Gasto", "1"),      # another household's row
        (5, "u1", "Update", 1, "2024-02-01 10:00:00", "Gasto", "1"),      # not an action
        (6, "u1", "update", 1, "", "Gasto", "1"),                          # unreadable date removes the row
        (7, "u1", "delete", 1, None, None, None),                          # already gone
        (8, "u1", "insert", None, "2024-02-03 00:00:00", "Ingreso", "2"),  # 4
        (9, "u1", "update", 2, "2024-03-01", "Ingreso", "3"),
    ]))
    out = edits.replay_edits(e, ledger)
    got = {r.edit_id: (r.outcome, r.txn_id) for r in out.collect()}
    assert got == {1: ("updated", 3), 2: ("deleted", 3), 3: ("inserted", 3), 4: ("rejected", None),
                   5: ("rejected", None), 6: ("removed", 1), 7: ("rejected", None), 8: ("inserted", 4),
                   9: ("updated", 2)}
    result = {(r.user_id, r.txn_id): (r.kind, str(r.amount)) for r in edits.edited_ledger(e, ledger, out).collect()}
    assert result == {("u1", 2): ("Gasto", "3.00"), ("u1", 3): ("Gasto", "8.50"), ("u1", 4): ("Ingreso", "2.00"),
                      ("u2", 9): ("Gasto", "5.00")}


def test_deletions_only_touch_own_household(spark):
    tx = table(spark, "transactions", ledger_rows("u1", [
        (1, "2024-01-01 00:00:00", "Gasto", "Comida", "Banco", 5, "Ana", "N/A", False, "Única/N/A"),
        (2, None, "Gasto", "Comida", "Banco", 5, "Ana", "N/A", False, "Única/N/A")])
        + ledger_rows("u2", [(3, "2024-01-01 00:00:00", "Gasto", "Comida", "Banco", 5, "Ana", "N/A", False, "Única/N/A")]))
    e = table(spark, "ledger_edits", edit_rows([
        (1, "u1", "delete", 1, None, None, None), (2, "u1", "delete", 1, None, None, None),
        (3, "u1", "delete", 3, None, None, None), (4, "u2", "update", 3, "2024-01-01", "Gasto", "1")]))
    counts, remaining = edits.ledger_deletions(e, tx)
    assert {r.user_id: (r.requests, r.removed) for r in counts.collect()} == {"u1": (3, 1)}
    assert sorted(r.txn_id for r in remaining.collect()) == [3]
