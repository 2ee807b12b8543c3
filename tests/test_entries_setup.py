"""Entry-form rules and the setup wizard on small made-up submissions."""

from hearthbook.operators import setup
from tests.builders import D, DAY, T, table


def entry(eid, user, kind, cat, acc, amount, member, dest, rec, freq):
    return (eid, user, T("2024-03-01 10:00:00"), T("2024-02-01 00:00:00"), kind, cat, acc, D(amount), "", member,
            dest, rec, freq)


def test_setup_wizard(spark):
    # Made-up wizard submissions for the test, with padded and blank member lines.
    households = table(spark, "households", [("n1", None), ("n2", None), ("old", None)])
    accounts = table(spark, "accounts", [("old", "Banco", "Banco", D(1))])
    tx = table(spark, "transactions", [])

    def signup(sid, user, at, text, amount, freq, member, goal_days=30, opening=100):
        return (sid, user, T(at), text, D(amount), freq, member, "Nómina", D(opening), "Colchón", D(500), goal_days)

    s = table(spark, "signups", [
        signup(1, "n1", "2024-03-01 10:00:00", " Luis \r\n\n\tAna\n", 900, None, "Ana"),
        signup(2, "n1", "2024-03-02 10:00:00", "Otra", 900, None, None),          # later submission: ignored
        signup(3, "n2", "2024-03-01 10:00:00", "", 900, "Trimestral", None),      # frequency not offered
        signup(4, "old", "2024-03-01 10:00:00", "X", 900, None, None),           # already configured
    ])
    d = {r.signup_id: r for r in setup.setup_decisions(s, households, accounts, tx).collect()}
    assert set(d) == {1, 3}
    assert d[1].accepted and d[1].members == ["Ana", "Luis"] and d[1].income_member == "Ana"
    assert d[1].goal_date == DAY("2024-03-31")
    assert d[3].accepted is False
    seeded = setup.setup_tables(setup.setup_decisions(s, households, accounts, tx))
    assert sorted(r.name for r in seeded["accounts"].collect()) == ["Efectivo", "Nómina"]
    income = seeded["transactions"].collect()[0]
    assert (income.kind, income.category, income.frequency, income.member, income.txn_id) == (
        "Ingreso", "Salario", "Quincenal", "Ana", 1)
    assert seeded["categories"].count() == 12
