"""Boundary cases of edits, settings requests, setup and cell parsing, worked out by hand on made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hearthbook.functions.columns import clean_ledger, parse_flag
from hearthbook.operators import edits
from hearthbook.operators.settings import category_limits
from hearthbook.plans import maintenance
from hearthbook.schemas import TABLE_SCHEMAS
from tests.builders import ledger_rows, table

BIG = 2**53 + 1


def edit(number, action, txn_id):
    return (number, "u", action, txn_id, "2024-02-01", "Gasto", "Comida", "Banco", "1", "", "Ana", "N/A", False, "Única/N/A")


def stored(spark, ids):
    return clean_ledger(table(spark, "transactions", ledger_rows("u", [
        (i, "2024-01-01 00:00:00", "Gasto", "Comida", "Banco", 5, "Ana", "N/A", False, "Única/N/A") for i in ids])))


def test_edits_keep_large_ids_exact(spark):
    ledger = stored(spark, [BIG - 1, BIG, BIG + 1])
    batch = table(spark, "ledger_edits", [edit(1, "delete", BIG), edit(2, "insert", None), edit(3, "insert", None)])
    out = edits.replay_edits(batch, ledger)
    assert {r.edit_id: r.txn_id for r in out.collect()} == {1: BIG, 2: BIG + 2, 3: BIG + 3}
    assert {r.txn_id for r in edits.edited_ledger(batch, ledger, out).collect()} == {BIG - 1, BIG + 1, BIG + 2, BIG + 3}


def test_many_edits_of_one_household(spark):
    """Deleting from the top lowers the next id down to the largest row that no edit names."""
    ledger = stored(spark, range(1, 2001))
    batch = table(spark, "ledger_edits", [edit(i, "delete", 2001 - i) for i in range(1, 1501)] + [edit(1501, "insert", None)])
    assert edits.replay_edits(batch, ledger).where("edit_id = 1501").first().txn_id == 501


def request(number, user, target, action, name, amount, kind=None):
    values = {"request_id": number, "user_id": user, "requested_at": dt.datetime(2024, 1, 1), "target": target,
              "action": action, "name": name, "amount": None if amount is None else Decimal(amount), "kind": kind}
    return tuple(values.get(f.name) for f in TABLE_SCHEMAS["catalog_requests"].fields)


def test_repeated_limit_key_counts_once(spark):
    config = table(spark, "config", [("u", "category_budgets", '{"x": 1, "y": 3, "x": 2}')])
    assert {(r.category, str(r.budget_limit)) for r in category_limits(config).collect()} == {("x", "2.00"), ("y", "3.00")}


def test_number_like_flags(spark):
    cells = {"0f": True, "0d": True, "0.0": False, "-2": True, "0": False, "nan": True, "0e5": False, None: False}
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert {r.c: r.flag for r in df.select("c", parse_flag(F.col("c")).alias("flag")).collect()} == cells


def test_setup_replaces_stored_categories(spark, tmp_path):
    base = str(tmp_path / "in")
    at = dt.datetime(2024, 1, 1)
    rows = {"households": [("u", at)], "categories": [("u", "Gasto", "Vieja"), ("u", "Gasto", "Comida"), ("v", "Gasto", "Otra")],
            "signups": [(1, "u", at, "Ana", Decimal("10.00"), "Mensual", "Ana", "Banco", Decimal("0.00"), "Viaje", Decimal("5.00"), 30)],
            "config": [("u", "category_budgets", '{"Vieja": 1}')]}
    for name in TABLE_SCHEMAS:
        table(spark, name, rows.get(name, [])).write.parquet(f"{base}/{name}.parquet")
    out = str(tmp_path / "out")
    maintenance.household_setup(spark, base, out)
    names = [(r.user_id, r.kind, r.name) for r in spark.read.parquet(f"{out}/categories").collect()]
    assert len(names) == 13 and len(set(names)) == 13 and ("u", "Gasto", "Vieja") not in names and ("v", "Gasto", "Otra") in names
    assert [r.value for r in spark.read.parquet(f"{out}/config").collect()] == ["{}"]
