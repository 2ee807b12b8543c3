"""Per-household lists and maps with defaults, and the combined settings batch."""

import os

from hearthbook.operators import defaults
from hearthbook.plans import maintenance
from tests.builders import D, T, table


def test_category_map_sorted_with_repeats_and_defaults(spark):
    households = table(spark, "households", [("a", None), ("b", None), ("c", None)])
    categories = table(spark, "categories", [
        ("a", "Gasto", "Ocio"), ("a", "Gasto", "Comida"), ("a", "Gasto", "Comida"), ("a", "Gasto", "Árbol"),
        ("b", "Ingreso", "Sueldo"), ("zz", "Gasto", "Otro")])
    got = {r.user_id: r.categories for r in defaults.tenant_category_map(households, categories).collect()}
    assert got["a"] == {"Gasto": ["Comida", "Comida", "Ocio", "Árbol"]}
    assert got["b"] == {"Ingreso": ["Sueldo"]}
    assert got["c"]["Ingreso"] == ["Freelance", "Inversión", "Otros Ingresos", "Regalo", "Salario"]
    assert got["c"]["Gasto"][0] == "Alquiler" and len(got["c"]["Gasto"]) == 7
    assert "zz" not in got
    opts = defaults.category_options(households, categories).where("user_id = 'c'").orderBy("position").collect()
    assert [r.name for r in opts][:6] == ["Freelance", "Inversión", "Otros Ingresos", "Regalo", "Salario", "Alquiler"]


def test_member_list(spark):
    households = table(spark, "households", [("a", None), ("b", None)])
    members = table(spark, "members", [("a", " Ana"), ("a", "Luis"), ("a", "Luis")])
    got = {r.user_id: r.members for r in defaults.tenant_member_list(households, members).collect()}
    assert got == {"a": [" Ana", "Luis", "Luis"], "b": []}


def test_catalog_maintenance_covers_every_target(spark, tmp_path):
    base = str(tmp_path / "t")
    table(spark, "households", [("u1", None)]).write.parquet(f"{base}/households.parquet")
    table(spark, "accounts", []).write.parquet(f"{base}/accounts.parquet")
    table(spark, "categories", []).write.parquet(f"{base}/categories.parquet")
    table(spark, "members", []).write.parquet(f"{base}/members.parquet")
    table(spark, "goals", []).write.parquet(f"{base}/goals.parquet")
    table(spark, "config", []).write.parquet(f"{base}/config.parquet")
    table(spark, "transactions", []).write.parquet(f"{base}/transactions.parquet")
    now = T("2024-05-01 00:00:00")

    def req(rid, target, action, name, kind=None, amount=None, acc_type=None):
        return (rid, "u1", now, target, action, kind, name, None, acc_type, D(amount) if amount is not None else None,
                None, None, None)

    table(spark, "catalog_requests", [
        req(1, "account", "add", "Caja", acc_type="Efectivo", amount=3),
        req(2, "member", "add", "Ana"), req(3, "member", "add", "Ana"),
        req(4, "category", "add", "Comida", kind="Gasto"),
        req(5, "goal", "add", "Casa", amount=100),
        req(6, "budget", "set", None, amount=5),
        req(7, "category_budget", "set", "Ocio", amount=20),
    ]).write.parquet(f"{base}/catalog_requests.parquet")
    out_dir = str(tmp_path / "run")
    got = {r.request_id: (r.target, r.accepted, r.reason) for r in maintenance.catalog_maintenance(
        spark, base, out_dir=out_dir).collect()}
    assert got == {1: ("account", True, None), 2: ("member", True, None), 3: ("member", False, "exists"),
                   4: ("category", False, "exists"), 5: ("goal", True, None),
                   6: ("budget", False, "bad_period"), 7: ("category_budget", True, None)}
    assert sorted(r.name for r in spark.read.parquet(os.path.join(out_dir, "accounts")).collect()) == ["Caja", "Efectivo"]
    config = {r.key: r.value for r in spark.read.parquet(os.path.join(out_dir, "config")).collect()}
    assert config == {"category_budgets": '{"Ocio":20.00}'}
