"""Helpers for storing lists and maps, tenant-scoped reads, windows and appends."""

import datetime as dt
from hearthbook.operators import defaults
from hearthbook.sources.tables import read_table
from tests.builders import  table


def test_map_and_list_round_trip(spark):
    households = table(spark, "households", [("a", None), ("b", None)])
    categories = table(spark, "categories", [("a", "Gasto", "Ocio"), ("a", "Gasto", "Ocio"), ("a", "Ingreso", "X")])
    back = defaults.categories_from_map(defaults.tenant_category_map(households, categories))
    assert sorted(tuple(r) for r in back.where("user_id = 'a'").collect()) == [
        ("a", "Gasto", "Ocio"), ("a", "Gasto", "Ocio"), ("a", "Ingreso", "X")]
    assert back.where("user_id = 'b'").count() == 12
    members = table(spark, "members", [("a", "Ana"), ("a", "Ana")])
    lists = defaults.tenant_member_list(households, members)
    assert sorted(tuple(r) for r in defaults.members_from_lists(lists).collect()) == [("a", "Ana"), ("a", "Ana")]


def test_read_table_for_some_tenants(spark, tmp_path):
    table(spark, "members", [("a", "Ana"), ("b", "Noa")]).write.parquet(str(tmp_path / "members.parquet"))
    only_b = read_table(spark, str(tmp_path), "members", tenants=table(spark, "households", [("b", None)]))
    assert [tuple(r) for r in only_b.collect()] == [("b", "Noa")]
