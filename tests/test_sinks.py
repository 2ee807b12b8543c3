"""Table replacement and settings upserts leave other households alone."""

from hearthbook.sources.sinks import replace_tenant_rows, upsert_config
from tests.builders import table


def test_replace_tenant_rows(spark):
    members = table(spark, "members", [("a", "Ana"), ("a", "Luis"), ("b", "Noa"), ("c", "Sol")])
    new = table(spark, "members", [("a", "Eva")])
    tenants = table(spark, "households", [("a", None), ("c", None)])
    got = sorted(tuple(r) for r in replace_tenant_rows(members, new, tenants).collect())
    assert got == [("a", "Eva"), ("b", "Noa")]          # c had no new rows: cleared


def test_upsert_config_is_idempotent(spark):
    config = table(spark, "config", [("a", "budget_config", "{}"), ("a", "category_budgets", '{"X": 1}'),
                                     ("b", "budget_config", "{}")])
    updates = table(spark, "config", [("a", "budget_config", '{"budget_amount": 5}'), ("c", "budget_config", "{}")])
    once = upsert_config(config, updates)
    twice = upsert_config(once, updates)
    expected = [("a", "budget_config", '{"budget_amount": 5}'), ("a", "category_budgets", '{"X": 1}'),
                ("b", "budget_config", "{}"), ("c", "budget_config", "{}")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_scale_conf_bounds_partition_width():
    from hearthbook.session import scale_conf
    assert scale_conf(0)["spark.sql.shuffle.partitions"] == "200"
    assert scale_conf(100 * 1024 ** 4)["spark.sql.shuffle.partitions"] == "409601"
    assert scale_conf(1024 ** 4)["spark.sql.shuffle.partitions"] == "4097"


def test_command_line_runner(spark, sf001, tmp_path):
    from hearthbook.__main__ import find_job, main
    assert find_job("net_balance").__name__ == "net_balance"
    out = str(tmp_path / "net")
    main(["net_balance", sf001, out, "--as-of", "2024-01-20"])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/households.parquet").count()
