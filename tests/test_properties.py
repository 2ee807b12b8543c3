"""Laws the reports obey on the sf0.01 tables."""

import math
import tempfile

from pyspark.sql import functions as F

from hearthbook.functions.columns import clean_ledger
from hearthbook.operators import balances, imports, reports
from hearthbook.sources.tables import Store
from tests.builders import D, ledger_rows, table


def rows_by_user(df, col):
    return {r["user_id"]: r[col] for r in df.collect()}


def test_shares_sum_to_100(spark, sf001):
    led = clean_ledger(Store(spark, sf001).transactions)
    sums = (reports.expense_distribution(led).where(F.col("share").isNotNull())
            .groupBy("user_id").agg(F.sum("share").alias("s")).collect())
    assert sums and all(math.isclose(r.s, 100.0, rel_tol=1e-9) for r in sums)


def test_last_running_total_is_net_and_months_add_up(spark, sf001):
    s = Store(spark, sf001)
    led = clean_ledger(s.transactions)
    cum = reports.cumulative_balance(reports.daily_cash_flow(led))
    last = rows_by_user(cum.groupBy("user_id").agg(F.max_by("cumulative", "day").alias("last")), "last")
    net = rows_by_user(reports.net_balance(s.households, led), "net")
    assert all(net[u] == v for u, v in last.items())
    months = rows_by_user(reports.monthly_cash_flow(led).groupBy("user_id").agg(F.sum("net").alias("n")), "n")
    assert all(net[u] == v for u, v in months.items())


def test_recurring_by_category_adds_up_to_surplus(spark, sf001):
    s = Store(spark, sf001)
    led = clean_ledger(s.transactions)
    by_cat = reports.recurring_commitments_by_category(led).groupBy("user_id").agg(
        F.sum(F.when(F.col("kind") == "Ingreso", F.col("monthly")).otherwise(-F.col("monthly"))).alias("m"))
    surplus = rows_by_user(reports.fixed_surplus(s.households, led), "surplus")
    for r in by_cat.collect():
        assert math.isclose(r.m, surplus[r.user_id], rel_tol=1e-9, abs_tol=1e-6)


def test_transfer_between_listed_accounts_keeps_total(spark):
    households = table(spark, "households", [("a", None)])
    accounts = table(spark, "accounts", [("a", "Banco", "Banco", D(100)), ("a", "Caja", "Efectivo", D(5))])
    before = ledger_rows("a", [(1, "2024-01-01 00:00:00", "Gasto", "Comida", "Banco", 7, "N/A", "N/A", False, "Única/N/A")])
    after = before + ledger_rows("a", [(2, "2024-01-02 00:00:00", "Transferencia", "N/A", "Banco", 40, "N/A", "Caja",
                                        False, "Única/N/A")])

    def total(rows):
        b = balances.account_balances(households, accounts, clean_ledger(table(spark, "transactions", rows)))
        return b.agg(F.sum("balance")).first()[0]
    assert total(before) == total(after) == D(98)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    s = Store(spark, sf001)
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        led = clean_ledger(s.transactions.repartition(int(n)))
        b = balances.account_balances(s.households, s.accounts, led)
        results.append(sorted((r.user_id, r.name, r.balance) for r in b.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_another_household_does_not_change_results(spark, sf001):
    s = Store(spark, sf001)
    extra = table(spark, "transactions", ledger_rows("zz-new", [
        (10**12, "2024-01-01 00:00:00", "Gasto", "Comida", "Banco", 9, "N/A", "N/A", True, "Mensual")]))
    base = reports.fixed_surplus(s.households, clean_ledger(s.transactions))
    more = reports.fixed_surplus(s.households, clean_ledger(s.transactions.unionByName(extra)))
    assert sorted(tuple(r) for r in base.collect()) == sorted(tuple(r) for r in more.collect())


def test_name_sync_is_idempotent(spark, sf001):
    s = Store(spark, sf001)
    batch = imports.import_normalize(s.ledger_imports)
    adds = imports.metadata_additions(batch, s.members, s.accounts, s.goals, s.categories)
    assert adds.count() > 0
    members, accounts, categories = imports.sync_tables(adds, s.members, s.accounts, s.categories)
    folder = tempfile.mkdtemp(prefix="sync-")
    members.write.parquet(f"{folder}/m")
    accounts.write.parquet(f"{folder}/a")
    categories.write.parquet(f"{folder}/c")
    again = imports.metadata_additions(batch, spark.read.parquet(f"{folder}/m"), spark.read.parquet(f"{folder}/a"),
                                       s.goals, spark.read.parquet(f"{folder}/c"))
    assert again.count() == 0
