"""Append streams deliver every line or entry exactly once across a restart."""

import os

from hearthbook.operators import imports
from hearthbook.schemas import TABLE_SCHEMAS
from hearthbook.streaming import jobs, snapshots
from tests.builders import D, T, ledger_rows, table
from tests.compare import same_rows


def put(spark, folder, name, rows, part):
    table(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet", f"part{part}"))


def empty_tables(spark, base, names):
    for n in names:
        table(spark, n, []).write.parquet(f"{base}/{n}.parquet")


def line(upload, no, fecha, monto, tipo="Gasto"):
    return (upload, "u1", "append", T("2024-02-01 00:00:00"), no, fecha, tipo, "Comida", "Banco", monto,
            None, "Ana", None, None, None)


def test_ledger_import_stream_once_per_line(spark, tmp_path):
    base, incoming, out = str(tmp_path / "t"), str(tmp_path / "in"), str(tmp_path / "out")
    empty_tables(spark, base, ["transactions", "members", "accounts", "goals", "categories"])
    first = [line(1, 2, "2024-01-02", "5"), line(1, 3, "bad", "5")]
    second = [line(1, 2, "2024-01-02", "5"),              # redelivered copy of an earlier line
              line(2, 2, "2023-06-01", "7"),              # old date: kept
              line(2, 3, "2023-06-02", "x")]
    put(spark, incoming, "ledger_imports", first, 0)
    jobs.streaming_ledger_import(spark, base, out_dir=out, stream_dir=incoming)
    put(spark, incoming, "ledger_imports", second, 1)
    got = jobs.streaming_ledger_import(spark, base, out_dir=out, stream_dir=incoming)
    want = imports.import_normalize(table(spark, "ledger_imports", first + second))
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
    ledger = jobs.snapshots.all_versions(spark, f"{out}/ledger", table(spark, "transactions", []).schema)
    assert sorted(r.txn_id for r in ledger.collect()) == [1, 2]
    rejects = jobs.snapshots.all_versions(spark, f"{out}/rejects", "upload_id long, line_no int, user_id string, reason string")
    assert sorted((r.upload_id, r.reason) for r in rejects.collect()) == [(1, "bad_date"), (2, "bad_amount")]


def entry(eid, kind, amount):
    return (eid, "u1", T("2024-03-01 10:00:00"), T("2023-01-01 00:00:00"), kind, "Comida", "Efectivo", D(amount), "",
            "N/A", "N/A", False, None)


def test_import_stream_keeps_name_tables_and_ids(spark, tmp_path):
    base, out = str(tmp_path / "base"), str(tmp_path / "out")
    for name in TABLE_SCHEMAS:
        table(spark, name, {"transactions": ledger_rows("u", [
            (7, "2024-01-01", "Gasto", "Comida", "Efectivo", 1, "N/A", "N/A", False, None)])}.get(name, [])
        ).write.parquet(f"{base}/{name}.parquet")

    def upload(number, account):
        table(spark, "ledger_imports", [(number, "u", "append", T("2024-06-01"), 2, "2024-05-01", "Gasto", "Cine", account,
                                         "5", None, "Ana", None, None, None)]).write.mode("append").parquet(
            f"{base}/ledger_imports.parquet")
        jobs.streaming_ledger_import(spark, base, out_dir=out)

    def newest(name):
        return snapshots.latest(spark, f"{out}/{name}", TABLE_SCHEMAS[name])

    upload(1, "Banco")
    upload(2, "Caja")
    assert sorted(r["name"] for r in newest("accounts").collect()) == ["Banco", "Caja", "Efectivo"]
    assert [r["name"] for r in newest("members").collect()] == ["Ana"]
    assert newest("categories").where("name = 'Cine'").count() == 1
    ledger = snapshots.all_versions(spark, f"{out}/ledger", TABLE_SCHEMAS["transactions"])
    assert sorted(r.txn_id for r in ledger.collect()) == [8, 9]
