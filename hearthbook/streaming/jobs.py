"""Stream jobs over the ledger and the submission tables.

Aggregating jobs keep a stateful ``groupBy`` in update mode with no
watermark: state holds one row per key (household and account, day, goal or
category-day), not per event, and a back-dated row updates its old key
instead of being dropped as late. Each micro-batch stores the keys it changed,
and the report is derived from the newest row of each key when it is read.
Restarting with the same ``out_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.functions.columns import clean_ledger, money, zero_money
from hearthbook.operators import balances, budgets, entries, goals, imports, reports
from hearthbook.operators.defaults import tenant_accounts
from hearthbook.plans import REPORT_DATE
from hearthbook.schemas import TABLE_SCHEMAS
from hearthbook.session import new_output_dir
from hearthbook.sources.tables import Store, conform
from hearthbook.streaming import snapshots
from hearthbook.streaming.snapshots import table_stream


def _run(stream: DataFrame, out_dir: str, handle: Callable[[DataFrame, int], None], mode: str) -> None:
    query = (stream.writeStream.outputMode(mode)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()


def _totals(spark: SparkSession, totals: DataFrame, keys: list[str], out_dir: str) -> DataFrame:
    """Run an aggregating stream over all waiting rows and return its totals by key.

    A micro-batch writes only the keys it changed.
    """
    folder = f"{out_dir}/totals"
    _run(totals, out_dir, lambda changed, batch_id: snapshots.write_changes(changed, folder, keys, batch_id), "update")
    return snapshots.current_rows(spark, folder, totals.schema, keys)


def streaming_balances(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       stream_dir: str | None = None) -> DataFrame:
    """Account balances kept current from a stream of ledger rows."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "streaming_balances")
    flows = balances.account_flows(clean_ledger(table_stream(spark, stream_dir or base_dir, "transactions")))
    return (tenant_accounts(s.households, s.accounts)
            .join(_totals(spark, flows, ["user_id", "name"], out_dir), ["user_id", "name"], "left")
            .select("user_id", "name", "account_type", "opening_balance",
                    money(F.col("opening_balance") + F.coalesce("flow", zero_money())).alias("balance")))


def streaming_daily_cash_flow(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              stream_dir: str | None = None) -> DataFrame:
    """Daily income, expense and net kept current; back-dated rows change old days."""
    out_dir = out_dir or new_output_dir(spark, "streaming_daily_cash_flow")
    daily = reports.daily_cash_flow(clean_ledger(table_stream(spark, stream_dir or base_dir, "transactions")))
    return _totals(spark, daily, ["user_id", "day"], out_dir)


def streaming_goal_progress(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            stream_dir: str | None = None) -> DataFrame:
    """Goal contributions kept current as transfers arrive."""
    out_dir = out_dir or new_output_dir(spark, "streaming_goal_progress")
    transfers = goals.transfers_in(clean_ledger(table_stream(spark, stream_dir or base_dir, "transactions")))
    return goals.with_contributions(Store(spark, base_dir).goals, _totals(spark, transfers, ["user_id", "name"], out_dir))


def streaming_daily_budget(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE,
                           out_dir: str | None = None, stream_dir: str | None = None) -> DataFrame:
    """Remaining budget, days left and daily allowance kept current."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "streaming_daily_budget")
    days = budgets.daily_expense(clean_ledger(table_stream(spark, stream_dir or base_dir, "transactions")))
    return budgets.budget_figures(budgets.budget_settings(s.households, s.config, as_of),
                                  _totals(spark, days, ["user_id", "day"], out_dir), as_of)


def streaming_budget_alerts(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE,
                            out_dir: str | None = None, stream_dir: str | None = None) -> DataFrame:
    """Category limits exceeded in the period; an alert disappears again if
    spending falls back under the limit."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "streaming_budget_alerts")
    spent = budgets.category_day_spend(clean_ledger(table_stream(spark, stream_dir or base_dir, "transactions")))
    return budgets.alerts_from(budgets.limits_vs_spend(
        s.households, s.config, _totals(spark, spent, ["user_id", "category", "day"], out_dir), as_of))


def _opening(spark: SparkSession, out_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` of the stored ledger as they were when the stream first started.

    They are summed once and kept with the stream, so that no batch reads the ledger.
    """
    folder = f"{out_dir}/opening_{name}"
    if not snapshots.versions(spark, folder):
        snapshots.write_version(rows, folder, 0)
    return snapshots.latest(spark, folder, rows.schema)


def _largest_ids(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("user_id").agg(F.max("txn_id").alias("txn_id"))


def streaming_ledger_import(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            stream_dir: str | None = None) -> DataFrame:
    """Append import of uploaded lines as they arrive, exactly once per line.

    Redelivered lines are dropped by a streaming deduplication on (upload_id,
    line_no) whose state lives in the checkpoint. Each micro-batch appends its
    valid rows to the ledger with fresh ids, quarantines rejected lines and, when
    it finds new names, writes new versions of the member, account and category
    tables.
    """
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "streaming_ledger_import")
    lines = table_stream(spark, stream_dir or base_dir, "ledger_imports").dropDuplicates(["upload_id", "line_no"])
    stored_ids = _opening(spark, out_dir, "ids", _largest_ids(s.transactions))

    def handle(batch: DataFrame, batch_id: int) -> None:
        def current(name: str) -> DataFrame:
            return snapshots.latest(spark, f"{out_dir}/{name}", TABLE_SCHEMAS[name], before=batch_id, first=s.table(name))

        classified = imports.classify_lines(batch).persist()
        valid = classified.where(F.col("reason").isNull())
        snapshots.write_version(valid.select(*imports.NORMALIZED_COLUMNS), f"{out_dir}/appended", batch_id)
        snapshots.write_version(classified.where(F.col("reason").isNotNull())
                                .select("upload_id", "line_no", "user_id", "reason"), f"{out_dir}/rejects", batch_id)
        added_ids = snapshots.all_versions(spark, f"{out_dir}/ids", stored_ids.schema, before=batch_id)
        numbered = conform(entries.assign_txn_ids(valid, stored_ids.unionByName(added_ids),
                                                  ["uploaded_at", "upload_id", "line_no"]), "transactions").persist()
        snapshots.write_version(numbered, f"{out_dir}/ledger", batch_id)
        snapshots.write_version(_largest_ids(numbered), f"{out_dir}/ids", batch_id)
        names = [current("members"), current("accounts"), current("categories")]
        adds = imports.metadata_additions(valid, names[0], names[1], s.goals, names[2]).persist()
        snapshots.write_version(adds, f"{out_dir}/additions", batch_id)
        if not adds.isEmpty():
            for name, table in zip(["members", "accounts", "categories"], imports.sync_tables(adds, *names)):
                snapshots.write_version(conform(table, name), f"{out_dir}/{name}", batch_id)
        for df in (adds, numbered, classified):
            df.unpersist()

    _run(lines, out_dir, handle, "append")
    empty = imports.import_normalize(spark.createDataFrame([], TABLE_SCHEMAS["ledger_imports"]))
    return snapshots.all_versions(spark, f"{out_dir}/appended", empty.schema)


def streaming_entry_registration(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                 stream_dir: str | None = None) -> DataFrame:
    """Validate and register entries as they arrive, appending accepted ones.

    Ids continue from the stored ledger and every earlier micro-batch, so a
    retried batch reproduces the same ids; goals are republished each batch from
    running transfer totals.
    """
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "streaming_entry_registration")
    stream = table_stream(spark, stream_dir or base_dir, "entries")
    stored_ids = _opening(spark, out_dir, "ids", _largest_ids(s.transactions))
    stored_transfers = _opening(spark, out_dir, "transfers", goals.transfers_in(clean_ledger(s.transactions)))
    out_schema = StructType.fromDDL("entry_id bigint, user_id string, accepted boolean, reason string, txn_id bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        added_ids = snapshots.all_versions(spark, f"{out_dir}/ids", stored_ids.schema, before=batch_id)
        validated = entries.validate_entries(batch, s.accounts, s.goals, s.members, s.categories)
        registered = entries.register_entries(validated, stored_ids.unionByName(added_ids)).persist()
        new_rows = conform(entries.entry_ledger_rows(registered), "transactions")
        snapshots.write_version(registered.select(*out_schema.names), f"{out_dir}/outcomes", batch_id)
        snapshots.write_version(new_rows, f"{out_dir}/ledger", batch_id)
        snapshots.write_version(_largest_ids(new_rows), f"{out_dir}/ids", batch_id)
        snapshots.write_version(goals.transfers_in(clean_ledger(new_rows)), f"{out_dir}/transfers", batch_id)
        transfers = (stored_transfers.unionByName(
            snapshots.all_versions(spark, f"{out_dir}/transfers", stored_transfers.schema, before=batch_id + 1))
            .groupBy("user_id", "name").agg(F.sum("transferred").alias("transferred")))
        snapshots.write_version(conform(goals.with_contributions(s.goals, transfers), "goals"), f"{out_dir}/goals",
                                batch_id)
        registered.unpersist()

    _run(stream, out_dir, handle, "append")
    return snapshots.all_versions(spark, f"{out_dir}/outcomes", out_schema)
