"""Jobs that change stored tables: entries, grid edits, settings requests,
goal refresh and the nightly dashboard load. Each writes its new tables into
a fresh run folder (``out_dir``), which later jobs can read as their tables, and
returns its per-request result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.columns import clean_ledger
from hearthbook.operators import cleaning, dashboard, edits, entries, goals, lists, repair, repeats, requests, setup
from hearthbook.plans import REPORT_DATE
from hearthbook.schemas import EXPENSE
from hearthbook.session import new_output_dir
from hearthbook.sources.sinks import finish_run, replace_tenant_rows, upsert_config, write_table, write_tables
from hearthbook.sources.tables import Store, conform


def entry_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every submitted entry checked against the form's rules, accepted ones normalized."""
    s = Store(spark, base_dir)
    v = entries.validate_entries(s.entries, s.accounts, s.goals, s.members, s.categories)
    return v.select("entry_id", "user_id", "accepted", "reason", "category", "destination", "recurring",
                    "frequency")


def transaction_id_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fresh ids for every submitted entry, following each household's largest id."""
    s = Store(spark, base_dir)
    return (entries.assign_txn_ids(s.entries.select("entry_id", "user_id"), s.transactions, ["entry_id"])
            .select("entry_id", "user_id", "txn_id"))


def entry_registration(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate submissions, append the accepted ones and refresh goals."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "entry_registration")
    v = entries.validate_entries(s.entries, s.accounts, s.goals, s.members, s.categories)
    registered = write_tables(spark, out_dir, {"registered_entries": entries.register_entries(v, s.transactions)})[
        "registered_entries"]
    new_rows = write_tables(spark, out_dir, {
        "new_transactions": conform(entries.entry_ledger_rows(registered), "transactions")})["new_transactions"]
    ledger = s.transactions.unionByName(new_rows)
    write_tables(spark, out_dir, {"goals": goals.goal_progress(s.goals, clean_ledger(ledger))})
    finish_run(s, out_dir, appended={"transactions": f"{out_dir}/new_transactions"})
    return registered.select("entry_id", "user_id", "accepted", "reason", "txn_id")


def ledger_edit_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply grid edits in order per household and refresh goals."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "ledger_edit_apply")
    ledger = clean_ledger(s.transactions)
    outcomes = write_tables(spark, out_dir, {"edit_outcomes": edits.replay_edits(s.ledger_edits, ledger)})[
        "edit_outcomes"]
    new_ledger = write_tables(spark, out_dir, {
        "transactions": edits.edited_ledger(s.ledger_edits, ledger, outcomes)})["transactions"]
    write_tables(spark, out_dir, {"goals": goals.goal_progress(s.goals, new_ledger)})
    finish_run(s, out_dir)
    return outcomes.select("edit_id", "user_id", "outcome", "txn_id")


def ledger_deletions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove requested rows, write the ledger and refreshed goals, and count removals."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "ledger_deletions")
    counts, remaining = edits.ledger_deletions(s.ledger_edits, s.transactions)
    written = write_tables(spark, out_dir, {"transactions": remaining, "deletion_counts": counts})
    write_tables(spark, out_dir, {"goals": goals.goal_progress(s.goals, written["transactions"])})
    finish_run(s, out_dir)
    return written["deletion_counts"]


def goal_progress_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the goals table with contributions recomputed from the ledger."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "goal_progress_refresh")
    written = write_tables(spark, out_dir, {"goals": goals.goal_progress(s.goals, clean_ledger(s.transactions))})
    finish_run(s, out_dir)
    return cleaning.clean_goals(written["goals"])


def dashboard_refresh(spark: SparkSession, base_dir: str, as_of: dt.date = REPORT_DATE,
                      out_dir: str | None = None) -> DataFrame:
    """Nightly load: refresh goals and write one headline row per household.

    Both outputs come from one grouping-sets aggregate over a single ledger
    scan, written to the run folder first.
    """
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "dashboard_refresh")
    rollup = write_tables(spark, out_dir, {"ledger_rollup": dashboard.ledger_rollup(clean_ledger(s.transactions))})[
        "ledger_rollup"]
    headlines, refreshed = dashboard.dashboard_figures(s.households, s.accounts, s.goals, s.config, rollup, as_of)
    written = write_tables(spark, out_dir, {"goals": refreshed, "headlines": headlines})
    finish_run(s, out_dir)
    return written["headlines"]


def _ledger(s: Store) -> DataFrame:
    return clean_ledger(s.transactions)


def account_requests_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply account add and delete requests in order; write the accounts table."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "account_requests_apply")
    outcomes, table = requests.apply_account_requests(s.catalog_requests, s.households, s.accounts, _ledger(s))
    written = write_tables(spark, out_dir, {"request_outcomes": outcomes, "accounts": table})
    finish_run(s, out_dir)
    return written["request_outcomes"]


def member_requests_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply member add and delete requests in order; write the members table."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "member_requests_apply")
    outcomes, table = requests.apply_member_requests(s.catalog_requests, s.members, _ledger(s))
    written = write_tables(spark, out_dir, {"request_outcomes": outcomes, "members": table},
                           sort_by={"members": ["user_id", "name"]})
    finish_run(s, out_dir)
    return written["request_outcomes"]


def category_requests_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply category add and delete requests in order; write categories and limits."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "category_requests_apply")
    outcomes, table, limits = requests.apply_category_requests(
        s.catalog_requests, s.households, s.categories, _ledger(s), s.config)
    written = write_tables(spark, out_dir, {
        "request_outcomes": outcomes, "categories": table, "config": upsert_config(s.config, limits)},
        sort_by={"categories": ["user_id", "kind", "name"]})
    finish_run(s, out_dir)
    return written["request_outcomes"]


def goal_requests_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply goal add, edit and delete requests in order; write goals with fresh contributions."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "goal_requests_apply")
    led = write_tables(spark, out_dir, {"ledger_use": requests.ledger_use(_ledger(s))})["ledger_use"]
    outcomes, table = requests.apply_goal_requests(s.catalog_requests, s.goals, led)
    refreshed = goals.goal_progress(table.withColumn("contributed", F.lit(None).cast("decimal(18,2)")), led)
    written = write_tables(spark, out_dir, {"request_outcomes": outcomes, "goals": refreshed})
    finish_run(s, out_dir)
    return written["request_outcomes"]


def budget_requests_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the last accepted budget request of each household."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "budget_requests_apply")
    outcomes, updates = requests.apply_budget_requests(s.catalog_requests, s.config)
    written = write_tables(spark, out_dir, {"request_outcomes": outcomes,
                                            "config": upsert_config(s.config, updates)})
    finish_run(s, out_dir)
    return written["request_outcomes"]


def category_limit_requests_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace each requesting household's category limits with its accepted set."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "category_limit_requests_apply")
    outcomes, updates = requests.apply_limit_requests(s.catalog_requests)
    written = write_tables(spark, out_dir, {"request_outcomes": outcomes,
                                            "config": upsert_config(s.config, updates)})
    finish_run(s, out_dir)
    return written["request_outcomes"]


def catalog_maintenance(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply one batch of settings requests of every kind and write every
    changed table. Targets touch disjoint tables, except that deleting an
    expense category also drops its limit, stored or set earlier in the batch."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "catalog_maintenance")
    led = write_tables(spark, out_dir, {"ledger_use": requests.ledger_use(_ledger(s))})["ledger_use"]
    req = s.catalog_requests
    acc_out, acc_t = requests.apply_account_requests(req, s.households, s.accounts, led)
    mem_out, mem_t = requests.apply_member_requests(req, s.members, led)
    cat_out, cat_t, cat_limits = requests.apply_category_requests(req, s.households, s.categories, led, s.config)
    goal_out, goal_t = requests.apply_goal_requests(req, s.goals, led)
    bud_out, bud_updates = requests.apply_budget_requests(req, s.config)
    removed = (req.where("target = 'category' and action = 'delete'").where(F.col("kind") == EXPENSE)
               .join(cat_out.where("accepted").select("request_id"), "request_id", "left_semi")
               .select("user_id", "name", "request_id"))
    lim_out, lim_updates = requests.apply_limit_requests(req, removed)
    config = upsert_config(upsert_config(upsert_config(s.config, cat_limits), lim_updates), bud_updates)
    goals_t = goals.goal_progress(goal_t.withColumn("contributed", F.lit(None).cast("decimal(18,2)")), led)
    outcomes = (acc_out.unionByName(mem_out).unionByName(cat_out).unionByName(goal_out)
                .unionByName(bud_out).unionByName(lim_out)
                .join(req.select("request_id", "target", "action"), "request_id")
                .select("request_id", "user_id", "target", "action", "accepted", "reason"))
    written = write_tables(spark, out_dir, {
        "request_outcomes": outcomes, "accounts": acc_t, "members": mem_t, "categories": cat_t,
        "goals": goals_t, "config": config},
        sort_by={"members": ["user_id", "name"], "categories": ["user_id", "kind", "name"]})
    finish_run(s, out_dir)
    return written["request_outcomes"]


def household_setup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seed households that have nothing stored from their first wizard submission."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "household_setup")
    decisions = write_tables(spark, out_dir, {"setup_decisions": setup.setup_decisions(
        s.signups, s.households, s.accounts, s.transactions)})["setup_decisions"]
    seeded = setup.setup_tables(decisions)
    new = decisions.where("accepted").select("user_id")
    # Such a household has neither accounts nor ledger rows, so these are added; it may
    # already have stored settings, and what the wizard stores takes their place.
    added = {name: f"{out_dir}/new_{name}" for name in ("accounts", "transactions")}
    write_tables(spark, out_dir, {
        **{f"new_{name}": conform(seeded[name], name) for name in added},
        "config": upsert_config(s.config, seeded["config"]),
        **{name: replace_tenant_rows(s.table(name), seeded[name], new) for name in ("members", "goals", "categories")}})
    finish_run(s, out_dir, appended=added)
    return decisions.select("signup_id", "user_id", "accepted", "members", "income_member", "goal_date")


def ledger_name_repair(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give ledger kinds and names the registered spelling where only letter case
    or outer white space differs; returns the rows that changed."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "ledger_name_repair")
    # The mark on changed rows is stored beside the ledger's own columns, which are all that other jobs read.
    marked = repair.repaired_ledger(s.transactions, s.households, s.accounts, s.goals, s.members, s.categories)
    path = write_table(marked, f"{out_dir}/transactions")
    ledger = spark.read.schema(marked.schema).parquet(path)
    write_tables(spark, out_dir, {"goals": goals.goal_progress(s.goals, clean_ledger(ledger))})
    finish_run(s, out_dir)
    return ledger.where("repaired").select("txn_id", "user_id", "kind", "category", "account", "member", "destination")


def edited_lists_save(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the category and member lists that households saved as a whole;
    returns the names whose number of rows changed."""
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "edited_lists_save")
    changes, categories, members = lists.save_edited_lists(s.saved_lists, s.categories, s.members)
    written = write_tables(spark, out_dir, {"list_changes": changes, "categories": categories, "members": members})
    finish_run(s, out_dir)
    return written["list_changes"]


def ledger_repeat_cleanup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take repeated rows out of the ledger and refresh goals.

    The removed rows are set aside in full in ``<out_dir>/repeated_rows``, so
    that genuine repeats can be put back.
    """
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "ledger_repeat_cleanup")
    dated = s.transactions.where(F.col("ts").isNotNull())
    removed = write_tables(spark, out_dir, {"repeated_rows": repeats.repeated_rows(dated)})["repeated_rows"]
    ledger = write_tables(spark, out_dir, {"transactions": dated.join(
        removed.select("user_id", "txn_id"), ["user_id", "txn_id"], "left_anti")})["transactions"]
    write_tables(spark, out_dir, {"goals": goals.goal_progress(s.goals, clean_ledger(ledger))})
    finish_run(s, out_dir)
    return removed.select("txn_id", "user_id", "kept_txn_id")
