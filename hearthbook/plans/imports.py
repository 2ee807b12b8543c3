"""CSV ledger import jobs over the uploaded-lines table.

Uploads of one household apply in (uploaded_at, upload_id) order: an append
adds its valid rows, a replace swaps the whole ledger for them, and an upload
with no valid row or a missing required column changes nothing. Per-upload
bookkeeping is a window over one row per upload; the line rows themselves
are only filtered, numbered and unioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthbook.functions.columns import clean_ledger, money, zero_money
from hearthbook.operators import balances, entries, goals, imports, overlap, undo
from hearthbook.operators.defaults import tenant_accounts
from hearthbook.operators.ranking import positions
from hearthbook.schemas import IMPORT_OPTIONAL, IMPORT_REQUIRED, LEDGER_COLUMNS, MONEY_OUT
from hearthbook.session import new_output_dir
from hearthbook.sources.csv_io import csv_headers, csv_lines, read_csv_records, write_ledger_csv
from hearthbook.sources.sinks import finish_run, replace_tenant_rows, write_tables
from hearthbook.sources.tables import Store, conform


def import_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid uploaded lines as typed ledger rows (repeated lines once)."""
    return imports.import_normalize(Store(spark, base_dir).ledger_imports)


def import_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded lines that cannot be imported, with the first failing check."""
    return imports.import_rejects(Store(spark, base_dir).ledger_imports)


def import_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload: distinct lines, valid lines and rejections by reason."""
    return imports.import_report(Store(spark, base_dir).ledger_imports)


def upload_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload: required and optional columns absent from the file."""
    return imports.upload_header_check(Store(spark, base_dir).ledger_imports)


def new_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members used in valid uploaded lines that are not registered."""
    s = Store(spark, base_dir)
    return imports.new_members(imports.import_normalize(s.ledger_imports), s.members)


def new_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts used in valid uploaded lines that are neither registered accounts nor goals."""
    s = Store(spark, base_dir)
    return imports.new_accounts(imports.import_normalize(s.ledger_imports), s.accounts, s.goals)


def new_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income and expense categories in valid uploaded lines not registered for their kind."""
    s = Store(spark, base_dir)
    return imports.new_categories(imports.import_normalize(s.ledger_imports), s.categories)


def metadata_sync(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register every name discovered in valid imported lines and write the
    member, account and category tables with the additions appended."""
    s = Store(spark, base_dir)
    batch = imports.import_normalize(s.ledger_imports)
    out_dir = out_dir or new_output_dir(spark, "metadata_sync")
    adds = write_tables(spark, out_dir, {"additions": imports.metadata_additions(
        batch, s.members, s.accounts, s.goals, s.categories)})["additions"]
    members_t, accounts_t, categories_t = imports.sync_tables(adds, s.members, s.accounts, s.categories)
    write_tables(spark, out_dir, {"members": members_t, "accounts": accounts_t, "categories": categories_t},
                 sort_by={"members": ["user_id", "name"], "categories": ["user_id", "kind", "name"]})
    finish_run(s, out_dir)
    return adds


def applied_uploads(classified: DataFrame, header: DataFrame) -> DataFrame:
    """One row per upload with line counts, whether it applies, its segment
    (number of applied replaces so far) and its household's last segment."""
    per_upload = classified.groupBy("upload_id").agg(
        F.max("user_id").alias("user_id"), F.max("mode").alias("mode"),
        F.max("uploaded_at").alias("uploaded_at"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid"))
    valid_rows = F.when(F.col("ok"), F.col("valid")).otherwise(F.lit(0)).cast("long")
    running = (Window.partitionBy("user_id").orderBy("uploaded_at", "upload_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_replace = F.col("applied") & (F.col("mode") == "replace")
    return (per_upload.join(header.select("upload_id", "ok"), "upload_id")
            .withColumn("valid_rows", valid_rows).withColumn("applied", F.col("valid_rows") > 0)
            .withColumn("segment", F.sum(is_replace.cast("long")).over(running))
            .withColumn("final_segment", F.max("segment").over(Window.partitionBy("user_id"))))


def upload_outcomes(uploads: DataFrame, stored_ledger: DataFrame) -> DataFrame:
    """Each upload of ``applied_uploads`` with its dropped lines and the
    household's ledger size right after it."""
    stored = stored_ledger.groupBy("user_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    seg_running = (Window.partitionBy("user_id", "segment").orderBy("uploaded_at", "upload_id")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    added = F.sum("valid_rows").over(seg_running)
    base = F.when(F.col("segment") == 0, F.coalesce("stored_rows", F.lit(0))).otherwise(F.lit(0))
    return (uploads.join(stored, "user_id", "left")
            .withColumn("ledger_rows_after", (base + added).cast("long"))
            .withColumn("dropped_rows", (F.col("lines") - F.col("valid_rows")).cast("long")))


def surviving_rows(classified: DataFrame, stored: DataFrame, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored rows, imported lines) that make up the ledger after every upload:
    stored rows stay unless a replace applied, lines unless a later one did."""
    replaced = uploads.where(F.col("final_segment") > 0).select("user_id").distinct()
    keep_uploads = uploads.where(F.col("applied") & (F.col("segment") == F.col("final_segment"))).select("upload_id")
    return (stored.join(replaced, "user_id", "left_anti"),
            classified.where(F.col("reason").isNull()).join(keep_uploads, "upload_id", "left_semi"))


def imported_rows(lines: DataFrame, transactions: DataFrame) -> DataFrame:
    """Imported lines as ledger rows with ids after the household's largest id."""
    numbered = positions(lines, ["user_id"], ["uploaded_at", "upload_id", "line_no"],
                         [F.col("uploaded_at"), F.col("upload_id"), F.shiftright("line_no", 16)], name="seq")
    top = transactions.groupBy("user_id").agg(F.max("txn_id").alias("top"))
    return (numbered.join(top, "user_id", "left")
            .withColumn("txn_id", F.coalesce("top", F.lit(0)) + F.col("seq"))
            .select(*LEDGER_COLUMNS))


def csv_ledger_import(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every uploaded ledger, register new names, refresh goals and
    write the new tables, the quarantine and the per-upload report.

    Lines are classified once and written; every later step reads that table.
    Imported rows go to ``new_transactions``, on top of the stored ledger. Only
    if an upload replaces a ledger are the stored rows that remain written anew.
    """
    s = Store(spark, base_dir)
    lines = s.ledger_imports
    out_dir = out_dir or new_output_dir(spark, "csv_ledger_import")
    first = write_tables(spark, out_dir, {"classified_lines": imports.classify_lines(lines),
                                          "header_check": imports.upload_header_check(lines)})
    classified = first["classified_lines"]
    stored = clean_ledger(s.transactions)
    outcomes = write_tables(spark, out_dir, {"upload_outcomes": upload_outcomes(
        applied_uploads(classified, first["header_check"]), stored)})["upload_outcomes"]
    kept, valid = surviving_rows(classified, stored, outcomes)
    new_rows = write_tables(spark, out_dir, {"new_transactions": conform(
        imported_rows(valid, s.transactions), "transactions")})["new_transactions"]
    if not outcomes.where("final_segment > 0").isEmpty():
        stored = write_tables(spark, out_dir, {"transactions": kept})["transactions"]
    ledger = stored.select(*LEDGER_COLUMNS).unionByName(new_rows)
    applied = outcomes.where("applied").select("upload_id")
    batch = (classified.where(F.col("reason").isNull()).join(applied, "upload_id", "left_semi")
             .select(*imports.NORMALIZED_COLUMNS))
    report = outcomes.select("upload_id", "user_id", "mode", "valid_rows", "dropped_rows", "ledger_rows_after")
    written = write_tables(spark, out_dir, {
        "import_rejects": classified.where(F.col("reason").isNotNull())
        .select("upload_id", "line_no", "user_id", "reason"),
        "import_report": report, **_names_and_goals(s, batch, ledger, out_dir)})
    finish_run(s, out_dir, appended={"transactions": f"{out_dir}/new_transactions"})
    return written["import_report"]


def upload_undo(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the uploads of ``base_dir`` without those that households asked to undo.

    ``base_dir`` holds the ledger as it was before the uploads. Returns for each
    request what it took out and brought back, counted from the ledger with all
    uploads; writes the ledger after all requests and refreshed goals. Names
    that an undone upload registered stay registered.
    """
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "upload_undo")
    stored = clean_ledger(s.transactions)
    classified = write_tables(spark, out_dir, {"classified_lines": imports.classify_lines(s.ledger_imports)})["classified_lines"]
    valid = classified.where(F.col("reason").isNull())
    uploads = (applied_uploads(classified, imports.upload_header_check(s.ledger_imports)).where("applied")
               .join(valid.groupBy("upload_id").agg(F.sum("amount").alias("amount")), "upload_id")
               .select("user_id", "upload_id", "mode", "uploaded_at", F.col("valid_rows").alias("rows"), money("amount").alias("amount")))
    before = stored.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"), money(F.sum("amount")).alias("amount"))
    pieces = write_tables(spark, out_dir, {"ledger_pieces": undo.ledger_pieces(s.upload_undos, uploads, before)})["ledger_pieces"]
    outcomes = write_tables(spark, out_dir, {"undo_outcomes": undo.undo_outcomes(s.upload_undos, pieces)})["undo_outcomes"]
    left = pieces.where((F.col("undone_at") == undo.NEVER) & (F.col("back_at") < undo.NEVER))
    lines = valid.join(left.select("upload_id"), "upload_id", "left_semi")
    rows = stored.join(left.where("upload_id is null").select("user_id"), "user_id", "left_semi").select(*LEDGER_COLUMNS)
    ledger = write_tables(spark, out_dir, {"transactions": rows.unionByName(imported_rows(lines, s.transactions))})["transactions"]
    write_tables(spark, out_dir, {"goals": goals.goal_progress(s.goals, clean_ledger(ledger))})
    finish_run(s, out_dir)
    return outcomes


def _names_and_goals(s: Store, batch: DataFrame, ledger: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """The member, account and category tables with the names of ``batch``
    registered, and the goals with contributions from the new ledger."""
    adds = write_tables(s.spark, out_dir, {"additions": imports.metadata_additions(
        batch, s.members, s.accounts, s.goals, s.categories)})["additions"]
    members_t, accounts_t, categories_t = imports.sync_tables(adds, s.members, s.accounts, s.categories)
    return {"members": members_t, "accounts": accounts_t, "categories": categories_t,
            "goals": goals.goal_progress(s.goals, ledger)}


def post_import_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account balances once every upload is applied and new accounts registered."""
    s = Store(spark, base_dir)
    lines = s.ledger_imports
    classified = imports.classify_lines(lines)
    stored = clean_ledger(s.transactions)
    moves = ["user_id", "kind", "account", "destination", "amount"]
    kept, imported = surviving_rows(classified, stored, applied_uploads(classified, imports.upload_header_check(lines)))
    ledger = kept.select(*moves).unionByName(imported.select(*moves))
    found = imports.new_accounts(classified.where(F.col("reason").isNull()), s.accounts, s.goals)
    acc = tenant_accounts(s.households, s.accounts).unionByName(found)
    flows = balances.account_flows(ledger)
    return (acc.join(flows, ["user_id", "name"], "left")
            .select("user_id", "name", "account_type", "opening_balance",
                    money(F.col("opening_balance") + F.coalesce("flow", zero_money())).alias("balance")))


def import_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload: how many valid lines are already in the ledger or in an earlier upload."""
    s = Store(spark, base_dir)
    return overlap.import_overlap(s.ledger_imports, clean_ledger(s.transactions))


def _exported_records(s: Store, out_dir: str) -> DataFrame:
    """Write the ledger of every household to CSV files and read their records."""
    files = write_ledger_csv(clean_ledger(s.transactions), f"{out_dir}/ledger_csv")
    return write_tables(s.spark, out_dir, {"csv_records": read_csv_records(s.spark, f"{out_dir}/ledger_csv", files)})["csv_records"]


def ledger_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each household's ledger to CSV files (``<out_dir>/ledger_csv``) and
    return their lines."""
    out_dir = out_dir or new_output_dir(spark, "ledger_csv_export")
    records = _exported_records(Store(spark, base_dir), out_dir)
    return csv_lines(records, csv_headers(records)).select(
        "user_id", *[F.col(c).cast(MONEY_OUT).alias(c) if c == "monto" else F.col(c)
                     for c in IMPORT_REQUIRED + IMPORT_OPTIONAL])


def ledger_csv_restore(spark: SparkSession, base_dir: str, csv_dir: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Replace household ledgers by the lines of their CSV files.

    ``csv_dir`` holds a folder ``user_id=...`` per household; by default the
    stored ledger is exported first. Cells are read as in an import, equal lines
    are all kept. A file without a required column is refused and listed in
    ``refused_files``; a household without any valid line keeps its ledger.
    Names found are registered and goals recomputed.
    """
    s = Store(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "ledger_csv_restore")
    records = (write_tables(spark, out_dir, {"csv_records": read_csv_records(spark, csv_dir)})["csv_records"]
               if csv_dir else _exported_records(s, out_dir))
    headers = csv_headers(records)
    lines = imports.classify_cells(csv_lines(records, headers), ["user_id", "file", "record"])
    written = write_tables(spark, out_dir, {
        "classified_lines": lines,
        "refused_files": headers.where(F.size("missing") > 0).select("user_id", "file", "missing")})
    valid = written["classified_lines"].where(F.col("reason").isNull())
    restored = write_tables(spark, out_dir, {"restored_rows": entries.assign_txn_ids(
        valid, s.transactions, ["file", "record"]).select(*LEDGER_COLUMNS)})["restored_rows"]
    ledger = write_tables(spark, out_dir, {"transactions": replace_tenant_rows(
        conform(clean_ledger(s.transactions), "transactions"), restored, restored)})["transactions"]
    write_tables(spark, out_dir, _names_and_goals(s, restored, ledger, out_dir))
    finish_run(s, out_dir)
    return restored.drop("txn_id")
