"""The daily update: every kind of pending change, one job after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthbook.plans import imports, maintenance, reports
from hearthbook.session import new_output_dir
from hearthbook.sources.sinks import finish_run
from hearthbook.sources.tables import Store

# Names that setup and requests add can be used by entries; a replacing upload comes last.
STEPS = [
    ("setup", maintenance.household_setup),
    ("settings", maintenance.catalog_maintenance),
    ("edits", maintenance.ledger_edit_apply),
    ("entries", maintenance.entry_registration),
    ("uploads", imports.csv_ledger_import),
]


def daily_book_update(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply a day's pending changes of all households and return the balance of
    every account afterwards.

    Each step reads the tables as the one before stored them, in
    ``<out_dir>/steps/<step>``. ``out_dir`` itself becomes readable as stored tables when
    all steps are done; until then, and if one fails, ``base_dir`` stays in force.
    """
    out_dir = out_dir or new_output_dir(spark, "daily_book_update")
    current = base_dir
    for name, job in STEPS:
        job(spark, current, out_dir=f"{out_dir}/steps/{name}")
        current = f"{out_dir}/steps/{name}"
    finish_run(Store(spark, current), out_dir)
    return reports.account_balances(spark, out_dir)
