"""Writers. Every job writes into a fresh folder and hands back its path.

Parquet has no transactions, so a multi-table change is written as a set of
new folders under one run folder; readers switch to it only after every
write has succeeded. Nothing a plan still reads is overwritten.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.schemas import TABLE_SCHEMAS
from hearthbook.sources.tables import RUN_TABLES, Store, conform, path_exists


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new folder; fails if the folder exists."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_tables(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame],
                 sort_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Write several independent tables under ``out_dir`` and return them read back.

    A table named like a stored table is written with that table's declared
    columns and types, so a run folder can be read as the next state. The
    writes are submitted as concurrent Spark jobs, so small outputs share the
    executors instead of queueing. Reading back cuts the lineage, so later
    steps do not recompute the plans.
    """
    tables = {name: conform(df, name) if name in TABLE_SCHEMAS else df for name, df in tables.items()}

    def write(item: tuple[str, DataFrame]) -> tuple[str, str]:
        name, df = item
        return name, write_table(df, f"{out_dir}/{name}", (sort_by or {}).get(name))

    if len(tables) == 1:
        paths = dict(map(write, tables.items()))
    else:
        with ThreadPoolExecutor(max_workers=min(len(tables), 4)) as pool:
            paths = dict(pool.map(write, tables.items()))
    return {name: spark.read.schema(df.schema).parquet(paths[name]) for name, df in tables.items()}


def finish_run(store: Store, out_dir: str, appended: dict[str, str] | None = None) -> None:
    """Make the finished run folder ``out_dir`` readable as stored tables.

    Tables that the run wrote (``<out_dir>/<table>``) take the place of those in
    ``store``; ``appended`` names folders whose rows come on top of a table;
    every other table stays where it is.
    """
    added = {name: [path] for name, path in (appended or {}).items()}
    paths = {name: ([f"{out_dir}/{name}"] if path_exists(store.spark, f"{out_dir}/{name}") else stored) + added.get(name, [])
             for name, stored in store.paths.items()}
    rows = store.spark.createDataFrame(list(paths.items()), "name string, paths array<string>")
    write_table(rows.coalesce(1), f"{out_dir}/{RUN_TABLES}")


def replace_tenant_rows(table: DataFrame, rows: DataFrame, tenants: DataFrame) -> DataFrame:
    """``table`` with all rows of ``tenants`` replaced by ``rows``; other
    households are left alone and an empty ``rows`` clears a tenant."""
    keep = table.join(tenants.select("user_id").distinct(), "user_id", "left_anti")
    return keep.unionByName(rows.select(*table.columns))


def upsert_config(config: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert or replace whole values on (user_id, key)."""
    keys = updates.select("user_id", "key").distinct()
    return (config.join(keys, ["user_id", "key"], "left_anti")
            .unionByName(updates.select("user_id", "key", F.col("value").cast("string"))))
