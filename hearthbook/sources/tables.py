"""Read stored tables with their declared schemas.

A folder holds either one Parquet file or folder per table, or the result of
a finished change job. Such a run folder has a small table, written last,
that names the folders of every stored table: those the job wrote and, for the
rest, those it started from. So a run folder can be given to any job as its
tables, and a run that failed halfway is never read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.schemas import TABLE_SCHEMAS


def conform(df: DataFrame, name: str) -> DataFrame:
    """``df`` with exactly the declared columns and types of stored table ``name``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[name].fields])


RUN_TABLES = "stored_tables"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as its object."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_paths(spark: SparkSession, base_dir: str) -> dict[str, list[str]]:
    """Where each stored table of ``base_dir`` lies."""
    listed = f"{base_dir.rstrip('/')}/{RUN_TABLES}"
    if path_exists(spark, f"{listed}/_SUCCESS"):
        rows = spark.read.schema("name string, paths array<string>").parquet(listed).collect()
        return {r["name"]: list(r["paths"]) for r in rows}
    return {name: [table_path(base_dir, name)] for name in TABLE_SCHEMAS}


def read_table(spark: SparkSession, base_dir: str, name: str, tenants: DataFrame | None = None) -> DataFrame:
    """One stored table read with its declared schema, optionally only the rows
    of the households in ``tenants`` (a user_id column).

    Declaring the schema skips inference and lets the scan prune columns and
    push filters into the Parquet reader.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(*table_paths(spark, base_dir)[name])
    if tenants is not None:
        df = df.join(tenants.select("user_id").distinct(), "user_id", "left_semi")
    return df


class Store:
    """The stored tables of one folder, each read on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @cached_property
    def paths(self) -> dict[str, list[str]]:
        return table_paths(self.spark, self.base_dir)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(*self.paths[name])

    @cached_property
    def households(self) -> DataFrame:
        return self.table("households")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @cached_property
    def goals(self) -> DataFrame:
        return self.table("goals")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @cached_property
    def members(self) -> DataFrame:
        return self.table("members")

    @cached_property
    def config(self) -> DataFrame:
        return self.table("config")

    @cached_property
    def signups(self) -> DataFrame:
        return self.table("signups")

    @cached_property
    def ledger_imports(self) -> DataFrame:
        return self.table("ledger_imports")

    @cached_property
    def entries(self) -> DataFrame:
        return self.table("entries")

    @cached_property
    def ledger_edits(self) -> DataFrame:
        return self.table("ledger_edits")

    @cached_property
    def catalog_requests(self) -> DataFrame:
        return self.table("catalog_requests")

    @cached_property
    def upload_undos(self) -> DataFrame:
        return self.table("upload_undos")

    @cached_property
    def saved_lists(self) -> DataFrame:
        return self.table("saved_lists")
