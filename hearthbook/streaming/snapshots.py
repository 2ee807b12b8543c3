"""Versioned result tables written from ``foreachBatch``.

Micro-batch ``n`` writes a new folder ``<dir>/batch=<n>/run=<id>`` each time
it runs. A batch retried after a failure writes a second run folder with the
same content, and readers take the newest completed run of a batch, so
nothing is ever overwritten or deleted. The current table is the highest
completed batch version below the running batch.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.schemas import TABLE_SCHEMAS
from hearthbook.sources.tables import file_system, path_exists, table_paths


def _completed_runs(spark: SparkSession, batch_dir) -> list:
    fs = batch_dir.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    runs = [st for st in fs.listStatus(batch_dir)
            if st.getPath().getName().startswith("run=") and fs.exists(Path(st.getPath(), "_SUCCESS"))]
    return sorted(runs, key=lambda st: st.getModificationTime())


def _version_paths(spark: SparkSession, directory: str) -> dict[int, str]:
    """Batch id -> folder of its newest completed run."""
    fs, hpath = file_system(spark, directory)
    if not fs.exists(hpath):
        return {}
    out = {}
    for status in fs.listStatus(hpath):
        m = re.fullmatch(r"batch=(\d+)", status.getPath().getName())
        if m:
            runs = _completed_runs(spark, status.getPath())
            if runs:
                out[int(m.group(1))] = runs[-1].getPath().toString()
    return out


def versions(spark: SparkSession, directory: str) -> list[int]:
    """Batch ids that have a completed version under ``directory``."""
    return sorted(_version_paths(spark, directory))


def write_version(df: DataFrame, directory: str, batch_id: int) -> None:
    df.write.mode("errorifexists").parquet(f"{directory}/batch={batch_id}/run={uuid.uuid4().hex}")


def latest(spark: SparkSession, directory: str, schema: StructType, before: int | None = None,
           first: DataFrame | None = None) -> DataFrame:
    """The newest version (optionally older than ``before``), else ``first`` or an empty table."""
    paths = _version_paths(spark, directory)
    ids = [v for v in sorted(paths) if before is None or v < before]
    if not ids:
        return spark.createDataFrame([], schema) if first is None else first
    return spark.read.schema(schema).parquet(paths[ids[-1]])


def all_versions(spark: SparkSession, directory: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Union of every version (for append-only outputs)."""
    paths = _version_paths(spark, directory)
    ids = [v for v in sorted(paths) if before is None or v < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[paths[i] for i in ids])


# After so many micro-batches of changes all keys are stored together once.
WHOLE_EVERY = 100


def write_changes(changed: DataFrame, directory: str, keys: list[str], batch_id: int) -> None:
    """Store the newest rows of the keys that a micro-batch changed.

    Every ``WHOLE_EVERY``-th batch also stores the newest row of every key, so
    readers open a bounded number of folders.
    """
    write_version(changed, f"{directory}/changes", batch_id)
    if batch_id % WHOLE_EVERY == WHOLE_EVERY - 1:
        write_version(current_rows(changed.sparkSession, directory, changed.schema, keys), f"{directory}/whole", batch_id)


def current_rows(spark: SparkSession, directory: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The newest row of each key stored by ``write_changes``."""
    whole, changes = (_version_paths(spark, f"{directory}/{part}") for part in ("whole", "changes"))
    start = max(whole, default=-1)
    paths = [path for batch, path in changes.items() if batch > start] + [whole[b] for b in whole if b == start]
    if not paths:
        return spark.createDataFrame([], schema)
    batch = F.regexp_extract("_metadata.file_path", r".*/batch=(\d+)/", 1).cast("long")
    rows = spark.read.schema(schema).parquet(*paths).select(*keys, F.struct(*schema.names).alias("row"), batch.alias("batch"))
    return rows.groupBy(*keys).agg(F.max_by("row", "batch").alias("row")).select("row.*")


def any_of(spark: SparkSession, paths: list[str]) -> str:
    """One path pattern that matches all ``paths``, which lie in one file system."""
    uris = [fs.makeQualified(path).toUri() for fs, path in (file_system(spark, p) for p in paths)]
    stores = {f"{u.getScheme()}:" + (f"//{u.getAuthority()}" if u.getAuthority() else "") for u in uris}
    if len(stores) > 1:
        raise ValueError(f"a stream reads from one file system, not from {', '.join(sorted(stores))}")
    names = [u.getPath() for u in uris]
    top = os.path.commonpath([os.path.dirname(name) for name in names]).rstrip("/")
    return f"{stores.pop()}{top}/{{{','.join(name[len(top) + 1:] for name in names)}}}"


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of its Parquet files.

    All files and folders that make up the table are followed, also when
    ``base_dir`` is the run folder of a change job. They are one source, so a
    stream that is restarted on a later run folder reads only files that it
    hasn't seen. That continues the results if the runs in between only
    appended to the table; after one that replaced rows, start with a new
    ``out_dir``.
    """
    paths = table_paths(spark, base_dir)[name]
    if lost := [p for p in paths if not path_exists(spark, p)]:
        raise FileNotFoundError(f"no stored table {name} at {', '.join(lost)}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("recursiveFileLookup", "true").parquet(any_of(spark, paths))
