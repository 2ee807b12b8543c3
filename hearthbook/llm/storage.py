"""Where operators keep intermediate tables and binary files.

Everything goes below the shared folder that ``spark.checkpoint.dir`` names,
so that any executor can read it and a lost executor costs only its running
tasks. Each run writes into a new folder.
"""

from __future__ import annotations

import sys
import types

from pyspark.sql import DataFrame, SparkSession

from hearthbook.functions.shipping import ship_by_value
from hearthbook.session import new_output_dir
from hearthbook.sources.folders import open_folder  # the operators take it from here

ship_by_value(__name__)

# Texts vary from a word to megabytes, so batches sent to Python are bounded by bytes too.
# A worker holds a batch several times over, as Arrow data, texts and results, and keeps that memory when it is idle.
BATCH_BYTES = 2 << 20
BATCH_ROWS = 2000
# A task holds a batch of rows while it reads Parquet and a whole row group while it writes.
READ_ROWS = 256
ROW_GROUP_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep the Arrow and Parquet batches and the written row groups of this session small enough for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(READ_ROWS))
    spark.conf.set("parquet.block.size", str(ROW_GROUP_BYTES))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def worker_state() -> dict:
    """Objects that a Python worker keeps from one task to the next.

    The library's code is sent along with every task and so starts afresh each
    time; the state belongs to a module object of its own, which stays.
    """
    return vars(sys.modules.setdefault("_hearthbook_worker", types.ModuleType("_hearthbook_worker")))
