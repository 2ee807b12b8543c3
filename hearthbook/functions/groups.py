"""Pandas functions over groups of rows, with many small groups to a call."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from hearthbook.functions.shipping import ship_by_value

ship_by_value(__name__)


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of ``frames``, sorted by ``keys``, in frames that never end within a group."""
    held, group = [], None
    for frame in frames:
        if frame.empty:
            continue
        start = int(np.flatnonzero(~frame.duplicated(keys))[-1])
        if start or tuple(frame[keys].iloc[0]) != group:
            if held or start:
                yield pd.concat([*held, frame[:start]], ignore_index=True)
            held, group = [], tuple(frame[keys].iloc[-1])
        held.append(frame[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


def map_groups(rows: DataFrame, keys: list[str], order: list[str | Column],
               run: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType) -> DataFrame:
    """Apply ``run`` to frames with all rows of one or more groups of ``keys``, sorted by ``keys`` and ``order``.

    ``applyInPandas`` takes milliseconds for each group, which is most of the
    time when groups have a few rows. The number of partitions is given, since
    adaptive execution would put such small rows into one task.
    """
    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, keys):
            yield run(frame)

    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(width, *keys).sortWithinPartitions(*keys, *order).mapInPandas(each, schema)
