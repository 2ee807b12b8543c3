"""Pandas functions over many small groups."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearthbook.functions.groups import map_groups, whole_groups


@pytest.mark.parametrize("size", [1, 2, 3, 7, 50])
def test_frames_never_end_within_a_group(size):
    keys = [None, "a", "b", "b", "b", "b", "b", "c", "d", "d"]
    rows = pd.DataFrame({"key": keys, "part": [0] * 4 + [1] * 6, "n": range(10)})
    frames = list(whole_groups((rows[i:i + size] for i in range(0, 10, size)), ["key", "part"]))
    assert [n for f in frames for n in f["n"]] == list(range(10))
    seen = [group for f in frames for group in f[["key", "part"]].drop_duplicates().itertuples(index=False, name=None)]
    assert len(seen) == len(set(seen)) == 6


def test_small_groups_share_calls_and_use_all_partitions(spark):
    rows = spark.range(20_000).select((F.col("id") % 5_000).alias("key"), "id")

    def count(frame):
        sizes = frame.groupby("key").size()
        ordered = frame.equals(frame.sort_values(["key", "id"]))
        return pd.DataFrame({"groups": [len(sizes)], "whole": [bool((sizes == 4).all()) and ordered]})

    calls = map_groups(rows, ["key"], ["id"], count, "groups long, whole boolean").withColumn("task", F.spark_partition_id()).collect()
    assert sum(c.groups for c in calls) == 5_000 and all(c.whole for c in calls)
    assert len(calls) < 50 and len({c.task for c in calls}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
