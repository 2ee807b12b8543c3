"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.shipping import ship_by_value
from hearthbook.llm.storage import materialize

ship_by_value(__name__)


def _forest(edges: DataFrame) -> DataFrame:
    """Each batch of edges replaced by edges from its nodes to their smallest one; connects the same nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent: dict[int, int] = {}

            def root(x: int) -> int:
                while (up := parent.setdefault(x, x)) != x:
                    parent[x] = parent[up]
                    x = up
                return x

            for a, b in zip(*(batch.column(c).to_pylist() for c in ("u", "v"))):
                a, b = root(a), root(b)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            pairs = [(x, root(x)) for x in list(parent) if root(x) != x]
            if pairs:
                u, v = zip(*pairs)
                yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    return edges.mapInArrow(run, "u long, v long")


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of ``edges`` (long columns u and v).

    Alternates two steps until nothing changes (Kiveris et al., 2014): larger
    neighbours move to a node's smallest neighbour, then smaller ones do. The
    rounds grow with the logarithm of the longest chain. A node's neighbours
    are only ever reduced to their minimum, never collected.
    """
    edges = materialize(_forest(edges.where("u <> v").select("u", "v")), "edges")
    state = None
    while True:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = (both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        # Every edge now goes from the larger to the smaller node.
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                                               F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
                                             .alias("e")).select("e.*").where("u <> v").distinct())
        edges = materialize(small, "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(edges.select("v", "v").distinct())
