"""Groups of names that renames connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.session import shared_dir


def linked_names(links: DataFrame) -> DataFrame:
    """(user_id, name, head) of every linked name; head is the smallest name it is linked with.

    ``links`` has user_id and two different names, a and b. Links also hold
    through other names. Two steps alternate until nothing changes: the larger
    names beside a name move to the smallest one beside it, then the smaller
    ones do. Long chains of renames take few rounds, and a name's neighbours
    are reduced to their minimum, never collected.
    """
    shared_dir(links.sparkSession)
    user = "user_id"
    edges = links.select(user, F.greatest("a", "b").alias("name"), F.least("a", "b").alias("head")).distinct().checkpoint()
    before = None
    while (now := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*edges.columns).cast("decimal(38,0)"))).first()) != before:
        before = now
        if not now[0]:
            break
        both = edges.union(edges.select(user, "head", "name"))
        least = both.groupBy(user, "name").agg(F.least("name", F.min("head")).alias("least"))
        down = (both.join(least, [user, "name"]).where("head > name")
                .select(user, F.col("head").alias("name"), F.col("least").alias("head")).distinct())
        least = down.groupBy(user, "name").agg(F.min("head").alias("least"))
        edges = (down.join(least, [user, "name"])
                 .select(user, F.explode(F.array("name", "head")).alias("name"), F.col("least").alias("head"))
                 .where("name <> head").distinct().checkpoint())
    return edges.union(edges.select(user, "head", "head").distinct())
