"""Keep one row of each group that an operator found among the rows of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.storage import materialize


def drop_marked(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``stays`` is false in ``marked``.

    ``marked`` (doc_id, text_hash, stays) names rows by doc_id and
    ``xxhash64(text)``, so rows that share a doc_id but not a text are told
    apart, and rows without a doc_id have a name too. Rows repeated under one
    name leave one row. Rows that aren't in ``marked`` stay.

    Only the names of dropped and repeated rows are joined with ``docs``.
    """
    names = materialize(marked.groupBy("doc_id", "text_hash").agg(F.bool_and("stays").alias("stays"), F.count(F.lit(1)).alias("n"))
                        .where("not stays or n > 1").drop("n"), "dropped-rows")

    def same_row(other: DataFrame) -> Column:
        return (docs["doc_id"].cast("long").eqNullSafe(other["doc_id"])
                & (F.xxhash64(docs["text"]) == other["text_hash"]))

    repeated = names.where("stays")
    return (docs.join(names, same_row(names), "left_anti")
            .unionByName(docs.join(repeated, same_row(repeated), "left_semi").dropDuplicates(["doc_id", "text"])))
