"""Exact positions within a group that stay balanced when one group is huge.

A group is cut into buckets that follow the sort order, such as days. Rows
are counted per bucket with a partial aggregate, earlier buckets are added
up, and each bucket numbers its own rows from there. No task sorts more than
one bucket, and every group takes the same path whatever its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, group: list[str], order_names: list[str], buckets: list[Column] | None = None,
              descending: bool = False, name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... within ``group`` following the columns
    ``order_names`` (all ascending, or all descending).

    Rows with a smaller value of ``buckets`` (compared in turn, null smallest)
    must come before those with a larger one in the ascending order. By default
    a bucket holds a day or 65,536 successive numbers of the last order column
    and one value of the others. The order
    must be unique within a group so the numbering is reproducible.
    """
    def directed(names: list[str]) -> list[Column]:
        return [F.col(c).desc() if descending else F.col(c).asc() for c in names]

    if buckets is None:
        *first, last = order_names
        whole = dict(df.dtypes)[last] in ("int", "bigint")
        buckets = [*map(F.col, first), F.shiftright(last, 16) if whole else F.to_date(last)]
    marks = [f"_bucket{i}" for i in range(len(buckets))]
    rows = df.withColumns(dict(zip(marks, buckets)))
    keys = [*group, *marks]
    earlier = Window.partitionBy(*group).orderBy(*directed(marks)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
               .select(*[F.col(k).alias(f"_of_{k}") for k in keys],
                       F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*directed(order_names)))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return (rows.withColumn("_place", place).join(offsets, same)
            .select(*df.columns, (F.col("_offset") + F.col("_place")).cast("long").alias(name)))
