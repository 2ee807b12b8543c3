"""Cut a table into ranges of an ordered key, one task for each range."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST = -(1 << 63)


@dataclass
class Slices:
    """Ranges of a long key. Range i starts at the stored key ``starts[i]``."""

    starts: list[int]

    @property
    def count(self) -> int:
        return max(1, len(self.starts))

    def of(self, key: Column) -> Column:
        """Index of the range that holds ``key``, found in two steps of about sqrt(count) comparisons."""
        if len(self.starts) < 2:
            return F.lit(0)
        step = max(1, round(len(self.starts) ** 0.5))
        groups = [self.starts[i:i + step] for i in range(0, len(self.starts), step)]
        heads = F.array(*[F.lit(g[0]) for g in groups])
        coarse = F.greatest(F.size(F.filter(heads, lambda s: s <= key)), F.lit(1))
        inside = F.element_at(F.array(*[F.array(*map(F.lit, g)) for g in groups]), coarse)
        fine = F.greatest(F.size(F.filter(inside, lambda s: s <= key)), F.lit(1))
        return ((coarse - 1) * step + fine - 1).cast("int")


def order_key(column: str) -> Column:
    """The key as a long that is never null; rows without a key come first."""
    return F.coalesce(F.col(column).cast("long"), F.lit(LOWEST))


def slices_of(df: DataFrame, column: str, count: int | None = None) -> Slices:
    """About ``count`` ranges of ``column`` with nearly equal numbers of rows.

    Only the key column is read, and only the start of each range comes back.
    By default there are twice as many ranges as shuffle partitions.
    """
    count = count or 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = order_key(column)
    row = df.agg(
        F.min(key).alias("low"),
        F.percentile_approx(key, [i / count for i in range(1, count)] or [0.5], max(10_000, 20 * count)).alias("cuts"),
    ).first()
    return Slices([] if row.low is None else sorted({row.low, *row.cuts}))
