"""How much of an upload is already stored or was uploaded before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.operators.imports import classify_lines

# A line and a ledger row are the same booking when these are equal (nulls equal).
BOOKING = ["user_id", "ts", "kind", "account", "amount"]


def import_overlap(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per upload: valid lines, those also in the ledger, those also in an
    earlier upload of the household, and those in neither.

    Lines are counted per upload and booking first, so a booking repeated in
    many lines or ledger rows meets the other side once.
    """
    booking_counts = (classify_lines(lines).withColumn("valid", F.col("reason").isNull())
                      .groupBy("upload_id", "uploaded_at", "valid", *BOOKING).agg(F.count(F.lit(1)).alias("n")))
    place = F.struct("uploaded_at", "upload_id")
    first_upload = F.min(F.when(F.col("valid"), place)).over(Window.partitionBy(*BOOKING))
    stored = ledger.select(*[F.col(c).alias(f"stored_{c}") for c in BOOKING]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"stored_{c}")) if c == "account" else F.col(c) == F.col(f"stored_{c}")
            for c in BOOKING]
    marked = (booking_counts.withColumn("earlier", first_upload < place).join(stored, same, "left")
              .withColumn("in_ledger", F.col("stored_user_id").isNotNull()))

    def lines_where(condition: Column) -> Column:
        return F.sum(F.when(F.col("valid") & condition, F.col("n")).otherwise(0)).cast("long")

    in_ledger, earlier = F.col("in_ledger"), F.coalesce("earlier", F.lit(False))
    return marked.groupBy("upload_id").agg(
        F.max("user_id").alias("user_id"), lines_where(F.lit(True)).alias("valid_rows"),
        lines_where(in_ledger).alias("in_ledger"), lines_where(earlier).alias("in_earlier_upload"),
        lines_where(~in_ledger & ~earlier).alias("new_rows"))
