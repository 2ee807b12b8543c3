"""Mix sources to target weights with hash thresholds, without sorting documents.

Every document has a fixed hash. A source gives the documents whose hash lies
below its threshold. The threshold comes from histograms of sizes by hash
bucket: the first finds the bucket in which the budget runs out, the next
divides only that bucket, and so on until it holds about one document. Larger
budgets have larger thresholds, so a smaller mix is part of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.llm.storage import materialize

LEVEL_BITS, LEVELS = 14, 3
HASH_BITS = LEVEL_BITS * LEVELS


def word_count(text: Column) -> Column:
    """Number of words between white space (space and \\t to \\r); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_hash(*keys: Column) -> Column:
    """A fixed number from 0 to 2^42 - 1 for each document."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - HASH_BITS)


def weighted_sources(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """source, source_size and weight; ``weights`` repeat over the sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    choice = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", choice)


def source_targets(sources: DataFrame, total_share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """``sources`` plus target, its share of ``total_share`` times all sizes.

    Shares follow the weights. No target exceeds ``max_repeats`` times its
    source's size; what is over goes to the others by weight. Sources that
    reach their limit are those with the least limit per weight, so with the
    sources in that order the common level of the others follows from sums.
    """
    level = F.col("_cap") / F.col("weight")
    everything = Window.partitionBy()
    order = Window.orderBy(level, F.col("source").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    here = order.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(total_share))
    share = F.try_divide(budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)), F.sum("weight").over(here))
    return (sources.withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("_level", level).withColumn("_share", share)
            .withColumn("_common", F.max(F.when(F.col("_share") <= F.col("_level"), F.col("_share"))).over(everything))
            .withColumn("target", F.least(F.col("_cap"),
                                          F.coalesce(F.col("_common") * F.col("weight"), F.col("_cap"))))
            .drop("_cap", "_level", "_share", "_common"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` plus passes and threshold: a document is taken ``passes``
    times, and once more if its ``mix_hash`` is below ``threshold``.

    ``sizes`` has source, size and hash. Sizes are summed by bucket before the
    shuffle, so a source with most of the documents is no burden; after the
    first level only the documents of each source's open bucket are read.
    """
    passes = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("long")
    state = (targets.withColumn("passes", passes)
             .withColumn("_left", F.col("target") - F.col("passes") * F.col("source_size"))
             .withColumn("_prefix", F.lit(0).cast("long")).withColumn("threshold", F.lit(0).cast("long")))
    upto = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    for level in range(1, LEVELS + 1):
        shift = HASH_BITS - level * LEVEL_BITS
        goal = state.select(F.col("source").alias("_source"), "_left", "_prefix")
        same_source = F.col("source").eqNullSafe(F.col("_source"))
        rows = sizes if level == 1 else sizes.join(
            goal.drop("_left"), same_source & (F.shiftright("hash", shift + LEVEL_BITS) == F.col("_prefix")), "left_semi")
        full = (rows.groupBy("source", F.shiftright("hash", shift).alias("_bucket")).agg(F.sum("size").alias("_size"))
                .withColumn("_sum", F.sum("_size").over(upto)).join(goal, same_source).where("_sum > _left")
                .groupBy("_source").agg(F.min(F.struct("_bucket", "_size", "_sum")).alias("_open")))
        state = (state.join(full, F.col("source").eqNullSafe(F.col("_source")), "left")
                 .withColumn("_prefix", F.coalesce("_open._bucket", F.lit(0)))
                 .withColumn("_left", F.coalesce(F.col("_left") - F.col("_open._sum") + F.col("_open._size"), F.lit(0.0)))
                 .withColumn("threshold", F.col("_prefix")
                             + F.when(2 * F.col("_left") >= F.col("_open._size"), 1).otherwise(0)))
        state = materialize(state.select("source", "source_size", "weight", "target", "passes", "threshold",
                                         "_left", "_prefix"), "mix-thresholds")
    return state.drop("_left", "_prefix")


def times_taken(hash_: Column, passes: Column, threshold: Column) -> Column:
    return passes + F.when(hash_ < threshold, 1).otherwise(0)


def mixed_sizes(docs: DataFrame, total_share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Size of every document and how many of its words the mix takes.

    Returns doc_id, source, size (words), source_size, target and taken. Rows
    with a null source form a source of their own. A null or empty text has
    size 0 and takes nothing. Rows equal in doc_id and text are taken alike.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    mix_hash(F.col("doc_id"), F.col("text")).alias("hash")), "mix-sizes")
    mix = thresholds(sizes, source_targets(weighted_sources(sizes), total_share, max_repeats))
    return (sizes.join(mix.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * times_taken(F.col("hash"), F.col("passes"), F.col("threshold"))).alias("taken")))


def mix_documents(docs: DataFrame, total_share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken.

    Documents without words are taken or left like others by their hash.
    """
    sizes = materialize(docs.select("source", word_count(F.col("text")).alias("size"),
                                    mix_hash(F.col("doc_id"), F.col("text")).alias("hash")), "mix-sizes")
    mix = thresholds(sizes, source_targets(weighted_sources(sizes), total_share, max_repeats))
    mix = mix.select(F.col("source").alias("_source"), F.col("passes").alias("_passes"),
                     F.col("threshold").alias("_threshold"))
    times = times_taken(mix_hash(docs["doc_id"], docs["text"]), F.col("_passes"), F.col("_threshold"))
    return (docs.join(mix, docs["source"].eqNullSafe(F.col("_source")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
            .select(*[docs[c] for c in docs.columns]))


def mix_report(docs: DataFrame) -> DataFrame:
    """Words taken from every document when sources weigh 5, 2, 1, 5, ... and the mix has 1.5 times all words."""
    return mixed_sizes(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
