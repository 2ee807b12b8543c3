"""Remove long lines that many documents share, such as menus and licence notes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hearthbook.functions.shipping import ship_by_value
from hearthbook.llm.storage import bound_batches

ship_by_value(__name__)

SPACE = b" \t\n\x0b\x0c\r"


def key_hash(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each line whose key has at least ``min_chars`` code points.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased. Returns doc_id, position (from 0) and line_hash, 16 bytes
    that stand for the key.
    """
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, keys = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                    batch.column("text").cast(pa.binary()).to_pylist()):
                for place, line in enumerate((text or b"").lower().split(b"\n")):
                    key = line.strip(SPACE)
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        ids.append(doc_id)
                        places.append(place)
                        keys.append(key_hash(key))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int32()),
                                              pa.array(keys, pa.binary())], names=["doc_id", "position", "line_hash"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, position int, line_hash binary"))


def shared_lines(keys: DataFrame, min_documents: int) -> DataFrame:
    """Line hashes found in at least ``min_documents`` documents: line_hash and
    keep_id, the largest doc_id that holds the line."""
    return (keys.groupBy("line_hash", "doc_id").agg(F.lit(1).alias("one"))
            .groupBy("line_hash").agg(F.count("doc_id").alias("n_documents"), F.max("doc_id").alias("keep_id"))
            .where(F.col("n_documents") >= min_documents).select("line_hash", "keep_id"))


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("n_dropped", LongType())]))
def without_lines(text: pa.Array, dropped: pa.Array) -> pa.Array:
    """Join the lines of each text that stay in order of their positions.

    ``dropped`` lists positions and line hashes. A line goes only if both
    agree, since another text with the same doc_id can have the position.
    """
    texts, counts = [], []
    for whole, marks in zip(text.cast(pa.binary()).to_pylist(), dropped.to_pylist()):
        if whole is None or marks is None:
            texts.append(None)
            counts.append(None)
            continue
        lines = whole.split(b"\n")
        gone = {m["position"] for m in marks if m["position"] < len(lines)
                and key_hash(lines[m["position"]].lower().strip(SPACE)) == m["line_hash"]}
        texts.append(b"\n".join(line for i, line in enumerate(lines) if i not in gone).decode("utf-8", "surrogatepass"))
        counts.append(len(gone))
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["text", "n_dropped"])


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``docs`` with ``text`` rebuilt from the lines that stay, plus n_lines (before) and n_dropped.

    Lines whose key (see ``line_keys``) has at least ``min_chars`` code points
    and occurs in at least ``min_documents`` documents stay only in the
    document with the largest doc_id; there all their repeats stay. Documents
    are told apart by doc_id, so rows that repeat a doc_id count as one
    document for the threshold. Equal rows stay equal. Rows without a doc_id keep all lines
    and don't count. A null or empty text is one empty line and becomes ''.
    """
    keys = line_keys(docs.where("doc_id is not null"), min_chars)
    shared = shared_lines(keys, min_documents)
    dropped = (keys.join(shared, "line_hash").where("doc_id <> keep_id")
               .groupBy("doc_id").agg(F.collect_set(F.struct("position", "line_hash")).alias("_dropped")))
    joined = (docs.drop("n_lines", "n_dropped").withColumn("text", F.coalesce("text", F.lit("")))
              .join(dropped.withColumnRenamed("doc_id", "_doc_id"), F.col("doc_id") == F.col("_doc_id"), "left"))
    affected = F.when(F.col("_dropped").isNotNull(), F.col("text"))
    return (joined.withColumn("_kept", without_lines(affected, F.col("_dropped")))
            .withColumn("n_lines", F.size(F.split("text", "\n", -1)).cast("long"))
            .withColumn("n_dropped", F.coalesce("_kept.n_dropped", F.lit(0)).cast("long"))
            .withColumn("text", F.coalesce("_kept.text", "text"))
            .drop("_doc_id", "_dropped", "_kept"))


def line_report(docs: DataFrame) -> DataFrame:
    """Lines before and after for each document, with the SHA-256 of the text that stays."""
    return (drop_shared_lines(docs.select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
