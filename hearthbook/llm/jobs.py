"""Each operator applied to the stored tables of a folder, with its usual parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthbook.llm import (exact_dedup, fill_middle, fingerprints, importance, language, line_dedup, mixing,
                            neighbours, ngram_join, packing, sharding, token_files, warc)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy, the next document and all others."""
    return fingerprints.fingerprint_report(_table(spark, base_dir, "documents"))


def shared_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long lines found in five documents or more are kept in one of them only."""
    return line_dedup.line_report(_table(spark, base_dir, "documents"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays among those with the same text."""
    return exact_dedup.duplicate_groups(_table(spark, base_dir, "documents"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """All raw pages written to WARC bundles and read back."""
    return warc.archive_report(_table(spark, base_dir, "pages"))


def language_identification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of all documents and pages."""
    return language.language_report(_table(spark, base_dir, "documents"), _table(spark, base_dir, "pages"))


def sequence_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.packing_report(_table(spark, base_dir, "documents"))


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of all documents written to indexed binary files and looked up again."""
    return token_files.token_file_report(_table(spark, base_dir, "documents"))


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word runs."""
    return ngram_join.ngram_report(_table(spark, base_dir, "documents"))


def source_mixing(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document a weighted mix of all sources takes."""
    return mixing.mix_report(_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and place of every document, and its shard after adding one."""
    return sharding.shard_report(_table(spark, base_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A draw of 5 % of the documents in which those like the benchmark texts are preferred."""
    return importance.resampling_report(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def middle_filling(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training and put back together."""
    return fill_middle.fill_in_middle_report(_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth stored vector."""
    return neighbours.neighbour_report(_table(spark, base_dir, "embeddings"))
