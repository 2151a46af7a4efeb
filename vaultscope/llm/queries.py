"""The corpus jobs over one folder of tables, each a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultscope.llm import (
    decontamination,
    html_text,
    licenses,
    line_chunks,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
    warc,
)
from vaultscope.llm.collocations import mine_collocations
from vaultscope.llm.common import read
from vaultscope.session import scratch_path


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item that a document holds, with its score and how much of question and answer is there."""
    return decontamination.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    return simhash.near_duplicates(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 4096."""
    return packing.pack_documents(read(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, by a network trained on the labelled ones."""
    return toxicity.score_toxicity(read(spark, root, "documents"), read(spark, root, "labels"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and texts in every document."""
    return licenses.scan_licenses(read(spark, root, "documents")).drop("spans")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every web page's main text."""
    return html_text.extract_pages(read(spark, root, "pages"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding."""
    return neighbours.nearest_neighbours(read(spark, root, "embeddings"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, by dictionaries made of the labelled ones."""
    return quality.score_quality(read(spark, root, "documents"), read(spark, root, "labels"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without multi-line passages that an earlier document holds too."""
    return line_chunks.drop_repeated_chunks(read(spark, root, "documents"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes; equal texts share a shard."""
    return sharding.assign_shards(read(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every web page as its record reads in the archives written of them."""
    files = warc.write_archives(read(spark, root, "pages"), scratch_path(spark, "archives"))
    return warc.read_archives(files, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's strongest phrases of two to five words."""
    return mine_collocations(read(spark, root, "documents"))
