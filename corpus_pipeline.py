"""From raw documents to packed training sequences, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultscope.llm.common import read
from vaultscope.llm.decontamination import drop_contaminated
from vaultscope.llm.line_chunks import drop_repeated_chunks
from vaultscope.llm.packing import pack_documents
from vaultscope.llm.quality import keep_good
from vaultscope.llm.simhash import drop_near_duplicates
from vaultscope.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, read(spark, sf_dir, "labels"))


def own_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of a document that an earlier one holds too."""
    return drop_repeated_chunks(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all that is left in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("repeated passages", own_passages),
    ("near duplicates", one_of_each),
    ("benchmark items", without_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents.

    Each stage's rows are written to the shared working folder and read again, so that a
    lost executor never repeats an earlier stage.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
