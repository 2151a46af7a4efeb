"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultscope.session import cut_lineage, scratch_path


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A corpus table of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def ranked(df: DataFrame, order: list[str], rank: str = "rank") -> DataFrame:
    """Add each row's place (from 0) in the global order of ``order``, without a task that sees all rows.

    Rows are range-partitioned and sorted, written to the checkpoint folder so that the
    places stay the same if a task is repeated, and numbered inside each partition; the
    only thing that meets on the driver is one count for each partition.
    """
    placed = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order))
    numbered = placed.withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)
    start, starts = 0, []
    for row in sorted(numbered.groupBy(part.alias("part")).count().collect()):
        starts.append((row["part"], start))
        start += row["count"]
    starts = df.sparkSession.createDataFrame(starts, "_part long, _start long")
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn(rank, F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_part", "_start", "_at")
    )


def all_labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Every labelled text outside the held-out third (doc_id, text, label), written once for the passes over it.

    Texts are dealt out by their id, whatever the tables' sizes, so that each later task gets
    a mix of them even if the table is sorted by what the labels mark.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label).cast("int").alias("label")
    )
    texts = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text").join(known.hint("shuffle_hash"), "doc_id").select(
        "doc_id", "text", "label")
    path = scratch_path(docs.sparkSession, "labelled")
    texts.write.parquet(path)
    return docs.sparkSession.read.schema(texts.schema).parquet(path)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int
) -> tuple[list[tuple[str, int]], dict[int, int]]:
    """At most about ``per_class`` training texts of each class, for fitting on the driver, and the classes' full sizes.

    Only rows outside the held-out third are used.  Rows are chosen by a hash of their
    id, so the sample is the same at every run, and their number does not grow with the
    corpus.  Texts over ``max_chars`` characters are left out of the sample, not cut,
    which bounds the driver's memory.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label).cast("int").alias("label")
    )
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    keep = F.lit(False)
    for value, size in sizes.items():
        keep = keep | ((F.col("label") == value) & (place < int(1_000_000 * min(1.0, per_class / size))))
    chosen = F.broadcast(known.where(keep))  # about 2 * per_class ids
    rows = (
        docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(chosen, "doc_id").select("doc_id", "text", "label")
    ).collect()
    return [(r["text"], r["label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"], r["label"]))], sizes
