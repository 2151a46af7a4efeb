"""Idempotent writers: append-once snapshots, keyed upserts, insert-only merges and reports.

Plain Parquet tables have no MERGE, so merges compute the merged frame and
write it to a new location; a path that is being read is never overwritten.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def children(spark: SparkSession, path: str) -> dict[str, bool] | None:
    """Names in a folder of any store that Spark can reach, each with whether it is a folder; None without the folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(place) or store.getFileStatus(place).isFile():
        return None
    return {f.getPath().getName(): f.isDirectory() for f in store.listStatus(place)}


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    Only a missing or still empty folder counts as nothing written; a damaged table raises.
    """
    if not any(not name.startswith(("_", ".")) for name in children(spark, path) or ()):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append_snapshots(rows: DataFrame, target: str, key: str = "snapshot") -> int:
    """Append rows of hours not yet stored in ``target`` (partitioned by date).

    An hour already present is skipped whole, so a rerun or a restart after a
    stop never repeats or changes a stored hour.  Returns the number of new rows.
    """
    spark = rows.sparkSession
    stored = read_if_exists(spark, target)
    new = rows
    if stored is not None:
        new = rows.join(stored.select(key).distinct(), key, "left_anti")
    new = new.withColumn("date", F.to_date(key))
    count = new.count()
    if count:
        new.write.mode("append").partitionBy("date").parquet(target)
    return count


def upsert(current: DataFrame | None, updates: DataFrame, keys: Sequence[str], order: str | None = None) -> DataFrame:
    """Merged table: per key, the row with the highest ``order``; new rows win over stored ones of the same order."""
    both = updates.withColumn("_new", F.lit(True))
    if current is not None:
        both = both.unionByName(current.select(*updates.columns).withColumn("_new", F.lit(False)))
    w = Window.partitionBy(*keys).orderBy(*([F.col(order).desc()] if order else []), F.col("_new").desc())
    return both.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "_new")


def insert_missing(current: DataFrame | None, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose keys are not stored yet; stored rows are never changed."""
    if current is None:
        return rows
    return rows.join(current.select(*keys).distinct(), list(keys), "left_anti")


def write_new_version(df: DataFrame, table_dir: str, version: int, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as version ``version`` of a table folder and return its path.

    Each attempt has a folder of its own, so a repeated one never touches the version it reads.
    """
    path = os.path.join(table_dir, f"v{version:06d}-{uuid.uuid4().hex[:8]}")
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, table_dir: str) -> tuple[int, str | None]:
    """Highest completely written version of a table folder (0, None when empty).

    Attempts at one version hold the same rows; the first name counts.
    """
    versions = sorted(((-int(name[1:7]), name) for name, folder in (children(spark, table_dir) or {}).items()
                       if folder and name.startswith("v")))
    for number, name in versions:
        path = os.path.join(table_dir, name)
        if "_SUCCESS" in (children(spark, path) or {}):
            return -number, path
    return 0, None


def write_reports(df: DataFrame, path: str, by: str, order: Sequence[str]) -> None:
    """One CSV report per value of ``by`` plus a combined one, each in ``order``.

    The combined report has as many files as its size asks for; their names follow the order.
    """
    df.repartition(by).sortWithinPartitions(*order).write.mode("overwrite").partitionBy(by).option(
        "header", True).csv(os.path.join(path, "by_" + by))
    df.orderBy(*order).write.mode("overwrite").option("header", True).csv(os.path.join(path, "all"))


def write_document(body: DataFrame, path: str) -> None:
    """Write a table of one row as one JSON document in the new folder ``path``; nulls are written out."""
    whole = F.to_json(F.struct(*body.columns), {"ignoreNullFields": "false"})
    body.select(whole).coalesce(1).write.text(path)


def write_documents(documents: DataFrame, path: str, key: str, document: str) -> None:
    """Write each row's JSON as a file of its own, ``path/each/<key>=...``, and all of them as one list, ``path/all``.

    For sets of documents that a reader takes whole, such as one for each vault.
    """
    documents.select(key, document).repartition(key).write.partitionBy(key).option("maxRecordsPerFile", 1).text(f"{path}/each")
    listed = F.concat(F.lit("["), F.array_join(F.array_sort(F.collect_list(document)), ","), F.lit("]"))
    documents.agg(listed).coalesce(1).write.text(f"{path}/all")
