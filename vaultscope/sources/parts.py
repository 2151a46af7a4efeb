"""Stored tables in parts, of which a change rewrites only those that it touches.

A table's folder holds ``data``, with one folder for each change and in it the parts that the
change wrote, and ``versions``, with one short list for each change that names every part's
place.  A change counts once its list is complete, so a reader never sees half of one, and a
change that stops midway leaves the table as it was.  An SQL expression that gives a date or a whole
number names each row's part.  One job at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultscope.session import cut_lineage
from vaultscope.sources.sinks import children, latest_version, upsert, write_new_version

PART = "stored_part"


def stored_parts(spark: SparkSession, folder: str) -> tuple[int, dict[str, str]]:
    """The table's version and where each of its parts lies; (0, {}) when nothing is stored."""
    number, path = latest_version(spark, f"{folder}/versions")
    return number, {} if path is None else {r["part"]: r["path"] for r in spark.read.parquet(path).collect()}


def _read(spark: SparkSession, paths: Iterable[str]) -> DataFrame | None:
    paths = list(paths)
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    return rows.withColumn(PART, F.regexp_extract("_metadata.file_path", f"{PART}=([^/]+)", 1))


def read_parts(spark: SparkSession, folder: str) -> DataFrame | None:
    """The stored rows, or None when there are none."""
    rows = _read(spark, stored_parts(spark, folder)[1].values())
    return None if rows is None else rows.drop(PART)


def _replace(rows: DataFrame, folder: str, touched: Iterable[str]) -> None:
    """Put ``rows`` in the place of the touched parts; one without rows is gone."""
    spark = rows.sparkSession
    number, held = stored_parts(spark, folder)
    path = f"{folder}/data/{uuid.uuid4().hex}"
    rows.hint("rebalance", PART).write.partitionBy(PART).parquet(path)
    written = {name.partition("=")[2]: f"{path}/{name}" for name in children(spark, path) if name.startswith(f"{PART}=")}
    gone = set(touched)
    parts = {part: place for part, place in held.items() if part not in gone} | written
    listed = spark.createDataFrame(sorted(parts.items()), "part string, path string")
    write_new_version(listed.coalesce(1), f"{folder}/versions", number + 1)


def _with_part(rows: DataFrame, part: str) -> tuple[DataFrame, list[str]]:
    rows = cut_lineage(rows.withColumn(PART, F.expr(part).cast("string")))
    return rows, [r[0] for r in rows.select(PART).distinct().collect()]


def merge_rows(rows: DataFrame, folder: str, keys: Sequence[str], part: str, order: str | None = None) -> list[str]:
    """Merge rows into the table by key and return the parts rewritten.

    Of rows with one key, which all belong to one part, the highest ``order`` stays; a new
    row wins over a stored one of the same.
    """
    rows, touched = _with_part(rows, part)
    held = stored_parts(rows.sparkSession, folder)[1]
    stored = _read(rows.sparkSession, (held[p] for p in touched if p in held))
    if touched:
        _replace(upsert(stored, rows, keys, order), folder, touched)
    return touched


def add_parts(rows: DataFrame, folder: str, part: str) -> list[str]:
    """Store the rows of parts that the table lacks and return these parts; stored parts stay as they are."""
    held = stored_parts(rows.sparkSession, folder)[1]
    rows, found = _with_part(rows, part)
    new = [p for p in found if p not in held]
    if new:
        _replace(rows.filter(F.col(PART).isin(new)), folder, new)
    return new


def delete_rows(doomed: DataFrame, folder: str, keys: Sequence[str]) -> list[str]:
    """Remove every stored row whose key is in ``doomed`` and return the parts rewritten."""
    spark, keys = doomed.sparkSession, list(keys)
    doomed = cut_lineage(doomed.select(*keys).distinct())
    held = stored_parts(spark, folder)[1]
    stored = _read(spark, held.values())
    if stored is None:
        return []
    touched = [r[0] for r in stored.select(*keys, PART).join(doomed, keys, "left_semi").select(PART).distinct().collect()]
    if touched:
        _replace(_read(spark, (held[p] for p in touched)).join(doomed, keys, "left_anti"), folder, touched)
    return touched
