"""Streaming readers of the landed tables.

A landed table is a folder of Parquet files (or, for small exports, one file
named ``<table>.parquet`` inside the root).  Each is read as a file stream
with its declared schema; new files are picked up as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultscope.sources.sinks import children
from vaultscope.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """``<root>/<name>.parquet`` as a streaming DataFrame with the table's declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if (children(spark, root) or {}).get(f"{name}.parquet") is False:
        # A single exported file: watch its folder for files of that name only.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
