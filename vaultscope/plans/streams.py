"""Streaming jobs run to completion over one table root, returning their final tables.

Each function runs its stream over everything landed under ``root`` in a new
folder below the session's shared checkpoint folder, then reads the result
back.  Long-running deployments call the ``run_*`` functions of
``vaultscope.streaming.jobs`` with their own folder and trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultscope.session import scratch_path
from vaultscope.sources.parts import read_parts
from vaultscope.sources.sinks import latest_version
from vaultscope.streaming import jobs as J

TRANSFER_COLUMNS = ["block", "log_index", "tx_hash", "token", "sender", "receiver", "value"]


def stream_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Every landed transfer log once, as the streaming ingest appends them."""
    path = J.run_stream_transfers(spark, root, scratch_path(spark, "stream-transfers"))
    return spark.read.parquet(path).select(*TRANSFER_COLUMNS, "observed_at")


def stream_confirmed_transfers(spark: SparkSession, root: str, depth: int = J.CONFIRMATIONS) -> DataFrame:
    """Transfers released once their block is ``depth`` blocks behind the head."""
    path = J.run_stream_confirmed_transfers(spark, root, scratch_path(spark, "stream-confirmed"), depth)
    return spark.read.parquet(path).select(*TRANSFER_COLUMNS)


def _latest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    _, path = latest_version(spark, folder)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def _current(spark: SparkSession, table: str, schema: str) -> DataFrame:
    rows = read_parts(spark, table)
    return spark.createDataFrame([], schema) if rows is None else rows


def stream_registry(spark: SparkSession, root: str) -> DataFrame:
    """The vault list kept current from the streamed registry events."""
    dirs = J.run_stream_registry(spark, root, scratch_path(spark, "stream-registry"))
    return _current(spark, dirs["table"], "vault string, registry string, token string, api_version string, "
                    "endorsed boolean, experimental boolean, name string, first_block bigint")


def stream_strategies(spark: SparkSession, root: str) -> DataFrame:
    """Every vault's strategy list kept current from the streamed strategy events."""
    dirs = J.run_stream_strategies(spark, root, scratch_path(spark, "stream-strategies"))
    return _current(spark, dirs["table"], "vault string, strategy string, active boolean, revoked boolean, "
                    "first_block bigint, last_block bigint")


def stream_total_tvl(spark: SparkSession, root: str) -> DataFrame:
    """One value-locked total per confirmed block from the block stream."""
    path = J.run_stream_total_tvl(spark, root, scratch_path(spark, "stream-total-tvl"))
    return spark.read.parquet(path).select("block", "ts", "total")


def stream_hourly_tvl(spark: SparkSession, root: str) -> DataFrame:
    """Hourly snapshots emitted from the block stream, each hour once."""
    path = J.run_stream_hourly_tvl(spark, root, scratch_path(spark, "stream-hourly-tvl"))
    return spark.read.parquet(path).select("snapshot", "block", "product", "vault", "name", "assets")


def stream_share_price_delta(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sliding-window share-price change per series from the metric stream."""
    folder = J.run_stream_share_price_delta(spark, root, scratch_path(spark, "stream-share-price"))
    stored = _latest(spark, folder, "series string, window_start timestamp, window_end timestamp, first double, "
                     "last double, t0 timestamp, t1 timestamp, _batch long")
    return J.share_price_deltas(stored)


def live_metrics_export(spark: SparkSession, root: str) -> DataFrame:
    """Labelled metric samples appended at each confirmed block."""
    path = J.run_live_metrics_export(spark, root, scratch_path(spark, "live-metrics"))
    return spark.read.parquet(path).select("metric", "labels", "ts", F.col("value").cast("double"))
