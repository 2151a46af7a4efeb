"""Structured Streaming jobs: landed logs and blocks processed as they arrive.

Every job reads a landed table as a file stream and handles each micro-batch
with ``foreachBatch``, writing to Parquet tables under one job folder:

- ``checkpoint``: the stream's offsets; a restarted job resumes after the last
  committed batch.
- fact tables written by append are guarded by an anti-join on their keys, so
  a batch replayed after a failure adds nothing twice;
- current-state tables (vault list, settings, strategy list) are keyed aggregations
  whose state Spark keeps; a batch rewrites only the parts of the table that
  hold the keys it names (see ``vaultscope.sources.parts``);
- sliding windows are rewritten as a new numbered version per batch, so a
  reader never sees a half-written table.

``trigger`` defaults to processing everything available and stopping; pass
e.g. ``{"processingTime": "15 seconds"}`` to keep a job running.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultscope.operators import descriptions as D
from vaultscope.operators import registry as R
from vaultscope.operators import valuation as V
from vaultscope.operators.blocks import time_range
from vaultscope.operators.series import series_name
from vaultscope.operators.transfers import clean_transfers
from vaultscope.sources.parts import merge_rows
from vaultscope.sources.sinks import append_snapshots, latest_version, read_if_exists, write_new_version
from vaultscope.sources.streams import read_stream
from vaultscope.sources.tables import Ledger, clean_registry_events, clean_strategy_events

BLOCK_RANGE = 100_000
CONFIRMATIONS = 12
STATE_PARTS = 64
TRANSFER_KEY = ["block", "log_index"]


def _start(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
           trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _run(*args, **options) -> None:
    _start(*args, **options).awaitTermination()


def _append_new(rows: DataFrame, target: str, keys: list[str], partition: str | None = None) -> None:
    """Append rows whose keys are not stored yet; the stored table is read only between the rows' first and last block."""
    stored = read_if_exists(rows.sparkSession, target)
    if stored is not None:
        first, last = rows.agg(F.min("block"), F.max("block")).first()
        if first is None:
            return
        stored = stored.filter(F.col("block").between(first, last))
        if partition:
            stored = stored.filter(F.col(partition).between(first // BLOCK_RANGE * BLOCK_RANGE, last))
        on = keys + ([partition] if partition else [])
        rows = rows.join(stored.select(*on), on, "left_anti")
    w = rows.write.mode("append")
    if partition:
        w = w.partitionBy(partition)
    w.parquet(target)


def _block_range(df: DataFrame) -> DataFrame:
    return df.withColumn("block_range", (F.col("block") / F.lit(BLOCK_RANGE)).cast("bigint") * BLOCK_RANGE)


def _folders(base: str) -> dict[str, str]:
    return {k: os.path.join(base, k) for k in ("checkpoint", "checkpoint_blocks", "checkpoint_settings", "table",
                                                "staging", "heads", "settings")}


# Transfers --------------------------------------------------------------------------------------------------------


def run_stream_transfers(spark: SparkSession, root: str, base: str, trigger: dict | None = None) -> str:
    """Append each landed transfer log once to ``base/table`` (partitioned by block range).

    Within a batch the earliest delivery of a log wins, as in the batch
    ingest; a later redelivery finds its key stored and is dropped.
    """
    f = _folders(base)

    def handle(batch: DataFrame, _: int) -> None:
        _append_new(_block_range(clean_transfers(batch)), f["table"], TRANSFER_KEY, "block_range")

    _run(read_stream(spark, root, "token_transfers"), f["checkpoint"], handle, trigger)
    return f["table"]


def run_stream_confirmed_transfers(spark: SparkSession, root: str, base: str, depth: int = CONFIRMATIONS,
                                   trigger: dict | None = None) -> str:
    """Stage streamed transfers and release each once its block is ``depth`` blocks behind the head.

    The head is the highest block seen on the block stream.  Both streams
    call the release step, which appends staged rows at or below
    ``head - depth`` that were not released before.
    """
    f = _folders(base)
    turn = threading.Lock()  # both streams release, one at a time

    def release() -> None:
        heads = read_if_exists(spark, f["heads"])
        staged = read_if_exists(spark, f["staging"])
        if heads is None or staged is None:
            return
        head = heads.agg(F.max("block")).first()[0]
        if head is None:
            return
        ready = clean_transfers(staged.filter(F.col("block") <= F.lit(head - depth)))
        _append_new(_block_range(ready.drop("observed_at")), f["table"], TRANSFER_KEY, "block_range")

    def on_blocks(batch: DataFrame, _: int) -> None:
        batch.agg(F.max("block").alias("block")).filter(F.col("block").isNotNull()).write.mode("append").parquet(
            f["heads"])
        with turn:
            release()

    def on_transfers(batch: DataFrame, _: int) -> None:
        batch.write.mode("append").parquet(f["staging"])
        with turn:
            release()

    running = [_start(read_stream(spark, root, "blocks"), f["checkpoint_blocks"], on_blocks, trigger),
               _start(read_stream(spark, root, "token_transfers"), f["checkpoint"], on_transfers, trigger)]
    for query in running:
        query.awaitTermination()
    return f["table"]


# Registry and strategies -------------------------------------------------------------------------------------------


def _keep_current(state: DataFrame, checkpoint: str, table: str, keys: list[str], trigger: dict | None,
                  describe: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> StreamingQuery:
    """Keep a stored table equal to a streamed aggregation by ``keys``.

    The stream's state holds one row for each key, so events may arrive in any order and more
    than once.  A batch brings the rows of the keys that it names, and only the parts of
    the table that hold these are rewritten.
    """

    def handle(batch: DataFrame, _: int) -> None:
        merge_rows(describe(batch), table, keys, f"pmod(xxhash64({keys[0]}), {STATE_PARTS})")

    return _start(state, checkpoint, handle, trigger, "update")


def run_stream_registry(spark: SparkSession, root: str, base: str, trigger: dict | None = None) -> dict[str, str]:
    """The vault list (``table``) and registry settings (``settings``), current after every batch."""
    f = _folders(base)
    events = clean_registry_events(read_stream(spark, root, "registry_events"))
    running = [
        _keep_current(R.vault_positions(events), f["checkpoint"], f["table"], ["vault"], trigger,
                      lambda rows: R.describe_registered(rows, Ledger(spark, root).tokens)),
        _keep_current(R.registry_settings(events), f["checkpoint_settings"], f["settings"], ["key", "kind"], trigger)]
    for query in running:
        query.awaitTermination()
    return {name: f[name] for name in ("table", "settings")}


def run_stream_strategies(spark: SparkSession, root: str, base: str, trigger: dict | None = None) -> dict[str, str]:
    """Every vault's strategy list (``table``), current after every batch."""
    f = _folders(base)
    events = clean_strategy_events(read_stream(spark, root, "strategy_events"))
    _keep_current(R.strategy_lifecycle(events), f["checkpoint"], f["table"], ["vault", "strategy"], trigger).awaitTermination()
    return {"table": f["table"]}


# Value locked ------------------------------------------------------------------------------------------------------


def _new_confirmed_blocks(spark: SparkSession, batch: DataFrame, staging: str, emitted: str) -> DataFrame | None:
    """Stage the batch's blocks; return staged blocks below the head that were not emitted yet."""
    _append_new(batch.select("block", "ts"), staging, ["block"])
    staged = spark.read.parquet(staging)
    head = staged.agg(F.max("block")).first()[0]
    if head is None:
        return None
    ready = staged.filter(F.col("block") < F.lit(head))
    done = read_if_exists(spark, emitted)
    if done is not None:
        ready = ready.join(done.select("block").distinct(), "block", "left_anti")
    return ready


def run_stream_total_tvl(spark: SparkSession, root: str, base: str, trigger: dict | None = None) -> str:
    """Append one grand total of value locked per newly confirmed block (a higher block exists)."""
    f = _folders(base)

    def handle(batch: DataFrame, _: int) -> None:
        ready = _new_confirmed_blocks(spark, batch, f["staging"], f["table"])
        if ready is None:
            return
        L = Ledger(spark, root)  # a frame keeps the file list of its start, so each batch reads anew
        totals = V.total_tvl_per_block(L.vaults, L.tokens, L.state, ready)
        _append_new(totals, f["table"], ["block"])

    _run(read_stream(spark, root, "blocks"), f["checkpoint"], handle, trigger)
    return f["table"]


def run_stream_hourly_tvl(spark: SparkSession, root: str, base: str, trigger: dict | None = None) -> str:
    """Append hourly value-locked snapshots once each hour is five minutes old; never repeat an hour."""
    f = _folders(base)

    def handle(batch: DataFrame, _: int) -> None:
        L = Ledger(spark, root)
        _append_new(batch.select("block", "ts"), f["staging"], ["block"])
        staged = spark.read.parquet(f["staging"])
        as_of = staged.agg(F.max("ts")).first()[0]
        if as_of is None:
            return
        stored = read_if_exists(spark, f["table"])
        rows = V.historical_tvl(spark, staged, L.vaults, L.tokens, L.state, as_of=as_of, existing=stored)
        append_snapshots(rows, f["table"])

    _run(read_stream(spark, root, "blocks"), f["checkpoint"], handle, trigger)
    return f["table"]


# Metrics -----------------------------------------------------------------------------------------------------------


def run_stream_share_price_delta(spark: SparkSession, root: str, base: str, window: str = "7 days",
                                 slide: str = "1 day", trigger: dict | None = None) -> str:
    """Sliding-window change of each share-price series, kept current in ``base/table``.

    The stream aggregates per (series, window) with the event-time watermark
    one window length behind, so state is dropped once a window can no longer
    change.  Each batch's updated windows replace their stored rows (a new
    table version); a window needs two samples at different times.
    """
    f = _folders(base)
    m = read_stream(spark, root, "vault_metrics").filter(
        (F.col("labels")["param"] == "pricePerShare") & ~F.isnan("value"))
    agg = (m.withColumn("series", series_name()).withWatermark("ts", window)
           .groupBy("series", F.window("ts", window, slide).alias("w"))
           .agg(F.min_by("value", "ts").alias("first"), F.max_by("value", "ts").alias("last"),
                F.min("ts").alias("t0"), F.max("ts").alias("t1")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("series", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "first", "last", "t0", "t1", F.lit(batch_id).alias("_batch"))
        _, path = latest_version(spark, f["table"])
        if path is not None:
            old = spark.read.parquet(path).join(rows.select("series", "window_start"), ["series", "window_start"],
                                                "left_anti")
            rows = old.unionByName(rows)
        write_new_version(rows, f["table"], batch_id + 1)

    _run(agg, f["checkpoint"], handle, trigger, output_mode="update")
    return f["table"]


def share_price_deltas(stored: DataFrame) -> DataFrame:
    """The stored windows with at least two samples, as ``series, window_start, window_end, delta``."""
    return stored.filter(F.col("t0") < F.col("t1")).select(
        "series", "window_start", "window_end", (F.col("last") - F.col("first")).alias("delta"))


def run_live_metrics_export(spark: SparkSession, root: str, base: str, trigger: dict | None = None) -> str:
    """At each newly confirmed block, describe every product's vaults and all strategies and append labelled samples.

    Each kind of sample goes straight to the table, and blocks are marked done after the last
    kind is stored.  Should a stop fall in between, the blocks come again, and of each kind
    samples of times already stored are left out.
    """
    f = _folders(base)

    def handle(batch: DataFrame, _: int) -> None:
        ready = _new_confirmed_blocks(spark, batch, f["staging"], f["heads"])
        if ready is None:
            return
        L = Ledger(spark, root)
        reg = R.registry_vaults(L.registry_events, L.tokens)
        stored = read_if_exists(spark, f["table"])
        ready = ready.cache()
        times = time_range(ready)

        def append(metric: str, version: str, samples: Callable[[DataFrame], DataFrame]) -> None:
            fresh = ready
            if stored is not None and times is not None:
                done = stored.filter(F.col("ts").between(*map(F.lit, times)) & (F.col("metric") == metric)
                                     & (F.col("labels")["version"] == version))
                fresh = ready.join(done.select("ts").distinct(), "ts", "left_anti")
            samples(fresh).write.mode("append").parquet(f["table"])

        def append_vaults(metric: str, version: str, describe: Callable[[DataFrame], DataFrame]) -> None:
            append(metric, version, lambda fresh: vault_samples(describe(fresh), L.vaults, fresh, metric, version))

        append("vault_param", "v2", lambda fresh: v2_samples(
            V.describe_v2_vaults(L.vaults, L.tokens, L.state, fresh, reg), L.vaults, reg, fresh))
        append_vaults("lending_param", "ib", lambda fresh: V.describe_lending(L.vaults, L.tokens, L.state, fresh))
        append_vaults("earn_param", "earn", lambda fresh: D.describe_earn(L.vaults, L.tokens, L.state, fresh))
        append_vaults("vault_param", "v1", lambda fresh: D.describe_v1(
            L.vaults, L.tokens, L.state, L.positions, L.roles, fresh))
        append_vaults("vault_param", "special", lambda fresh: D.describe_locked(L.vaults, L.tokens, L.state, fresh))
        append("strategy_param", "v2", lambda fresh: strategy_samples(
            D.describe_strategies(L.vaults, L.state, L.strategy_events, fresh), L.vaults, fresh))
        ready.select("block").write.mode("append").parquet(f["heads"])
        ready.unpersist()

    _run(read_stream(spark, root, "blocks"), f["checkpoint"], handle, trigger)
    return f["table"]


def v2_samples(described: DataFrame, vaults: DataFrame, registry: DataFrame, blocks: DataFrame) -> DataFrame:
    """Long-form v2 vault descriptions as ``vault_param`` samples with display labels."""
    names = vaults.select("vault", "name")
    flags = registry.select("vault", F.when(F.col("experimental"), "true").otherwise("false").alias("_x"))
    d = described.filter((F.col("param") != "experimental") & F.col("value").isNotNull())
    d = d.join(names, "vault", "left").join(flags, "vault", "left").join(blocks.select("block", "ts"), "block")
    labels = F.create_map(
        F.lit("vault"), F.col("name"), F.lit("param"), F.col("param"), F.lit("address"), F.col("vault"),
        F.lit("version"), F.lit("v2"), F.lit("experimental"), F.coalesce(F.col("_x"), F.lit("false")))
    return d.select(F.lit("vault_param").alias("metric"), labels.alias("labels"), "ts", "value")


def vault_samples(described: DataFrame, vaults: DataFrame, blocks: DataFrame, metric: str, version: str) -> DataFrame:
    """Every numeric column of a wide vault description as a labelled sample; nulls have none."""
    params = [c for c, t in described.dtypes if t == "double"]
    d = described.select("vault", "block", F.explode(F.array(*[
        F.struct(F.lit(p).alias("param"), F.col(p).alias("value")) for p in params])).alias("p"))
    d = d.select("vault", "block", "p.param", "p.value").filter(F.col("value").isNotNull())
    d = d.join(vaults.select("vault", "name"), "vault", "left").join(blocks.select("block", "ts"), "block")
    labels = F.create_map(F.lit("vault"), F.col("name"), F.lit("param"), F.col("param"), F.lit("address"),
                          F.col("vault"), F.lit("version"), F.lit(version))
    return d.select(F.lit(metric).alias("metric"), labels.alias("labels"), "ts", "value")


def strategy_samples(described: DataFrame, vaults: DataFrame, blocks: DataFrame) -> DataFrame:
    """Long-form strategy descriptions as ``strategy_param`` samples."""
    d = described.join(vaults.select("vault", "name"), "vault", "left").join(blocks.select("block", "ts"), "block")
    labels = F.create_map(F.lit("vault"), F.col("name"), F.lit("param"), F.col("param"), F.lit("address"), F.col("vault"),
                          F.lit("version"), F.lit("v2"), F.lit("strategy"), F.col("strategy"))
    return d.select(F.lit("strategy_param").alias("metric"), labels.alias("labels"), "ts", "value")
