"""Streams that stop and go on give what one run over everything gives."""

import os

import pytest

from vaultscope.operators.registry import strategy_lifecycle
from vaultscope.plans import registry
from vaultscope.sources.parts import read_parts, stored_parts
from vaultscope.sources.tables import Ledger
from vaultscope.streaming import jobs


def land(spark, source, root, part):
    """Copy the tables; of the growing ones only the rows whose turn it is, each time in a new file."""
    for name in ("blocks", "token_transfers"):
        rows = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        middle = 12_600_000
        rows = rows.where(f"block < {middle}" if part == 0 else f"block >= {middle}")
        rows.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))


def keys(spark, path):
    return sorted((r.block, r.log_index) for r in spark.read.parquet(path).select("block", "log_index").collect())


@pytest.mark.parametrize("run", [jobs.run_stream_transfers, jobs.run_stream_confirmed_transfers])
def test_transfers_landed_in_two_steps(spark, data_root, tmp_path, run):
    source, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "landed")
    for part in (0, 1):
        land(spark, source, root, part)
        table = run(spark, root, str(tmp_path / "stepwise"))
    whole = run(spark, source, str(tmp_path / "whole"))
    found = keys(spark, table)
    assert found == keys(spark, whole) and len(set(found)) == len(found) > 0


def test_samples_cover_every_product_once(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    table = jobs.run_live_metrics_export(spark, root, str(tmp_path / "job"))
    samples = spark.read.parquet(table)
    kinds = {(r.metric, r.version) for r in samples.selectExpr("metric", "labels.version").distinct().collect()}
    assert kinds == {("vault_param", "v2"), ("vault_param", "v1"), ("vault_param", "special"), ("earn_param", "earn"), ("lending_param", "ib"), ("strategy_param", "v2")}
    assert samples.selectExpr("metric", "map_entries(labels) as labels", "ts").distinct().count() == samples.count()


def test_strategy_lists_follow_events_in_any_order(spark, data_root, tmp_path):
    """Late events land first; each restart rewrites only the parts whose vaults are named."""
    source, root = os.path.join(data_root, "sf0.01"), str(tmp_path / "landed")
    events = spark.read.parquet(os.path.join(source, "strategy_events.parquet"))
    middle = events.approxQuantile("block", [0.5], 0)[0]
    one = events.first()["vault"]
    whole = sorted(map(tuple, strategy_lifecycle(Ledger(spark, source).strategy_events).collect()))
    seen = []
    for rows in (events.where(f"block >= {middle}"), events.where(f"block < {middle}"), events.where(events.vault == one)):
        rows.coalesce(1).write.mode("append").parquet(os.path.join(root, "strategy_events.parquet"))
        table = jobs.run_stream_strategies(spark, root, str(tmp_path / "job"))["table"]
        seen.append(stored_parts(spark, table)[1])
    assert sorted(map(tuple, read_parts(spark, table).collect())) == whole
    assert sum(seen[1][part] != place for part, place in seen[2].items()) == 1


def test_registry_follows_events_in_any_order(spark, data_root, tmp_path):
    source, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "landed")
    events = spark.read.parquet(os.path.join(source, "registry_events.parquet"))
    spark.read.parquet(os.path.join(source, "tokens.parquet")).write.parquet(os.path.join(root, "tokens.parquet"))
    for rows in (events.where("block % 2 = 1"), events.where("block % 2 = 0")):
        rows.coalesce(1).write.mode("append").parquet(os.path.join(root, "registry_events.parquet"))
        tables = jobs.run_stream_registry(spark, root, str(tmp_path / "job"))
    for name, query in (("table", registry.registry_vaults), ("settings", registry.registry_settings)):
        want = query(spark, source)
        assert sorted(map(str, read_parts(spark, tables[name]).select(want.columns).collect())) == sorted(map(str, want.collect()))
