"""Registry, strategy and labelling jobs over one table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultscope.operators import registry as R
from vaultscope.sources.feeds import apply_aliases, read_json_feed
from vaultscope.sources.parts import merge_rows, read_parts
from vaultscope.sources.sinks import write_document
from vaultscope.sources.tables import Ledger


def registry_vaults(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """The v2 vault list defined by the registries' events."""
    L = Ledger(spark, root)
    return R.registry_vaults(L.registry_events, L.tokens, as_of)


def registry_settings(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Governance, release templates and vault tags; last write wins."""
    return R.registry_settings(Ledger(spark, root).registry_events, as_of)


def strategy_lifecycle(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Each vault's strategies with active and revoked flags."""
    return R.strategy_lifecycle(Ledger(spark, root).strategy_events, as_of)


def harvest_history(spark: SparkSession, root: str) -> DataFrame:
    """Ordered harvest blocks of each v2 vault's active strategies."""
    L = Ledger(spark, root)
    return R.harvest_history(L.harvests, R.strategy_lifecycle(L.strategy_events))


def label_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Function names for unlabelled transactions."""
    return R.label_transactions(Ledger(spark, root).raw("chain_txs"))


def backfill_versions(spark: SparkSession, root: str) -> DataFrame:
    """Missing v2 API versions filled from the registry."""
    L = Ledger(spark, root)
    return R.backfill_versions(L.vaults, L.registry_events)


def run_label_transactions(spark: SparkSession, root: str, table: str) -> list[str]:
    """Store names for the unlabelled transactions, by the first byte of their hash; labels known from the start are not touched."""
    return merge_rows(label_transactions(spark, root), table, ["tx_hash"], "conv(substr(tx_hash, 3, 2), 16, 10)")


def run_backfill_versions(spark: SparkSession, root: str, table: str) -> None:
    """Store every vault's API version; a version once stored stays."""
    rows, stored = backfill_versions(spark, root), read_parts(spark, table)
    if stored is not None:
        known = stored.filter(F.col("source") != "none").select("vault")
        rows = rows.join(known, "vault", "left_anti")
    merge_rows(rows, table, ["vault"], "0")
