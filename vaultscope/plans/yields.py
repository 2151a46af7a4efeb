"""Yield jobs over one table root: returns, pool fee yields, fee settings and vault yield histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultscope.operators import blocks as B
from vaultscope.operators import pools as P
from vaultscope.operators import registry as R
from vaultscope.operators import valuation as V
from vaultscope.operators import yields as Y
from vaultscope.session import cut_lineage
from vaultscope.sources.sinks import write_documents
from vaultscope.sources.tables import Ledger


def annualized_return(spark: SparkSession, root: str, b0: int | None = None, b1: int | None = None) -> DataFrame:
    """Linear yearly share-price return of each vault between two blocks (default: the whole span)."""
    L = Ledger(spark, root)
    if b0 is None or b1 is None:
        lo, hi = B.block_range(L.blocks)
        b0 = lo if b0 is None else b0
        b1 = hi if b1 is None else b1
    return Y.annualized_return(L.vaults, L.state, b0, b1)


def pool_fee_yield(spark: SparkSession, root: str) -> DataFrame:
    """Trading-fee yield of each stable-swap pool over the past week, at every complete day."""
    L = Ledger(spark, root)
    return Y.pool_fee_yield(L.tokens, L.state, L.blocks)


def vault_fees(spark: SparkSession, root: str) -> DataFrame:
    """Fee fractions of each active v2 vault at every complete day."""
    L = Ledger(spark, root)
    return Y.vault_fees(L.vaults, L.state, L.strategy_events, L.blocks)


def yield_v1(spark: SparkSession, root: str) -> DataFrame:
    """Week, month and inception yields of v1 vaults at every complete day."""
    L = Ledger(spark, root)
    return Y.yield_v1(L.vaults, L.state.unionByName(L.positions), L.blocks, L.roles)


def yield_v2(spark: SparkSession, root: str) -> DataFrame:
    """Yields of v2 vaults at every complete day, by version-appropriate method."""
    L = Ledger(spark, root)
    return Y.yield_v2(L.vaults, L.state, L.harvests, L.strategy_events, L.blocks)


def pool_yields(spark: SparkSession, root: str) -> DataFrame:
    """Yields of vaults that hold stable-swap pool tokens: trading fees, boosted emissions and rewards."""
    L = Ledger(spark, root)
    return P.pool_yields(L.vaults, L.tokens, L.state, L.positions, L.strategy_events, L.roles, L.blocks)


def yield_locker(spark: SparkSession, root: str) -> DataFrame:
    """Yield of the locker vaults from the weekly payouts of the vote escrow."""
    L = Ledger(spark, root)
    return P.yield_locker(L.vaults, L.tokens, L.state, L.positions, L.roles, L.blocks)


def latest_day(blocks: DataFrame) -> tuple[int | None, DataFrame]:
    """Height of the last complete day's last block, and its row of ``day_end_blocks``."""
    days = B.day_end_blocks(blocks)
    last = days.agg(F.max("block")).first()[0]
    return last, blocks.filter(F.col("block") == F.lit(last)).select("block", "ts")


def vault_yields(spark: SparkSession, root: str, latest: bool = False) -> DataFrame:
    """One yield record per vault and complete day across all products, or of the latest such day only.

    Vaults over pool tokens report the yield of the pool, lockers that of the vote escrow's
    payouts, lending markets their supply rate and all others the growth of their share price.
    """
    L = Ledger(spark, root)
    days = latest_day(L.blocks)[1] if latest else B.day_end_blocks(L.blocks).select("block", "ts")
    days = cut_lineage(days)
    pools = L.tokens.filter(F.col("kind") == "curve_lp").select("token")
    plain = L.vaults.join(pools, "token", "left_anti")
    return Y.vault_yields([
        Y.pool_records(P.pool_yields(L.vaults, L.tokens, L.state, L.positions, L.strategy_events, L.roles, L.blocks, days)),
        Y.yield_v1(plain, L.state.unionByName(L.positions), L.blocks, L.roles, days),
        Y.yield_v1(L.vaults, L.state, L.blocks, L.roles, days, product="earn"),
        Y.yield_v2(plain, L.state, L.harvests, L.strategy_events, L.blocks, days),
        Y.plain_records(P.yield_locker(L.vaults, L.tokens, L.state, L.positions, L.roles, L.blocks, days), "apy", "locker"),
        Y.plain_records(V.describe_lending(L.vaults, L.tokens, L.state, days), "supply_apy", "ib:supply"),
    ], L.vaults)


def yield_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """v1 and endorsed v2 vaults ranked by their net yield at the latest complete day."""
    L = Ledger(spark, root)
    listed = R.registry_vaults(L.registry_events, L.tokens, as_of=latest_day(L.blocks)[0] or 0)
    return Y.yield_leaderboard(vault_yields(spark, root, latest=True), listed)


def vault_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per vault: token, value locked at the head block, latest yield and fees, strategies.

    ``run_vault_catalogue`` writes the documents and the combined set.
    """
    L = Ledger(spark, root)
    rng = B.block_range(L.blocks)
    head = L.blocks.filter(F.col("block") == F.lit(rng[1] if rng else -1)).select("block", "ts")
    act = V.active_vaults(L.vaults, head).select("vault", "block")
    vals = V.vault_values(L.vaults, L.tokens, L.state, act).select(
        "vault", F.struct(F.col("amount").alias("total_assets"), "price", F.col("assets").alias("tvl")).alias("tvl"))
    latest = vault_yields(spark, root, latest=True).select(
        "vault", F.struct("block", "type", "gross_apr", "net_apy", "fees", "points", "composite", "error").alias("apy"))
    life = R.strategy_lifecycle(L.strategy_events).filter(F.col("active"))
    strategies = life.groupBy("vault").agg(
        F.array_sort(F.collect_list(F.struct("first_block", "strategy"))).alias("strategies"))
    tok = L.tokens.select(F.col("token"), F.struct("token", "symbol", "name", "decimals").alias("token_info"))
    v = L.vaults.join(tok, "token", "left")
    doc = v.join(vals, "vault", "left").join(latest, "vault", "left").join(strategies, "vault", "left")
    body = F.struct(
        F.col("vault").alias("address"), "name", "product", F.col("api_version").alias("version"),
        F.col("token_info").alias("token"), "tvl", "apy", F.coalesce("strategies", F.array()).alias("strategies"))
    return doc.select("vault", "product", F.to_json(body, {"ignoreNullFields": "false"}).alias("document"))


def run_vault_catalogue(spark: SparkSession, root: str, path: str) -> None:
    """Write each vault's document and one list of all into the new folder ``path``."""
    write_documents(cut_lineage(vault_catalogue(spark, root)), path, "vault", "document")


def gauge_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Yearly reward rate and yield that each gauge pays per staked dollar."""
    L = Ledger(spark, root)
    links = L.roles.filter(F.col("role") == "gauge").select(
        F.col("contract").alias("gauge"), F.col("target").alias("token"), F.get("tokens", F.lit(0)).alias("reward_token"))
    return Y.gauge_emissions(L.state, L.tokens, L.blocks, links)


def reward_apr(spark: SparkSession, root: str) -> DataFrame:
    """Extra yield of each pool's reward programmes, per reward token."""
    L = Ledger(spark, root)
    programmes = L.roles.filter(F.col("role") == "programme").select(
        F.col("contract").alias("staking"), F.col("target").alias("pool"), F.explode("tokens").alias("reward_token"))
    return Y.reward_apr(L.state.unionByName(L.positions), L.tokens, L.blocks, programmes)
