"""Exchange pools and the vaults that hold their tokens: share prices, yields with gauge rewards, locker payouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultscope.functions.numeric import ONE_E18, scaled
from vaultscope.operators import yields as Y
from vaultscope.operators.blocks import day_end_blocks, spine_after
from vaultscope.operators.pricing import prices_at
from vaultscope.operators.state import fields_at, state_at
from vaultscope.operators.valuation import active_vaults, escrow_of, gauge_boost
from vaultscope.session import cut_lineage

WEEK_SECONDS = 604_800
WEEKS_PER_YEAR = 52


def _all_blocks(dim: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each ``dim`` row at every block."""
    return spine_after(dim.withColumn("_from", F.lit(0).cast("long")), blocks, "_from").drop("_from")


def pool_token_prices(roles: DataFrame, positions: DataFrame, tokens: DataFrame, state: DataFrame,
                      blocks: DataFrame) -> DataFrame:
    """USD price of each exchange pool's share at every block: the value of its coins for each share.

    Null if the supply is missing or 0, or if a coin has no balance or no price.
    """
    pools = roles.filter(F.col("role") == "pool").select(
        F.col("contract").alias("pool"), F.array_distinct(F.array_compact("tokens")).alias("coins"))
    at = _all_blocks(pools, blocks.select("block"))
    coins = at.select("pool", "block", F.explode("coins").alias("coin")).select(
        "*", F.col("pool").alias("contract"), F.lit("getBalance").alias("field"), F.col("coin").alias("arg"))
    held = state_at(positions.filter(F.col("field") == "getBalance"), coins)
    prices = prices_at(tokens, state, held.select(F.col("coin").alias("token"), "block"))
    worth = held.join(tokens.select(F.col("token").alias("coin"), "decimals"), "coin", "left").join(
        prices.withColumnRenamed("token", "coin"), ["coin", "block"], "left")
    value = scaled("value", "decimals") * F.col("price")
    total = worth.groupBy("pool", "block").agg(
        F.when(F.count(value) == F.count(F.lit(1)), F.sum(value)).alias("total"))
    supply = fields_at(positions, at.select("pool", "block"), "pool", ["totalSupply"], names=["supply"])
    return supply.join(total, ["pool", "block"], "left").select(
        "pool", "block", F.try_divide("total", F.col("supply").cast("double") / F.lit(ONE_E18)).alias("price"))


def pool_vault_yield(emissions: Column, rewards: Column, pool_apy: Column, performance: Column, management: Column,
                     keep: Column) -> tuple[Column, Column]:
    """Gross and net yearly yield from boosted emissions, reward programmes and trading fees.

    Fees fall on emissions and rewards, which are reinvested weekly, but not on trading fees.
    """
    gross = (1 + emissions + rewards) * (1 + pool_apy) - 1
    kept = (emissions * (1 - keep) + rewards) * (1 - performance) - management
    return gross, F.pow(1 + kept / WEEKS_PER_YEAR, F.lit(WEEKS_PER_YEAR)) * (1 + pool_apy) - 1


def pool_yields(vaults: DataFrame, tokens: DataFrame, state: DataFrame, positions: DataFrame,
                strategy_events: DataFrame, roles: DataFrame, blocks: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Yield of every v1 and v2 vault that holds a stable-swap pool token, at each complete day it is active.

    ``days`` restricts the job to some rows of ``day_end_blocks``.
    """
    days = (day_end_blocks(blocks) if days is None else days).select("block", "ts")
    pools = tokens.filter(F.col("kind") == "curve_lp").select("token")
    held = vaults.filter(F.col("product").isin("v1", "v2")).join(pools, "token", "left_semi")
    at = cut_lineage(active_vaults(held, days).join(held.select("vault", "token"), "vault"))

    links = roles.filter(F.col("role") == "gauge").select(
        F.col("contract").alias("gauge"), F.col("target").alias("token"), F.get("tokens", F.lit(0)).alias("reward_token"))
    gauge = links.select("gauge", "token").join(
        Y.gauge_emissions(state, tokens, days, links).select("gauge", "block", F.col("apy").alias("base_apr")), "gauge").join(
        gauge_boost(state, vaults, days).select("gauge", "block", "boost"), ["gauge", "block"], "left")
    programmes = roles.filter(F.col("role") == "programme").select(
        F.col("contract").alias("staking"), F.col("target").alias("pool"), F.explode("tokens").alias("reward_token"))
    rewards = Y.reward_apr(state.unionByName(positions), tokens, days, programmes).groupBy(
        F.col("pool").alias("token"), "block").agg(F.sum("apr").alias("rewards_apr"))
    fees = Y.fee_fractions(at.filter(F.col("product") == "v2").select("vault", "block"), state, strategy_events).unionByName(
        Y.v1_fee_fractions(at.filter(F.col("product") == "v1").select("vault", "block"), state, roles))

    out = at.join(gauge.drop("gauge"), ["token", "block"], "left").join(rewards, ["token", "block"], "left").join(
        Y.pool_fee_yield(tokens, state, blocks, days), ["token", "block"], "left").join(fees, ["vault", "block"], "left")
    boost = F.when(F.col("boost") != 0, F.col("boost")).otherwise(F.lit(1.0))
    out = out.withColumns({"base_apr": F.coalesce("base_apr", F.lit(0.0)), "boost": boost,
                           "rewards_apr": F.coalesce("rewards_apr", F.lit(0.0))})
    gross, net = pool_vault_yield(F.col("base_apr") * F.col("boost"), F.col("rewards_apr"), F.col("pool_apy"),
                                  F.col("performance"), F.col("management"), F.col("keep"))
    good = F.col("error").isNull()
    return out.select("vault", "block", F.when(good, gross).alias("gross_apr"), F.when(good, net).alias("net_apy"),
                      "base_apr", "boost", "pool_apy", "rewards_apr", "performance", "management", "keep", "error")


def yield_locker(vaults: DataFrame, tokens: DataFrame, state: DataFrame, positions: DataFrame, roles: DataFrame,
                 blocks: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Yield of the locker vaults at each complete day, from what the vote escrow paid out in the last full week.

    The payout's yearly value is set against that of all tokens locked in the escrow.
    """
    days = (day_end_blocks(blocks) if days is None else days).select("block", "ts")
    lockers = vaults.filter(F.col("product") == "special")
    paid_by = roles.filter(F.col("role") == "distributor").select(
        F.col("target").alias("vault"), F.col("contract").alias("distributor"), F.get("tokens", F.lit(0)).alias("paid"))
    start = F.floor(F.unix_seconds("ts") / WEEK_SECONDS) * WEEK_SECONDS - WEEK_SECONDS
    at = active_vaults(lockers, days).select("vault", "block").join(days, "block").join(
        lockers.select("vault", "token"), "vault").join(paid_by, "vault", "left").join(
        escrow_of(state, vaults), "vault", "left").select(
        "vault", "block", "token", "distributor", "paid", "escrow", start.alias("start"))
    at = cut_lineage(at)
    payout = at.filter(F.col("distributor").isNotNull()).select(
        "vault", "block", F.col("distributor").alias("contract"), F.lit("tokens_per_week").alias("field"),
        F.col("start").cast("string").alias("arg"))
    payout = state_at(positions.filter(F.col("field") == "tokens_per_week"), payout).select(
        "vault", "block", F.col("value").alias("weekly"))
    price = prices_at(tokens, state, at.select("token", "block"))
    read = fields_at(state, at, "paid", ["get_virtual_price"], names=["unit"])
    read = fields_at(state, read, "escrow", ["totalSupply"], names=["locked"])
    read = read.join(payout, ["vault", "block"], "left").join(price, ["token", "block"], "left")
    weekly, unit, locked = (F.col(c).cast("double") / F.lit(ONE_E18) for c in ["weekly", "unit", "locked"])
    return read.select("vault", "block", F.timestamp_seconds("start").alias("week"),
                       F.try_divide(weekly * unit * WEEKS_PER_YEAR, locked * F.col("price")).alias("apy"))
