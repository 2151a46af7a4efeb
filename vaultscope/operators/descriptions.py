"""Figures of every earn vault, v1 vault and active v2 strategy at each block."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultscope.functions.numeric import ONE_E18, scaled
from vaultscope.operators.asof import asof_join
from vaultscope.operators.blocks import over_blocks
from vaultscope.operators.pricing import prices_at
from vaultscope.operators.registry import strategy_actions
from vaultscope.operators.state import fields_at, state_spans
from vaultscope.operators.valuation import active_vaults, vault_values

SCALED_STRATEGY_FIELDS = ["totalDebt", "estimatedTotalAssets"]


def _active(vaults: DataFrame, product: str, blocks: DataFrame) -> DataFrame:
    own = vaults.filter(F.col("product") == product)
    return active_vaults(own, blocks).select("vault", "block").join(own.select("vault", "decimals", "price_token"), "vault")


def _priced(rows: DataFrame, tokens: DataFrame, state: DataFrame) -> DataFrame:
    """Add ``token_price``, the price of each row's ``price_token`` at its block."""
    px = prices_at(tokens, state, rows.select(F.col("price_token").alias("token"), "block").distinct())
    return rows.join(px.select(F.col("token").alias("price_token"), "block", F.col("price").alias("token_price")),
                     ["price_token", "block"], "left")


def _share_price(column: str) -> F.Column:
    return F.col(column).cast("double") / F.lit(ONE_E18)


def describe_earn(vaults: DataFrame, tokens: DataFrame, state: DataFrame, blocks: DataFrame) -> DataFrame:
    """Supply, available and pooled balance, share price, token price and value locked of each active earn vault.

    A failed or missing read gives null for what depends on it, never a missing row.
    """
    reads = fields_at(state, _active(vaults, "earn", blocks), "vault",
                      ["totalSupply", "available", "pool", "getPricePerFullShare"], names=["_ts", "_av", "_pool", "_pps"])
    return _priced(reads, tokens, state).select(
        "vault", "block", scaled("_ts", "decimals").alias("total_supply"),
        scaled("_av", "decimals").alias("available_balance"), scaled("_pool", "decimals").alias("pooled_balance"),
        _share_price("_pps").alias("price_per_share"), "token_price",
        (scaled("_pool", "decimals") * F.col("token_price")).alias("tvl"),
    )


def describe_v1(vaults: DataFrame, tokens: DataFrame, state: DataFrame, positions: DataFrame, roles: DataFrame,
                blocks: DataFrame) -> DataFrame:
    """Balances, share price, strategy holdings, token price and value locked of each active v1 vault.

    The strategy is the latest one put in place up to the block.  Vaults without a share
    price at a block have no row there.
    """
    reads = fields_at(state, _active(vaults, "v1", blocks), "vault",
                      ["balance", "totalSupply", "available", "getPricePerFullShare"], names=["_bal", "_ts", "_av", "_pps"])
    reads = reads.filter(F.col("_pps") != 0)
    chosen = roles.filter((F.col("role") == "v1_strategy") & F.col("block").isNotNull()).groupBy(
        F.col("target").alias("vault"), F.col("block").alias("_since")).agg(F.max("contract").alias("strategy"))
    rows = asof_join(reads, chosen, ["vault"], ["strategy"], probe_on="block", fact_on="_since")
    held = fields_at(positions, rows.filter(F.col("strategy").isNotNull()).select("vault", "strategy", "block"),
                     "strategy", ["balanceOf"], names=["_held"]).select("vault", "block", "_held")
    rows = _priced(rows.join(held, ["vault", "block"], "left"), tokens, state)
    return rows.select(
        "vault", "block", "strategy", scaled("_bal", "decimals").alias("vault_balance"),
        scaled("_ts", "decimals").alias("vault_total"), scaled("_held", "decimals").alias("strategy_balance"),
        scaled("_av", "decimals").alias("available"), _share_price("_pps").alias("share_price"), "token_price",
        (scaled("_bal", "decimals") * F.col("token_price")).alias("tvl"),
    )


def describe_locked(vaults: DataFrame, tokens: DataFrame, state: DataFrame, blocks: DataFrame) -> DataFrame:
    """Tokens locked in the escrow of each special vault, their price and value."""
    active = _active(vaults, "special", blocks).select("vault", "block")
    return vault_values(vaults, tokens, state, active).select(
        "vault", "block", F.col("amount").alias("total_supply"), F.col("price").alias("token_price"), F.col("assets").alias("tvl"))


def active_spans(strategy_events: DataFrame) -> DataFrame:
    """When each vault's strategies were active: ``vault, strategy, since, until`` (null while it lasts)."""
    ends = strategy_actions(strategy_events).groupBy("vault", "strategy", "block").agg(
        F.max_by("activate", F.struct("log_index", "sub")).alias("on"))
    order = Window.partitionBy("vault", "strategy").orderBy("block")
    return ends.withColumn("until", F.lead("block").over(order)).filter("on").select(
        "vault", "strategy", F.col("block").alias("since"), "until")


def describe_strategies(vaults: DataFrame, state: DataFrame, strategy_events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every numeric view of every active strategy of the v2 vaults at each block, in long form.

    Views are the strategy's own series without argument and the vault's ``debtRatio`` for
    it.  A failed read of a scaled amount counts as 0; of other views it has no row.
    """
    v2 = vaults.filter(F.col("product") == "v2").select("vault", "created", "decimals")
    spans = active_spans(strategy_events).join(v2, "vault")
    held = state_spans(state).withColumnsRenamed({"since": "_read", "until": "_next"})
    own = spans.join(held.filter(F.col("arg") == "").withColumnRenamed("contract", "strategy").drop("arg"), "strategy")
    ratio = held.filter(F.col("field") == "debtRatio").withColumnsRenamed({"contract": "vault", "arg": "strategy"})
    reads = own.unionByName(spans.join(ratio, ["vault", "strategy"])).withColumns(
        {"since": F.greatest("since", "created", "_read"), "until": F.least("until", "_next")})
    amount = F.col("field").isin(SCALED_STRATEGY_FIELDS)
    value = F.when(amount, F.coalesce(scaled("value", "decimals"), F.lit(0.0))).otherwise(F.col("value").cast("double"))
    values = reads.select("vault", "strategy", F.col("field").alias("param"), value.alias("value"), "since", "until").filter(
        F.col("value").isNotNull())
    return over_blocks(values, blocks).select("vault", "strategy", "block", "param", "value")
