"""Accounts over the whole history: what holders earned, why value locked changed, what the protocol kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultscope.functions.addresses import ZERO
from vaultscope.functions.numeric import per_1e18, scaled
from vaultscope.operators.blocks import day_end_blocks
from vaultscope.operators.partners import protocol_fees
from vaultscope.operators.pricing import prices_at
from vaultscope.operators.state import fields_at
from vaultscope.operators.valuation import active_vaults
from vaultscope.operators.yields import SHARE_PRICE_FIELDS
from vaultscope.session import cut_lineage

AMOUNT = "decimal(38,0)"


def _share_vaults(vaults: DataFrame) -> DataFrame:
    return vaults.filter(F.col("product").isin("earn", "v1", "v2"))


def _share_price() -> F.Column:
    """Worth of one share in the vault's token, from the reads ``pricePerShare`` (v2) or ``getPricePerFullShare``."""
    return F.when(F.col("product") == "v2", scaled("pricePerShare", "decimals")).otherwise(per_1e18("getPricePerFullShare"))


def holder_earnings(transfers: DataFrame, vaults: DataFrame, state: DataFrame, blocks: DataFrame) -> DataFrame:
    """What each holder put into, took out of and still has in each vault, in the vault's token.

    A share transfer is worth its shares at the price of its block.  ``profit`` is the present
    value plus what was taken out less what was put in.  Vaults and the zero address are no
    holders.  Legs are summed by block before they are priced, so a busy vault costs
    one price for each block, not for each transfer.
    """
    known = _share_vaults(vaults).select("vault", "product", "decimals")
    legs = transfers.join(known.select(F.col("vault").alias("token")), "token", "left_semi").select(
        F.col("token").alias("vault"), "block", F.explode(F.array(
            F.struct(F.col("sender").alias("holder"), F.lit(None).cast(AMOUNT).alias("got"), F.col("value").alias("gave")),
            F.struct(F.col("receiver").alias("holder"), F.col("value").alias("got"), F.lit(None).cast(AMOUNT).alias("gave")),
        )).alias("leg")).select("vault", "block", "leg.*")
    legs = legs.filter((F.col("holder") != ZERO) & (F.col("holder") != F.col("vault")))
    legs = cut_lineage(legs.groupBy("vault", "holder", "block").agg(F.sum("got").alias("got"), F.sum("gave").alias("gave")))
    head = F.lit(blocks.agg(F.max("block")).first()[0]).cast("long")
    probes = legs.select("vault", "block", F.lit(False).alias("now")).union(legs.select("vault", head, F.lit(True))).distinct()
    priced = cut_lineage(fields_at(state, probes, "vault", SHARE_PRICE_FIELDS).join(known, "vault").select(
        "vault", "block", "now", "decimals", _share_price().alias("price")))

    def worth(side: str) -> F.Column:
        unpriced = F.bool_or(F.col(side).isNotNull() & F.col("price").isNull())
        return F.when(~unpriced, F.coalesce(F.sum(scaled(side, "decimals") * F.col("price")), F.lit(0.0)))

    zero = F.lit(0).cast(AMOUNT)
    per = legs.join(priced.filter(~F.col("now")).drop("now"), ["vault", "block"]).groupBy("vault", "holder").agg(
        (F.coalesce(F.sum("got"), zero) - F.coalesce(F.sum("gave"), zero)).cast(AMOUNT).alias("shares"),
        worth("got").alias("invested"), worth("gave").alias("withdrawn"))
    per = per.join(priced.filter("now").select("vault", "decimals", "price"), "vault")
    value = scaled("shares", "decimals") * F.col("price")
    return per.withColumn("value", value).select(
        "vault", "holder", "shares", "invested", "withdrawn", "value",
        F.round(F.col("value") + F.col("withdrawn") - F.col("invested"), 6).alias("profit"))


def tvl_changes(vaults: DataFrame, tokens: DataFrame, state: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each vault's value at each complete day's last block, and its change since the day before by cause.

    ``flows`` are deposits and withdrawals at the day before's prices, ``earned`` is what the
    share price added, ``price_effect`` what the token's price did; they add up to the change.
    """
    known = _share_vaults(vaults)
    days = day_end_blocks(blocks).select("block")
    probes = active_vaults(known, days).join(known.select("vault", "decimals", "price_token"), "vault")
    reads = cut_lineage(fields_at(state, probes, "vault", ["totalSupply", *SHARE_PRICE_FIELDS]))
    prices = prices_at(tokens, state, reads.select(F.col("price_token").alias("token"), "block"))
    rows = reads.join(prices.withColumnRenamed("token", "price_token"), ["price_token", "block"], "left").select(
        "vault", "block", scaled("totalSupply", "decimals").alias("s"), _share_price().alias("p"), F.col("price").alias("t"))
    earlier = Window.partitionBy("vault").orderBy("block")
    rows = rows.withColumn("was", F.lag(F.struct("s", "p", "t")).over(earlier)).filter(F.col("was").isNotNull())
    s, p, t = F.col("s"), F.col("p"), F.col("t")
    return rows.select(
        "vault", "block", (s * p * t).alias("value"), ((s - F.col("was.s")) * F.col("was.p") * F.col("was.t")).alias("flows"),
        (s * (p - F.col("was.p")) * F.col("was.t")).alias("earned"), (s * p * (t - F.col("was.t"))).alias("price_effect"))


def income_statement(transfers: DataFrame, vaults: DataFrame, tokens: DataFrame, state: DataFrame, blocks: DataFrame,
                     partner_ledger: DataFrame, prices: DataFrame | None = None) -> DataFrame:
    """Fees of each v2 vault and month in USD, what of them went to partners and what was kept.

    Each fee counts at its block's price; ``unpriced`` tells how many had none and so add nothing.
    ``prices`` (token, block, price) may give these, if they are known.
    """
    month = F.trunc(F.to_date("ts"), "month").alias("month")
    fees = cut_lineage(protocol_fees(transfers, vaults))
    if prices is None:
        prices = prices_at(tokens, state, fees.select(F.col("vault").alias("token"), "block"))
    earned = fees.join(prices.withColumnRenamed("token", "vault"), ["vault", "block"], "left").join(blocks, "block").groupBy(
        "vault", month).agg(F.coalesce(F.sum(F.col("protocol_fee") * F.col("price")), F.lit(0.0)).alias("fees_usd"),
                            F.count_if(F.col("price").isNull()).alias("unpriced"))
    paid = partner_ledger.groupBy("vault", month).agg(F.sum("payout_usd").alias("paid"))
    partners = F.coalesce("paid", F.lit(0.0))
    return earned.join(paid, ["vault", "month"], "left").select(
        "vault", "month", "fees_usd", partners.alias("partners_usd"), (F.col("fees_usd") - partners).alias("kept_usd"), "unpriced")
