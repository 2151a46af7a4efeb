"""Token pricing jobs over one table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultscope.operators import pools
from vaultscope.operators import pricing as P
from vaultscope.operators.blocks import day_end_blocks
from vaultscope.session import cut_lineage
from vaultscope.sources.parts import merge_rows, read_parts
from vaultscope.sources.sinks import upsert
from vaultscope.sources.tables import Ledger

PRICE_PART = "block div 100000"


def price_at_blocks(spark: SparkSession, root: str) -> DataFrame:
    """USD price of every token at every block."""
    L = Ledger(spark, root)
    return P.price_at_blocks(L.tokens, L.state, L.blocks)


def classify_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Pricing method of every token."""
    L = Ledger(spark, root)
    return P.classify_tokens(L.tokens, L.state, L.vaults)


def price_edges(spark: SparkSession, root: str) -> DataFrame:
    """Weight of the underlying in each wrapper token at every block."""
    L = Ledger(spark, root)
    return P.price_edges(L.tokens, L.state, L.blocks)


def oracle_prices(spark: SparkSession, root: str) -> DataFrame:
    """Oracle price of every feed token at every block."""
    L = Ledger(spark, root)
    return P.oracle_prices(L.tokens, L.state, L.blocks)


def router_prices(spark: SparkSession, root: str) -> DataFrame:
    """Router quote prices per token, venue and block, with the preferred venue."""
    L = Ledger(spark, root)
    return P.router_prices(L.state, L.blocks)


def dependent_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each token with every token that wraps it, up to four levels."""
    return P.dependent_tokens(Ledger(spark, root).tokens)


def pool_token_prices(spark: SparkSession, root: str) -> DataFrame:
    """USD price of every exchange pool's share at every block."""
    L = Ledger(spark, root)
    return pools.pool_token_prices(L.roles, L.positions, L.tokens, L.state, L.blocks)


def _daily_prices(L: Ledger) -> DataFrame:
    """Every token's price at the last block of each day so far."""
    days = day_end_blocks(L.blocks, complete_only=False).select("date", "block")
    px = P.price_at_blocks(L.tokens, L.state, days)
    return px.join(days, "block").select("token", "date", "block", "price")


def daily_price_upsert(spark: SparkSession, root: str, stored: DataFrame | None = None) -> DataFrame:
    """The stored daily price table merged with today's prices: per (token, date) the highest block wins."""
    return upsert(stored, _daily_prices(Ledger(spark, root)), ["token", "date"], "block")


def run_daily_price_upsert(spark: SparkSession, root: str, table: str) -> list[str]:
    """Merge into the stored price table, one part for each day, and return the days written."""
    return merge_rows(_daily_prices(Ledger(spark, root)), table, ["token", "date"], "date", "block")


def price_gaps(spark: SparkSession, root: str, stored: DataFrame | None = None) -> DataFrame:
    """Prices that transfers and day ends need but the stored history (token, block, price) lacks; by default the daily table."""
    L = Ledger(spark, root)
    stored = _daily_prices(L) if stored is None else stored
    return P.price_gaps(L.tokens, L.transfers, L.state, L.blocks, stored)


def run_price_gaps(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Fill the gaps of a stored price history and return what was missing.

    A new history starts from the daily prices.  Stored prices stay as they are.
    """
    stored = read_parts(spark, table)
    if stored is None:
        stored = cut_lineage(_daily_prices(Ledger(spark, root)).select("token", "block", "price"))
        merge_rows(stored, table, ["token", "block"], PRICE_PART)
    found = cut_lineage(price_gaps(spark, root, stored))
    merge_rows(found, table, ["token", "block"], PRICE_PART)
    return found
