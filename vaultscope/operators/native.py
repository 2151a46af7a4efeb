"""Movements of the chain's own coin, from landed explorer pages and call traces.

Equal transfers can happen twice in one transaction, so rows are told apart by how often they
occur, not merged: of sources that overlap, the one that shows a transfer most often is right.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultscope.functions.addresses import lower_addr
from vaultscope.functions.numeric import AMOUNT

MOVEMENT = ["block", "tx_hash", "sender", "receiver", "value"]
PAGE = ("struct<status:string, result:array<struct<blockNumber:string, hash:string, `from`:string, `to`:string, value:string, "
        "isError:string>>>")


def _merge(rows: DataFrame, source: list[str]) -> DataFrame:
    """Each movement as often as the source that shows it most."""
    seen = rows.groupBy(*MOVEMENT, *source).agg(F.count("*").alias("times"))
    most = seen.groupBy(*MOVEMENT).agg(F.max("times").alias("times"))
    return most.select(*MOVEMENT, F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int"))).alias("_")).drop("_")


def load_internal_transfers(pages: DataFrame, tracked: DataFrame) -> DataFrame:
    """Coin movements from or to ``tracked`` (address), once each, from explorer pages (address, page, body).

    ``body`` is the page as landed, JSON with a ``result`` list.  A page begins with the
    last block of the page before, so rows at the edges stand in both.  Failed calls and pages
    that are no such JSON give no rows.
    """
    r = F.col("r")
    rows = pages.select("address", "page", F.explode(F.from_json("body", PAGE)["result"]).alias("r")).filter(
        F.coalesce(r["isError"], F.lit("0")) == "0").select(
        "address", "page", r["blockNumber"].try_cast("long").alias("block"), F.lower(r["hash"]).alias("tx_hash"),
        lower_addr(r["from"]).alias("sender"), lower_addr(r["to"]).alias("receiver"), r["value"].try_cast(AMOUNT).alias("value"))
    known = tracked.select(lower_addr("address").alias("address")).distinct()
    own = [rows.join(known.withColumnRenamed("address", side), side, "left_semi") for side in ("sender", "receiver")]
    both = own[0].join(known.withColumnRenamed("address", "receiver"), "receiver", "left_anti")
    return _merge(both.select(*rows.columns).union(own[1].select(*rows.columns)), ["address", "page"])


def expand_batch_payments(transfers: DataFrame, traces: DataFrame, distributor: str) -> DataFrame:
    """``transfers`` with what a batch-payment contract paid on in their transactions, each leg once.

    A payment to ``distributor`` names no payee; ``traces`` (the same columns) holds the contract's
    own calls.  Legs that the transfers show already are not added again.
    """
    paid = transfers.filter(F.col("receiver") == distributor.lower()).select("tx_hash").distinct()
    legs = traces.filter((F.col("sender") == distributor.lower()) & (F.col("value") > 0)).join(paid, "tx_hash", "left_semi")
    rows = transfers.select(*MOVEMENT, F.lit(0).alias("source")).union(legs.select(*MOVEMENT, F.lit(1)))
    return _merge(rows, ["source"])


def wrap_movements(wraps: DataFrame, tracked: DataFrame, wrapper: str, internal: DataFrame) -> DataFrame:
    """Coins that ``tracked`` addresses wrapped or unwrapped, as movements to the ``wrapper`` contract.

    ``wraps`` has a row per event: block, tx_hash, account (who got the wrapped coins or gave them
    back) and value.  Only blocks in which ``internal`` movements are known count, so that the two feeds cover the same span.
    """
    known = tracked.select(lower_addr("address").alias("account")).distinct()
    rows = wraps.withColumn("account", lower_addr("account")).join(known, "account", "left_semi")
    rows = rows.join(internal.select("block").distinct(), "block", "left_semi")
    return rows.select("block", F.lower("tx_hash").alias("tx_hash"), F.col("account").alias("sender"),
                       F.lit(wrapper.strip().lower()).alias("receiver"), F.col("value").cast(AMOUNT).alias("value"))


def native_movements(blocks: DataFrame, **feeds: DataFrame) -> DataFrame:
    """One ledger of the coin's movements with their block time; ``feed`` names where each row comes from.

    Equal rows are different movements and all stay.
    """
    parts = [f.select(*MOVEMENT, F.lit(name).alias("feed")) for name, f in feeds.items()]
    return reduce(DataFrame.union, parts).join(blocks.select("block", "ts"), "block", "left")
