"""Treasury positions, and the vesting escrows that pay its tokens out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from vaultscope.operators.asof import asof_tagged
from vaultscope.operators.blocks import day_end_blocks, month_end_blocks, spine_after
from vaultscope.operators.logs import Event, decode_events
from vaultscope.operators.state import fields_at

# Escrow reads: amount still locked, vested but not yet claimed, and claimed so far.
VESTING_FIELDS = ["locked", "unclaimed", "total_claimed"]
VESTING_NAMES = ["locked", "claimable", "claimed"]


def vesting_escrows(state: DataFrame) -> DataFrame:
    """Contracts with a ``locked`` read, with the block of their first read as creation."""
    return state.filter((F.col("field") == "locked") & (F.col("arg") == "")).groupBy(
        F.col("contract").alias("escrow")).agg(F.min("block").alias("created"))


def vesting_positions(state: DataFrame, blocks: DataFrame, escrows: DataFrame | None = None, as_of=None) -> DataFrame:
    """Locked, claimable and claimed raw amounts of each escrow at the last block of every month since creation.

    The amounts are observed reads, not computed from a vesting schedule.
    """
    if escrows is None:
        escrows = vesting_escrows(state)
    ends = month_end_blocks(blocks, escrows.select("escrow", "created"), key="escrow", as_of=as_of)
    probes = ends.filter(F.col("block").isNotNull())
    return fields_at(state, probes, "escrow", VESTING_FIELDS, names=VESTING_NAMES).select(
        "escrow", "month_end", "block", *VESTING_NAMES)


def holding_positions(state: DataFrame) -> DataFrame:
    """Every ``balanceOf(holder)`` series: the holder's position in that contract.

    A contract that also reports ``working_supply`` is a gauge (a stake); one
    that is itself a holder's lock target is reported as an escrow otherwise.
    """
    bal = state.filter(F.col("field") == "balanceOf").groupBy("contract", "arg").agg(
        F.min("block").alias("first_block"))
    gauges = state.filter(F.col("field") == "working_supply").select("contract").distinct().withColumn("_g", F.lit(True))
    bal = bal.join(gauges, "contract", "left")
    return bal.select(F.col("arg").alias("holder"), F.col("contract").alias("platform"),
                      F.when(F.col("_g"), F.lit("staking")).otherwise(F.lit("escrow")).alias("kind"),
                      "contract", F.lit("balanceOf").alias("field"), "arg", "first_block")


def wallet_positions(transfers: DataFrame, treasuries: DataFrame, days: DataFrame) -> DataFrame:
    """Day-end token balances held directly by each treasury address (``holder``).

    Only the legs that touch a treasury are kept (a semi-join on the small
    address list), summed per token and day, then carried forward with a
    running sum over each (holder, token)'s complete days from its first
    transfer.  ``days`` holds ``date, block`` of complete days.
    """
    holders = treasuries.select(F.col("holder")).filter(F.col("holder").isNotNull()).distinct()
    legs = transfers.select(
        "token", "block",
        F.explode(F.array(
            F.struct(F.col("sender").alias("holder"), (-F.col("value")).alias("delta")),
            F.struct(F.col("receiver").alias("holder"), F.col("value").alias("delta")),
        )).alias("leg"),
    ).select("token", "block", "leg.holder", "leg.delta").join(holders, "holder", "left_semi")
    per_block = legs.groupBy("holder", "token", "block").agg(F.sum("delta").alias("delta"))
    # Each block's delta lands on the first complete day whose last block is at or after it.
    dated = asof_day(per_block, days)
    daily = dated.groupBy("holder", "token", "date").agg(F.sum("delta").alias("delta"))
    first = per_block.groupBy("holder", "token").agg(F.min("block").alias("first_block"))
    spine = spine_after(first, days, "first_block").select("holder", "token", "date", "block")
    w = Window.partitionBy("holder", "token").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    bal = spine.join(daily, ["holder", "token", "date"], "left").withColumn(
        "amount", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("decimal(38,0)"))
    return bal.select("date", "block", "holder", F.col("token").alias("platform"), F.lit("wallet").alias("kind"),
                      "amount")


def asof_day(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Tag each row's ``block`` with the first day in ``days`` whose last block is at or after it."""
    from vaultscope.operators.asof import asof_join

    ends = days.select(F.col("date"), F.col("block").alias("_end"))
    return asof_join(rows, ends, [], ["date"], probe_on="block", fact_on="_end", direction="forward")


def debt_positions(reads: DataFrame, blocks: DataFrame) -> DataFrame:
    """Raw debt and collateral of each treasury on each lending platform at every complete day's last block.

    Days run from the pair's first read of either.  A day without a read repeats the last
    one; a failed read gives null until the next.
    """
    kinds = ["debt", "collateral"]
    facts = reads.filter(F.col("field").isin(kinds)).select(
        F.col("contract").alias("platform"), F.col("arg").alias("treasury"), F.col("block").alias("read_at"), "field", "value")
    pairs = facts.groupBy("platform", "treasury").agg(F.min("read_at").alias("first_read"))
    probes = spine_after(pairs, day_end_blocks(blocks).select("date", "block"), "first_read").drop("first_read")
    found = asof_tagged(probes, facts, ["platform", "treasury"], "field", "value", kinds, fact_on="read_at")
    return found.select("date", "platform", "treasury", "block", *kinds)


def treasury_positions(state: DataFrame, blocks: DataFrame, positions: DataFrame | None = None,
                       transfers: DataFrame | None = None, treasuries: DataFrame | None = None) -> DataFrame:
    """Day-end raw amounts of treasury positions: one row per position and complete day from its first read.

    ``positions`` lists ``holder, platform, kind, contract, field, arg,
    first_block``; by default every ``balanceOf`` series (escrow locks and
    gauge stakes).  Each amount is the as-of read at the day's last block.
    With ``transfers`` and ``treasuries`` (a ``holder`` column), the tokens
    each treasury holds directly are added as ``wallet`` rows whose platform
    is the token.
    """
    from vaultscope.operators.state import state_at

    if positions is None:
        positions = holding_positions(state)
    days = day_end_blocks(blocks).select("date", "block")
    probes = spine_after(positions, days, "first_block")
    vals = state_at(state, probes.select("holder", "platform", "kind", "contract", "field", "arg", "date", "block"))
    out = vals.select("date", "block", "holder", "platform", "kind", F.col("value").alias("amount"))
    if transfers is not None and treasuries is not None:
        out = out.unionByName(wallet_positions(transfers, treasuries, days))
    return out


# A vesting contract tells of each escrow that it creates.
VESTING_CREATED = Event("0x4d924f2be6d90da83be47ca6bc3c90e0f5c5e365d7e9797faeb4b9f823505a78", (
    ("funder", "address"), ("token", "address"), ("recipient", "address"), ("escrow", "address"), ("amount", "uint256"),
    ("start", "uint256"), ("duration", "uint256"), ("cliff", "uint256")))


def vesting_packages(logs: DataFrame, token: str) -> DataFrame:
    """Every escrow that vests ``token``: who gets how much, from when on and for how long (seconds), from raw logs."""
    made = decode_events(logs, VESTING_CREATED).filter(F.col("token") == token.strip().lower())
    return made.select("block", "tx_hash", "escrow", "recipient", "funder", "amount",
                       F.timestamp_seconds("start").alias("start"), *[F.col(c).cast("bigint").alias(c) for c in ("duration", "cliff")])
