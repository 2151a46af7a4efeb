"""Transfer logs: cleaning, range scans, balance checkpoints and time-weighted balances."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultscope.functions.addresses import is_address
from vaultscope.operators.asof import BLOCK_BUCKET

TRANSFER_COLUMNS = ["block", "log_index", "tx_hash", "token", "sender", "receiver", "value"]


def well_formed(raw: DataFrame) -> F.Column:
    return is_address("token") & is_address("sender") & is_address("receiver")


def clean_transfers(raw: DataFrame) -> DataFrame:
    """One row per (block, log_index) with lower-case addresses.

    Rows whose token, sender or receiver is not a 40-digit hex address are
    left out (see ``quarantined_transfers``).  Of repeated deliveries the
    earliest ``observed_at`` wins, then the smallest (token, sender, receiver,
    value).  The pick is a grouped ``min`` over a struct, so it combines
    map-side before the shuffle, where addresses travel as their 20 bytes.  ``tx_hash``
    may be left out of ``raw``; it decides only between rows that are otherwise alike.
    """
    parties = ["token", "sender", "receiver"]
    tx_hash = [c for c in raw.columns if c == "tx_hash"]
    good = raw.filter(well_formed(raw)).select(
        "block", "log_index", *tx_hash, *[F.unhex(F.substring(c, 3, 40)).alias(c) for c in parties], "value", "observed_at",
    )
    win = F.min(F.struct("observed_at", *parties, "value", *tx_hash)).alias("w")
    spelled = [F.concat(F.lit("0x"), F.lower(F.hex(f"w.{c}"))).alias(c) for c in parties]
    return good.groupBy("block", "log_index").agg(win).select(
        "block", "log_index", *[f"w.{c}" for c in tx_hash], *spelled, "w.value", "w.observed_at"
    )


def quarantined_transfers(raw: DataFrame) -> DataFrame:
    """Landed rows that fail the address check, kept for review."""
    return raw.filter(~well_formed(raw))


def _lower_list(values: Iterable[str] | str | None) -> list[str] | None:
    if values is None:
        return None
    if isinstance(values, str):
        values = [values]
    return [v.strip().lower() for v in values]


def transfers_in_range(transfers: DataFrame, tokens=None, senders=None, receivers=None,
                       from_block: int = 0, to_block: int | None = None) -> DataFrame:
    """Transfers in ``[from_block, to_block]`` whose parties match; ``None`` is a wildcard.

    Each of ``tokens``, ``senders`` and ``receivers`` is one address, a list or
    ``None``.  The block bounds and address lists reach the Parquet scan as
    pushed filters.
    """
    cond = F.col("block") >= F.lit(from_block)
    if to_block is not None:
        cond = cond & (F.col("block") <= F.lit(to_block))
    for col, vals in (("token", tokens), ("sender", senders), ("receiver", receivers)):
        vals = _lower_list(vals)
        if vals is not None:
            cond = cond & F.col(col).isin(vals)
    return transfers.filter(cond).select(*TRANSFER_COLUMNS)


def _legs(transfers: DataFrame) -> DataFrame:
    """What each transfer takes from its sender and gives to its receiver."""
    return transfers.select(
        "token", "block",
        F.explode(F.array(
            F.struct(F.col("sender").alias("holder"), (-F.col("value")).alias("delta")),
            F.struct(F.col("receiver").alias("holder"), F.col("value").alias("delta")),
        )).alias("leg"),
    ).select("token", "block", "leg.holder", "leg.delta")


def balance_checkpoints(transfers: DataFrame) -> DataFrame:
    """Each holder's balance of each token at the end of every block that touches it.

    Every transfer debits the sender and credits the receiver; the zero
    address is a holder too and so holds minus the minted supply.  Each log is
    read once and split into two legs.  These are dealt out once, by holder and block bucket,
    which serves the sums per block, the running sums and the buckets' totals alike; the
    buckets keep the zero address and hot tokens from landing in a single task.  A leg
    without token, holder or block is nobody's.
    """
    key = ["token", "holder"]
    bucket = F.floor(F.col("block") / F.lit(BLOCK_BUCKET)).alias("_k")
    legs = _legs(transfers).select(*key, bucket, "block", "delta").where(
        F.col("token").isNotNull() & F.col("holder").isNotNull() & F.col("_k").isNotNull()).repartition(*key, "_k")
    per_block = legs.groupBy(*key, "_k", "block").agg(F.sum("delta").alias("delta"))
    inside = Window.partitionBy(*key, "_k").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moved = per_block.select(*key, "_k", "block", F.sum("delta").over(inside).alias("_in"))
    earlier = Window.partitionBy(*key).orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.groupBy(*key, "_k").agg(F.sum("delta").alias("delta")).select(
        *key, "_k", F.sum("delta").over(earlier).alias("_before")).filter(F.col("_before") != 0)
    balance = F.col("_in") + F.coalesce("_before", F.lit(0))
    return moved.join(before, [*key, "_k"], "left").select(*key, "block", balance.cast("decimal(38,0)").alias("balance"))


def time_weighted_balance(transfers: DataFrame, start: int, end: int, token: str | None = None,
                          carry_in: bool = False) -> DataFrame:
    """Time-weighted average balance per (token, holder) over blocks ``[start, end]``.

    A balance counts from the holder's first transfer inside the window on, with ``carry_in``
    from ``start`` on.  Every transfer moves the balance for the rest of the window, so the average is
    a plain sum over the transfers, weighted by the blocks left after each; no transfer needs its
    successor, and a token that everyone moves is summed before it is shuffled.
    """
    if not start < end:
        raise ValueError("start must be lower than end")
    t = transfers.filter(F.col("block") <= end)
    if token is not None:
        t = t.filter(F.col("token") == F.lit(token.strip().lower()))
    inside = F.col("block") >= start
    # Whole and rest of the amount are summed apart, so that amount times blocks stays exact.
    unit, left = F.lit(10**15).cast("decimal(38,0)"), (F.lit(end) - F.col("block")).cast("decimal(12,0)")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value.cast("decimal(38,0)")), F.lit(0)).cast("double")

    whole = (F.col("delta") - F.col("delta") % unit) / unit
    sums = _legs(t).groupBy("token", "holder").agg(
        total(F.when(~inside, F.col("delta"))).alias("before"),
        (total(F.when(inside, whole * left)) * F.lit(1e15) + total(F.when(inside, F.col("delta") % unit * left))).alias("moved"),
        F.min(F.when(inside, F.col("block"))).alias("first"),
    )
    since = F.lit(start) if carry_in else F.col("first")
    held = F.col("moved") + F.col("before") * (F.lit(end) - since)
    return sums.filter(F.lit(carry_in) | F.col("first").isNotNull()).select(
        "token", "holder", (held / F.lit(float(end - start))).alias("twb"))
