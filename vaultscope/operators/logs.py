"""Raw contract logs: selection by topic and decoding into typed events, with column functions alone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultscope.functions.numeric import AMOUNT

WORD = 64  # hex digits of a 256-bit word


@dataclass(frozen=True)
class Event:
    """The hash of an event's signature and its fields (name, type) in order; types as in ``_value``."""

    topic: str
    fields: tuple[tuple[str, str], ...]


TRANSFER = Event("0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
                 (("sender", "address"), ("receiver", "address"), ("value", "uint256")))


def _unsigned(word: Column) -> Column:
    """A word as a whole number; null beyond 38 digits."""
    quarters = [F.conv(F.substring(word, start, 16), 16, 10).cast("decimal(20,0)") for start in (1, 17, 33, 49)]
    high = F.try_multiply(quarters[2], F.lit(Decimal(1 << 64)))
    fits = (quarters[0] == 0) & (quarters[1] == 0)
    return F.when(fits, F.try_add(high.try_cast(AMOUNT), quarters[3]).try_cast(AMOUNT))


def _value(word: Column, kind: str) -> Column:
    if kind == "address":
        return F.concat(F.lit("0x"), F.right(word, F.lit(40)))
    if kind == "bool":
        return F.right(word, F.lit(1)) == "1"
    if kind == "bytes32":
        return F.concat(F.lit("0x"), word)
    if kind == "int256":
        negative = F.substring(word, 1, 1).isin(*"89abcdef")
        below = F.try_subtract(F.lit(Decimal(-1)), _unsigned(F.translate(word, "0123456789abcdef", "fedcba9876543210")))
        return F.when(negative, below.try_cast(AMOUNT)).otherwise(_unsigned(word))
    if kind == "uint256":
        return _unsigned(word)
    raise ValueError(f"unknown field type {kind}")


def scan_logs(logs: DataFrame, addresses: Sequence[str] | None = None, topics: Sequence[str | Sequence[str] | None] = (),
              from_block: int | None = None, to_block: int | None = None) -> DataFrame:
    """Logs of some contracts and an inclusive block range whose topics match by position: one value, a list or None for any."""
    wanted = F.lit(True)
    if from_block is not None:
        wanted &= F.col("block") >= from_block
    if to_block is not None:
        wanted &= F.col("block") <= to_block
    if addresses is not None:
        wanted &= F.lower("address").isin([a.lower() for a in addresses])
    for place, topic in enumerate(topics):
        if topic is not None:
            choice = [topic] if isinstance(topic, str) else topic
            wanted &= F.coalesce(F.lower(F.get("topics", F.lit(place))).isin([t.lower() for t in choice]), F.lit(False))
    return logs.filter(wanted)


def decode_events(logs: DataFrame, event: Event) -> DataFrame:
    """One row for each log (block, log_index, tx_hash, address, topics, data) of the event, with its fields typed.

    Fields are read by their place, whatever a contract calls them.  A contract may index
    fewer or more of them: topics are read first, then the data.  Logs too short for the event
    have no row; numbers over 38 digits are null.
    """
    words = F.concat(F.transform(F.slice("topics", 2, 3), lambda t: F.lower(F.substring(t, 3, WORD))),
                     F.regexp_extract_all(F.lower(F.substring("data", 3, WORD * len(event.fields))), F.lit(f"[0-9a-f]{{{WORD}}}"), F.lit(0)))
    rows = scan_logs(logs, topics=[event.topic]).withColumn("words", words).filter(F.size("words") >= len(event.fields))
    return rows.select(
        "block", "log_index", F.lower("tx_hash").alias("tx_hash"), F.lower("address").alias("address"),
        *[_value(F.get("words", F.lit(i)), kind).alias(name) for i, (name, kind) in enumerate(event.fields)])
