"""Contract state: point-in-time reads from the state change log.

``state`` holds the value of ``field(arg)`` on ``contract`` at the end of each
block where it changed; it holds until the next row of the same series.  A
null value is a failed read and is not filled from an older one; a missing
series means the contract has no such method.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultscope.operators.asof import asof_join, asof_tagged
from vaultscope.operators.blocks import over_blocks, spine_after

SERIES = ["contract", "field", "arg"]


def series_first_blocks(state: DataFrame) -> DataFrame:
    """Each (contract, field, arg) series with the block of its first row."""
    return state.groupBy(*SERIES).agg(F.min("block").alias("first_block"))


def state_spans(state: DataFrame) -> DataFrame:
    """Every row of the log with the blocks it holds for: from ``since`` to just before ``until`` (null while it lasts)."""
    following = F.lead("block").over(Window.partitionBy(*SERIES).orderBy("block"))
    return state.select(*SERIES, F.col("block").alias("since"), following.alias("until"), "value")


def state_at(state: DataFrame, probes: DataFrame, probe_on: str = "block") -> DataFrame:
    """Value of each probe's (contract, field, arg) at the end of its block.

    ``probes`` has ``contract, field, arg`` and a block column; the output
    keeps every probe column and adds ``value``.
    """
    facts = state.select(*SERIES, F.col("block").alias("_sb"), "value")
    return asof_join(probes, facts, SERIES, ["value"], probe_on=probe_on, fact_on="_sb")


def state_at_blocks(state: DataFrame, blocks: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    """State at requested blocks; by default every series at every block from its first read."""
    if probes is None:
        return over_blocks(state_spans(state), blocks).select(*SERIES, "block", "value")
    probes = probes.select(F.lower(F.trim("contract")).alias("contract"), "field",
                           F.lower(F.trim("arg")).alias("arg"), "block")
    return state_at(state, probes).select(*SERIES, "block", "value")


def fields_at(state: DataFrame, probes: DataFrame, key: str, fields: Sequence[str], arg: str = "",
              names: Sequence[str] | None = None) -> DataFrame:
    """Wide as-of read: for each probe (``key`` contract, ``block``), one column per field.

    All fields are carried in one sort of the probes and the matching state
    rows; fields of other contracts or arguments are pruned before the shuffle.
    """
    facts = state.filter((F.col("arg") == F.lit(arg)) & F.col("field").isin(list(fields))).select(
        F.col("contract").alias(key), F.col("block").alias("_sb"), "field", "value"
    )
    return asof_tagged(probes, facts, [key], "field", "value", list(fields), names=names, fact_on="_sb")


def vault_state_matrix(state: DataFrame, vaults: DataFrame, blocks: DataFrame,
                       fields: Sequence[str] = ("totalAssets", "totalSupply", "pricePerShare",
                                                "getPricePerFullShare", "totalDebt")) -> DataFrame:
    """One row per vault and block from its creation, one raw column per field."""
    probes = spine_after(vaults.select("vault", "created"), blocks.select("block"), "created").select("vault", "block")
    return fields_at(state, probes, "vault", fields).select("vault", "block", *fields)
