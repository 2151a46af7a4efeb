"""Fee rates in force at a harvest, and what strategies of the first vaults earned and paid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultscope.functions.addresses import ZERO
from vaultscope.functions.numeric import AMOUNT, floor_share
from vaultscope.operators.state import fields_at

# The names under which v1 strategies tell their rates; the first that answers counts.
GOVERNANCE_RATES = ["performanceFee", "treasuryFee", "fee", "split"]
DENOMINATORS = ["FEE_DENOMINATOR", "performanceMax", "c_base", "DENOMINATOR", "max"]
STRATEGIST_RATE = "strategistReward"


def v1_rates(state: DataFrame, harvests: DataFrame) -> DataFrame:
    """Add governance_rate, strategist_rate and denominator at each (strategy, block); a strategist without rate gets 0."""
    names = [*GOVERNANCE_RATES, *DENOMINATORS, STRATEGIST_RATE]
    read = fields_at(state, harvests, "strategy", names, names=[f"_{n}" for n in names])

    def first(choice: list[str]) -> Column:
        return F.coalesce(*[F.col(f"_{n}") for n in choice]).cast("long")

    return read.select(
        *harvests.columns, first(GOVERNANCE_RATES).alias("governance_rate"),
        F.coalesce(first([STRATEGIST_RATE]), F.lit(0)).alias("strategist_rate"), first(DENOMINATORS).alias("denominator"))


def _split(rows: DataFrame, method: str) -> DataFrame:
    depositors = F.col("earned") - F.col("governance_fee") - F.col("strategist_fee")
    return rows.select("block", "tx_hash", "strategy", "earned", "governance_fee", "strategist_fee",
                       depositors.cast(AMOUNT).alias("depositor_share"), F.lit(method).alias("method"))


def split_v1_harvests(harvests: DataFrame, state: DataFrame) -> DataFrame:
    """Fees and depositors' share of each v1 harvest (block, tx_hash, strategy, earned), at the rates of its block.

    Amounts are raw and each fee is rounded down; unread rates give null fees.
    """
    rows = v1_rates(state, harvests.select("block", "tx_hash", "strategy", "earned"))
    return _split(rows.withColumns({
        "governance_fee": floor_share("earned", "governance_rate", "denominator"),
        "strategist_fee": floor_share("earned", "strategist_rate", "denominator")}), "event")


def infer_v1_harvests(transfers: DataFrame, strategies: DataFrame, state: DataFrame, treasury: str) -> DataFrame:
    """Harvests of v1 strategies that tell of none, worked back from what the treasury received.

    ``strategies`` has strategy, vault and the vault's token.  A transfer of that token from the
    strategy to the treasury is its governance fee, unless shares of the vault were burnt in
    the same transaction: then a user withdrew.  ``earned`` is the fee divided by its rate and,
    like the strategist's fee, rounded down, exactly at any size; it is null where the rate
    was not read or is 0.
    """
    paid = transfers.filter(F.col("receiver") == treasury.lower()).withColumnRenamed("sender", "strategy").join(
        strategies, ["strategy", "token"]).groupBy("block", "tx_hash", "strategy", "vault").agg(
        F.sum("value").cast(AMOUNT).alias("governance_fee"))
    burnt = transfers.filter(F.col("receiver") == ZERO).select("tx_hash", F.col("token").alias("vault"))
    rows = v1_rates(state, paid.join(burnt, ["tx_hash", "vault"], "left_anti"))
    rows = rows.withColumn("earned", floor_share("governance_fee", "denominator", "governance_rate"))
    return _split(rows.withColumn("strategist_fee", floor_share("earned", "strategist_rate", "denominator")), "inferred")


def effective_fee_rates(harvests: DataFrame, changes: DataFrame, state: DataFrame, no_management: Sequence[str] = ()) -> DataFrame:
    """The management, performance and strategist rate (basis points) that each harvest was charged.

    ``harvests`` has block, log_index, tx_hash, vault and strategy; ``changes`` the rates set
    inside their transactions: tx_hash, log_index, contract (a vault, or a strategy for the
    strategist's rate), field (managementFee or performanceFee) and rate.  Without a change the rate at the
    end of the block holds, with one the rate before the block, except that a
    management rate set before the harvest already counts.  With several, the first one set
    before the harvest counts, or the rate before the block if all came later.
    Harvests in the transactions ``no_management`` owe no management fee: they follow another
    in the same block.
    """
    rates = {"management": ("vault", "managementFee"), "performance": ("vault", "performanceFee"), "strategist": ("strategy", "performanceFee")}
    out = harvests.select("block", "log_index", "tx_hash", "vault", "strategy")
    for name, (key, field) in rates.items():
        own = changes.filter(F.col("field") == field).select("tx_hash", F.col("contract").alias(key), F.col("log_index").alias("_at"), "rate")
        position = ["tx_hash", key, "log_index"]
        found = out.select(*position).join(own, ["tx_hash", key]).groupBy(*position).agg(
            F.count("*").alias("_changes"),
            F.min_by(F.when(F.col("_at") < F.col("log_index"), F.col("rate")), F.when(F.col("_at") < F.col("log_index"), F.col("_at"))).alias("_set"))
        out = fields_at(state, out.join(found, position, "left"), key, [field], names=["_after"])
        out = fields_at(state, out.withColumnsRenamed({"block": "_block"}).withColumn("block", F.col("_block") - 1), key, [field], names=["_before"])
        counts = F.col("_changes") > (0 if name == "management" else 1)
        rate = F.when(F.col("_changes").isNull(), F.col("_after")).when(counts, F.coalesce("_set", "_before")).otherwise(F.col("_before"))
        out = out.drop("block").withColumnRenamed("_block", "block").withColumn(f"{name}_rate", rate.cast("int")).drop("_changes", "_set", "_after", "_before")
    if no_management:
        late = F.col("tx_hash").isin([t.lower() for t in no_management])
        out = out.withColumn("management_rate", F.when(late, 0).otherwise(F.col("management_rate")))
    return out.select("block", "log_index", "tx_hash", "vault", "strategy", *[f"{name}_rate" for name in rates])
