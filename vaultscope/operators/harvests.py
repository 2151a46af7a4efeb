"""Harvest accounting: which reports to account, the fee shares minted with each, and the reconciled split.

A v2 strategy report (a harvest) mints fee shares of the vault inside the same
transaction and sends them to the vault's rewards address (governance) and to
the strategy (strategist).  Matching is done per transaction: every transfer
of the vault's share token in a harvest transaction is assigned to the next
harvest of that vault in the transaction by one sorted window over the
transaction's logs, so no transfer is paired with more than one harvest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultscope.functions.addresses import ZERO
from vaultscope.functions.numeric import SECONDS_PER_JULIAN_YEAR, scaled, version_array, version_at_least
from vaultscope.operators.asof import asof_tagged
from vaultscope.operators.registry import NON_HARVEST_FUNCTIONS
from vaultscope.operators.state import fields_at

AMOUNT = "decimal(38,0)"


def _zero_shares() -> F.Column:
    return F.lit(0).cast(AMOUNT)


def _shares(has_mint: F.Column, total: str) -> F.Column:
    """Summed fee shares, 0 when there are none or no fee mint."""
    return F.when(has_mint, F.coalesce(F.col(total), _zero_shares())).otherwise(_zero_shares()).cast(AMOUNT)


def harvest_candidates(harvests: DataFrame, transactions: DataFrame, vaults: DataFrame,
                       excluded: Sequence[str] = ()) -> DataFrame:
    """Harvests to account: real strategies, not excluded, not inside a withdrawal-type call."""
    h = harvests.filter(F.col("strategy") != F.lit(ZERO))
    skip = [x.strip().lower() for x in excluded]
    if skip:
        h = h.filter(~F.col("tx_hash").isin(skip))
    tx = transactions.select("tx_hash", "tx_index", "function_name")
    h = h.join(tx, "tx_hash", "left").filter(
        F.coalesce(~F.col("function_name").isin(NON_HARVEST_FUNCTIONS), F.lit(True)))
    v = vaults.select("vault", "api_version")
    return h.join(v, "vault", "left").select(
        "block", "log_index", "tx_hash", "tx_index", "vault", "strategy", "api_version", "function_name")


def match_fee_transfers(harvests: DataFrame, transfers: DataFrame, vaults: DataFrame) -> DataFrame:
    """For each harvest, governance and strategist fee shares minted and sent in its transaction.

    Each vault-share transfer of a harvest transaction belongs to the next
    harvest of that vault in the transaction.  Within that segment, ``M`` is a
    mint from the zero address to the vault; fee legs are transfers from the
    vault, before or after ``M``.  ``status`` is ``none`` without ``M``,
    ``multiple`` when a side has more than one leg, else ``ok``.
    """
    keys = ["block", "tx_hash", "vault"]
    h = harvests.select("block", "log_index", F.lower("tx_hash").alias("tx_hash"), "vault", "strategy")
    rewards = vaults.select("vault", "rewards")
    tr = transfers.select("block", "log_index", F.lower("tx_hash").alias("tx_hash"), F.col("token").alias("vault"),
                          "sender", "receiver", "value")
    tr = tr.join(h.select(*keys).distinct(), keys, "left_semi")
    u = tr.select(*keys, "log_index", "sender", "receiver", "value", F.lit(None).cast("string").alias("strategy"),
                  F.lit(False).alias("_h")).unionByName(
        h.select(*keys, "log_index", F.lit(None).cast("string").alias("sender"),
                 F.lit(None).cast("string").alias("receiver"), F.lit(None).cast(AMOUNT).alias("value"),
                 "strategy", F.lit(True).alias("_h")))
    # The owner of every row: the nearest harvest at or after it in the same transaction and vault.
    down = Window.partitionBy(*keys).orderBy(F.col("log_index").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    owner = F.last(F.when(F.col("_h"), F.struct(F.col("log_index").alias("li"), "strategy")), ignorenulls=True)
    u = u.withColumn("_own", owner.over(down)).filter(F.col("_own").isNotNull() & ~F.col("_h"))
    u = u.select(*keys, "log_index", "sender", "receiver", "value", F.col("_own.li").alias("h_log_index"),
                 F.col("_own.strategy").alias("h_strategy"))
    is_mint = ((F.col("sender") == F.lit(ZERO)) & (F.col("receiver") == F.col("vault"))).cast("int")
    u = u.withColumn("_mint", is_mint)
    u = u.join(rewards, "vault", "left")
    leg = F.col("sender") == F.col("vault")
    gov = leg & (F.col("receiver") == F.col("rewards"))
    strat = leg & (F.col("receiver") == F.col("h_strategy"))
    per = u.groupBy("block", "vault", F.col("h_log_index").alias("log_index")).agg(
        F.max("_mint").alias("_has_m"),
        F.sum(F.when(gov, F.col("value"))).alias("_gov"),
        F.sum(F.when(strat, F.col("value"))).alias("_str"),
        F.count(F.when(gov, 1)).alias("_ng"),
        F.count(F.when(strat, 1)).alias("_ns"),
    )
    out = h.select("block", "log_index", "vault").join(per, ["block", "log_index", "vault"], "left")
    has_m = F.coalesce(F.col("_has_m"), F.lit(0)) == 1
    status = F.when(~has_m, F.lit("none")).when((F.col("_ng") > 1) | (F.col("_ns") > 1), F.lit("multiple")).otherwise(
        F.lit("ok"))
    return out.select(
        "block", "log_index", "vault",
        _shares(has_m, "_gov").alias("governance_shares"),
        _shares(has_m, "_str").alias("strategist_shares"),
        status.alias("status"),
    )


def _version_in(lo: str | None, hi: str | None) -> F.Column:
    v = version_array("api_version")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v >= F.array(*[F.lit(int(p)) for p in lo.split(".")]))
    if hi is not None:
        cond = cond & (v <= F.array(*[F.lit(int(p)) for p in hi.split(".")]))
    return cond


VAULT_FEE_FIELDS = ["managementFee", "totalAssets", "totalDebt", "delegatedAssets", "lastReport"]
STRATEGY_FEE_FIELDS = ["totalDebt", "delegatedAssets", "lastReport"]


def management_fees(harvests: DataFrame, vaults: DataFrame, state: DataFrame, blocks: DataFrame) -> DataFrame:
    """Management fee accrued at each v2 harvest on the debt since the last report.

    State is read as of the block before the harvest.  The debt basis depends
    on the vault's API version: total assets (0.2.2 to 0.3.0), the vault's
    total debt (0.3.1 to 0.3.3), the vault's debt less delegated assets
    (0.3.4), and the strategy's debt less its delegated assets (0.3.5 on).
    """
    v2 = vaults.filter((F.col("product") == "v2") & F.col("api_version").isNotNull()).select(
        "vault", "api_version", "decimals")
    h = harvests.select("block", "log_index", "vault", "strategy").join(v2, "vault")
    # Probe at the block before the harvest; the harvest block itself rides along as ``_hb``.
    h = h.join(blocks.select("block", "ts"), "block", "left").select(
        F.col("block").alias("_hb"), (F.col("block") - 1).alias("block"), "log_index", "vault", "strategy",
        "api_version", "decimals", "ts")
    vf = fields_at(state, h, "vault", VAULT_FEE_FIELDS, names=[f"v_{f}" for f in VAULT_FEE_FIELDS])
    both = fields_at(state, vf, "strategy", STRATEGY_FEE_FIELDS, names=[f"s_{f}" for f in STRATEGY_FEE_FIELDS])
    both = both.drop("block").withColumnRenamed("_hb", "block")
    early, mid, v034, late = (_version_in("0.2.2", "0.3.0"), _version_in("0.3.1", "0.3.3"),
                              _version_in("0.3.4", "0.3.4"), _version_in("0.3.5", None))
    debt = F.when(early, F.col("v_totalAssets")).when(mid | v034, F.col("v_totalDebt")).when(late, F.col("s_totalDebt"))
    delegated = F.when(early | mid, F.lit(0).cast(AMOUNT)).when(v034, F.col("v_delegatedAssets")).when(
        late, F.col("s_delegatedAssets"))
    last = F.when(late, F.col("s_lastReport")).otherwise(F.col("v_lastReport"))
    elapsed = F.unix_micros("ts").cast("double") / F.lit(1e6) - last.cast("double")
    fee = ((debt.cast("double") - delegated.cast("double")) * elapsed * F.col("v_managementFee").cast("double")
           / F.lit(10_000.0) / F.lit(float(SECONDS_PER_JULIAN_YEAR)))
    out = both.filter(early | mid | v034 | late)
    return out.select("block", "log_index", "vault", "strategy", scaled(fee, "decimals").alias("management_fee"))


# Relative gap allowed between the computed and the observed governance fee, bounds included.
RECONCILE_TOLERANCE = 0.005


def harvest_ledger(candidates: DataFrame, matched: DataFrame, mgmt: DataFrame, harvests: DataFrame,
                   vaults: DataFrame, state: DataFrame, tolerance: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Reconciled split of each harvest's profit between governance, strategist and depositors.

    The governance fee is computed as the management fee plus the gain times
    the vault's performance rate (read at the block before the harvest); from
    API version 0.3.5 the fees are capped at the gain, at governance's expense,
    which gets nothing if the strategist's fee takes all.  That fee follows the
    strategy's rate; a strategy that tells none was owed what it was paid.
    It is reconciled with the fee shares observed in the transaction, valued at
    the share price of the block before: ``ratio = computed / observed`` passes
    within ``tolerance`` (both zero gives 1, only observed zero fails).
    ``status`` is ``ok``, ``rejected`` (no or ambiguous fee mint, a fee that
    does not reconcile) or ``quarantined`` (a missing transaction, or a share
    price or performance rate that could not be read), with the reason beside
    it; no row is dropped.
    """
    h = harvests.select("block", "log_index", "profit", "loss", "debt_payment", "debt_outstanding")
    c = candidates.join(h, ["block", "log_index"], "left").join(
        matched.drop("vault"), ["block", "log_index"], "left").join(
        mgmt.select("block", "log_index", "management_fee"), ["block", "log_index"], "left")
    c = c.join(vaults.select("vault", "decimals"), "vault", "left")
    c = fields_at(state, c.withColumnRenamed("block", "_hb").withColumn("block", F.col("_hb") - 1), "vault",
                  ["pricePerShare", "performanceFee"], names=["_pps", "_perf"])
    c = fields_at(state, c, "strategy", ["performanceFee"], names=["_own"])
    c = c.drop("block").withColumnRenamed("_hb", "block")
    pps = scaled("_pps", "decimals")
    gain = scaled("profit", "decimals")
    c = c.select(
        "block", "log_index", "tx_hash", "vault", "strategy", "api_version", gain.alias("profit"),
        scaled("loss", "decimals").alias("loss"), "management_fee",
        (scaled("governance_shares", "decimals") * pps).alias("observed_governance"),
        F.coalesce(gain * F.col("_own").cast("double") / F.lit(10_000.0),
                   scaled("strategist_shares", "decimals") * pps).alias("strategist_fee"),
        (F.coalesce(F.col("management_fee"), F.lit(0.0))
         + gain * F.col("_perf").cast("double") / F.lit(10_000.0)).alias("_gov"),
        F.coalesce(F.col("status"), F.lit("none")).alias("_match"), F.col("_pps").isNull().alias("_nopps"),
        F.col("_perf").isNull().alias("_norate"),
        F.col("tx_index").isNull().alias("_notx"),
    )
    capped = F.coalesce(_version_in("0.3.5", None), F.lit(False))
    left = F.greatest(F.col("profit") - F.coalesce(F.col("strategist_fee"), F.lit(0.0)), F.lit(0.0))
    gov = F.when(capped, F.least(F.col("_gov"), left)).otherwise(F.col("_gov"))
    c = c.withColumn("governance_fee", gov)
    obs = F.col("observed_governance")
    ratio = (F.when((F.col("governance_fee") == 0) & (obs == 0), F.lit(1.0))
             .when(obs == 0, F.lit(None).cast("double")).otherwise(F.col("governance_fee") / obs))
    c = c.withColumn("ratio", ratio)
    reconciled = F.coalesce(F.abs(F.col("ratio") - F.lit(1.0)) <= F.lit(tolerance), F.lit(False))
    reason = (F.when(F.col("_notx"), F.lit("transaction not found"))
              .when(F.col("_nopps"), F.lit("share price read failed"))
              .when(F.col("_norate"), F.lit("performance rate read failed"))
              .when(F.col("_match") == "none", F.lit("no fee mint"))
              .when(F.col("_match") == "multiple", F.lit("several fee transfers"))
              .when(~reconciled, F.lit("governance fee does not reconcile")))
    status = (F.when(F.col("_notx") | F.col("_nopps") | F.col("_norate"), F.lit("quarantined"))
              .when(reason.isNotNull(), F.lit("rejected")).otherwise(F.lit("ok")))
    depositors = F.col("profit") - F.col("governance_fee") - F.coalesce(F.col("strategist_fee"), F.lit(0.0))
    return c.select("block", "log_index", "tx_hash", "vault", "strategy", "api_version", "profit", "loss",
                    "management_fee", "governance_fee", "observed_governance", "ratio", "strategist_fee",
                    depositors.alias("depositor_gain"), status.alias("status"), reason.alias("reason"))


# From this API version on, vaults tell how much more a strategy may borrow.
CREDIT_FROM_VERSION = "0.3.2"


def available_credit(harvests: DataFrame, vaults: DataFrame, state: DataFrame) -> DataFrame:
    """What each harvest's strategy could still borrow from its vault at the end of the block before.

    A strategy may owe its ``debtRatio`` of the vault's total assets, a vault the sum of its
    strategies' ratios.  Credit is 0 once either is reached, else the least of the strategy's headroom, the vault's
    limit, its debt and its idle assets.  A strategy's ``minDebtPerHarvest`` and ``maxDebtPerHarvest``
    bound it where they are read.  Null for older vaults and where a needed read is missing.
    """
    known = vaults.filter(F.col("product") == "v2").select("vault", "decimals", "api_version")
    h = harvests.select(F.col("block").alias("_hb"), "log_index", "vault", "strategy", (F.col("block") - 1).alias("block")).join(
        known, "vault")
    vault = fields_at(state, h, "vault", ["totalAssets", "totalDebt"], names=["assets", "vault_debt"])
    own = fields_at(state, vault, "strategy", ["totalDebt"], names=["debt"])
    terms = state.filter(F.col("field").isin("debtRatio", "minDebtPerHarvest", "maxDebtPerHarvest") & (F.col("arg") != "")).select(
        F.col("contract").alias("vault"), F.col("arg").alias("strategy"), F.col("block").alias("_sb"), "field", "value")
    own = asof_tagged(own, terms, ["vault", "strategy"], "field", "value", ["debtRatio", "minDebtPerHarvest", "maxDebtPerHarvest"],
                      names=["ratio", "least", "most"], fact_on="_sb")

    # The vault's ratio: those of all its strategies at the same block.
    ratios = terms.filter(F.col("field") == "debtRatio")
    probes = h.select("vault", "block").distinct().join(ratios.select("vault", "strategy").distinct(), "vault")
    shared = asof_tagged(probes, ratios, ["vault", "strategy"], "field", "value", ["debtRatio"], names=["r"], fact_on="_sb").groupBy(
        "vault", "block").agg(F.sum("r").alias("vault_ratio"))
    own = own.join(shared, ["vault", "block"], "left")

    assets, vault_debt, debt, least, most = (scaled(c, "decimals") for c in ["assets", "vault_debt", "debt", "least", "most"])
    limit, vault_limit = (assets * F.col(c).cast("double") / F.lit(10_000.0) for c in ["ratio", "vault_ratio"])
    free = F.least(limit - debt, vault_limit, vault_debt, assets - vault_debt)
    credit = (F.when((limit <= debt) | (vault_limit <= vault_debt) | (free < F.coalesce(least, F.lit(0.0))), F.lit(0.0))
              .otherwise(F.least(free, most)))
    needed = F.array("assets", "vault_debt", "debt", "ratio")
    told = version_at_least("api_version", CREDIT_FROM_VERSION) & ~F.exists(needed, lambda x: x.isNull())
    return own.select(F.col("_hb").alias("block"), "log_index", "vault", "strategy", F.when(told, credit).alias("available_credit"))
