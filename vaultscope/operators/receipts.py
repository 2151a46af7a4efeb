"""Harvest accounting from whole transaction receipts, for vaults whose state is no longer read.

A receipt carries all that a transaction's split needs: its harvest reports, the transfers of
the vault's shares and the state around the block.  So each is accounted by itself, without a
join; only repeated receipts are removed by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultscope.functions.addresses import ZERO, lower_addr
from vaultscope.functions.nested import worked_out
from vaultscope.functions.numeric import SECONDS_PER_JULIAN_YEAR, version_at_least
from vaultscope.operators.harvests import RECONCILE_TOLERANCE
from vaultscope.operators.registry import NON_HARVEST_FUNCTIONS


def _reports(receipts: DataFrame) -> DataFrame:
    """One row per harvest report ``r``, with the fee transfers that belong to it.

    A report's fees are sent between the latest mint of shares since the report before it and
    the report itself.
    """
    each = receipts.select("*", F.explode("reports").alias("r"))
    earlier = F.filter("reports", lambda x: x["log_index"] < F.col("r.log_index"))
    since = F.coalesce(F.array_max(F.transform(earlier, lambda x: x["log_index"])), F.lit(-1))
    each = worked_out(each, {
        "since": since,
        "first_of_vault": F.size(earlier) == 0,
        "first_of_strategy": ~F.exists(earlier, lambda x: lower_addr(x["strategy"]) == lower_addr(F.col("r.strategy"))),
    })
    mints = F.filter("transfers", lambda t: (lower_addr(t["sender"]) == ZERO) & (t["log_index"] > F.col("since"))
                     & (t["log_index"] < F.col("r.log_index")))
    each = worked_out(each, {"mint": F.array_max(F.transform(mints, lambda t: t["log_index"]))})

    def sent_to(receiver: Column) -> Column:
        return F.transform(F.filter("transfers", lambda t: (t["log_index"] > F.col("mint")) & (
            t["log_index"] < F.col("r.log_index")) & (lower_addr(t["sender"]) == F.col("vault")) & (
            lower_addr(t["receiver"]) == receiver)), lambda t: t["shares"].cast("double"))

    return worked_out(each, {"to_governance": sent_to(F.col("rewards")), "to_strategist": sent_to(lower_addr(F.col("r.strategy")))})


def _worth(shares: Column) -> Column:
    total = F.aggregate(shares, F.lit(0.0), lambda a, x: a + x)
    return total * F.col("price_per_share").cast("double") / F.pow(F.lit(10.0), F.col("decimals").cast("double"))


def _agree(computed: Column, observed: Column, tolerance: float) -> Column:
    return F.when(observed == 0, computed == 0).otherwise(F.abs(computed / observed - 1) <= tolerance)


def receipt_ledger(receipts: DataFrame, tolerance: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Split of each report's profit between governance, strategist and depositors, in raw token units.

    Vaults charged their management fee on the debt before or after the harvest, depending on
    what else it moved.  The likelier basis is tried first, the other if the governance fee
    then differs from what was paid; ``attempt`` tells which one the row shows.  ``status`` is
    ``ok``, ``rejected`` or ``quarantined`` (a value that the split needs was not read), with a
    ``reason``.  Calls that withdraw or migrate are no harvests and give no rows.
    """
    known = receipts.dropDuplicates(["tx_hash"]).filter(
        F.coalesce(~F.col("function_name").isin(NON_HARVEST_FUNCTIONS), F.lit(True))).withColumns(
        {c: lower_addr(c) for c in ["vault", "rewards"]})
    row = _reports(known).filter(lower_addr(F.col("r.strategy")) != ZERO)
    number = {c: F.coalesce(F.col(f"r.{c}").cast("double"), F.lit(0.0)) for c in [
        "profit", "loss", "debt_payment", "credit", "debt_before", "debt_after", "delegated_before", "delegated_after",
        "strategist_bps"]}
    by_strategy, delegates, credits = (version_at_least("api_version", v) for v in ["0.3.5", "0.3.4", "0.3.2"])
    row = worked_out(row, {f"_{c}": value for c, value in number.items()} | {
        "by_strategy": by_strategy, "delegates": delegates, "credits": credits})

    def c(name: str) -> Column:
        return F.col(f"_{name}")

    still = (c("debt_payment") == 0) & (c("loss") == 0) & (~F.col("credits") | (c("credit") == 0))
    lost = (c("debt_payment") == 0) & (c("loss") != 0)
    likely = F.when(still, c("debt_after")).otherwise(c("debt_before"))
    other = F.when(still, c("debt_before")).when(lost, c("debt_after")).otherwise(c("debt_after") + c("debt_payment"))
    lent_later = F.when(F.col("by_strategy") & (c("delegated_after") > other), c("delegated_before")).otherwise(c("delegated_after"))
    # The first report resets the vault's clock, from 0.3.5 on that of its strategy: later ones owe no management fee.
    due = F.col("first_of_vault") | (F.col("by_strategy") & F.col("first_of_strategy"))
    elapsed = F.when(due, F.unix_seconds("ts") - F.col("r.last_report")).otherwise(0).cast("double")
    strategist = c("profit") * c("strategist_bps") / 10_000

    def governance(debt: Column, lent: Column) -> Column:
        basis = debt - F.when(F.col("delegates"), lent).otherwise(0.0)
        fee = basis * elapsed * F.col("management_bps") / 10_000 / SECONDS_PER_JULIAN_YEAR \
            + c("profit") * F.col("performance_bps") / 10_000
        return F.when(F.col("by_strategy"), F.least(fee, c("profit") - strategist)).otherwise(fee)

    row = worked_out(row, {
        "strategist_fee": strategist, "observed_governance": _worth(F.col("to_governance")),
        "observed_strategist": _worth(F.col("to_strategist")),
        "likely": governance(likely, c("delegated_before")), "other": governance(other, lent_later),
    })
    # Without a mint no fee was sent.
    row = row.fillna(0.0, ["observed_governance", "observed_strategist"])
    first = _agree(F.col("likely"), F.col("observed_governance"), tolerance)
    row = worked_out(row, {"attempt": F.when(first, 1).otherwise(2),
                           "governance_fee": F.when(first, F.col("likely")).otherwise(F.col("other"))})
    unread = [F.when(F.col(name).isNull(), F.lit(f"{label} not read")) for name, label in [
        ("api_version", "API version"), ("price_per_share", "share price"), ("performance_bps", "performance rate"),
        ("management_bps", "management rate")]]
    row = row.withColumn("unread", F.coalesce(*unread))
    fault = F.when((F.size("to_governance") > 1) | (F.size("to_strategist") > 1), "several fee transfers").when(
        ~_agree(F.col("governance_fee"), F.col("observed_governance"), tolerance), "governance fee does not reconcile").when(
        ~_agree(F.col("strategist_fee"), F.col("observed_strategist"), tolerance), "strategist fee does not reconcile")
    row = row.withColumn("reason", F.coalesce("unread", fault))
    status = F.when(F.col("unread").isNotNull(), "quarantined").when(F.col("reason").isNotNull(), "rejected").otherwise("ok")
    return row.select(
        "block", F.col("r.log_index").alias("log_index"), "tx_hash", "vault", lower_addr(F.col("r.strategy")).alias("strategy"),
        "api_version", "function_name", "r.profit", "r.loss", "r.debt_payment", "governance_fee", "observed_governance",
        "strategist_fee", "observed_strategist",
        (c("profit") - F.col("governance_fee") - F.col("strategist_fee")).alias("depositor_gain"), "attempt",
        status.alias("status"), "reason")


def reject_report(ledger: DataFrame) -> DataFrame:
    """One row per transaction with failed reports, which they are, and how many such transactions its version has."""
    failed = ledger.filter(F.col("status") != "ok")
    report = F.struct("log_index", "status", "profit", "loss", "debt_payment")
    per = failed.groupBy("tx_hash").agg(
        *[F.first(c).alias(c) for c in ["api_version", "vault", "function_name"]],
        F.array_sort(F.collect_list(report)).alias("rejects"))
    counts = per.groupBy(F.col("api_version").alias("_version")).agg(F.count(F.lit(1)).alias("version_transactions"))
    return per.join(counts, F.col("api_version").eqNullSafe(F.col("_version"))).select(
        "tx_hash", "api_version", "vault", "function_name", "rejects", "version_transactions")
