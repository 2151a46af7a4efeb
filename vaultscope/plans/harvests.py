"""Harvest accounting jobs over one table root."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultscope.functions.nested import flatten_numbers
from vaultscope.operators import harvests as H
from vaultscope.operators import receipts as R
from vaultscope.session import scratch_path
from vaultscope.sources.parts import delete_rows, merge_rows, read_parts
from vaultscope.sources.tables import Ledger

LEDGER_KEY = ["tx_hash", "log_index"]


def harvest_candidates(spark: SparkSession, root: str, excluded: Sequence[str] = ()) -> DataFrame:
    """Harvest reports to account, with the vault's API version and the calling function."""
    L = Ledger(spark, root)
    return H.harvest_candidates(L.harvests, L.transactions, L.vaults, excluded)


def match_fee_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Governance and strategist fee shares minted with each harvest."""
    L = Ledger(spark, root)
    return H.match_fee_transfers(L.harvests, L.transfers, L.vaults)


def management_fees(spark: SparkSession, root: str) -> DataFrame:
    """Management fee accrued at each v2 harvest."""
    L = Ledger(spark, root)
    return H.management_fees(L.harvests, L.vaults, L.state, L.blocks)


def available_credit(spark: SparkSession, root: str) -> DataFrame:
    """What each harvest's strategy could still borrow from its vault just before."""
    L = Ledger(spark, root)
    return H.available_credit(L.harvests, L.vaults, L.state)


def harvest_ledger(spark: SparkSession, root: str, excluded: Sequence[str] = ()) -> DataFrame:
    """Reconciled profit split of every harvest, with rejected and quarantined rows marked."""
    L = Ledger(spark, root)
    cand = H.harvest_candidates(L.harvests, L.transactions, L.vaults, excluded)
    matched = H.match_fee_transfers(L.harvests, L.transfers, L.vaults)
    mgmt = H.management_fees(L.harvests, L.vaults, L.state, L.blocks)
    return H.harvest_ledger(cand, matched, mgmt, L.harvests, L.vaults, L.state)


def receipt_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled profit split of the harvests of retired vaults, from their transactions' receipts."""
    return R.receipt_ledger(Ledger(spark, root).raw("harvest_receipts"))


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Harvest transactions of retired vaults still to investigate, with the reports that failed."""
    return R.reject_report(receipt_ledger(spark, root))


def flatten_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Every number of every harvest receipt under its dotted name, also of fields added to the receipts since."""
    receipts = spark.read.parquet(f"{root.rstrip('/')}/harvest_receipts.parquet")
    return flatten_numbers(receipts.dropDuplicates(["tx_hash"]), "tx_hash")


def run_receipt_ledger(spark: SparkSession, root: str, table: str) -> list[str]:
    """Merge the accounted harvests of retired vaults into their stored ledger, by ranges of blocks."""
    return merge_rows(receipt_ledger(spark, root), table, LEDGER_KEY, "block div 100000")


def purge_rejected(ledger: DataFrame, table: str) -> list[str]:
    """Remove from the stored ledger all harvests of every transaction that has a failed one, also those that reconciled.

    Their transactions can then be read and accounted anew.  Only the parts that hold one are rewritten.
    """
    return delete_rows(ledger.filter(F.col("status") != "ok"), table, ["tx_hash"])


def purged_receipt_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The stored ledger of retired vaults once the transactions with a failed harvest are taken out."""
    table = scratch_path(spark, "receipt-ledger")
    run_receipt_ledger(spark, root, table)
    purge_rejected(read_parts(spark, table), table)
    return read_parts(spark, table)
