"""vaultscope: ledger and yield-vault analytics as Spark DataFrame jobs.

The library reads landed chain tables (blocks, transactions, token transfers,
contract state reads, harvest reports, lifecycle events and scraped metric
samples) and computes point-in-time balances, token prices through any number
of wrappers, value locked, yields, reconciled harvest accounts, partner
payouts and metric series.  Every job is a composition of DataFrame operators,
so Catalyst prunes columns, pushes filters into the Parquet scans and picks
the join strategy.
"""

from vaultscope.session import get_session, work_dir

__all__ = ["get_session", "work_dir"]
