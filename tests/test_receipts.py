"""Harvest receipts with fees worked out by hand (all values are made up for the test)."""

import datetime as dt
from decimal import Decimal

from vaultscope.functions.addresses import ZERO
from vaultscope.operators.receipts import receipt_ledger, reject_report
from vaultscope.sources.tables import SCHEMAS

NOW = dt.datetime(2021, 1, 2, tzinfo=dt.timezone.utc)
YEAR = 31_556_952


def report(log_index, profit=1000, debt_before=5000, debt_after=6000, strategist_bps=0, payment=0, credit=0):
    n = [Decimal(x) for x in (profit, 0, payment, credit, debt_before, debt_after, 0, 0)]
    return (log_index, "strategy", *n, int(NOW.timestamp()) - YEAR, strategist_bps)


def fees(first, *sent):
    mint = (first, ZERO, "vault", Decimal(sum(s for _, s in sent)))
    return [mint, *((first + 1 + i, "vault", to, Decimal(shares)) for i, (to, shares) in enumerate(sent))]


def receipt(tx, version, reports, transfers, call="harvest", price=1):
    return (tx, 1, NOW, call, "Vault", version, 0, "rewards", None if price is None else Decimal(price), 1000, 200, reports, transfers)


def test_each_report_is_reconciled_with_what_was_paid(spark):
    rows = [
        # 10% of the profit and 2% of the debt after the harvest: 100 + 120; the strategist takes 5%
        receipt("likely", "0.3.3", [report(9, strategist_bps=500)], fees(1, ("Rewards", 220), ("strategy", 50))),
        # paid on the debt before: 100 + 100
        receipt("other", "0.3.3", [report(9)], fees(1, ("rewards", 200))),
        # a second report owes no management fee, and has transfers of its own
        receipt("two", "0.4.3", [report(19), report(9)], fees(1, ("rewards", 220)) + fees(11, ("rewards", 100))),
        # fees may not exceed the profit
        receipt("capped", "0.4.3", [report(9, profit=50)], fees(1, ("rewards", 50))),
        receipt("wrong", "0.3.3", [report(9)], fees(1, ("rewards", 300))),
        receipt("twice", "0.3.3", [report(9)], fees(1, ("rewards", 110), ("rewards", 110))),
        receipt("unpaid", "0.3.3", [report(9)], []),
        receipt("unknown", None, [report(9)], fees(1, ("rewards", 220))),
        receipt("unread", "0.3.3", [report(9)], fees(1, ("rewards", 220)), price=None),
        receipt("exit", "0.3.3", [report(9)], [], call="withdrawAll"),
    ]
    ledger = receipt_ledger(spark.createDataFrame(rows + rows[:1], SCHEMAS["harvest_receipts"])).cache()
    got = {(r["tx_hash"], r["log_index"]): (r["status"], r["reason"], r["attempt"]) for r in ledger.collect()}
    assert ledger.count() == 10
    assert got == {
        ("likely", 9): ("ok", None, 1), ("other", 9): ("ok", None, 2), ("two", 9): ("ok", None, 1), ("two", 19): ("ok", None, 1),
        ("capped", 9): ("ok", None, 1),
        ("wrong", 9): ("rejected", "governance fee does not reconcile", 2),
        ("twice", 9): ("rejected", "several fee transfers", 1),
        ("unpaid", 9): ("rejected", "governance fee does not reconcile", 2),
        ("unknown", 9): ("quarantined", "API version not read", got["unknown", 9][2]),
        ("unread", 9): ("quarantined", "share price not read", got["unread", 9][2]),
    }
    report_ = {r["tx_hash"]: r for r in reject_report(ledger).collect()}
    assert {t: r["version_transactions"] for t, r in report_.items()} == {"wrong": 4, "twice": 4, "unpaid": 4, "unread": 4, "unknown": 1}
    assert [tuple(x) for x in report_["wrong"]["rejects"]] == [(9, "rejected", 1000, 0, 0)]


def test_failed_harvests_are_found_straight_from_the_receipts(spark):
    rows = [receipt("wrong", "0.4.3", [report(9), report(19)], fees(1, ("rewards", 300)) + fees(11, ("rewards", 100))),
            receipt("good", "0.4.3", [report(9)], fees(1, ("rewards", 220)))]
    ledger = receipt_ledger(spark.createDataFrame(rows, SCHEMAS["harvest_receipts"]))  # not cached: the filter reaches into its plan
    assert [(r["tx_hash"], [x["log_index"] for x in r["rejects"]]) for r in reject_report(ledger).collect()] == [("wrong", [9])]
