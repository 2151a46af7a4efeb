"""Vesting escrow positions on a small built ledger (addresses are made up for the test)."""

import datetime as dt
from decimal import Decimal

from vaultscope.operators.treasury import vesting_positions

ESCROW = "0x" + "7" * 40


def test_month_end_reads(spark):
    blocks = spark.createDataFrame([
        (1, dt.datetime(2021, 1, 20)), (2, dt.datetime(2021, 1, 31, 23)), (3, dt.datetime(2021, 2, 10)),
        (4, dt.datetime(2021, 2, 28, 12)), (5, dt.datetime(2021, 3, 2)),
    ], "block bigint, ts timestamp")
    state = spark.createDataFrame([
        (ESCROW, "locked", "", 1, Decimal(100)), (ESCROW, "unclaimed", "", 1, Decimal(0)),
        (ESCROW, "total_claimed", "", 1, Decimal(0)),
        (ESCROW, "locked", "", 3, Decimal(80)), (ESCROW, "unclaimed", "", 3, Decimal(15)),
        (ESCROW, "total_claimed", "", 4, Decimal(5)),
    ], "contract string, field string, arg string, block bigint, value decimal(38,0)")
    got = {(r["month_end"], r["block"]): (r["locked"], r["claimable"], r["claimed"])
           for r in vesting_positions(state, blocks).collect()}
    assert got == {
        (dt.date(2021, 1, 31), 2): (100, 0, 0),
        (dt.date(2021, 2, 28), 4): (80, 15, 5),
    }


GAUGE = "0x" + "8" * 40
LOCKER = "0x" + "9" * 40
HOLDER = "0x" + "a" * 40


def test_day_end_holdings(spark):
    from vaultscope.operators.treasury import treasury_positions

    # Made-up ledger: a gauge stake and an escrow lock of one holder over three days, the last one incomplete.
    blocks = spark.createDataFrame([
        (10, dt.datetime(2021, 5, 1, 8)), (11, dt.datetime(2021, 5, 1, 22)), (12, dt.datetime(2021, 5, 2, 9)),
        (13, dt.datetime(2021, 5, 2, 23)), (14, dt.datetime(2021, 5, 3, 1)),
    ], "block bigint, ts timestamp")
    state = spark.createDataFrame([
        (GAUGE, "working_supply", "", 10, Decimal(500)),
        (GAUGE, "balanceOf", HOLDER, 10, Decimal(40)), (GAUGE, "balanceOf", HOLDER, 10, Decimal(40)),
        (GAUGE, "balanceOf", HOLDER, 12, None),
        (LOCKER, "balanceOf", HOLDER, 12, Decimal(7)), (LOCKER, "balanceOf", HOLDER, 14, Decimal(9)),
    ], "contract string, field string, arg string, block bigint, value decimal(38,0)")
    got = {(r["date"], r["block"], r["platform"], r["kind"]): r["amount"]
           for r in treasury_positions(state, blocks).collect()}
    assert got == {
        (dt.date(2021, 5, 1), 11, GAUGE, "staking"): 40,
        (dt.date(2021, 5, 2), 13, GAUGE, "staking"): None,
        (dt.date(2021, 5, 2), 13, LOCKER, "escrow"): 7,
    }
    assert {r["holder"] for r in treasury_positions(state, blocks).collect()} == {HOLDER}


def test_wallet_balances_of_treasuries(spark):
    from vaultscope.operators.treasury import treasury_positions

    # Made-up transfers: the treasury receives shares twice, sends some away, and gets a same-day repeat credit.
    token, other = "0x" + "b" * 40, "0x" + "c" * 40
    blocks = spark.createDataFrame([
        (20, dt.datetime(2021, 6, 1, 3)), (21, dt.datetime(2021, 6, 1, 20)), (22, dt.datetime(2021, 6, 2, 5)),
        (23, dt.datetime(2021, 6, 3, 23)), (24, dt.datetime(2021, 6, 4, 2)),
    ], "block bigint, ts timestamp")
    state = spark.createDataFrame([], "contract string, field string, arg string, block bigint, value decimal(38,0)")
    transfers = spark.createDataFrame([
        (20, 1, token, other, HOLDER, Decimal(10)), (21, 1, token, other, HOLDER, Decimal(5)),
        (22, 1, token, HOLDER, other, Decimal(3)), (24, 1, token, other, HOLDER, Decimal(100)),
        (21, 2, other, HOLDER, other, Decimal(1)),
    ], "block bigint, log_index int, token string, sender string, receiver string, value decimal(38,0)")
    treasuries = spark.createDataFrame([(HOLDER,), (HOLDER,), (None,)], "holder string")
    got = {(r["date"], r["block"], r["platform"], r["kind"]): r["amount"]
           for r in treasury_positions(state, blocks, transfers=transfers, treasuries=treasuries).collect()}
    assert got == {
        (dt.date(2021, 6, 1), 21, token, "wallet"): 15,
        (dt.date(2021, 6, 2), 22, token, "wallet"): 12,
        (dt.date(2021, 6, 3), 23, token, "wallet"): 12,
        (dt.date(2021, 6, 1), 21, other, "wallet"): -1,
        (dt.date(2021, 6, 2), 22, other, "wallet"): -1,
        (dt.date(2021, 6, 3), 23, other, "wallet"): -1,
    }
