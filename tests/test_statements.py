"""Accounts of holders, vaults and the protocol on small built ledgers (addresses are made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest

from vaultscope.functions.addresses import ZERO
from vaultscope.operators import pricing, statements

VAULT, COIN, ANN, BOB, FEES = ("0x" + c * 40 for c in "a1bcd")
READ = "contract string, field string, arg string, block bigint, value decimal(38,0)"
MOVE = "block bigint, log_index int, token string, sender string, receiver string, value decimal(38,0)"


def reads(spark, *rows):
    return spark.createDataFrame([(c, f, "", b, None if v is None else Decimal(v)) for c, f, b, v in rows], READ)


@pytest.fixture(scope="module")
def vaults(spark):
    return spark.createDataFrame([(VAULT, "v2", COIN, COIN, 1, 0, FEES)],
                                 "vault string, product string, token string, price_token string, decimals int, created bigint, rewards string")


@pytest.fixture(scope="module")
def tokens(spark):
    return spark.createDataFrame([(COIN, 6, "feed", None, "0xf"), (VAULT, 1, "vault", COIN, None)],
                                 "token string, decimals int, kind string, underlying string, feed string")


@pytest.fixture(scope="module")
def blocks(spark):
    return spark.createDataFrame([(b, dt.datetime(2021, 3, 30) + dt.timedelta(days=b)) for b in range(5)], "block bigint, ts timestamp")


def test_earnings_of_holders(spark, vaults, blocks):
    def move(n, block, sender, receiver, shares):
        return block, n, VAULT, sender, receiver, Decimal(shares * 10)

    moves = [move(1, 1, ZERO, ANN, 10), move(2, 2, ANN, BOB, 4), move(3, 2, BOB, BOB, 1), move(4, 0, ZERO, FEES, 3), move(5, 2, ANN, VAULT, 0)]
    state = reads(spark, (VAULT, "pricePerShare", 1, 10), (VAULT, "pricePerShare", 2, 15), (VAULT, "pricePerShare", 3, 20))
    found = {r.holder: tuple(r)[2:] for r in statements.holder_earnings(spark.createDataFrame(moves, MOVE), vaults, state, blocks).collect()}
    assert found == {
        ANN: (60, 10.0, 6.0, 12.0, 8.0),
        BOB: (40, 7.5, 1.5, 8.0, 2.0),
        FEES: (30, None, 0.0, 6.0, None),  # got its shares before the first price
    }


def test_changes_add_up_by_cause(spark, vaults, tokens, blocks):
    state = reads(spark, *[(VAULT, f, b, v) for f, b, v in [
        ("totalSupply", 1, 1000), ("totalSupply", 2, 1100), ("pricePerShare", 1, 10), ("pricePerShare", 2, 11)]],
        ("0xf", "latestAnswer", 1, 2 * 10**8), ("0xf", "latestAnswer", 2, 3 * 10**8), ("0xf", "latestAnswer", 3, None))
    found = {r.block: tuple(r)[2:] for r in statements.tvl_changes(vaults, tokens, state, blocks).collect()}
    assert found[2] == pytest.approx((363, 20, 22, 121))
    assert found[3] == (None, 0.0, 0.0, None) and found[1][1:] == (None, None, None) and sorted(found) == [1, 2, 3]


def test_income_of_a_month(spark, vaults, tokens, blocks):
    moves = [(b, 1, VAULT, VAULT, FEES, Decimal(10 * v)) for b, v in [(0, 7), (2, 10), (3, 20)]]
    state = reads(spark, (VAULT, "pricePerShare", 2, 10), ("0xf", "latestAnswer", 2, 10**8), ("0xf", "latestAnswer", 3, 2 * 10**8))
    paid = spark.createDataFrame([(VAULT, dt.datetime(2021, 4, 2), 5.0), (VAULT, dt.datetime(2021, 4, 3), None)], "vault string, ts timestamp, payout_usd double")
    found = statements.income_statement(spark.createDataFrame(moves, MOVE), vaults, tokens, state, blocks, paid).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(dt.date(2021, 3, 1), 0.0, 0.0, 0.0, 1), (dt.date(2021, 4, 1), 50.0, 5.0, 45.0, 0)]


def test_filled_gaps_are_not_asked_for_again(spark, tokens, blocks):
    moves = spark.createDataFrame([(1, 1, VAULT, ANN, BOB, Decimal(1)), (3, 1, COIN, ANN, BOB, Decimal(1))], MOVE)
    state = reads(spark, (VAULT, "pricePerShare", 2, 20), ("0xf", "latestAnswer", 0, 10**8))
    stored = spark.createDataFrame([(COIN.upper().replace("X", "x"), 1, 1.0), (COIN, 3, None)], "token string, block bigint, price double")
    found = pricing.price_gaps(tokens, moves, state, blocks, stored)
    rows = {(r.token, r.block): r.price for r in found.collect()}
    assert rows == {(COIN, 3): 1.0, (VAULT, 1): None, (VAULT, 2): 2.0, (VAULT, 3): 2.0}
    again = pricing.price_gaps(tokens, moves, state, blocks, stored.union(found))
    assert [tuple(r) for r in again.collect()] == [(VAULT, 1, None)]
