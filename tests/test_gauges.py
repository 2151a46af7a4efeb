"""Gauge boosts on built reads (all addresses are made up for the test)."""

from decimal import Decimal

import pytest

from vaultscope.operators.valuation import gauge_boost

GAUGE, VOTER, ESCROW, LOCKER = ("0x" + c * 40 for c in "abcd")


def boost(spark, escrow_total, balance=100):
    one = 10**18
    reads = [
        (GAUGE, "working_supply", "", 500), (GAUGE, "totalSupply", "", 1000), (GAUGE, "balanceOf", VOTER, balance),
        (GAUGE, "working_balances", VOTER, 60), (ESCROW, "balanceOf", LOCKER, 5), (ESCROW, "totalSupply", "", escrow_total),
    ]
    state = spark.createDataFrame(
        [(c, f, a, 1, None if v is None else Decimal(v * one)) for c, f, a, v in reads],
        "contract string, field string, arg string, block bigint, value decimal(38,0)")
    vaults = spark.createDataFrame([(LOCKER, "special")], "vault string, product string")
    (row,) = gauge_boost(state, vaults, spark.createDataFrame([(3,)], "block bigint")).collect()
    return row["boost"], row["min_ve"], row["max_boost"]


def test_boost_of_a_staked_voter(spark):
    assert boost(spark, 10_000) == pytest.approx((1.5, 1000, 2.2222222))


def test_a_zero_divisor_gives_one_and_a_failed_read_null(spark):
    assert boost(spark, 0) == pytest.approx((1.5, 0, 1))
    assert boost(spark, None) == (1.5, None, None)
    assert boost(spark, 10_000, balance=0)[0] == 1
