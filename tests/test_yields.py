"""Yield formulas on small built tables (addresses are made up for the test)."""

from decimal import Decimal

import pytest

from vaultscope.operators import yields as Y

GAUGE = "0x" + "e" * 40
LP = "0x" + "f" * 40
REWARD = "0x" + "9" * 40
E18 = 10 ** 18


@pytest.fixture(scope="module")
def tokens(spark):
    return spark.createDataFrame([
        (LP, "LPT", "pool token", 18, "stable", None, None),
        (REWARD, "RWD", "reward token", 18, "stable", None, None),
    ], "token string, symbol string, name string, decimals int, kind string, underlying string, feed string")


def test_gauge_emission_rate(spark, tokens):
    state = spark.createDataFrame([
        (GAUGE, "inflation_rate", "", 1, Decimal(2 * E18)),
        (GAUGE, "gauge_relative_weight", "", 1, Decimal(E18 // 4)),
        (GAUGE, "working_supply", "", 1, Decimal(31_536_000 * E18)),
        (GAUGE, "working_supply", "", 3, Decimal(0)),
    ], "contract string, field string, arg string, block bigint, value decimal(38,0)")
    blocks = spark.createDataFrame([(1,), (2,), (3,)], "block bigint")
    mapping = spark.createDataFrame([(GAUGE, LP)], "gauge string, token string")
    got = {r["block"]: r for r in Y.gauge_emissions(state, tokens, blocks, mapping, REWARD).collect()}
    # 2 × 0.25 × 31,536,000 / 31,536,000 × 0.4 / 1 = 0.2
    assert got[1]["rate"] == pytest.approx(0.2) and got[1]["apy"] == pytest.approx(0.2)
    assert got[2]["rate"] == pytest.approx(0.2)
    assert got[3]["rate"] == 0.0


def test_linear_return_example(spark):
    row = spark.range(1).select(
        Y.linear_return(Y.F.lit(1.01), Y.F.lit(1.0), Y.F.lit(200_000), Y.F.lit(0)).alias("r")).first()
    assert row["r"] == pytest.approx(0.119004, abs=1e-6)


STAKING = "0x" + "8" * 40


def test_reward_apr_ends_with_the_programme(spark, tokens):
    import datetime as dt

    t1, t2 = dt.datetime(2021, 3, 1), dt.datetime(2021, 3, 10)
    finish = int(dt.datetime(2021, 3, 5, tzinfo=dt.timezone.utc).timestamp())
    state = spark.createDataFrame([
        (STAKING, "rewardRate", "", 1, Decimal(E18 // 100)),
        (STAKING, "periodFinish", "", 1, Decimal(finish)),
        (STAKING, "totalSupply", "", 1, Decimal(31_536_000 * E18 // 100)),
        (LP, "get_virtual_price", "", 1, Decimal(2 * E18)),
    ], "contract string, field string, arg string, block bigint, value decimal(38,0)")
    blocks = spark.createDataFrame([(1, t1), (2, t2)], "block bigint, ts timestamp")
    progs = spark.createDataFrame([(STAKING, LP, REWARD)], "staking string, pool string, reward_token string")
    got = {r["block"]: r["apr"] for r in Y.reward_apr(state, tokens, blocks, progs).collect()}
    # 31,536,000 × 0.01 × 1 / (2 × 315,360 × 1) = 0.5
    assert got[1] == pytest.approx(0.5)
    assert got[2] == 0.0
