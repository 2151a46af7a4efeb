"""Yields and prices around exchange pools on small built tables (addresses are made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultscope.operators import pools as P
from vaultscope.operators import yields as Y

E18 = 10 ** 18
READS = "contract string, field string, arg string, block bigint, value decimal(38,0)"
TOKENS = "token string, symbol string, name string, decimals int, kind string, underlying string, feed string"
ROLES = "contract string, role string, target string, tokens array<string>, block bigint"


def test_fees_fall_on_emissions_and_rewards_only(spark):
    gross, net = P.pool_vault_yield(*[F.lit(x) for x in (0.1, 0.0, 0.01, 0.2, 0.02, 0.1)])
    assert tuple(spark.range(1).select(gross, net).first()) == pytest.approx((0.111, 0.063882), abs=1e-6)


def test_a_pool_share_is_worth_its_coins(spark):
    tokens = spark.createDataFrame([("a", "A", "A", 18, "feed", None, "fa"), ("b", "B", "B", 6, "stable", None, None)], TOKENS)
    state = spark.createDataFrame([("fa", "latestAnswer", "", 1, Decimal(2 * 10**8))], READS)
    held = spark.createDataFrame([
        ("p", "getBalance", "a", 1, Decimal(10 * E18)), ("p", "getBalance", "b", 1, Decimal(20 * 10**6)),
        ("p", "totalSupply", "", 1, Decimal(8 * E18)), ("p", "totalSupply", "", 3, Decimal(0)),
        ("q", "getBalance", "a", 1, Decimal(E18)), ("q", "totalSupply", "", 1, Decimal(E18)),
    ], READS)
    roles = spark.createDataFrame([("p", "pool", None, ["a", "b", None, "a"], None), ("q", "pool", None, ["a", "b"], None)], ROLES)
    blocks = spark.createDataFrame([(2,), (3,)], "block bigint")
    got = {(r["pool"], r["block"]): r["price"] for r in P.pool_token_prices(roles, held, tokens, state, blocks).collect()}
    # no supply, and a coin without a balance, leave no price
    assert got == {("p", 2): pytest.approx(5.0), ("p", 3): None, ("q", 2): None, ("q", 3): None}


def test_locker_yield_from_the_last_full_week(spark):
    day = dt.datetime(2021, 3, 10, 12, tzinfo=dt.timezone.utc)
    week = int(day.timestamp()) // 604_800 * 604_800 - 604_800
    vaults = spark.createDataFrame([("locker", "special", "t", 0)], "vault string, product string, token string, created bigint")
    tokens = spark.createDataFrame([("t", "T", "T", 18, "feed", None, "ft"), ("lp", "L", "L", 18, "curve_lp", "t", None)], TOKENS)
    state = spark.createDataFrame([
        ("ft", "latestAnswer", "", 1, Decimal(2 * 10**8)), ("lp", "get_virtual_price", "", 1, Decimal(E18)),
        ("escrow", "balanceOf", "locker", 1, Decimal(E18)), ("escrow", "totalSupply", "", 1, Decimal(10**7 * E18)),
    ], READS)
    paid = spark.createDataFrame([("d", "tokens_per_week", str(week), 1, Decimal(10**5 * E18))], READS)
    roles = spark.createDataFrame([("d", "distributor", "locker", ["lp"], None)], ROLES)
    blocks = spark.createDataFrame([(5, day), (9, day + dt.timedelta(days=9))], "block bigint, ts timestamp")
    (row,) = P.yield_locker(vaults, tokens, state, paid, roles, blocks).collect()
    assert (row["vault"], row["block"]) == ("locker", 5) and row["apy"] == pytest.approx(0.26)


def test_a_later_revocation_leaves_earlier_days_as_they_were(spark):
    events = spark.createDataFrame([(1, 1, "v", "StrategyAdded", "s", None, None), (60, 1, "v", "StrategyRevoked", "s", None, None)],
                                   "block bigint, log_index int, vault string, event string, strategy string, old_strategy string, new_strategy string")
    harvests = spark.createDataFrame([("v", "s", b) for b in (10, 20, 30, 40)], "vault string, strategy string, block bigint")
    start = dt.datetime(2021, 1, 1, 12, tzinfo=dt.timezone.utc)
    blocks = spark.createDataFrame([(b, start + dt.timedelta(days=b)) for b in range(1, 72, 2)], "block bigint, ts timestamp")
    vaults = spark.createDataFrame([("v", "v2", "0.4.3", 18, 0)],
                                   "vault string, product string, api_version string, decimals int, created bigint")
    state = spark.createDataFrame([("v", "pricePerShare", "", b, Decimal(E18 + b * E18 // 1000)) for b in range(1, 72)], READS)
    got = {r["block"]: r for r in Y.yield_v2(vaults, state, harvests, events, blocks).collect()}
    assert got[39]["error"] == got[61]["error"] == "harvests are < 4"
    assert got[41]["error"] is None and got[59]["error"] is None and got[59]["inception_apy"] > 0


def test_leaderboard_ranks_listed_vaults(spark):
    rows = [("b", "v1", 0.2, None), ("a", "v2", 0.2, None), ("c", "v2", 0.9, None), ("d", "v1", 0.5, None), ("e", "v1", 1.0, "no price"),
            ("f", "earn", 2.0, None), ("g", "v1", None, None)]
    records = spark.createDataFrame([(v, p, "Same name", "t", n, e) for v, p, n, e in rows],
                                    "vault string, product string, name string, type string, net_apy double, error string")
    listed = spark.createDataFrame([("a", True), ("c", False)], "vault string, endorsed boolean")
    got = [(r["position"], r["vault"]) for r in Y.yield_leaderboard(records, listed).orderBy("position").collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]
