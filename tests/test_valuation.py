"""Values and figures of vaults on small built reads (addresses are made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest

from vaultscope.operators import blocks as B
from vaultscope.operators import pricing, valuation

EARN, OLD, EMPTY, NEW, LOCKER, MARKET, COIN, ESCROW, POOL = ("0x" + c * 40 for c in "123456789")
E18 = 10**18


@pytest.fixture(scope="module")
def vaults(spark):
    rows = [(EARN, "earn", COIN), (OLD, "v1", EARN), (EMPTY, "v1", COIN), (NEW, "v2", COIN), (LOCKER, "special", COIN), (MARKET, "ib", COIN)]
    return spark.createDataFrame([(v, p, "name", t, COIN, 1, 2) for v, p, t in rows],
                                 "vault string, product string, name string, token string, price_token string, decimals int, created bigint")


@pytest.fixture(scope="module")
def tokens(spark):
    return spark.createDataFrame([(COIN, 2, "stable", None, None), (NEW, 1, "vault", COIN, None), (POOL, 18, "curve_lp", COIN, None),
                                  (MARKET, 8, "lending", COIN, None)],
                                 "token string, decimals int, kind string, underlying string, feed string")


@pytest.fixture(scope="module")
def blocks(spark):
    days = [(1, 31), (2, 10), (3, 31)]
    return spark.createDataFrame([(b, dt.datetime(2021, *d)) for b, d in enumerate(days, 1)], "block bigint, ts timestamp")


@pytest.fixture(scope="module")
def state(spark):
    rows = [
        (EARN, "pool", "", 1, 100), (OLD, "balance", "", 1, 50), (EMPTY, "balance", "", 1, 0), (NEW, "totalAssets", "", 1, 30),
        (ESCROW, "balanceOf", LOCKER, 1, 20), (LOCKER, "totalSupply", "", 1, 70), (MARKET, "totalSupply", "", 1, 40),
        (MARKET, "getCash", "", 1, 6000), (MARKET, "totalBorrows", "", 1, 5000), (MARKET, "totalReserves", "", 1, 1000),
        (MARKET, "supplyRatePerBlock", "", 1, 10**10), (MARKET, "exchangeRateStored", "", 1, 2 * 10**16),
        (NEW, "pricePerShare", "", 2, 15), (POOL, "get_virtual_price", "", 1, E18 + E18 // 4), (POOL, "get_virtual_price", "", 3, None),
    ]
    return spark.createDataFrame([(*r[:4], None if r[4] is None else Decimal(r[4])) for r in rows],
                                 "contract string, field string, arg string, block bigint, value decimal(38,0)")


def test_summary_takes_off_what_counts_twice(spark, blocks, vaults, tokens, state):
    def summary(duplicates=None):
        return {r.label: r.value for r in valuation.tvl_summary(spark, blocks, vaults, tokens, state, duplicates).collect()}

    products = {"earn": 10.0, "v1": 5.0, "v2": 3.0, "special": 2.0, "ib": 4.0, "total": 24.0}
    assert summary() == {**products, "duplicate": -5.0, "final": 19.0}
    assert summary([NEW.upper()]) == {**products, "duplicate": -3.0, "final": 21.0}


def test_records_of_every_block(vaults, tokens, state, blocks):
    found = {(r.vault, r.block): (r.total_assets, r.price, r.tvl) for r in valuation.vault_tvl_records(vaults, tokens, state, blocks).collect()}
    assert found == {
        (NEW, 2): (30, 1.0, 3.0), (LOCKER, 2): (70, 1.0, 7.0),  # these count from the block of their creation on
        (NEW, 3): (30, 1.0, 3.0), (LOCKER, 3): (70, 1.0, 7.0), (EARN, 3): (100, 1.0, 10.0), (OLD, 3): (50, 1.0, 5.0),
        (EMPTY, 3): (0, 1.0, 0.0), (MARKET, 3): (40, 1.0, 4.0)}


def test_lending_figures(vaults, tokens, state, blocks):
    (row,) = valuation.describe_lending(vaults, tokens, state, blocks).collect()
    assert tuple(row)[:2] == (MARKET, 3) and row.borrow_apy is None
    assert tuple(row)[2:10] == pytest.approx((60, 50, 10, 100, 0.5, 20_000, 100, 0.021024))


def test_weights_of_wrappers(tokens, state, blocks):
    found = {(r.token, r.block): r.weight for r in pricing.price_edges(tokens, state, blocks).collect()}
    assert found == {(NEW, 1): None, (NEW, 2): 1.5, (NEW, 3): 1.5, (POOL, 1): 1.25, (POOL, 2): 1.25, (POOL, 3): None,
                     **{(MARKET, b): 20_000.0 for b in (1, 2, 3)}}


def test_weights_are_worked_out_where_reads_change(spark, monkeypatch):
    tokens = spark.createDataFrame(
        [("share", "vault", "coin", 18), ("coin", "stable", None, 18)], "token string, kind string, underlying string, decimals int"
    ).selectExpr("*", "cast(null as string) as feed")
    state = spark.createDataFrame(
        [("share", "pricePerShare", "", b, Decimal(v) * 10**18) for b, v in ((50, 1), (700, 2))],
        "contract string, field string, arg string, block bigint, value decimal(38,0)")
    seen, factors = [], pricing.node_factors
    monkeypatch.setattr(pricing, "node_factors", lambda t, s, probes: seen.append(probes.count()) or factors(t, s, probes))
    found = {r.block: r.weight for r in pricing.price_edges(tokens, state, spark.range(1, 1001).toDF("block")).collect()}
    assert found == {b: None if b < 50 else 1.0 if b < 700 else 2.0 for b in range(1, 1001)}
    assert seen == [3]


def test_vaults_are_priced_where_reads_change(spark, monkeypatch):
    tokens = spark.createDataFrame([("coin", "feed", 18, "oracle")], "token string, kind string, decimals int, feed string").selectExpr(
        "*", "cast(null as string) as underlying")
    vaults = spark.createDataFrame([("old", "v2", "coin", 0, 5), ("new", "v2", "coin", 0, 600)],
                                   "vault string, product string, price_token string, decimals int, created bigint")
    reads = [("oracle", "latestAnswer", 50, 2 * 10**8), ("oracle", "latestAnswer", 700, 3 * 10**8), ("old", "totalAssets", 1, 10),
             ("old", "totalAssets", 3, 20), ("old", "totalAssets", 900, None), ("new", "totalAssets", 800, 7)]
    state = spark.createDataFrame([(c, f, "", b, None if v is None else Decimal(v)) for c, f, b, v in reads],
                                  "contract string, field string, arg string, block bigint, value decimal(38,0)")
    seen, prices = [], pricing.prices_at
    for module in (pricing, valuation):
        monkeypatch.setattr(module, "prices_at", lambda t, s, probes: seen.append(probes.count()) or prices(t, s, probes))
    rows = valuation.describe_v2_vaults(vaults, tokens, state, spark.range(1, 1001).toDF("block")).collect()
    found = {(r.vault, r.param, r.block): r.value for r in rows}
    assert len(found) == len(rows) and seen == [3]

    def price(b):
        return 2.0 if b < 700 else 3.0

    assert found == {
        **{("old", "totalAssets", b): 20.0 for b in range(5, 900)}, **{("new", "totalAssets", b): 7.0 for b in range(800, 1001)},
        **{("old", "token price", b): price(b) for b in range(50, 1001)}, **{("new", "token price", b): price(b) for b in range(600, 1001)},
        **{("old", "tvl", b): 20 * price(b) for b in range(50, 900)}, **{("new", "tvl", b): 21.0 for b in range(800, 1001)}}


def test_month_ends_since_creation(spark, blocks):
    made = spark.createDataFrame([("before", 0), ("first", 1), ("second", 2)], "vault string, created bigint")
    jan, feb, mar = dt.date(2021, 1, 31), dt.date(2021, 2, 28), dt.date(2021, 3, 31)
    early = {(v, e): b for v in ("before", "first") for e, b in ((jan, 1), (feb, None), (mar, 3))}
    found = {(r.vault, r.month_end): r.block for r in B.month_end_blocks(blocks, made).collect()}
    assert found == {**early, ("second", feb): None, ("second", mar): 3}
    found = {(r.vault, r.month_end) for r in B.month_end_blocks(blocks, made, as_of=dt.date(2021, 3, 30)).collect()}
    assert found == {("before", jan), ("before", feb), ("first", jan), ("first", feb), ("second", feb)}
