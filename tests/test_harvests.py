"""Harvest accounting on small built ledgers (all addresses and hashes are made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest

from vaultscope.functions.addresses import ZERO
from vaultscope.operators import harvests as H

VAULT = "0x" + "a" * 40
REWARDS = "0x" + "b" * 40
STRAT = "0x" + "c" * 40
OTHER = "0x" + "d" * 40
TX1, TX2, TX3 = "0x" + "1" * 64, "0x" + "2" * 64, "0x" + "3" * 64

HARVEST = "block bigint, log_index int, tx_hash string, vault string, strategy string"
TRANSFER = "block bigint, log_index int, tx_hash string, token string, sender string, receiver string, value decimal(38,0)"
VAULTS = ("vault string, product string, name string, token string, price_token string, decimals int, "
          "api_version string, created bigint, rewards string")


@pytest.fixture(scope="module")
def vaults(spark):
    return spark.createDataFrame([(VAULT, "v2", "yvX", OTHER, OTHER, 0, "0.3.4", 1, REWARDS)], VAULTS)


def test_fee_shares_lie_beside_a_mint(spark, vaults):
    harvests = spark.createDataFrame([
        (10, 9, TX1, VAULT, STRAT),   # first harvest in TX1
        (10, 20, TX1, VAULT, STRAT),  # second harvest in the same transaction
        (11, 5, TX2, VAULT, STRAT),   # no mint at all
        (12, 9, TX3, VAULT, STRAT),   # two governance legs
    ], HARVEST)
    d = Decimal
    transfers = spark.createDataFrame([
        (10, 1, TX1, VAULT, VAULT, REWARDS, d(99)),   # fee legs count before the mint too
        (10, 2, TX1, VAULT, ZERO, VAULT, d(100)),
        (10, 3, TX1, VAULT, VAULT, REWARDS, d(60)),
        (10, 4, TX1, VAULT, VAULT, STRAT, d(40)),
        (10, 12, TX1, VAULT, ZERO, VAULT, d(50)),
        (10, 13, TX1, VAULT, VAULT, REWARDS, d(30)),
        (10, 14, TX1, VAULT, VAULT, OTHER, d(20)),    # neither governance nor strategist
        (11, 1, TX2, VAULT, VAULT, REWARDS, d(7)),
        (12, 1, TX3, VAULT, ZERO, VAULT, d(10)),
        (12, 2, TX3, VAULT, VAULT, REWARDS, d(4)),
        (12, 3, TX3, VAULT, VAULT, REWARDS, d(6)),
    ], TRANSFER)
    got = {(r["block"], r["log_index"]): (int(r["governance_shares"]), int(r["strategist_shares"]), r["status"])
           for r in H.match_fee_transfers(harvests, transfers, vaults).collect()}
    assert got == {
        (10, 9): (159, 40, "multiple"),
        (10, 20): (30, 0, "ok"),
        (11, 5): (0, 0, "none"),
        (12, 9): (10, 0, "multiple"),
    }


def test_management_fee_example(spark, vaults):
    t = dt.datetime(2021, 6, 1)
    last = int(t.replace(tzinfo=dt.timezone.utc).timestamp()) - 31_556_952
    harvests = spark.createDataFrame([(101, 3, TX1, VAULT, STRAT)], HARVEST)
    blocks = spark.createDataFrame([(101, t)], "block bigint, ts timestamp")
    state = spark.createDataFrame([
        (VAULT, "managementFee", "", 100, Decimal(200)),
        (VAULT, "totalDebt", "", 100, Decimal(1_000_000)),
        (VAULT, "delegatedAssets", "", 100, Decimal(200_000)),
        (VAULT, "lastReport", "", 90, Decimal(last)),
        (VAULT, "totalDebt", "", 101, Decimal(5)),  # written in the harvest block itself: not read
    ], "contract string, field string, arg string, block bigint, value decimal(38,0)")
    rows = H.management_fees(harvests, vaults, state, blocks).collect()
    assert len(rows) == 1
    assert rows[0]["management_fee"] == pytest.approx(16_000.0)


def test_ledger_reconciles_governance_fee(spark, vaults):
    cand = spark.createDataFrame([
        (20, 1, TX1, 0, VAULT, STRAT, "0.3.4", "harvest"),
        (21, 1, TX2, 0, VAULT, STRAT, "0.3.4", "harvest"),
        (22, 1, TX3, 0, VAULT, STRAT, "0.3.4", "harvest"),
        (23, 1, TX3, 0, VAULT, STRAT, "0.3.4", "harvest"),
    ], "block bigint, log_index int, tx_hash string, tx_index int, vault string, strategy string, "
       "api_version string, function_name string")
    dec = "decimal(38,0)"
    harvests = spark.createDataFrame([(b, 1, Decimal(p), Decimal(0), Decimal(0), Decimal(0))
                                      for b, p in ((20, 1000), (21, 1000), (22, 10000), (23, 1000))],
                                     f"block bigint, log_index int, profit {dec}, loss {dec}, debt_payment {dec}, "
                                     f"debt_outstanding {dec}")
    # Observed governance shares: exact, 20% too high, and just inside the 0.5% tolerance.
    matched = spark.createDataFrame([
        (20, 1, VAULT, Decimal(100), Decimal(0), "ok"),
        (21, 1, VAULT, Decimal(120), Decimal(0), "ok"),
        (22, 1, VAULT, Decimal(1005), Decimal(0), "ok"),
        (23, 1, VAULT, Decimal(0), Decimal(0), "ok"),
    ], f"block bigint, log_index int, vault string, governance_shares {dec}, strategist_shares {dec}, status string")
    mgmt = spark.createDataFrame([(b, 1, 0.0) for b in (20, 21, 22, 23)], "block bigint, log_index int, management_fee double")
    state = spark.createDataFrame([
        (VAULT, "pricePerShare", "", 1, Decimal(1)),
        (VAULT, "pricePerShare", "", 22, Decimal(10)),  # written in the harvest block itself: not read
        (VAULT, "performanceFee", "", 1, Decimal(1000)),
        (VAULT, "performanceFee", "", 22, None),  # fails from the harvest at 23 on
    ], "contract string, field string, arg string, block bigint, value decimal(38,0)")
    out = {r["block"]: r for r in H.harvest_ledger(cand, matched, mgmt, harvests, vaults, state).collect()}
    assert out[20]["status"] == "ok" and out[20]["ratio"] == pytest.approx(1.0)
    assert out[20]["depositor_gain"] == pytest.approx(900.0)
    assert out[21]["status"] == "rejected" and out[21]["reason"] == "governance fee does not reconcile"
    assert out[22]["status"] == "ok" and out[22]["ratio"] == pytest.approx(1000 / 1005)
    assert out[23]["status"] == "quarantined" and out[23]["reason"] == "performance rate read failed"


def test_governance_fee_is_never_negative(spark, vaults):
    dec = "decimal(38,0)"
    candidates = spark.createDataFrame([(b, 1, TX1, 0, VAULT, STRAT, "0.3.5", "harvest") for b in (20, 30)],
                                       "block bigint, log_index int, tx_hash string, tx_index int, vault string, strategy string, "
                                       "api_version string, function_name string")
    harvests = spark.createDataFrame([(b, 1, Decimal(100), *[Decimal(0)] * 3) for b in (20, 30)],
                                     f"block bigint, log_index int, profit {dec}, loss {dec}, debt_payment {dec}, debt_outstanding {dec}")
    matched = spark.createDataFrame([(b, 1, VAULT, Decimal(0), Decimal(130), "ok") for b in (20, 30)],
                                    f"block bigint, log_index int, vault string, governance_shares {dec}, strategist_shares {dec}, status string")
    fees = spark.createDataFrame([(b, 1, 95.0) for b in (20, 30)], "block bigint, log_index int, management_fee double")
    state = spark.createDataFrame([(VAULT, "pricePerShare", "", 1, Decimal(1)), (VAULT, "performanceFee", "", 1, Decimal(1000)),
                                   (STRAT, "performanceFee", "", 25, Decimal(1000))],
                                  f"contract string, field string, arg string, block bigint, value {dec}")
    found = {r.block: (r.governance_fee, r.strategist_fee) for r in H.harvest_ledger(candidates, matched, fees, harvests, vaults, state).collect()}
    assert found == {20: (0.0, 130.0), 30: (90.0, 10.0)}  # paid more than the profit; then a rate of its own
