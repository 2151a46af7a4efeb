"""Fee rates and inferred harvests on small built ledgers (addresses and hashes are made up for the test)."""

from decimal import Decimal

from vaultscope.functions.addresses import ZERO
from vaultscope.operators import fees

VAULT, COIN, PLAIN, SPLIT, SAFE = ("0x" + c * 40 for c in "a1bcd")
READ = "contract string, field string, arg string, block bigint, value decimal(38,0)"
TOP = 10**38 - 1


def reads(spark, *rows):
    return spark.createDataFrame([(c, f, "", b, None if v is None else Decimal(v)) for c, f, b, v in rows], READ)


def test_profits_worked_back_from_fees(spark):
    state = reads(
        spark, (PLAIN, "performanceFee", 1, 450), (PLAIN, "strategistReward", 1, 50), (PLAIN, "FEE_DENOMINATOR", 1, 10000),
        (SPLIT, "split", 1, 9999), (SPLIT, "max", 1, 10000), (PLAIN, "performanceFee", 9, 0))
    moves = [
        (5, "t1", COIN, PLAIN, SAFE, 1000), (5, "t1", COIN, PLAIN, "0x9", 7),
        (5, "t2", COIN, PLAIN, SAFE, 1000), (5, "t2", VAULT, "0x9", ZERO, 1),  # a withdrawal
        (6, "t3", COIN, SPLIT, SAFE, TOP * 9999 // 10000), (7, "t4", COIN, SPLIT, SAFE, TOP),  # the profit passes 38 digits
        (9, "t5", COIN, PLAIN, SAFE, 3)]
    transfers = spark.createDataFrame([(*m[:-1], Decimal(m[-1])) for m in moves],
                                      "block bigint, tx_hash string, token string, sender string, receiver string, value decimal(38,0)")
    strategies = spark.createDataFrame([(PLAIN, VAULT, COIN), (SPLIT, VAULT, COIN)], "strategy string, vault string, token string")
    found = {r.tx_hash: tuple(None if v is None else int(v) for v in r[3:7]) for r in fees.infer_v1_harvests(transfers, strategies, state, SAFE).collect()}
    big = TOP * 9999 // 10000 * 10000 // 9999
    assert found == {
        "t1": (22222, 1000, 111, 21111), "t3": (big, TOP * 9999 // 10000, 0, big - TOP * 9999 // 10000),
        "t4": (None, TOP, None, None), "t5": (None, 3, None, None)}


def test_told_profits_are_split_at_their_block(spark):
    state = reads(spark, (PLAIN, "treasuryFee", 1, 333), (PLAIN, "DENOMINATOR", 1, 10000), (PLAIN, "strategistReward", 3, 50))
    told = spark.createDataFrame([(2, "t1", PLAIN, Decimal(999)), (3, "t2", PLAIN, Decimal(TOP)), (3, "t3", SPLIT, Decimal(5))],
                                 "block bigint, tx_hash string, strategy string, earned decimal(38,0)")
    found = {r.tx_hash: (r.governance_fee, r.strategist_fee, r.depositor_share) for r in fees.split_v1_harvests(told, state).collect()}
    gov, own = TOP * 333 // 10000, TOP * 50 // 10000
    assert found == {"t1": (33, 0, 966), "t2": (gov, own, TOP - gov - own), "t3": (None, None, None)}


def test_rates_changed_inside_the_transaction(spark):
    state = reads(spark, (VAULT, "managementFee", 1, 100), (VAULT, "managementFee", 5, 200),
                  (VAULT, "performanceFee", 1, 10), (VAULT, "performanceFee", 5, 20), (PLAIN, "performanceFee", 1, 7))
    harvests = spark.createDataFrame([(5, 10, t, VAULT, PLAIN) for t in ("none", "one", "late", "several", "all late", "listed")],
                                     "block bigint, log_index int, tx_hash string, vault string, strategy string")
    changes = [
        ("one", 4, "managementFee", 150), ("one", 4, "performanceFee", 15), ("late", 14, "managementFee", 150),
        ("several", 3, "managementFee", 130), ("several", 6, "managementFee", 160), ("several", 12, "managementFee", 200),
        ("several", 2, "performanceFee", 12), ("several", 12, "performanceFee", 20),
        ("all late", 11, "performanceFee", 12), ("all late", 12, "performanceFee", 20)]
    changes = spark.createDataFrame([(t, i, VAULT, f, r) for t, i, f, r in changes], "tx_hash string, log_index int, contract string, field string, rate int")
    found = {r.tx_hash: tuple(r)[5:] for r in fees.effective_fee_rates(harvests, changes, state, ["LISTED"]).collect()}
    assert found == {"none": (200, 20, 7), "one": (150, 10, 7), "late": (100, 20, 7), "several": (130, 12, 7),
                     "all late": (200, 10, 7), "listed": (0, 20, 7)}
