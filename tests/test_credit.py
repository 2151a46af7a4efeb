"""What strategies may still borrow, on small built reads (addresses are made up for the test)."""

from decimal import Decimal

from vaultscope.operators.harvests import available_credit

VAULT, OLD, ONE, TWO = ("0x" + c * 40 for c in "abcd")


def test_credit_before_a_harvest(spark):
    def read(block, field, value, contract=VAULT, arg=""):
        return contract, field, arg, block, None if value is None else Decimal(value)

    state = spark.createDataFrame([
        read(1, "totalAssets", 10_000), read(1, "totalDebt", 6_000), read(1, "debtRatio", 5_000, arg=ONE), read(1, "debtRatio", 3_000, arg=TWO),
        read(1, "totalDebt", 3_500, ONE), read(1, "totalDebt", 2_500, TWO),
        read(3, "totalDebt", 9_900),  # 100 idle, but the vault is over its own limit of 8,000
        read(5, "totalDebt", 7_900), read(5, "totalAssets", 10_000), read(5, "totalDebt", 3_000, TWO),
        read(7, "totalDebt", 6_000), read(7, "maxDebtPerHarvest", 700, arg=ONE), read(7, "minDebtPerHarvest", 501, arg=TWO),
        read(7, "totalDebt", 2_500, TWO), read(9, "totalDebt", None, ONE),
    ], "contract string, field string, arg string, block bigint, value decimal(38,0)")
    vaults = spark.createDataFrame([(VAULT, "v2", "0.3.2", 1), (OLD, "v2", "0.3.1", 1)], "vault string, product string, api_version string, decimals int")
    harvests = spark.createDataFrame([(b, 1, VAULT, s) for b in (2, 4, 6, 8, 10) for s in (ONE, TWO)] + [(2, 2, OLD, ONE)],
                                     "block bigint, log_index int, vault string, strategy string")
    found = {(r.block, r.vault, r.strategy): r.available_credit for r in available_credit(harvests, vaults, state).collect()}
    assert found == {
        (2, VAULT, ONE): 150.0, (2, VAULT, TWO): 50.0,
        (4, VAULT, ONE): 0.0, (4, VAULT, TWO): 0.0,
        (6, VAULT, ONE): 150.0, (6, VAULT, TWO): 0.0,  # the second strategy owes all it may
        (8, VAULT, ONE): 70.0, (8, VAULT, TWO): 0.0,  # one is capped, the other under its least loan
        (10, VAULT, ONE): None, (10, VAULT, TWO): 0.0,
        (2, OLD, ONE): None,
    }
