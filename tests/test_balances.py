"""Average balances over a window of blocks, from transfers (addresses are made up for the test)."""

from decimal import Decimal

import pytest

from vaultscope.functions.addresses import ZERO
from vaultscope.operators.transfers import time_weighted_balance

ANN, COIN = "0x" + "a" * 40, "0x" + "c" * 40


@pytest.mark.parametrize(("start", "carry_in", "expected"), [
    (10, False, 87.5), (15, False, 50), (15, True, 250 / 3), (25, False, None), (25, True, 75),
])
@pytest.mark.parametrize("unit", [1, 10**24])
def test_balance_weighted_by_its_blocks(spark, unit, start, carry_in, expected):
    moves = [(10, ZERO, ANN, 100), (20, ANN, ZERO, 25), (31, ZERO, ANN, 1)]
    transfers = spark.createDataFrame([(b, COIN, s, r, Decimal(v * unit)) for b, s, r, v in moves],
                                      "block bigint, token string, sender string, receiver string, value decimal(38,0)")
    found = {r.holder: r.twb for r in time_weighted_balance(transfers, start, 30, COIN, carry_in).collect()}
    assert found == ({} if expected is None else pytest.approx({ANN: expected * unit, ZERO: -expected * unit}))
