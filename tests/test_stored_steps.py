"""Jobs that keep stored tables: a rerun leaves the same table, and what is stored keeps its ids and prices."""

import glob
import json
import os

import pytest

from vaultscope.plans import harvests, pricing, registry
from vaultscope.sources import parts
from vaultscope.sources.parts import read_parts, stored_parts


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("run, query", [
    (registry.run_label_transactions, registry.label_transactions),
    (registry.run_backfill_versions, registry.backfill_versions),
    (pricing.run_daily_price_upsert, pricing.daily_price_upsert),
    (harvests.run_receipt_ledger, harvests.receipt_ledger),
])
def test_reruns_leave_the_same_table(spark, small, tmp_path, run, query):
    table, want = str(tmp_path / "t"), query(spark, small)
    for _ in range(2):
        run(spark, small, table)
        assert rows(read_parts(spark, table).select(want.columns)) == rows(want)


def test_filled_price_history_lacks_only_what_has_no_price(spark, small, tmp_path):
    table, days = str(tmp_path / "prices"), pricing.daily_price_upsert(spark, small)
    parts.merge_rows(days.filter("block < 12600000").select("token", "block", "price"), table, ["token", "block"], pricing.PRICE_PART)
    first, second = (pricing.run_price_gaps(spark, small, table) for _ in range(2))
    unpriced = first.filter("price IS NULL")
    assert first.count() > unpriced.count() > 0 and rows(second) == rows(unpriced)


def test_a_rejected_transaction_takes_its_good_harvests_along(spark, tmp_path):
    made = spark.createDataFrame([("t1", 1, 5, "ok"), ("t1", 2, 5, "rejected"), ("t2", 1, 100_005, "ok")],
                                 "tx_hash string, log_index int, block bigint, status string")
    table = str(tmp_path / "made")
    parts.merge_rows(made, table, harvests.LEDGER_KEY, "block div 100000")
    before = stored_parts(spark, table)[1]
    assert harvests.purge_rejected(made, table) == ["0"]
    assert [r.tx_hash for r in read_parts(spark, table).collect()] == ["t2"] and stored_parts(spark, table)[1]["1"] == before["1"]
