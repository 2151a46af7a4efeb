"""Landed JSON lists of names and figures (all entries are made up for the test)."""

import json

import pytest

from vaultscope.sources import feeds


def test_last_entry_of_an_address_wins(spark, tmp_path):
    for name, body in {
        "1.json": json.dumps([{"address": "0xA", "name": "old"}, {"address": "0xb", "name": "Bee", "symbol": " "}, {"name": "nobody"}]),
        "2.json": json.dumps([{"address": "0xa", "name": "new"}, {"address": "0xA", "name": "newest", "symbol": "A", "more": 1}], indent=1),
        "3.json": "no list",
    }.items():
        (tmp_path / name).write_text(body)
    names = feeds.read_json_feed(spark, str(tmp_path))
    assert sorted(map(tuple, names.collect())) == [("0xa", "newest", "A"), ("0xb", "Bee", " ")]
    rows = spark.createDataFrame([(1, "0xa", "x", "X"), (2, "0xb", "y", "Y"), (3, "0xc", "z", None)], "id int, token string, name string, symbol string")
    assert sorted(map(tuple, feeds.apply_aliases(rows, names).collect())) == [
        (1, "0xa", "newest", "A"), (2, "0xb", "Bee", "Y"), (3, "0xc", "z", None)]


def test_percentages_become_fractions(spark, tmp_path):
    (tmp_path / "y.json").write_text(json.dumps([{"address": "0xA", "sevenDay": 7, "thirtyDay": 30.0, "tvl": 5}]))
    (row,) = feeds.external_yields(feeds.read_json_feed(spark, str(tmp_path), feeds.YIELDS)).collect()
    assert tuple(row)[1:] == pytest.approx((0.3, 0.3, 0.07, 0.3, 0.3, 5))
