"""Tables stored in parts: changes touch only the parts that they must."""

import os

from vaultscope.sources import parts

ROW = "k int, day string, at int, v string"


def stored(spark, folder):
    rows = parts.read_parts(spark, folder)
    return [] if rows is None else sorted(tuple(r) for r in rows.collect())


def test_merge_rewrites_one_part_and_new_rows_win_ties(spark, tmp_path):
    folder, day = str(tmp_path / "t"), "day"

    def merge(*rows):
        return sorted(parts.merge_rows(spark.createDataFrame(list(rows), ROW), folder, ["k", "day"], day, "at"))

    assert merge((1, "2021-03-01", 5, "a"), (2, "2021-03-01", 5, "b"), (1, "2021-03-02", 6, "c")) == ["2021-03-01", "2021-03-02"]
    before = parts.stored_parts(spark, folder)[1]
    assert merge((1, "2021-03-02", 6, "same block"), (2, "2021-03-02", 1, "d")) == ["2021-03-02"]
    after = parts.stored_parts(spark, folder)[1]
    assert before["2021-03-01"] == after["2021-03-01"] and before["2021-03-02"] != after["2021-03-02"]
    assert merge((1, "2021-03-01", 4, "older")) == ["2021-03-01"]
    assert stored(spark, folder) == [(1, "2021-03-01", 5, "a"), (1, "2021-03-02", 6, "same block"),
                                     (2, "2021-03-01", 5, "b"), (2, "2021-03-02", 1, "d")]


def test_only_missing_parts_are_added(spark, tmp_path):
    folder = str(tmp_path / "t")

    def add(*rows):
        return parts.add_parts(spark.createDataFrame(list(rows), ROW), folder, "day")

    assert add((1, "2021-03-01", 0, "a")) == ["2021-03-01"]
    assert add((1, "2021-03-01", 9, "late"), (1, "2021-03-02", 0, "b")) == ["2021-03-02"]
    assert add((1, "2021-03-01", 9, "late")) == []
    assert stored(spark, folder) == [(1, "2021-03-01", 0, "a"), (1, "2021-03-02", 0, "b")]


def test_deleting_rewrites_only_parts_that_hold_the_keys(spark, tmp_path):
    folder = str(tmp_path / "t")
    doomed = spark.createDataFrame([(2,), (3,), (9,)], "k int")
    assert parts.delete_rows(doomed, folder, ["k"]) == [] and stored(spark, folder) == []
    rows = [(1, "1", 0, "a"), (2, "2", 0, "b"), (1, "2", 0, "c"), (3, "3", 0, "d")]
    parts.add_parts(spark.createDataFrame(rows, ROW), folder, "day")
    before = parts.stored_parts(spark, folder)[1]
    assert sorted(parts.delete_rows(doomed, folder, ["k"])) == ["2", "3"]
    after = parts.stored_parts(spark, folder)[1]
    assert set(after) == {"1", "2"} and after["1"] == before["1"]
    assert stored(spark, folder) == [(1, "1", 0, "a"), (1, "2", 0, "c")]


def test_a_change_that_stops_midway_does_not_count(spark, tmp_path):
    folder = str(tmp_path / "t")
    parts.add_parts(spark.createDataFrame([(1, "1", 0, "a")], ROW), folder, "day")
    os.makedirs(f"{folder}/data/cut/stored_part=1")
    os.makedirs(f"{folder}/versions/v000002-cut/_temporary")
    assert stored(spark, folder) == [(1, "1", 0, "a")]
    assert parts.add_parts(spark.createDataFrame([(1, "2", 0, "b")], ROW), folder, "day") == ["2"]
    assert len(stored(spark, folder)) == 2
