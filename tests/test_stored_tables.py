"""Stored tables survive reruns and stopped attempts; only a missing folder counts as nothing stored."""

import os

import pytest

from vaultscope.sources import sinks


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "k int, v int")


def stored(spark, folder):
    return sorted(tuple(r) for r in spark.read.parquet(sinks.latest_version(spark, folder)[1]).collect())


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_a_repeated_attempt_reads_what_the_first_one_wrote(spark, tmp_path, scheme):
    folder = f"{scheme}{tmp_path}/table"
    assert sinks.latest_version(spark, folder) == (0, None)
    sinks.write_new_version(rows(spark, (1, 1), (2, 2)), folder, 1)
    for _ in range(2):  # the second time stands for a replay after a crash
        merged = sinks.upsert(spark.read.parquet(sinks.latest_version(spark, folder)[1]), rows(spark, (2, 5)), ["k"], "v")
        sinks.write_new_version(merged, folder, 2)
        assert sinks.latest_version(spark, folder)[0] == 2 and stored(spark, folder) == [(1, 1), (2, 5)]


def test_an_unfinished_version_does_not_count(spark, tmp_path):
    folder = str(tmp_path / "table")
    sinks.write_new_version(rows(spark, (1, 1)), folder, 1)
    os.makedirs(f"{folder}/v000002-cut/_temporary")
    assert sinks.latest_version(spark, folder)[0] == 1


def test_a_damaged_table_is_not_an_empty_one(spark, tmp_path):
    assert sinks.read_if_exists(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    assert sinks.read_if_exists(spark, str(tmp_path / "bad")) is None
    (tmp_path / "bad" / "part-0.parquet").write_text("made-up damage for the test")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        sinks.read_if_exists(spark, str(tmp_path / "bad")).collect()
