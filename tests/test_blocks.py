"""Rows that hold over a range of blocks."""

from pyspark.sql import functions as F

from vaultscope.operators.blocks import over_blocks
from vaultscope.operators.state import state_at_blocks

HEIGHTS = [1, 2, 5, 9, 100_000]


def test_spans_grow_into_their_blocks(spark):
    blocks = spark.createDataFrame([(b,) for b in HEIGHTS], "block long")
    spans = spark.createDataFrame(
        [("part", 2, 9), ("open", 5, None), ("early", -7, 2), ("late", 200_000, None), ("none", 5, 5), ("between", 6, 9)],
        "name string, since long, until long")
    got = sorted(tuple(r) for r in over_blocks(spans, blocks).collect())
    assert got == [("early", 1), ("open", 5), ("open", 9), ("open", 100_000), ("part", 2), ("part", 5)]
    assert over_blocks(spans, blocks.where("false")).count() == 0


def test_values_at_every_block_equal_those_asked_for_one_by_one(spark):
    blocks = spark.createDataFrame([(b,) for b in HEIGHTS], "block long")
    state = spark.createDataFrame(
        [("a", "f", "", 2, 10), ("a", "f", "", 4, 11), ("a", "f", "", 9, None), ("b", "f", "x", 0, 7), ("b", "g", "", 200_000, 8)],
        "contract string, field string, arg string, block long, value long").withColumn(
        "value", F.col("value").cast("decimal(38,0)"))
    every = state_at_blocks(state, blocks)
    assert sorted((r["contract"], r["block"], r["value"]) for r in every.fillna(-1).collect()) == [
        ("a", 2, 10), ("a", 5, 11), ("a", 9, -1), ("a", 100_000, -1), *(("b", b, 7) for b in HEIGHTS)]
    asked = state_at_blocks(state, blocks, every.drop("value"))
    assert every.exceptAll(asked).count() == asked.exceptAll(every).count() == 0
