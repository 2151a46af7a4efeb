"""Large tables are dealt out once, without the columns that a result does not use."""

from decimal import Decimal
from vaultscope.operators.asof import asof_join
from vaultscope.operators.yields import _harvest_index


def _final_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_looking_forward_reads_each_fact_once(spark):
    probes = spark.createDataFrame([("a", 5), ("a", 20), ("a", 31)], "k string, block bigint")
    facts = spark.createDataFrame([("a", 10, 1), ("a", 20, 2), ("a", 30, 3)], "k string, at bigint, v int")
    found = asof_join(probes, facts, ["k"], ["v"], fact_on="at", direction="forward")
    assert {r.block: r.v for r in found.collect()} == {5: 1, 20: 2, 31: None}
    # A frame that reaches to the end is read anew for every row.
    plan = _final_plan(found)
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_numbered_harvests_stay_off_the_driver(spark):
    harvests = spark.createDataFrame([("v", "s", 10), ("v", "s", 20), ("v", "t", 20), ("v", "t", 500_000), ("v", "u", 5)],
                                     "vault string, strategy string, block bigint")
    members = spark.createDataFrame([("v", "both", "s"), ("v", "both", "t"), ("v", "one", "t")],
                                    "vault string, crew string, strategy string")
    found = _harvest_index(harvests, members)
    assert {(r.crew, r.block): r.idx for r in found.collect()} == {
        ("both", 10): 1, ("both", 20): 3, ("both", 500_000): 4, ("one", 20): 1, ("one", 500_000): 2}
    assert "BroadcastExchange" not in _final_plan(found)
