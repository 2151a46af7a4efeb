import random

from pyspark.sql import functions as F

from vaultscope.operators.asof import asof_join, asof_tagged, running_sum


def naive_backward(probes, facts, strict):
    out = {}
    for key, pb in probes:
        best = None
        for fk, fb, v in facts:
            if fk == key and (fb < pb if strict else fb <= pb) and (best is None or fb > best[0]):
                best = (fb, v)
        out[(key, pb)] = None if best is None else best[1]
    return out


def naive_forward(probes, facts, strict):
    out = {}
    for key, pb in probes:
        best = None
        for fk, fb, v in facts:
            if fk == key and (fb > pb if strict else fb >= pb) and (best is None or fb < best[0]):
                best = (fb, v)
        out[(key, pb)] = None if best is None else best[1]
    return out


def _case(seed):
    rnd = random.Random(seed)
    facts, seen = [], set()
    for _ in range(300):
        k, b = rnd.choice("ab"), rnd.randrange(0, 2000)
        if (k, b) in seen:
            continue
        seen.add((k, b))
        # A null fact value is a failed read and must still be carried.
        facts.append((k, b, None if rnd.random() < 0.1 else rnd.randrange(1000)))
    probes = [(rnd.choice("abc"), rnd.randrange(-50, 2100)) for _ in range(200)]
    return probes, facts


def test_asof_matches_naive(spark):
    for seed, direction, strict, width in [(1, "backward", False, 64), (2, "backward", True, 100),
                                          (3, "forward", False, 64), (4, "forward", True, 0),
                                          (5, "backward", False, 0)]:
        probes, facts = _case(seed)
        p = spark.createDataFrame(probes, "k string, block long")
        f = spark.createDataFrame(facts, "k string, fb long, v long")
        got = asof_join(p, f, ["k"], ["v"], probe_on="block", fact_on="fb", direction=direction,
                        strict=strict, bucket_width=width).collect()
        naive = (naive_backward if direction == "backward" else naive_forward)(probes, facts, strict)
        assert len(got) == len(probes)
        for r in got:
            assert r["v"] == naive[(r["k"], r["block"])], (seed, r)


def test_asof_tagged_carries_each_field(spark):
    p = spark.createDataFrame([("x", 5), ("x", 15), ("x", 25), ("y", 1)], "c string, block long")
    f = spark.createDataFrame(
        [("x", 1, "a", 10), ("x", 10, "b", 7), ("x", 20, "a", None), ("y", 2, "a", 3)],
        "c string, block long, field string, value long",
    )
    got = {(r["c"], r["block"]): (r["a"], r["b"]) for r in
           asof_tagged(p, f, ["c"], "field", "value", ["a", "b"], bucket_width=8).collect()}
    assert got == {("x", 5): (10, None), ("x", 15): (10, 7), ("x", 25): (None, 7), ("y", 1): (None, None)}


def test_running_sum_bucketed_equals_plain(spark):
    rnd = random.Random(7)
    rows = [("k", b, rnd.randrange(-50, 50)) for b in range(0, 3000, 7)]
    df = spark.createDataFrame(rows, "k string, block long, d long")
    got = {r["block"]: r["s"] for r in running_sum(df, ["k"], "block", "d", "s", bucket_width=100).collect()}
    acc = 0
    for _, b, d in rows:
        acc += d
        assert got[b] == acc
