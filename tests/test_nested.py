"""Numbers of nested rows under dotted names."""

from decimal import Decimal

from vaultscope.functions.nested import flatten_numbers

ROW = ("id string, a int, text string, at timestamp, s struct<x: double, t: string, deep: struct<y: decimal(38,0)>>, "
       "l array<struct<n: bigint, m: map<string, array<int>>>>, words array<string>")


def test_every_number_has_its_path(spark):
    big = Decimal(10**37)
    rows = [
        ("p", 0, "7", None, (2.0, "x", (big,)), [(1, {"k": [5, None]}), (None, {}), None, (3, None)], ["a"]),
        ("q", None, None, None, None, None, None),
        ("r", None, None, None, (None, None, None), [], []),
    ]
    found = {(r.id, r.name): int(r.value) for r in flatten_numbers(spark.createDataFrame(rows, ROW), "id").collect()}
    assert found == {("p", "a"): 0, ("p", "s.x"): 2, ("p", "s.deep.y"): big, ("p", "l.0.n"): 1, ("p", "l.0.m.k.0"): 5, ("p", "l.3.n"): 3}


def test_rows_without_numbers(spark):
    assert flatten_numbers(spark.createDataFrame([("p", "x")], "id string, t string"), "id").count() == 0
