import numpy as np

from vaultscope.llm import neighbours


def plain(rows, every, k):
    """Each query's nearest rows, by comparing all of them."""
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 5}
    out = {}
    for q in (i for i in good if i % every == 0):
        near = sorted((float(np.sqrt(((v - good[q]) ** 2).sum())), i) for i, v in good.items() if i != q)[:k]
        out[q] = near
    return out


def test_curve_visits_every_cell_by_its_side():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = neighbours.hilbert_keys(cells, bits=3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_neighbours_equal_brute_force(spark):
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(6, 5))
    vectors = [(centres[i % 6] + 0.1 * pick.normal(size=5)).tolist() for i in range(700)]
    vectors += [vectors[40]] * 60 + [None, [], [0.0] * 5, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [1.0, 2.0]]
    rows = list(enumerate(vectors))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as rank", "2 as vector")
    for window, block in ((5, 20_000), (50, 30)):
        found = {}
        for r in sorted(neighbours.nearest_neighbours(table, 10, 10, window=window, block=block).collect()):
            found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
        expected = plain(rows, 10, 10)
        assert set(found) == set(expected)
        for q, near in expected.items():
            assert [(n, i) for n, i, _ in found[q]] == [(n, i) for n, (_, i) in enumerate(near, 1)]
            assert np.allclose([s for *_, s in found[q]], [d for d, _ in near], rtol=1e-12)


def test_repeated_rows_take_no_places(spark):
    pick = np.random.default_rng(3)
    rows = list(enumerate(pick.normal(size=(60, 5)).tolist()))
    table = spark.createDataFrame(rows * 3, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest_neighbours(table, 10, 10, window=4).collect()}
    assert found == {(q, n): i for q, near in plain(rows, 10, 10).items() for n, (_, i) in enumerate(near, 1)}


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (0, [1.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r)[:3] for r in neighbours.nearest_neighbours(table).collect()] == [(0, 1, 3)]
    assert neighbours.nearest_neighbours(table.where("false")).count() == 0
