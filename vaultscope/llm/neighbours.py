"""Nearest vectors by shifted space-filling curves."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultscope.session import cut_lineage

AXES, BITS = 6, 10  # a curve runs through 2**BITS cells along each of its axes
PAIRS = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each cell (a row of whole coordinates under 2**bits) on the Hilbert curve.

    From the coarsest bit down, each step turns the finer bits so that neighbours on the
    curve share a side; a Gray code over all axes then gives the place.
    """
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(axes):
            high = x[i] >> bit & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            key = key << 1 | x[i] >> bit & 1
    return key


@dataclass
class Curve:
    """An orthonormal projection to a few axes and the shifted grid that its Hilbert curve runs through."""

    axes: np.ndarray
    low: np.ndarray
    width: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        cells = (vectors @ self.axes - self.low) / self.width
        return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1))


def fit_curves(sample: np.ndarray, curves: int, seed: int = 11) -> list[Curve]:
    """Random projections; each grid spans the sample, with room for a random shift."""
    pick, out = np.random.default_rng(seed), []
    for _ in range(curves):
        axes = np.linalg.qr(pick.normal(size=(sample.shape[1], min(AXES, sample.shape[1]))))[0]
        places = sample @ axes
        span = np.maximum(np.ptp(places, axis=0), 1e-9) * 1.5
        out.append(Curve(axes, places.min(0) - span / 3 * pick.random(axes.shape[1]), span / (1 << BITS)))
    return out


class Best:
    """The k nearest vectors met so far for each query, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, radius: np.ndarray | None = None):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.squares = (vectors**2).sum(1)
        self.radius = np.full(len(ids), np.inf) if radius is None else radius.copy()
        self.found: list[list[tuple[float, int]]] = [[] for _ in ids]

    def offer(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the given queries (by place) with the vectors; a product prunes, an exact distance decides."""
        squares = (vectors**2).sum(1)
        for start in range(0, len(queries), 256):
            part = queries[start : start + 256]
            rough = self.squares[part, None] + squares - 2 * self.vectors[part] @ vectors.T
            slack = 1e-9 * (1 + self.squares[part, None] + squares)
            near = rough - slack <= self.radius[part, None] ** 2
            for q, row, ok in zip(part, rough, near):
                at = np.flatnonzero(ok & (ids != self.ids[q]))
                if len(at) > 4 * self.k:
                    limit = np.partition(row[at], self.k - 1)[self.k - 1]
                    at = at[row[at] <= limit + 1e-9 * (1 + self.squares[q] + squares[at])]
                if len(at):
                    exact = np.sqrt(((vectors[at] - self.vectors[q]) ** 2).sum(1))
                    first = np.lexsort((ids[at], exact))[: self.k]
                    both = {*self.found[q], *zip(exact[first].tolist(), ids[at[first]].tolist())}
                    self.found[q] = sorted(both)[: self.k]
                    if len(self.found[q]) == self.k:
                        self.radius[q] = min(self.radius[q], self.found[q][-1][0])

    def rows(self) -> pa.RecordBatch:
        rows = [(int(i), v, d) for i, found in zip(self.ids, self.found) for d, v in found]
        columns = zip(*rows) if rows else [()] * 3
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score"])


def _arrays(batch: pa.RecordBatch, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return batch.column("vec_id").to_numpy(), flat.astype(np.float64).reshape(-1, dimension)


def _nearest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(
    table: DataFrame, every: int = 100, k: int = 10, curves: int = 3, window: int = 200, sample: int = 5000, block: int = 20_000
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of each row whose vec_id is divisible by ``every``.

    ``table`` has vec_id and embedding.  All vectors are put in the order of several shifted
    Hilbert curves, range-partitioned; on each, a query is compared with the ``window`` rows
    before and behind it.  The merged candidates bound how far its neighbours can be.  A
    second pass over the first curve's order then compares each query with the stretches
    whose box, in the curve's axes, reaches into that distance, so that no neighbour is
    missed even where vectors have no structure that a curve can follow.

    Score is the Euclidean distance in double precision, ties go to the smaller vec_id.
    Vectors that are null, zero, or hold null or non-finite components take no part, nor do
    those whose length is not the table's most common one.  Curves are fitted on at most
    about ``sample`` rows.  Queries are sent to the tasks ``block`` at a time.  Repeated rows
    count once; an empty table gives no rows.
    """
    spark, size = table.sparkSession, F.size("vector")
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    ).dropDuplicates(["vec_id", "vector"])
    sizes = rows.groupBy(size.alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimension, count = sizes
    rows = rows.where(size == dimension)
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < max(1, int(1_000_000 * min(1, sample / count)))
    some = np.array([r[0] for r in rows.where(share).select("vector").collect()] or [rows.first()["vector"]])
    fitted = fit_curves(some, curves)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, vectors = _arrays(batch, dimension)
            for n, curve in enumerate(fitted):
                keys = pa.array(curve.keys(vectors) if len(vectors) else [], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), n, np.int32)), keys, *batch.columns], ["curve", "key", *batch.schema.names])

    placed = rows.mapInArrow(place, "curve int, key long, vec_id long, vector array<double>")
    ordered = cut_lineage(placed.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id"))
    first = ordered.where("curve = 0")
    asked = first.where(F.col("vec_id") % every == 0)
    blocks = max(1, -(-asked.count() // block))
    out = None
    for n in range(blocks):
        queries = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == n).select("vec_id", "vector").collect()
        queries = {r["vec_id"]: r["vector"] for r in queries}
        ids = np.array(sorted(queries), np.int64)
        vectors = np.array([queries[i] for i in ids.tolist()], float).reshape(-1, dimension)
        found = cut_lineage(_search(ordered, first, ids, vectors, fitted[0], k, window))
        out = found if out is None else out.union(found)
    return out


def _search(
    ordered: DataFrame, first: DataFrame, ids: np.ndarray, vectors: np.ndarray, curve: Curve, k: int, window: int
) -> DataFrame:
    context, dimension = ordered.sparkSession.sparkContext, vectors.shape[1]
    asked = context.broadcast((ids, vectors))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(*asked.value, k)
        rest: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
        for batch in batches:  # queries near a batch's end see the next one too
            own = (batch.column("curve").to_numpy(), *_arrays(batch, dimension))
            both = own if rest is None else tuple(np.concatenate(p) for p in zip(rest, own))
            _near(best, *both, window)
            rest = tuple(p[-2 * window :] for p in both)
        yield best.rows()

    near = cut_lineage(_nearest(ordered.mapInArrow(windows, PAIRS), k))
    reach = {r["query_id"]: r["score"] for r in near.where(F.col("rank") == k).collect()}
    radius = context.broadcast(np.array([reach.get(i, np.inf) for i in ids.tolist()], float))

    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(*asked.value, k, radius.value)
        places = best.vectors @ curve.axes
        for batch in batches:
            own, vectors = _arrays(batch, dimension)
            for start in range(0, len(own), 1024):
                part = vectors[start : start + 1024]
                held = part @ curve.axes
                gap = np.maximum(0, np.maximum(held.min(0) - places, places - held.max(0)))
                open_ = np.flatnonzero(np.sqrt((gap**2).sum(1)) <= best.radius * (1 + 1e-9) + 1e-9)
                best.offer(open_, own[start : start + 1024], part)
        yield best.rows()

    everywhere = first.select("vec_id", "vector").mapInArrow(boxes, PAIRS)
    return _nearest(near.select("query_id", "vec_id", "score").union(everywhere), k).select("query_id", "rank", "vec_id", "score")


def _near(best: Best, curve: np.ndarray, ids: np.ndarray, vectors: np.ndarray, window: int) -> None:
    """Compare each query in a stretch of a curve with the rows around it."""
    at = np.searchsorted(best.ids, ids)
    at[at == len(best.ids)] = 0
    for i in np.flatnonzero(best.ids[at] == ids) if len(best.ids) else ():
        around = slice(max(0, i - window), i + window + 1)
        same = curve[around] == curve[i]
        best.offer(at[i : i + 1], ids[around][same], vectors[around][same])
