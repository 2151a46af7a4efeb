"""Near-duplicate documents by SimHash fingerprints and a byte-position inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultscope.llm.graph import components
from vaultscope.session import cut_lineage, scratch_path

SLAB = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str | None, width: int = 4) -> int:
    """64-bit SimHash of the text's word shingles: a bit is set if it is set in over half of their hashes.

    Words are runs without white space, A-Z in lower case.  Repeated shingles count each
    time.  A text with fewer words than ``width`` is one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()  # for bytes, both know ASCII only
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < width else map(b" ".join, zip(*(words[i:] for i in range(width))))
    digest = xxhash.xxh64_digest
    bits = np.frombuffer(b"".join([digest(s, 42) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(bits[i : i + SLAB], axis=1).sum(0, dtype=np.int64) for i in range(0, len(bits), SLAB))
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes())


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """(doc_id, fp) for every row; fp holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), width) for t in batch.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps)], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def shared_positions(same: int, key: int, total: int = 8) -> list[tuple[int, ...]]:
    """Sets of ``key`` byte positions, one of which lies in any ``same`` of the ``total`` positions.

    For three positions out of any four, the positions are dealt into three groups in a
    circle; sets inside a group, or with two in one group and one in the next, are enough.
    """
    sets = list(combinations(range(total), key))
    if (same, key) != (4, 3):
        return sets
    group = lambda p: p * 3 // total
    return [s for s in sets if len({group(p) for p in s}) == 1 or _two_and_next([group(p) for p in s])]


def _two_and_next(groups: list[int]) -> bool:
    twice = {g for g in groups if groups.count(g) == 2}
    return any((g + 1) % 3 in groups for g in twice)


def _link_runs(keys: np.ndarray, fps: np.ndarray, same: int, distance: int) -> tuple[list[int], list[int]]:
    """Links inside runs of equal keys, as few as join what belongs together.

    For each pair in a run the equal positional bytes are tallied; pairs that reach
    ``same`` are verified by their differing bits.  A pair already joined is not repeated.
    """
    root, a, b = np.arange(len(fps)), [], []
    octets = fps.view(np.uint8).reshape(-1, 8)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    at, step = np.arange(len(fps)), 1
    while len(at := at[at + step < len(fps)]) and len(at := at[keys[at] == keys[at + step]]):
        open_ = at[root[at] != root[at + step]]
        open_ = open_[(octets[open_] == octets[open_ + step]).sum(1) >= same]
        open_ = open_[np.bitwise_count(fps[open_] ^ fps[open_ + step]) <= distance]
        for i in open_.tolist():
            x, y = top(i), top(i + step)
            if x != y:
                root[max(x, y)] = min(x, y)
                a.append(i)
                b.append(i + step)
        if len(open_):
            while (root != root[root]).any():
                root = root[root]
        step += 1
    return a, b


def links(prints: DataFrame, distance: int = 4, cell_rows: int = 8192) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``fp`` at most ``distance`` bits apart.

    Two such fingerprints share at least 8 - distance of their 8 positional bytes.  The
    inverted index lists fingerprints under sets of three positional bytes, chosen so that
    such a pair meets in at least one list.  A list of over ``cell_rows`` entries is dealt
    into parts, and each pair of parts is a task's work of its own, so no list is too long
    for a task and no pair is left out.
    """
    same = 8 - distance
    sets = shared_positions(same, min(same, 3))
    octet = lambda p: F.shiftrightunsigned("fp", 8 * p).bitwiseAND(F.lit(255))
    keys = [
        sum((octet(p) * (1 << 8 * i) for i, p in enumerate(s)), F.lit(n << 32).cast("long")) for n, s in enumerate(sets)
    ]
    lists = prints.select("fp", F.explode(F.array(*keys)).alias("key"))
    long = lists.groupBy("key").count().where(F.col("count") > cell_rows)
    parts = F.coalesce(F.ceil(F.col("count") / cell_rows), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    cells = (
        lists.join(long, "key", "left")
        .select("key", "fp", parts.alias("parts"))
        .select("key", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp")
        .select(F.when(F.col("j") == 0, F.col("key")).otherwise(F.xxhash64("key", "i", "j")).alias("key"), "fp")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_k, rest_f = np.empty(0, np.int64), np.empty(0, np.int64)

        def out(k: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
            a, b = _link_runs(k, f, same, distance)
            return pa.RecordBatch.from_arrays([pa.array(f[a]), pa.array(f[b])], ["a", "b"])

        for batch in batches:
            k = np.concatenate([rest_k, batch.column("key").to_numpy()])
            f = np.concatenate([rest_f, batch.column("fp").to_numpy()])
            cut = int(np.searchsorted(k, k[-1])) if len(k) else 0
            rest_k, rest_f = k[cut:], f[cut:]
            yield out(k[:cut], f[:cut])
        yield out(rest_k, rest_f)

    return cells.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest doc_id that links reach.  Equal fingerprints meet first,
    so a large group of copies costs one index entry.  A null text counts as empty; rows
    that repeat a doc_id come back each; a null doc_id gets the component of its fingerprint.
    An empty table gives no rows.
    """
    prints = cut_lineage(fingerprints(docs, width))
    first = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = components(links(first, distance)).select(F.col("node").alias("fp"), "root")
    placed = first.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(least, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest doc_id.

    A row with a null doc_id stays if its group has no other; of rows that repeat a doc_id,
    one stays.  The rows are numbered and written first, so that each keeps its number.
    """
    path = scratch_path(docs.sparkSession, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), width, distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    keep = (
        rows.select("_row", "doc_id")
        .join(groups.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group")), "_row")
        .groupBy("_group")
        .agg(first)
        .select("first._row")
    )
    return rows.join(keep, "_row", "left_semi").select(*docs.columns)
