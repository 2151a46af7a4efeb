import zlib
from itertools import combinations

import numpy as np

from tests.llm.rows import documents, prose
from vaultscope.llm import sharding


def best_capacity(sizes, shards):
    """The smallest largest run over all ways to cut."""
    cuts = combinations(range(1, len(sizes)), min(shards, len(sizes)) - 1)
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)


def test_capacity_is_the_smallest_and_cuts_keep_it():
    pick = np.random.default_rng(1)
    for _ in range(60):
        sizes, shards = pick.integers(1, 30, pick.integers(1, 10)).tolist(), int(pick.integers(1, 6))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        best = best_capacity(sizes, shards)
        assert sharding.smallest_capacity(ends, shards) == best
        shard = sharding.contiguous_shards(np.array(sizes), shards)
        assert (np.diff(shard) >= 0).all() and shard.max() < shards
        assert np.bincount(shard, sizes).max() == best


def test_every_row_has_one_gapless_slot_and_copies_stay_together(spark):
    texts = [prose(s, 10 + s) for s in range(80)] + [prose(7, 17)] * 60 + [None, "", "ñ", prose(5, 4000)]
    docs = documents(spark, texts)
    rows = sharding.assign_shards(docs.withColumn("shard", docs["doc_id"]), 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    by_shard, by_text = {}, {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        by_shard.setdefault(r.shard, []).append(r.slot)
        by_text.setdefault(data, set()).add(r.shard)
    assert sorted(by_shard) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert all(len(s) == 1 for s in by_text.values())


def test_empty_table_has_no_rows(spark):
    assert sharding.assign_shards(documents(spark, [])).count() == 0
