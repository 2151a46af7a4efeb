"""Assignment of documents to shards of near-equal bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultscope.llm.common import ranked
from vaultscope.session import cut_lineage


def smallest_capacity(ends: np.ndarray, shards: int) -> int:
    """The smallest capacity at which ``shards`` contiguous runs hold all groups; ``ends`` are running sizes from 0."""

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
        return at == len(ends) - 1

    low = max(int(np.diff(ends).max(initial=0)), -(-int(ends[-1]) // shards))
    high = int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def contiguous_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group, in order, so that the largest shard is as small as it can be.

    Binary search finds the smallest feasible capacity, each trial filling shards
    greedily.  The cuts then keep that capacity; of the places that leave room for the
    rest, each takes the one nearest to an even share of what is left.
    """
    ends = np.concatenate([[0], np.cumsum(np.asarray(sizes, np.int64))])
    capacity, last = smallest_capacity(ends, shards), len(sizes)
    earliest = [last]  # where the last 0, 1, 2 ... shards may begin at the earliest
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, "left")))
    out, at = np.empty(last, np.int64), 0
    for shard in range(shards):
        left = shards - shard
        high = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
        low = min(max(earliest[left - 1], at + 1), high)
        even = ends[at] + (ends[-1] - ends[at]) / left
        cut = int(np.searchsorted(ends, even))
        if cut > low and even - ends[cut - 1] <= ends[min(cut, last)] - even:
            cut -= 1
        cut = min(max(cut, low), high)
        out[at:cut] = shard
        at = cut
    return out


def assign_shards(docs: DataFrame, shards: int = 40, overhead: int = 16, groups: int = 1 << 17) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row.

    size is the text's UTF-8 bytes plus ``overhead``.  Equal texts share a shard: the atomic
    groups are ``groups`` hash ranges of the text, a fixed number whatever the corpus, and
    only their sizes reach the driver.  Groups beyond an even share, such as a text with
    very many copies, stand first and get shards of their own.  slot counts from 0 in each
    shard.  A null text has no bytes and goes with the empty ones; repeated rows keep a
    slot each; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    sized = cut_lineage(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("group"),
        )
    )
    loads = sized.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toPandas()
    loads["large"] = loads["size"].where(loads["size"] > loads["size"].sum() / shards, 0)
    loads = loads.sort_values(["large", "group"], ascending=[False, True]).reset_index(drop=True)
    loads["shard"] = contiguous_shards(loads["size"].to_numpy(), shards) if len(loads) else 0
    before = loads.groupby("shard")["rows"].sum().reindex(range(shards), fill_value=0).cumsum().shift(fill_value=0)
    loads["before"] = loads["shard"].map(before)
    places = docs.sparkSession.createDataFrame(
        list(zip(*(loads[c].tolist() for c in ("group", "shard", "before")))), "group int, shard int, before long"
    )
    placed = sized.join(F.broadcast(places), "group")
    return ranked(placed, ["shard", "group", "doc_id"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("before")).alias("slot")
    )
