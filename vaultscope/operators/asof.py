"""As-of joins and running sums that stay balanced when one key holds much of the data.

Spark has no as-of join in the DataFrame API, and a bare inequality join is a
nested loop.  ``asof_join`` unions probes and facts, sorts them once per
(key, bucket of the ordering column) and carries the last fact forward with a
window.  Partitioning by a bucket as well as the key keeps a hot key (the zero
address, a popular token) spread over many tasks.  A probe whose bucket holds
no earlier fact takes a seed from a small table of bucket-edge values, which is
itself resolved with a one-level as-of join.  ``asof_tagged`` does the same for
long-form facts (one row per field) and carries every requested field in the
same sort.  ``running_sum`` uses the same two-level scheme.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default bucket widths: heights for block-ordered data, microseconds for time.
BLOCK_BUCKET = 1 << 17
TIME_BUCKET_US = 7 * 24 * 3600 * 1_000_000


def _order_value(df: DataFrame, col: str) -> Column:
    """The ordering column as a long (timestamps become epoch microseconds)."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col)).cast("long")
    return F.col(col).cast("long")


def _default_width(df: DataFrame, col: str) -> int:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return TIME_BUCKET_US
    return BLOCK_BUCKET


def _tie_order(direction: str, strict: bool) -> tuple[int, int]:
    """(probe, fact) order at equal positions: a fact sorted before the probe counts backward."""
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    fact_first = (direction == "backward") != strict
    return (1, 0) if fact_first else (0, 1)


def _carry(p: DataFrame, f: DataFrame, by: list[str], n: int, direction: str, width: int) -> DataFrame:
    """Core: ``p`` and ``f`` hold ``by, _t, _o, _p, _f0.._f{n-1}``; returns ``_p`` and carried ``_f*``."""
    fcols = [f"_f{i}" for i in range(n)]
    if width:
        p = p.withColumn("_k", F.floor(F.col("_t") / F.lit(width)))
        f = f.withColumn("_k", F.floor(F.col("_t") / F.lit(width)))
    part = by + (["_k"] if width else [])
    u = p.unionByName(f)
    # Both directions carry the last value seen, as a frame that only grows is read once.
    order = ["_t", "_o"] if direction == "backward" else [F.desc("_t"), F.desc("_o")]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = [F.last(c, ignorenulls=True).over(w).alias(c) for c in fcols]
    hit = u.select(*part, "_p", *carried).filter(F.col("_p").isNotNull())
    if not width:
        return hit.select("_p", *fcols)

    # Seeds: the nearest non-null value of each field in an earlier (later) bucket.
    edge_fn = F.max_by if direction == "backward" else F.min_by
    edges = f.groupBy(*by, "_k").agg(
        *[edge_fn(c, F.when(F.col(c).isNotNull(), F.struct("_t", "_o"))).alias(c) for c in fcols]
    )
    po, fo = _tie_order(direction, True)
    wanted = p.select(*by, "_k").distinct()
    wp = wanted.select(*by, F.col("_k").alias("_t"), F.lit(po).alias("_o"),
                       F.struct(*[F.col(c) for c in by], F.col("_k")).alias("_p"),
                       *[F.lit(None).cast(f.schema[c].dataType).alias(c) for c in fcols])
    wf = edges.select(*by, F.col("_k").alias("_t"), F.lit(fo).alias("_o"),
                      F.lit(None).cast(wp.schema["_p"].dataType).alias("_p"), *fcols)
    seeds = _carry(wp, wf, by, n, direction, 0).select(
        *[F.col("_p")[c].alias(c) for c in by], F.col("_p")["_k"].alias("_k"),
        *[F.col(c).alias(f"_s{i}") for i, c in enumerate(fcols)],
    )
    # The carried rows already lie by these keys, so a merge only moves the seeds, and none go through the driver.
    hit = hit.join(seeds.hint("merge"), on=by + ["_k"], how="left")
    return hit.select("_p", *[F.coalesce(c, f"_s{i}").alias(c) for i, c in enumerate(fcols)])


def asof_join(
    probes: DataFrame,
    facts: DataFrame,
    by: Sequence[str],
    values: Sequence[str],
    probe_on: str = "block",
    fact_on: str = "block",
    direction: str = "backward",
    strict: bool = False,
    bucket_width: int | None = None,
) -> DataFrame:
    """Attach to each probe the ``values`` of its nearest fact with equal ``by`` keys.

    ``backward``: the latest fact with ``fact_on <= probe_on`` (``<`` when strict).
    ``forward``: the earliest fact with ``fact_on >= probe_on`` (``>`` when strict).
    Every probe row is kept; values are null when no fact qualifies.  A fact
    whose value is null still counts, so a failed read is not filled from an
    older one.  Facts must be unique per (by, fact_on).
    ``bucket_width`` of 0 disables the two-level scheme (for small inputs).
    """
    by, values = list(by), list(values)
    width = _default_width(probes, probe_on) if bucket_width is None else bucket_width
    po, fo = _tie_order(direction, strict)
    p_type = probes.schema
    f_type = facts.select(F.struct(*values).alias("s")).schema["s"].dataType
    p = probes.select(*[F.col(c) for c in by], _order_value(probes, probe_on).alias("_t"), F.lit(po).alias("_o"),
                      F.struct(*[F.col(c) for c in probes.columns]).alias("_p"),
                      F.lit(None).cast(f_type).alias("_f0"))
    f = facts.select(*[F.col(c) for c in by], _order_value(facts, fact_on).alias("_t"), F.lit(fo).alias("_o"),
                     F.lit(None).cast(p_type).alias("_p"), F.struct(*values).alias("_f0"))
    res = _carry(p, f, by, 1, direction, width)
    return res.select(F.col("_p.*"), *[F.col("_f0")[v].alias(v) for v in values])


def asof_tagged(
    probes: DataFrame,
    facts: DataFrame,
    by: Sequence[str],
    tag: str,
    value: str,
    tags: Sequence[str],
    names: Sequence[str] | None = None,
    probe_on: str = "block",
    fact_on: str = "block",
    bucket_width: int | None = None,
) -> DataFrame:
    """Backward as-of of long-form facts: one output column per tag, all in one sort.

    ``facts`` has one row per (by, fact_on, tag) with a ``value``; each probe
    gets, for every tag, the value of that tag's latest row at or before it.
    A stored null stays null.  Output columns are ``names`` (default the tags).
    """
    by, tags = list(by), list(tags)
    names = list(names) if names is not None else tags
    width = _default_width(probes, probe_on) if bucket_width is None else bucket_width
    po, fo = _tie_order("backward", False)
    v_type = facts.select(F.struct(F.col(value).alias("v")).alias("s")).schema["s"].dataType
    p_type = probes.schema
    fcols = [f"_f{i}" for i in range(len(tags))]
    p = probes.select(*[F.col(c) for c in by], _order_value(probes, probe_on).alias("_t"), F.lit(po).alias("_o"),
                      F.struct(*[F.col(c) for c in probes.columns]).alias("_p"),
                      *[F.lit(None).cast(v_type).alias(c) for c in fcols])
    f = facts.filter(F.col(tag).isin(tags)).select(
        *[F.col(c) for c in by], _order_value(facts, fact_on).alias("_t"), F.lit(fo).alias("_o"),
        F.lit(None).cast(p_type).alias("_p"),
        *[F.when(F.col(tag) == F.lit(t), F.struct(F.col(value).alias("v"))).alias(c) for t, c in zip(tags, fcols)],
    )
    res = _carry(p, f, by, len(tags), "backward", width)
    return res.select(F.col("_p.*"), *[F.col(c)["v"].alias(nm) for c, nm in zip(fcols, names)])


def running_sum(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value: str,
    out: str,
    bucket_width: int | None = BLOCK_BUCKET,
) -> DataFrame:
    """Add ``out`` = running sum of ``value`` per ``by`` in ``order`` (unique per key).

    With a bucket width the sum runs per (key, bucket) and adds the total of
    all earlier buckets, so one key's rows are spread over many tasks.
    """
    by = list(by)
    if not bucket_width:
        w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out, F.sum(value).over(w))
    d = df.withColumn("_k", F.floor(F.col(order).cast("long") / F.lit(bucket_width)))
    w = Window.partitionBy(*by, "_k").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_in", F.sum(value).over(w))
    totals = d.groupBy(*by, "_k").agg(F.sum(value).alias("_tot"))
    wk = Window.partitionBy(*by).orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.sum("_tot").over(wk)).select(*by, "_k", "_off")
    res = d.join(offsets.hint("merge"), on=by + ["_k"], how="left")
    zero = F.lit(0).cast(df.schema[value].dataType)
    return res.withColumn(out, F.col("_in") + F.coalesce("_off", zero)).drop("_k", "_in", "_off")
