"""The block clock: time to block, day and month ends, hourly grids and block spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultscope.operators.asof import BLOCK_BUCKET, asof_join

HOUR = 3600
SPREAD = 16
RUN = 64  # blocks in a run of heights, on average
DEALT = 4  # tasks for each core in which spans grow into their blocks


def block_range(blocks: DataFrame) -> tuple[int, int] | None:
    """Lowest and highest block height (one aggregate row)."""
    row = blocks.agg(F.min("block").alias("lo"), F.max("block").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def time_range(blocks: DataFrame) -> tuple[dt.datetime, dt.datetime] | None:
    """First and last block time in UTC, whatever the time zone of this machine."""
    row = blocks.agg(F.unix_micros(F.min("ts")).alias("lo"), F.unix_micros(F.max("ts")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return utc(row["lo"]), utc(row["hi"])


def utc(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def _epoch(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp())


def time_spine(spark: SparkSession, start: dt.datetime, end: dt.datetime, step_seconds: int = HOUR,
               name: str = "t") -> DataFrame:
    """A regular UTC grid ``start, start + step, ... <= end`` generated on the executors."""
    s, e = _epoch(start), _epoch(end)
    if e < s:
        return spark.range(0).select(F.timestamp_seconds(F.col("id")).alias(name))
    n = (e - s) // step_seconds + 1
    return spark.range(n).select(F.timestamp_seconds(F.lit(s) + F.col("id") * F.lit(step_seconds)).alias(name))


def hourly_probes(spark: SparkSession, blocks: DataFrame) -> DataFrame:
    """Every whole UTC hour from the first to the last block time."""
    rng = time_range(blocks)
    if rng is None:
        return spark.range(0).select(F.timestamp_seconds(F.col("id")).alias("probe"))
    lo, hi = rng
    start = lo.replace(minute=0, second=0, microsecond=0)
    if start < lo:
        start += dt.timedelta(hours=1)
    return time_spine(spark, start, hi, HOUR, "probe")


def block_after(blocks: DataFrame, probes: DataFrame, probe_col: str = "probe") -> DataFrame:
    """For each probe time, the first block whose time is strictly later.

    Null if there is no later block or if that block is the highest one (the
    head may still change).  Output: the probe columns plus ``block`` and ``ts``.
    """
    rng = block_range(blocks)
    head = rng[1] if rng else None
    # One candidate per timestamp: the lowest block at that time.
    facts = blocks.groupBy("ts").agg(F.min("block").alias("block"))
    if head is not None:
        facts = facts.filter(F.col("block") < F.lit(head))
    facts = facts.select(F.col("ts").alias("_fts"), F.col("block"), F.col("ts"))
    return asof_join(probes, facts, [], ["block", "ts"], probe_on=probe_col, fact_on="_fts",
                     direction="forward", strict=True)


def day_end_blocks(blocks: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                   complete_only: bool = True) -> DataFrame:
    """Highest block of each UTC date (``date, block, ts``), optionally without the latest date."""
    days = blocks.groupBy(F.to_date("ts").alias("date")).agg(
        F.max("block").alias("block"), F.max_by("ts", "block").alias("ts")
    )
    if complete_only:
        last = F.max("date").over(Window.partitionBy())
        days = days.withColumn("_last", last).filter(F.col("date") < F.col("_last")).drop("_last")
    if start is not None:
        days = days.filter(F.col("date") >= F.lit(start))
    if end is not None:
        days = days.filter(F.col("date") <= F.lit(end))
    return days


def month_end_blocks(blocks: DataFrame, entities: DataFrame, key: str = "vault", created: str = "created",
                     as_of: dt.date | None = None) -> DataFrame:
    """Per entity, the highest block on the last day of each month from its creation to ``as_of``."""
    first_block = blocks.agg(F.min("block")).first()[0]
    if as_of is None:
        as_of = blocks.agg(F.max(F.to_date("ts"))).first()[0]
    made = asof_join(
        entities.select(key, F.coalesce(F.col(created), F.lit(first_block)).alias("_c")),
        blocks.select(F.col("block").alias("_cb"), F.to_date("ts").alias("_cdate")),
        [], ["_cdate"], probe_on="_c", fact_on="_cb",
    )
    first_date = blocks.filter(F.col("block") == F.lit(first_block)).select(F.to_date("ts")).first()[0]
    made = made.withColumn("_cdate", F.coalesce("_cdate", F.lit(first_date)))
    months = made.select(
        key,
        F.when(
            F.trunc("_cdate", "month") <= F.trunc(F.lit(as_of), "month"),
            F.sequence(F.trunc("_cdate", "month"), F.trunc(F.lit(as_of), "month"), F.expr("interval 1 month")),
        ).alias("_ms"),
    ).select(key, F.explode("_ms").alias("_m"))
    months = months.select(key, F.last_day("_m").alias("month_end")).filter(F.col("month_end") <= F.lit(as_of))
    ends = day_end_blocks(blocks, complete_only=False).select(F.col("date").alias("month_end"), "block")
    return months.join(ends, "month_end", "left").select(key, "month_end", "block")


def spine_after(dim: DataFrame, blocks: DataFrame, start: str, inclusive: bool | str = True,
                width: int = BLOCK_BUCKET) -> DataFrame:
    """Each ``dim`` row paired with every block at or after its ``start`` column.

    ``inclusive`` may be a boolean column name to choose ``>=`` per row.  The
    pairing is an equi-join on a block bucket: the small side is expanded over
    the buckets it spans, so no side is broadcast unchecked and no nested loop
    is planned.  Each bucket is dealt into ``SPREAD`` parts by a hash of the
    ``dim`` row, with the narrow block table in each, so that its pairs spread
    over many tasks.
    """
    rng = block_range(blocks)
    if rng is None:
        return dim.join(blocks, F.lit(False))
    lo_k, hi_k = rng[0] // width, rng[1] // width
    first_k = F.greatest(F.floor(F.col(start) / F.lit(width)), F.lit(lo_k))
    d = dim.withColumn(
        "_k", F.explode(F.when(first_k <= F.lit(hi_k), F.sequence(first_k, F.lit(hi_k))).otherwise(F.array()))
    )
    d = d.withColumn("_part", F.pmod(F.xxhash64(*[c for c, t in dim.dtypes if not t.startswith("map")]), F.lit(SPREAD)))
    b = blocks.withColumn("_k", F.floor(F.col("block") / F.lit(width))).withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    if isinstance(inclusive, str):
        cond = F.when(F.col(inclusive), F.col("block") >= F.col(start)).otherwise(F.col("block") > F.col(start))
    elif inclusive:
        cond = F.col("block") >= F.col(start)
    else:
        cond = F.col("block") > F.col(start)
    return d.join(b, ["_k", "_part"]).filter(cond).drop("_k", "_part")


def over_blocks(spans: DataFrame, blocks: DataFrame, start: str = "since", end: str = "until") -> DataFrame:
    """Each row of ``spans`` with every block from its ``start`` to just before its ``end`` (null: to the last block).

    The heights are gathered in short runs.  A row meets the runs that it touches and then
    grows into its blocks in place, so the long result is neither shuffled nor sorted.  The rows
    are dealt evenly over all cores before they grow.
    """
    row = blocks.agg(F.min("block").alias("lo"), F.max("block").alias("hi"), F.count("block").alias("n")).first()
    if not row["n"]:
        return spans.join(blocks.select("block"), F.lit(False)).drop(start, end)
    width = max(1, (row["hi"] - row["lo"] + 1) * RUN // row["n"])

    def run(height: Column) -> Column:
        return F.floor(height / F.lit(width))

    runs = blocks.groupBy(run(F.col("block")).alias("_run")).agg(F.collect_list("block").alias("_blocks"))
    first = F.greatest(F.col(start), F.lit(row["lo"]))
    last = F.least(F.col(end) - 1, F.lit(row["hi"]))
    touched = spans.filter(first <= last).withColumn("_run", F.explode(F.sequence(run(first), run(last)))).repartition(
        DEALT * spans.sparkSession.sparkContext.defaultParallelism)
    kept = [c for c in spans.columns if c not in (start, end)]
    inside = (F.col("block") >= F.col(start)) & (F.col(end).isNull() | (F.col("block") < F.col(end)))
    return touched.join(runs, "_run").select(*spans.columns, F.explode("_blocks").alias("block")).filter(inside).select(*kept, "block")
