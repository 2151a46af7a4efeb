"""Vault and pool yields from share prices, harvest history and fee settings.

Yields are evaluated at the last block of every complete UTC day, so the job
produces a yield history instead of one figure.  For each such block ``b`` the
samples are ``b`` itself, the first block after one week earlier and the
first block after 31 days earlier.  Share prices at all sample blocks are read
with one as-of join over a long probe table and pivoted back per (vault, b).

Return over a span is linear in blocks: ``(p1 - p0) / (p0 or 1) / blocks ×
blocks per day × 365`` with a 13.25-second block.  The yield after fees is
that return; the gross APR removes weekly compounding and the fees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultscope.functions.numeric import SECONDS_PER_BLOCK, apr_from_apy, version_at_least
from vaultscope.operators.asof import asof_join, asof_tagged, running_sum
from vaultscope.operators.blocks import block_after, day_end_blocks, spine_after
from vaultscope.operators.registry import strategy_actions
from vaultscope.operators.state import fields_at, state_at
from vaultscope.operators.valuation import active_vaults
from vaultscope.session import cut_lineage

BLOCKS_PER_DAY = 86_400 / SECONDS_PER_BLOCK
WEEK = dt.timedelta(days=7)
MONTH = dt.timedelta(days=31)
# Harvests a v2 vault needs before each method reports a yield.
MIN_HARVESTS_SIMPLE = 10
MIN_HARVESTS_AVERAGE = 4
# From this API version on, v2 vaults use the averaged method.
AVERAGE_FROM_VERSION = "0.3.2"
SHARE_PRICE_FIELD = {"v2": "pricePerShare", "v1": "getPricePerFullShare", "earn": "getPricePerFullShare"}


def linear_return(p1: Column, p0: Column, b1: Column, b0: Column) -> Column:
    """Yearly return of a price moving from ``p0`` at block ``b0`` to ``p1`` at ``b1``, linear in blocks.

    Null when both blocks are the same (no span to annualise over).
    """
    den = F.when(p0 == 0, F.lit(1.0)).otherwise(p0.cast("double"))
    per_block = F.try_divide((p1.cast("double") - p0.cast("double")) / den, (b1 - b0).cast("double"))
    return F.when(b1 != b0, per_block * F.lit(BLOCKS_PER_DAY * 365))


# The two share-price reads: v2 vaults report pricePerShare, older vaults getPricePerFullShare.
SHARE_PRICE_FIELDS = ["pricePerShare", "getPricePerFullShare"]


def share_price_reads(state: DataFrame) -> DataFrame:
    """State rows of share-price series only; the field filter reaches the parquet scan."""
    return state.filter(F.col("field").isin(SHARE_PRICE_FIELDS))


def share_price_series(vaults: DataFrame, state: DataFrame) -> DataFrame:
    """Vaults with a share-price series: ``vault, product, field`` (v2 ``pricePerShare``, else the full-share price)."""
    fld = F.when(F.col("product") == "v2", F.lit("pricePerShare")).otherwise(F.lit("getPricePerFullShare"))
    v = vaults.select("vault", "product", fld.alias("field"))
    have = share_price_reads(state).filter(F.col("arg") == "").select(
        F.col("contract").alias("vault"), "field").distinct()
    return v.join(have, ["vault", "field"], "left_semi")


def annualized_return(vaults: DataFrame, state: DataFrame, b0: int, b1: int) -> DataFrame:
    """Linear yearly return of each vault's share price between blocks ``b0 < b1``."""
    if not b0 < b1:
        raise ValueError("b0 must be lower than b1")
    sp = share_price_series(vaults, state)
    probes = sp.select("vault", F.col("vault").alias("contract"), "field", F.lit("").alias("arg"),
                       F.explode(F.array(F.lit(b0), F.lit(b1))).alias("block"))
    vals = state_at(share_price_reads(state), probes)
    w = vals.groupBy("vault").agg(F.max(F.when(F.col("block") == b0, F.col("value"))).alias("p0"),
                                  F.max(F.when(F.col("block") == b1, F.col("value"))).alias("p1"))
    apr = linear_return(F.col("p1"), F.col("p0"), F.lit(b1), F.lit(b0))
    return w.select("vault", "p0", "p1", F.when(F.col("p0").isNull() | F.col("p1").isNull(), None).otherwise(apr)
                    .alias("apr"))


def daily_samples(blocks: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Per complete day, or row of ``days``: its last ``block`` and ``ts``, and the blocks ``week_ago`` and ``month_ago``."""
    days = (day_end_blocks(blocks) if days is None else days).select("block", "ts")
    wk = block_after(blocks, days.select((F.col("ts") - F.expr("INTERVAL 7 DAYS")).alias("_pw")).distinct(), "_pw")
    wk = wk.select("_pw", F.col("block").alias("week_ago"))
    days = days.withColumn("_pw", F.col("ts") - F.expr("INTERVAL 7 DAYS")).join(wk, "_pw", "left")
    mo = block_after(blocks, days.select((F.col("ts") - F.expr("INTERVAL 31 DAYS")).alias("_pm")).distinct(), "_pm")
    mo = mo.select("_pm", F.col("block").alias("month_ago"))
    days = days.withColumn("_pm", F.col("ts") - F.expr("INTERVAL 31 DAYS")).join(mo, "_pm", "left")
    return days.select("block", "ts", "week_ago", "month_ago")


def pool_fee_yield(tokens: DataFrame, state: DataFrame, blocks: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Daily-compounded trading-fee yield of each stable-swap pool over the past week, per complete day."""
    days = (day_end_blocks(blocks) if days is None else days).select("block", "ts")
    b0 = block_after(blocks, days.select(F.col("block").alias("_b"), (F.col("ts") - F.expr("INTERVAL 7 DAYS"))
                                         .alias("_p")), "_p").select("_b", F.col("block").alias("b0"))
    days = days.join(b0, F.col("block") == F.col("_b"), "left").drop("_b")
    pools = tokens.filter(F.col("kind") == "curve_lp").select("token")
    # Every pool at every complete day: an equi-join on block buckets, not a nested loop.
    probes = spine_after(pools.withColumn("_from", F.lit(0).cast("long")), days.select("block", "b0"), "_from")
    long = probes.select("token", "block", "b0", F.explode(F.array(
        F.struct(F.lit(0).alias("which"), F.col("block").alias("at")),
        F.struct(F.lit(1).alias("which"), F.col("b0").alias("at")))).alias("p"))
    long = long.select("token", "block", "b0", "p.which", F.col("p.at").alias("at"))
    read = fields_at(state, long.filter(F.col("at").isNotNull()).withColumnRenamed("block", "_blk")
                     .withColumnRenamed("at", "block"), "token", ["get_virtual_price"], names=["vp"])
    read = read.withColumnRenamed("block", "at").withColumnRenamed("_blk", "block")
    w = read.groupBy("token", "block").agg(F.max(F.when(F.col("which") == 0, F.col("vp"))).alias("p1"),
                                           F.max(F.when(F.col("which") == 1, F.col("vp"))).alias("p0"))
    out = probes.select("token", "block", "b0").join(w, ["token", "block"], "left")
    r = linear_return(F.col("p1"), F.col("p0"), F.col("block"), F.col("b0"))
    apy = F.pow(F.lit(1.0) + r / F.lit(365.0), F.lit(365.0)) - F.lit(1.0)
    missing = F.col("b0").isNull() | F.col("p0").isNull()
    return out.select("token", "block", F.when(missing | F.col("p1").isNull(), F.lit(None).cast("double"))
                      .otherwise(apy).alias("pool_apy"),
                      F.when(missing, F.lit("no earlier price")).alias("error"))


def strategies_at(strategy_events: DataFrame, probes: DataFrame) -> DataFrame:
    """The strategies active at each ``(vault, block)`` probe, with the block of their first event.

    Each (vault, strategy) pair is probed at the probe blocks at or after its first event; its
    state there is its last action, found by an as-of join.
    """
    acts = strategy_actions(strategy_events)
    last_in_block = acts.groupBy("vault", "strategy", "block").agg(
        F.max_by("activate", F.struct("log_index", "sub")).alias("active"))
    pairs = acts.groupBy("vault", "strategy").agg(F.min("block").alias("first_block"))
    pp = probes.select("vault", "block").join(pairs, "vault").filter(F.col("block") >= F.col("first_block"))
    st = asof_join(pp, last_in_block.withColumnRenamed("block", "_ab"), ["vault", "strategy"], ["active"],
                   probe_on="block", fact_on="_ab")
    return st.filter(F.col("active")).select("vault", "block", "strategy", "first_block")


def first_strategy_at(strategy_events: DataFrame, probes: DataFrame) -> DataFrame:
    """The active strategy of each probe with the earliest first event, then the smallest address."""
    first = strategies_at(strategy_events, probes).groupBy("vault", "block").agg(
        F.min(F.struct("first_block", "strategy")).alias("f"))
    return first.select("vault", "block", F.col("f.strategy").alias("first_strategy"))


def vault_fees(vaults: DataFrame, state: DataFrame, strategy_events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Performance, management and keep fractions of each active v2 vault at each complete day's last block."""
    v2 = vaults.filter(F.col("product") == "v2")
    days = day_end_blocks(blocks).select("block")
    act = active_vaults(v2, days).select("vault", "block")
    return fee_fractions(act, state, strategy_events)


def _bps_fraction(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0)) / F.lit(10_000.0)


def fee_fractions(probes: DataFrame, state: DataFrame, strategy_events: DataFrame) -> DataFrame:
    """Fee fractions at each ``(vault, block)``; an absent or failed read counts 0."""
    w = fields_at(state, probes, "vault", ["performanceFee", "managementFee"], names=["_pf", "_mf"])
    fs = first_strategy_at(strategy_events, probes)
    w = w.join(fs.hint("merge"), ["vault", "block"], "left")
    w = fields_at(state, w.withColumnRenamed("first_strategy", "strategy"), "strategy", ["keepCRV"], names=["_k"])
    return w.select("vault", "block", (F.lit(2.0) * _bps_fraction("_pf")).alias("performance"),
                    _bps_fraction("_mf").alias("management"), _bps_fraction("_k").alias("keep"))


def v1_fee_fractions(probes: DataFrame, state: DataFrame, roles: DataFrame) -> DataFrame:
    """Fee fractions of v1 vaults at each ``(vault, block)``, read from the strategy in use there."""
    used = roles.filter(F.col("role") == "v1_strategy").select(
        F.col("target").alias("vault"), F.coalesce("block", F.lit(0)).alias("_since"), F.col("contract").alias("strategy"))
    used = used.groupBy("vault", "_since").agg(F.min("strategy").alias("strategy"))
    at = asof_join(probes.select("vault", "block"), used, ["vault"], ["strategy"], fact_on="_since")
    w = fields_at(state, at, "strategy", ["performanceFee", "strategistReward", "treasuryFee", "keepCRV"],
                  names=["_pf", "_sr", "_tf", "_k"])
    return w.select("vault", "block", (_bps_fraction("_pf") + _bps_fraction("_sr") + _bps_fraction("_tf"))
                    .alias("performance"), F.lit(0.0).alias("management"), _bps_fraction("_k").alias("keep"))


def _prices_at_samples(samples: DataFrame, state: DataFrame, columns: list[str]) -> DataFrame:
    """Share price (raw) at each named sample block of each ``(vault, field, block)`` row."""
    long = samples.select("vault", "field", "block", F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).alias("at")) for c in columns])).alias("s"))
    long = long.select("vault", "field", F.col("block").alias("_day"), F.col("s.name").alias("name"),
                       F.col("s.at").alias("block")).filter(F.col("block").isNotNull())
    probes = long.select("vault", "_day", "name", F.col("vault").alias("contract"), "field", F.lit("").alias("arg"),
                         "block")
    vals = state_at(share_price_reads(state), probes)
    return vals.groupBy("vault", F.col("_day").alias("block")).agg(
        *[F.max(F.when(F.col("name") == c, F.col("value"))).alias(f"p_{c}") for c in columns])


def _points(now_p, week_p, month_p, incept_p, now_b, week_b, month_b, incept_b):
    return (linear_return(now_p, week_p, now_b, week_b), linear_return(now_p, month_p, now_b, month_b),
            linear_return(now_p, incept_p, now_b, incept_b))


def yield_v1(vaults: DataFrame, state: DataFrame, blocks: DataFrame, roles: DataFrame,
             days: DataFrame | None = None, product: str = "v1") -> DataFrame:
    """Week, month and since-inception returns of v1 or earn vaults at each complete day, with net and gross yield.

    A failed read falls back to the next later sample (now to the inception
    price 1.0), as does a sample taken before the vault existed.  The fee is that of
    the strategy in use at the time, by ``roles``.
    """
    v1 = vaults.filter((F.col("product") == product) & F.col("created").isNotNull()).select(
        "vault", F.lit("getPricePerFullShare").alias("field"), "created")
    days = daily_samples(blocks, days)
    s = active_vaults(vaults.filter(F.col("product") == product), days.select("block")).select("vault", "block") \
        .join(v1, "vault").join(days, "block")
    px = _prices_at_samples(s, state, ["block", "week_ago", "month_ago"])
    s = s.join(px, ["vault", "block"], "left")
    one = F.lit(1e18)
    now_p = F.coalesce(F.col("p_block").cast("double"), one)
    week_p = F.when(F.col("week_ago") > F.col("created"), F.coalesce(F.col("p_week_ago").cast("double"), now_p)) \
        .otherwise(now_p)
    month_p = F.when(F.col("month_ago") > F.col("created"), F.coalesce(F.col("p_month_ago").cast("double"), week_p)) \
        .otherwise(week_p)
    wk, mo, inc = _points(now_p, week_p, month_p, one, F.col("block"), F.col("week_ago"), F.col("month_ago"),
                          F.col("created"))
    s = s.select("vault", "block", wk.alias("week_ago_apy"), mo.alias("month_ago_apy"), inc.alias("inception_apy"))
    s = s.join(v1_fee_fractions(s, state, roles), ["vault", "block"], "left")
    perf = F.col("performance")
    net = F.col("month_ago_apy")
    gross = F.try_divide(apr_from_apy(net), F.lit(1.0) - perf)
    return s.select("vault", "block", F.lit(f"{product}:simple").alias("type"), gross.alias("gross_apr"), net.alias("net_apy"),
                    "performance", F.lit(0.0).alias("withdrawal"), F.lit(None).cast("double")
                    .alias("management"), "week_ago_apy", "month_ago_apy", "inception_apy",
                    F.lit(None).cast("string").alias("error"))


def _crews(strategy_events: DataFrame, probes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The set of strategies active at each ``(vault, block)``, and each distinct set's members.

    A set is named ``crew``.  A vault has as many as its strategies changed between probes.
    """
    active = strategies_at(strategy_events, probes)
    sets = active.groupBy("vault", "block").agg(F.array_sort(F.collect_set("strategy")).alias("members"))
    sets = cut_lineage(sets.withColumn("crew", F.sha2(F.concat_ws(" ", "members"), 256)))
    members = sets.select("vault", "crew", F.explode("members").alias("strategy")).distinct()
    return sets.select("vault", "block", "crew"), members


def _harvest_index(harvests: DataFrame, members: DataFrame) -> DataFrame:
    """Harvests of each set of strategies numbered 1, 2, ... in block order (``vault, crew, block, idx``)."""
    h = harvests.select("vault", "strategy", "block").join(members.hint("merge"), ["vault", "strategy"])
    per_block = h.groupBy("vault", "crew", "block").agg(F.count(F.lit(1)).alias("_n"))
    return running_sum(per_block, ["vault", "crew"], "block", "_n", "idx")


def _pick(kind: str, col: str) -> Column:
    return F.max(F.when(F.col("k") == kind, F.col(col)))


def _harvest_points(days: DataFrame, hidx: DataFrame) -> DataFrame:
    """Per (vault, block): harvest count and last harvest up to the block, and the harvests around each sample.

    All lookups are two as-of joins over one long probe table: backward for
    the last harvest at or before a position (``_lo`` probes sit one block
    before the sample, so they find harvests strictly earlier) and forward for
    the first harvest at or after a sample.
    """
    back = days.select("vault", "crew", "block", F.explode(F.array(
        F.struct(F.lit("now").alias("k"), F.col("block").alias("pos")),
        F.struct(F.lit("week_ago_lo").alias("k"), (F.col("week_ago") - 1).alias("pos")),
        F.struct(F.lit("month_ago_lo").alias("k"), (F.col("month_ago") - 1).alias("pos")))).alias("p"))
    back = back.select("vault", "crew", "block", "p.k", "p.pos").filter(F.col("pos").isNotNull())
    fwd = days.select("vault", "crew", "block", F.explode(F.array(
        F.struct(F.lit("week_ago_hi").alias("k"), F.col("week_ago").alias("pos")),
        F.struct(F.lit("month_ago_hi").alias("k"), F.col("month_ago").alias("pos")))).alias("p"))
    fwd = fwd.select("vault", "crew", "block", "p.k", "p.pos").filter(F.col("pos").isNotNull())
    facts = hidx.select("vault", "crew", F.col("block").alias("_hb"), F.col("block").alias("hb"), "idx")
    b = asof_join(back, facts, ["vault", "crew"], ["hb", "idx"], probe_on="pos", fact_on="_hb")
    f = asof_join(fwd, facts, ["vault", "crew"], ["hb", "idx"], probe_on="pos", fact_on="_hb", direction="forward")
    both = b.unionByName(f)
    return both.groupBy("vault", "block").agg(
        _pick("now", "idx").alias("n_harvests"), _pick("now", "hb").alias("last_harvest"),
        _pick("week_ago_lo", "hb").alias("_week_ago_lo"), _pick("week_ago_hi", "hb").alias("_week_ago_hi"),
        _pick("month_ago_lo", "hb").alias("_month_ago_lo"), _pick("month_ago_hi", "hb").alias("_month_ago_hi"),
    )


def yield_v2(vaults: DataFrame, state: DataFrame, harvests: DataFrame, strategy_events: DataFrame, blocks: DataFrame,
             days: DataFrame | None = None) -> DataFrame:
    """Yield of v2 vaults at each complete day, by the method their API version calls for.

    From version 0.3.2 the averaged method reads share prices at the sample
    blocks and needs 4 harvests; earlier vaults use harvest-aligned prices
    (the last harvest, and the harvests closest to a week and a month ago) and
    need 10.  The third harvest starts the vault's history.  Harvests count up
    to the evaluation block, and only those of strategies active there.
    """
    v2 = vaults.filter(F.col("product") == "v2").select("vault", "api_version", "decimals")
    days = daily_samples(blocks, days)
    act = active_vaults(vaults.filter(F.col("product") == "v2"), days.select("block")).select("vault", "block")
    s = act.join(v2, "vault").join(days, "block")
    s = s.withColumn("_avg", F.coalesce(version_at_least("api_version", AVERAGE_FROM_VERSION), F.lit(False)))
    crews, members = _crews(strategy_events, act)
    # Tables with a row for each vault and day, or harvest, are merged: as broadcasts they would pass through the driver.
    s = s.join(crews.hint("merge"), ["vault", "block"], "left")
    # Every lookup below reads the numbered harvests several times.
    hidx = cut_lineage(_harvest_index(harvests, members))
    third = hidx.filter((F.col("idx") >= 3) & (F.col("idx") - F.col("_n") < 3)).select(
        "vault", "crew", F.col("block").alias("_third"))
    s = s.join(third.hint("merge"), ["vault", "crew"], "left").withColumn(
        "inception_block", F.when(F.col("_third") <= F.col("block"), F.col("_third")))
    points = _harvest_points(s.select("vault", "crew", "block", "week_ago", "month_ago"), hidx)
    s = s.join(points.hint("merge"), ["vault", "block"], "left")
    s = s.withColumn("n_harvests", F.coalesce("n_harvests", F.lit(0)))
    for c in ["week_ago", "month_ago"]:
        hi = F.when(F.col(f"_{c}_hi") <= F.col("block"), F.col(f"_{c}_hi"))
        lo = F.col(f"_{c}_lo")
        pick = F.when(hi.isNull(), F.coalesce(lo, F.col("last_harvest"))).when(lo.isNull(), hi).when(
            hi - F.col(c) < F.col(c) - lo, hi).otherwise(lo)
        s = s.withColumn(f"h_{c}", pick)
    # The (vault, day) table feeds three more as-of reads; materialising it keeps each plan small.
    s = cut_lineage(s.withColumn("field", F.lit("pricePerShare")))
    px = _prices_at_samples(s, state, ["block", "week_ago", "month_ago", "last_harvest", "h_week_ago", "h_month_ago"])
    s = s.join(px.hint("merge"), ["vault", "block"], "left")
    avg = F.col("_avg")
    now_p = F.when(avg, F.col("p_block")).otherwise(F.col("p_last_harvest")).cast("double")
    week_raw = F.when(avg, F.col("p_week_ago")).otherwise(F.col("p_h_week_ago")).cast("double")
    month_raw = F.when(avg, F.col("p_month_ago")).otherwise(F.col("p_h_month_ago")).cast("double")
    week_p = F.when(F.col("week_ago") > F.col("inception_block"), week_raw).otherwise(now_p)
    month_p = F.when(F.col("month_ago") > F.col("inception_block"), month_raw).otherwise(week_p)
    incept_p = F.pow(F.lit(10.0), F.col("decimals").cast("double"))
    wk, mo, inc = _points(now_p, week_p, month_p, incept_p, F.col("block"), F.col("week_ago"), F.col("month_ago"),
                          F.col("inception_block"))
    fees = fee_fractions(s.select("vault", "block"), state, strategy_events)
    s = s.join(fees.hint("merge"), ["vault", "block"], "left")
    need = F.when(avg, F.lit(MIN_HARVESTS_AVERAGE)).otherwise(F.lit(MIN_HARVESTS_SIMPLE))
    err = F.when(F.col("n_harvests") < need, F.concat(F.lit("harvests are < "), need.cast("string")))
    ok = err.isNull()
    net = F.when(ok, mo)
    gross = F.try_divide(apr_from_apy(net), F.lit(1.0) - F.col("performance")) + F.col("management")
    return s.select("vault", "block", F.when(avg, F.lit("v2:averaged")).otherwise(F.lit("v2:simple")).alias("type"),
                    gross.alias("gross_apr"), net.alias("net_apy"), "performance", F.lit(None).cast("double")
                    .alias("withdrawal"), "management", F.when(ok, wk).alias("week_ago_apy"),
                    net.alias("month_ago_apy"), F.when(ok, inc).alias("inception_apy"), err.alias("error"))


FEES = ["performance", "withdrawal", "management"]
POINTS = ["week_ago_apy", "month_ago_apy", "inception_apy"]


def _absent(columns: list[str]) -> dict[str, Column]:
    return {c: F.lit(None).cast("double") for c in columns}


def vault_yields(records: list[DataFrame], vaults: DataFrame) -> DataFrame:
    """One yield record per vault and day across products, with the vault's display name and product.

    ``records`` are frames in the layout of ``yield_v1``; ``composite`` holds the parts of a
    yield that is made up of several, and is null for the others.
    """
    parts = records[0]
    for more in records[1:]:
        parts = parts.unionByName(more, allowMissingColumns=True)
    info = vaults.select("vault", "product", "name")
    return parts.join(info, "vault", "left").select(
        "vault", "product", "name", "block", "type", "gross_apr", "net_apy",
        F.struct(*FEES).alias("fees"),
        F.struct(*POINTS).alias("points"), "composite", "error",
    )


def pool_records(pool_yields: DataFrame) -> DataFrame:
    """Yields of vaults that hold pool tokens in the yield record layout, with their parts."""
    parts = ["base_apr", "boost", "pool_apy", "rewards_apr", "keep"]
    composite = F.create_map(*[x for p in parts for x in (F.lit(p), F.col(p))])
    return pool_yields.withColumns({"composite": composite, "type": F.lit("pool"), **_absent(["withdrawal", *POINTS])}).drop(*parts)


def plain_records(rates: DataFrame, rate: str, kind: str) -> DataFrame:
    """Yields without fees or sample points, such as supply rates, in the yield record layout."""
    return rates.select("vault", "block", F.lit(kind).alias("type"), F.col(rate).alias("gross_apr"),
                        F.col(rate).alias("net_apy")).withColumns(
        {**_absent(FEES + POINTS), "error": F.lit(None).cast("string")})


def yield_leaderboard(records: DataFrame, registry: DataFrame) -> DataFrame:
    """v1 vaults and endorsed v2 vaults by net yield, highest first; ties by address."""
    endorsed = registry.filter(F.col("endorsed")).select("vault", F.lit(True).alias("_endorsed"))
    ranked = records.join(endorsed, "vault", "left").filter(
        ((F.col("product") == "v1") | ((F.col("product") == "v2") & F.col("_endorsed")))
        & F.col("error").isNull() & F.col("net_apy").isNotNull())
    # One row per vault: the list is as short as the vault table.
    position = F.row_number().over(Window.orderBy(F.desc("net_apy"), "vault"))
    return ranked.select(position.alias("position"), "vault", "name", "type", "net_apy")


def gauge_emissions(state: DataFrame, tokens: DataFrame, blocks: DataFrame, lp_of_gauge: DataFrame,
                    reward_token: str | None = None) -> DataFrame:
    """Yearly reward rate and yield each gauge pays per staked dollar, at every block.

    ``lp_of_gauge`` maps ``gauge`` to its LP ``token`` and, unless one
    ``reward_token`` serves all, to the ``reward_token`` that it pays.  With the as-of
    inflation rate, relative weight and working supply ``W`` (all / 1e18):
    ``rate = inflation × weight × seconds per year / W × 0.4 / price(LP)``, 0
    when ``W`` or the LP price is 0 or missing; ``apy = rate × price(reward)``.
    """
    from vaultscope.functions.numeric import SECONDS_PER_YEAR
    from vaultscope.operators.pricing import prices_at

    paid = F.col("reward_token") if reward_token is None else F.lit(reward_token)
    g = lp_of_gauge.select(F.lower(F.trim("gauge")).alias("gauge"), F.lower(F.trim("token")).alias("lp"),
                           F.lower(F.trim(paid)).alias("rw"))
    probes = spine_after(g.withColumn("_from", F.lit(0).cast("long")), blocks.select("block"), "_from")
    w = fields_at(state, probes.select("gauge", "lp", "rw", "block"), "gauge",
                  ["inflation_rate", "gauge_relative_weight", "working_supply"], names=["_inf", "_wt", "_ws"])
    lp_px = prices_at(tokens, state, w.select(F.col("lp").alias("token"), "block")).select(
        F.col("token").alias("lp"), "block", F.col("price").alias("_lp_px"))
    rw_px = prices_at(tokens, state, w.select(F.col("rw").alias("token"), "block").distinct()).select(
        F.col("token").alias("rw"), "block", F.col("price").alias("_rw_px"))
    j = w.join(lp_px, ["lp", "block"], "left").join(rw_px, ["rw", "block"], "left")
    inf, wt, ws = (F.col(c).cast("double") / F.lit(1e18) for c in ["_inf", "_wt", "_ws"])
    zero = (F.coalesce(ws, F.lit(0.0)) == 0) | (F.coalesce(F.col("_lp_px"), F.lit(0.0)) == 0)
    rate = F.when(zero, F.lit(0.0)).otherwise(
        inf * wt * F.lit(float(SECONDS_PER_YEAR)) / ws * F.lit(0.4) / F.col("_lp_px"))
    return j.select("gauge", "block", rate.alias("rate"), (rate * F.col("_rw_px")).alias("apy"))


def reward_apr(state: DataFrame, tokens: DataFrame, blocks: DataFrame, programmes: DataFrame,
               base_token: str | None = None) -> DataFrame:
    """Extra yearly yield of staking reward programmes per pool, reward token and block.

    ``programmes`` lists ``staking, pool, reward_token``.  A programme's
    ``rewardRate`` and ``periodFinish`` are read without argument when the
    staking contract has them, else per reward token (argument the token).
    ``apr = seconds per year × rate × price(reward) / (virtual price × staked ×
    price(base))`` with rate, virtual price and staked amount / 1e18; 0 once the
    programme's finish time is before the block time.  Without ``base_token``
    the base price is 1.
    """
    from vaultscope.functions.numeric import SECONDS_PER_YEAR
    from vaultscope.operators.pricing import prices_at

    p = programmes.select(F.lower(F.trim("staking")).alias("staking"), F.lower(F.trim("pool")).alias("pool"),
                          F.lower(F.trim("reward_token")).alias("reward_token"))
    probes = spine_after(p.withColumn("_from", F.lit(0).cast("long")), blocks.select("block", "ts"), "_from")
    own = fields_at(state, probes, "staking", ["rewardRate", "periodFinish", "totalSupply"],
                    names=["_rate0", "_end0", "_staked"])
    per = state.filter(F.col("field").isin("rewardRate", "periodFinish") & (F.col("arg") != "")).select(
        F.col("contract").alias("staking"), F.col("arg").alias("reward_token"), F.col("block").alias("_sb"), "field",
        "value")
    both = asof_tagged(own, per, ["staking", "reward_token"], "field", "value", ["rewardRate", "periodFinish"],
                       names=["_rate1", "_end1"], fact_on="_sb")
    vp = fields_at(state, both, "pool", ["get_virtual_price"], names=["_vp"])
    rw = prices_at(tokens, state, vp.select(F.col("reward_token").alias("token"), "block")).select(
        F.col("token").alias("reward_token"), "block", F.col("price").alias("_rw_px"))
    j = vp.join(rw, ["reward_token", "block"], "left")
    if base_token:
        base = prices_at(tokens, state, j.select(F.lit(base_token.strip().lower()).alias("token"), "block")).select(
            "block", F.col("price").alias("_base"))
        j = j.join(base, "block", "left")
    else:
        j = j.withColumn("_base", F.lit(1.0))
    single = F.col("_rate0").isNotNull()
    rate = F.when(single, F.col("_rate0")).otherwise(F.col("_rate1")).cast("double") / F.lit(1e18)
    end = F.when(F.col("_end0").isNotNull(), F.col("_end0")).otherwise(F.col("_end1")).cast("double")
    vp_, staked = F.col("_vp").cast("double") / F.lit(1e18), F.col("_staked").cast("double") / F.lit(1e18)
    apr = F.try_divide(F.lit(float(SECONDS_PER_YEAR)) * rate * F.col("_rw_px"), vp_ * staked * F.col("_base"))
    ended = end < F.unix_micros("ts").cast("double") / F.lit(1e6)
    return j.select("pool", "staking", "reward_token", "block",
                    F.when(F.coalesce(ended, F.lit(False)), F.lit(0.0)).otherwise(apr).alias("apr"))
