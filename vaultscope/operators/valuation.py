"""Product valuation: active vaults, amounts locked, hourly TVL snapshots and their API views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultscope.functions.numeric import BLOCKS_PER_YEAR_LENDING, ONE_E18, safe_div, scaled
from vaultscope.operators.blocks import block_after, block_range, over_blocks, spine_after, time_spine
from vaultscope.operators.pricing import price_spans, prices_at
from vaultscope.operators.state import fields_at, state_at, state_spans
from vaultscope.session import cut_lineage

# Field holding the assets of each product's vaults.
AMOUNT_FIELD = {"earn": "pool", "v1": "balance", "v2": "totalAssets", "ib": "totalSupply"}
# Products whose vaults count from their creation block itself (the others from the next block).
INCLUSIVE_PRODUCTS = ["v2", "special"]
ALLOWED_RESOLUTIONS = (1, 2, 4, 6, 8, 12, 24)
SNAPSHOT_START = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
SNAPSHOT_DELAY = dt.timedelta(minutes=5)


def active_vaults(vaults: DataFrame, blocks: DataFrame) -> DataFrame:
    """Vaults that exist at each block: ``created < block``, or ``<=`` for v2 and special."""
    dim = vaults.select("vault", "product", "created", F.col("product").isin(INCLUSIVE_PRODUCTS).alias("_inc"))
    return spine_after(dim, blocks.select("block"), "created", inclusive="_inc").select("vault", "block", "product")


def escrow_of(state: DataFrame, vaults: DataFrame) -> DataFrame:
    """The escrow contract of each special vault: the holder of a ``balanceOf(vault)`` series."""
    special = vaults.filter(F.col("product") == "special").select(F.col("vault").alias("arg"))
    return state.filter(F.col("field") == "balanceOf").select("contract", "arg").distinct().join(
        special, "arg"
    ).groupBy(F.col("arg").alias("vault")).agg(F.min("contract").alias("escrow"))


def amount_reads(vaults: DataFrame, state: DataFrame, locker_own_supply: bool = False) -> DataFrame:
    """Per vault, the state series holding its amount: ``vault, contract, field, arg``."""
    cases = F.create_map(*[x for k, v in AMOUNT_FIELD.items() for x in (F.lit(k), F.lit(v))])
    normal = vaults.filter(F.col("product") != "special").select(
        "vault", F.col("vault").alias("contract"), cases[F.col("product")].alias("field"), F.lit("").alias("arg")
    ).filter(F.col("field").isNotNull())
    if locker_own_supply:
        special = vaults.filter(F.col("product") == "special").select(
            "vault", F.col("vault").alias("contract"), F.lit("totalSupply").alias("field"), F.lit("").alias("arg")
        )
    else:
        special = escrow_of(state, vaults).select(
            "vault", F.col("escrow").alias("contract"), F.lit("balanceOf").alias("field"), F.col("vault").alias("arg")
        )
    return normal.unionByName(special)


def vault_values(vaults: DataFrame, tokens: DataFrame, state: DataFrame, probes: DataFrame,
                 locker_own_supply: bool = False) -> DataFrame:
    """Raw amount, scaled amount, price and value of each probe ``(vault, block)``.

    Output: ``vault, block, product, name, decimals, raw, amount, price, assets``.
    Prices are resolved only for the (price token, block) pairs needed.
    """
    reads = amount_reads(vaults, state, locker_own_supply)
    v = vaults.select("vault", "product", "name", "decimals", "price_token")
    probed = probes.select("vault", "block").join(v, "vault").join(reads, "vault", "left")
    amounts = state.filter(F.col("field").isin("balanceOf", "totalSupply", *AMOUNT_FIELD.values()))
    raw = state_at(amounts, probed.filter(F.col("field").isNotNull())).select("vault", "block", F.col("value").alias("raw"))
    withraw = probed.select("vault", "block", "product", "name", "decimals", "price_token").join(
        raw, ["vault", "block"], "left"
    )
    px = prices_at(tokens, state, withraw.select(F.col("price_token").alias("token"), "block"))
    out = withraw.join(px.withColumnRenamed("token", "price_token"), ["price_token", "block"], "left")
    return out.select(
        "vault", "block", "product", "name", "decimals", "raw", scaled("raw", "decimals").alias("amount"),
        "price", (scaled("raw", "decimals") * F.col("price")).alias("assets"),
    )


def snapshot_hours(spark: SparkSession, as_of: dt.datetime, start: dt.datetime = SNAPSHOT_START) -> DataFrame:
    """Hourly snapshot times from ``start`` while at least five minutes old at ``as_of``."""
    return time_spine(spark, start, as_of - SNAPSHOT_DELAY, 3600, "snapshot")


def historical_tvl(spark: SparkSession, blocks: DataFrame, vaults: DataFrame, tokens: DataFrame, state: DataFrame,
                   as_of: dt.datetime | None = None, existing: DataFrame | None = None,
                   start: dt.datetime = SNAPSHOT_START, resolution: int = 1) -> DataFrame:
    """Hourly value locked per active vault for every hour not in ``existing``.

    A ``resolution`` over 1 values only the hours that ``sample_hours`` keeps.

    Each hour H is valued at the first block strictly after H (none at the
    head).  Vaults are valued once per distinct snapshot block, then joined to
    the hours that share it.
    """
    if as_of is None:
        as_of = blocks.agg(F.max("ts")).first()[0]
    if as_of is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    hours = sample_hours(snapshot_hours(spark, as_of, start), resolution)
    if existing is not None:
        hours = hours.join(existing.select("snapshot").distinct(), "snapshot", "left_anti")
    at = block_after(blocks, hours, probe_col="snapshot").filter(F.col("block").isNotNull()).select("snapshot", "block")
    snap_blocks = at.select("block").distinct()
    dim = vaults.select("vault", "created", F.col("product").isin(INCLUSIVE_PRODUCTS).alias("_inc"))
    act = spine_after(dim, snap_blocks, "created", inclusive="_inc").select("vault", "block")
    vals = vault_values(vaults, tokens, state, act)
    kept = vals.filter(F.col("amount").isNotNull() & ~((F.col("product") == "v1") & (F.col("raw") == 0)))
    return at.join(kept, "block").select("snapshot", "block", "product", "vault", "name", "assets")


SNAPSHOT_SCHEMA = "snapshot timestamp, block bigint, product string, vault string, name string, assets double"


def check_resolution(resolution: int) -> None:
    if resolution not in ALLOWED_RESOLUTIONS:
        raise ValueError(f"resolution must be one of {ALLOWED_RESOLUTIONS}, got {resolution}")


def sample_hours(snapshots: DataFrame, resolution: int) -> DataFrame:
    """Snapshots whose UTC hour of day is divisible by ``resolution`` (a sample, not an average)."""
    check_resolution(resolution)
    return snapshots.filter(F.hour("snapshot") % F.lit(resolution) == 0)


def tvl_series(snapshots: DataFrame, resolution: int = 24) -> DataFrame:
    return sample_hours(snapshots, resolution).groupBy("snapshot").agg(F.sum("assets").alias("total")).orderBy(
        "snapshot"
    )


def tvl_latest(snapshots: DataFrame) -> DataFrame:
    totals = snapshots.groupBy("snapshot").agg(F.sum("assets").alias("total"))
    return totals.orderBy(F.col("snapshot").desc()).limit(1).select(
        "snapshot", F.to_date("snapshot").alias("date"), "total"
    )


def tvl_detailed(snapshots: DataFrame, resolution: int = 24) -> DataFrame:
    return sample_hours(snapshots, resolution).filter(F.col("assets") > 0).select(
        "snapshot", "product", "vault", "name", "assets"
    )


def default_duplicates(vaults: DataFrame) -> DataFrame:
    """v1 vaults whose deposit token is another vault's share token (counted twice)."""
    shares = vaults.filter(F.col("product") != "ib").select(F.col("vault").alias("token"), F.col("vault").alias("_o"))
    v1 = vaults.filter(F.col("product") == "v1").select("vault", "token")
    return v1.join(shares, "token").filter(F.col("_o") != F.col("vault")).select("vault").distinct()


def tvl_summary(spark: SparkSession, blocks: DataFrame, vaults: DataFrame, tokens: DataFrame, state: DataFrame,
                duplicates: list[str] | None = None) -> DataFrame:
    """Product subtotals at the head block, then ``duplicate``, ``total`` and ``final``."""
    rng = block_range(blocks)
    head = blocks.filter(F.col("block") == F.lit(rng[1] if rng else -1)).select("block")
    act = active_vaults(vaults, head)
    vals = vault_values(vaults, tokens, state, act.select("vault", "block"))
    kept = vals.filter(F.col("amount").isNotNull() & ~((F.col("product") == "v1") & (F.col("raw") == 0)))
    kept = kept.withColumn("value", F.coalesce(F.col("assets"), F.lit(0.0)))
    if duplicates is None:
        dup = default_duplicates(vaults)
    else:
        dup = spark.createDataFrame([(d.strip().lower(),) for d in duplicates], "vault string")
    kept = kept.join(dup.withColumn("_dup", F.lit(True)), "vault", "left")
    per_product = kept.groupBy(F.col("product").alias("label")).agg(F.sum("value").alias("value"))
    totals = kept.agg(
        (-F.coalesce(F.sum(F.when(F.col("_dup"), F.col("value"))), F.lit(0.0))).alias("duplicate"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
    ).select(
        F.explode(F.array(
            F.struct(F.lit("duplicate").alias("label"), F.col("duplicate").alias("value")),
            F.struct(F.lit("total").alias("label"), F.col("total").alias("value")),
            F.struct(F.lit("final").alias("label"), (F.col("total") + F.col("duplicate")).alias("value")),
        )).alias("r")
    ).select("r.label", "r.value")
    return per_product.unionByName(totals)


def vault_tvl_records(vaults: DataFrame, tokens: DataFrame, state: DataFrame, blocks: DataFrame) -> DataFrame:
    """Raw total assets, unit price and TVL of every active vault at every block."""
    act = active_vaults(vaults, blocks)
    vals = vault_values(vaults, tokens, state, act.select("vault", "block"), locker_own_supply=True)
    return vals.select("vault", "block", F.col("raw").alias("total_assets"), "price",
                       (F.col("amount") * F.col("price")).alias("tvl"))


def total_tvl_per_block(vaults: DataFrame, tokens: DataFrame, state: DataFrame, blocks: DataFrame) -> DataFrame:
    """Sum of non-null vault TVL at each block; 0 for a block with no priced vault."""
    rec = vault_tvl_records(vaults, tokens, state, blocks)
    per = rec.groupBy("block").agg(F.sum("tvl").alias("total"))
    return blocks.select("block", "ts").join(per, "block", "left").select(
        "block", "ts", F.coalesce("total", F.lit(0.0)).alias("total")
    )


def _yearly_rate(c: str):
    """Per-block rate (1e18 scale) times blocks per year, not compounded."""
    return F.col(c).cast("double") / F.lit(ONE_E18) * F.lit(float(BLOCKS_PER_YEAR_LENDING))


def describe_lending(vaults: DataFrame, tokens: DataFrame, state: DataFrame, blocks: DataFrame) -> DataFrame:
    """Supplied, utilization, value locked, token price and simple yearly rates of lending markets."""
    ib = vaults.filter(F.col("product") == "ib")
    act = active_vaults(ib, blocks).select("vault", "block")
    fields = ["getCash", "totalBorrows", "totalReserves", "supplyRatePerBlock", "borrowRatePerBlock"]
    wide = fields_at(state, act, "vault", fields)
    und = tokens.select(F.col("token"), F.col("decimals").alias("u_dec"))
    info = ib.select("vault", "token").join(und, "token", "left")
    w = wide.join(info, "vault", "left")
    cash, borrows, reserves = (scaled(c, "u_dec") for c in ["getCash", "totalBorrows", "totalReserves"])
    w = w.select("vault", "block", "token", cash.alias("cash"), borrows.alias("borrows"),
                 reserves.alias("reserves"), "supplyRatePerBlock", "borrowRatePerBlock")
    w = w.withColumn("supplied", F.col("cash") + F.col("borrows") - F.col("reserves"))
    px_market = prices_at(tokens, state, w.select(F.col("vault").alias("token"), "block")).select(
        F.col("token").alias("vault"), "block", F.col("price").alias("token_price"))
    px_under = prices_at(tokens, state, w.select("token", "block")).select(
        "token", "block", F.col("price").alias("u_price"))
    w = w.join(px_market, ["vault", "block"], "left").join(px_under, ["token", "block"], "left")
    return w.select(
        "vault", "block", "cash", "borrows", "reserves", "supplied",
        safe_div(F.col("borrows"), F.col("supplied")).alias("utilization"), "token_price",
        (F.col("supplied") * F.col("u_price")).alias("tvl"), _yearly_rate("supplyRatePerBlock").alias("supply_apy"),
        _yearly_rate("borrowRatePerBlock").alias("borrow_apy"),
    )


def gauges(state: DataFrame, vaults: DataFrame) -> DataFrame:
    """Gauges (contracts with a working supply) with their voter, escrow and first read."""
    ws = state.filter(F.col("field") == "working_supply").groupBy(F.col("contract").alias("gauge")).agg(
        F.min("block").alias("first_block"))
    voters = state.filter(F.col("field") == "balanceOf").select(F.col("contract").alias("gauge"),
                                                                 F.col("arg").alias("voter")).distinct()
    g = ws.join(voters.groupBy("gauge").agg(F.min("voter").alias("voter")), "gauge", "left")
    # The vote escrow is one contract; its address is a single scalar.
    escrow = escrow_of(state, vaults).agg(F.min("escrow")).first()[0]
    return g.withColumn("escrow", F.lit(escrow).cast("string"))


def gauge_boost(state: DataFrame, vaults: DataFrame, blocks: DataFrame) -> DataFrame:
    """Current and maximum reward boost of the voter on every gauge at every block from its first read.

    With the voter's balance ``B``, total ``T``, working balance ``w``, working
    supply ``W`` and escrow total ``V`` (all / 1e18): ``boost = 2.5w/B``,
    ``min_ve = V·B/T``, ``lim = min(B, 0.4B + 0.6T·min_ve/V)`` and
    ``max_boost = (lim/(W+lim−w)) / (0.4B/(W+0.4B−w))``; a zero divisor gives 1
    (and a null ``min_ve``).
    """
    from vaultscope.operators.asof import asof_tagged

    g = gauges(state, vaults)
    probes = spine_after(g, blocks.select("block"), "first_block")
    own = fields_at(state, probes.select("gauge", "block", "voter", "escrow"), "gauge",
                    ["totalSupply", "working_supply"], names=["tot", "wsup"])
    voter = state.filter(F.col("field").isin("balanceOf", "working_balances")).select(
        F.col("contract").alias("gauge"), F.col("arg").alias("voter"), F.col("block").alias("_sb"), "field", "value")
    both = asof_tagged(own, voter, ["gauge", "voter"], "field", "value", ["balanceOf", "working_balances"],
                       names=["bal", "wbal"], fact_on="_sb")
    esc = state.filter((F.col("field") == "totalSupply") & (F.col("arg") == "")).select(
        F.col("contract").alias("escrow"), F.col("block").alias("_sb"), "field", "value")
    allv = asof_tagged(both, esc, ["escrow"], "field", "value", ["totalSupply"], names=["vtot"], fact_on="_sb")
    b, t, w, ws, v = (F.col(c).cast("double") / F.lit(ONE_E18) for c in ["bal", "tot", "wbal", "wsup", "vtot"])
    t = allv.select("gauge", "block", b.alias("b"), t.alias("t"), w.alias("wb"), ws.alias("ws"), v.alias("v"))
    boost = F.when(F.col("b") == 0, F.lit(1.0)).otherwise(F.lit(2.5) * F.col("wb") / F.col("b"))
    min_ve = F.when(F.col("t") == 0, F.lit(None)).otherwise(F.col("v") * F.col("b") / F.col("t"))
    t = t.withColumn("boost", boost).withColumn("min_ve", min_ve)
    boosted = F.lit(0.4) * F.col("b") + F.lit(0.6) * F.col("t") * safe_div(F.col("min_ve"), F.col("v"))
    t = t.withColumn("lim", F.when(boosted.isNotNull(), F.least(F.col("b"), boosted)))
    d1 = F.col("ws") + F.col("lim") - F.col("wb")
    d2 = F.col("ws") + F.lit(0.4) * F.col("b") - F.col("wb")
    inner = F.lit(0.4) * F.col("b") / d2
    max_boost = F.when((F.col("t") == 0) | (F.col("v") == 0) | (d1 == 0) | (d2 == 0) | (inner == 0), F.lit(1.0)).otherwise((F.col("lim") / d1) / inner)
    return t.select("gauge", "block", "boost", "min_ve", max_boost.alias("max_boost"))


SCALED_V2_FIELDS = ["pricePerShare", "totalAssets", "totalSupply", "totalDebt", "delegatedAssets"]


def describe_v2_vaults(vaults: DataFrame, tokens: DataFrame, state: DataFrame, blocks: DataFrame,
                       registry: DataFrame | None = None) -> DataFrame:
    """Every numeric view of every active v2 vault at every block, in long form.

    Views are the vault's own series without argument; amounts are scaled by
    the vault's decimals.  ``token price``, ``tvl`` and ``experimental`` are
    added per block.
    """
    v2 = vaults.filter(F.col("product") == "v2")
    reads = state_spans(state.filter(F.col("arg") == "")).join(
        v2.select(F.col("vault").alias("contract"), "created", "decimals"), "contract")
    views = _from_creation(reads.select(
        F.col("contract").alias("vault"), F.col("field").alias("param"),
        F.when(F.col("field").isin(SCALED_V2_FIELDS), scaled("value", "decimals"))
        .otherwise(F.col("value").cast("double")).alias("value"), "created", "since", "until"))
    px = price_spans(tokens, state, v2.select(F.col("price_token").alias("token")), blocks)
    prices = cut_lineage(_from_creation(v2.select("vault", "created", F.col("price_token").alias("token")).join(px, "token").select(
        "vault", F.lit("token price").alias("param"), F.col("price").alias("value"), "created", "since", "until")))
    out = views.unionByName(prices).unionByName(_products(views.filter(F.col("param") == "totalAssets"), prices, "tvl"))
    if registry is not None:
        out = out.unionByName(v2.join(registry.select("vault", "experimental"), "vault").select(
            "vault", F.lit("experimental").alias("param"), F.col("experimental").cast("double").alias("value"),
            F.col("created").alias("since"), F.lit(None).cast("bigint").alias("until")))
    return over_blocks(out.filter(F.col("value").isNotNull()), blocks).select("vault", "block", "param", "value")


def _from_creation(spans: DataFrame) -> DataFrame:
    """What is left of each span from its vault's creation on."""
    return spans.withColumn("since", F.greatest("since", "created")).filter(
        F.col("created").isNotNull() & (F.col("until").isNull() | (F.col("until") > F.col("since")))).drop("created")


def _products(left: DataFrame, right: DataFrame, param: str) -> DataFrame:
    """Each vault's ``left`` value times its ``right`` value, as spans in which neither changes."""
    changes = left.select("vault", "since", F.struct("value").alias("l"), F.lit(None).cast("struct<value: double>").alias("r")).unionByName(
        right.select("vault", "since", F.lit(None).cast("struct<value: double>").alias("l"), F.struct("value").alias("r")))
    order = Window.partitionBy("vault").orderBy("since")
    held = [F.last(side, ignorenulls=True).over(order)["value"] for side in ("l", "r")]
    return changes.groupBy("vault", "since").agg(F.max("l").alias("l"), F.max("r").alias("r")).select(
        "vault", F.lit(param).alias("param"), (held[0] * held[1]).alias("value"), "since", F.lead("since").over(order).alias("until"))
