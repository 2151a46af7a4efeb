"""Token pricing through the token graph.

A token is either a leaf priced directly (a stablecoin is 1, a feed token
reads its oracle, a plain token takes a router quote) or a wrapper worth a
multiple of its underlying: a vault share by its price per share, a
stable-swap LP token by its virtual price and a lending token by its exchange
rate.  The graph is a fixed dimension, so each token's path down to its leaf
(at most four wrapper links) is resolved once on the small tokens table.  Per
probe block, the needed state series are read with one as-of join, each path
node gets its factor, and the factors of a path are multiplied from the leaf
up, exactly as a recursive evaluation would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultscope.functions.addresses import lower_addr
from vaultscope.functions.numeric import ONE_E18, scaled
from vaultscope.operators.blocks import block_range, day_end_blocks, over_blocks, spine_after
from vaultscope.operators.state import state_at
from vaultscope.session import cut_lineage

MAX_DEPTH = 4
WRAPPER_KINDS = ["vault", "curve_lp", "lending"]
LEAF_KINDS = ["stable", "feed", "plain"]
# Router quotes are for a two-hop swap; each hop charges a 0.3% fee.
ROUTER_FEE_FACTOR = 0.997 ** 2
ROUTER_OUT_DECIMALS = 6
ORACLE_DECIMALS = 8


def dependent_tokens(tokens: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Each token with itself (depth 0) and every token that reaches it in 1..max_depth underlying links."""
    links = tokens.filter(F.col("underlying").isNotNull()).select(
        F.col("token").alias("dependent"), F.col("underlying").alias("node")
    )
    frontier = tokens.select(F.col("token").alias("dependent"), F.col("token").alias("node"), F.lit(0).alias("depth"))
    levels = [frontier]
    for d in range(1, max_depth + 1):
        frontier = frontier.select("dependent", F.col("node").alias("_n")).join(
            links.select(F.col("dependent").alias("_n"), F.col("node")), "_n"
        ).select("dependent", "node", F.lit(d).alias("depth"))
        levels.append(frontier)
    allp = levels[0]
    for lv in levels[1:]:
        allp = allp.unionByName(lv)
    roots = tokens.select(F.col("token").alias("node"))
    return allp.join(roots, "node", "left_semi").groupBy(F.col("node").alias("root"), "dependent").agg(
        F.min("depth").alias("depth")
    )


def token_paths(tokens: DataFrame) -> DataFrame:
    """For each token, the nodes of its path to a leaf: ``token, level, node, depth``.

    ``depth`` is the level of the leaf; tokens with no leaf within four
    wrapper links (a cycle, a missing or unknown underlying) get no rows.
    """
    kinds = tokens.select(F.col("token").alias("node"), "kind", "underlying")
    level = tokens.select("token", F.lit(0).alias("level"), F.col("token").alias("node"))
    levels = [level]
    for i in range(1, MAX_DEPTH + 1):
        level = level.join(kinds.filter(F.col("kind").isin(WRAPPER_KINDS)), "node").select(
            "token", F.lit(i).alias("level"), F.col("underlying").alias("node")
        ).filter(F.col("node").isNotNull())
        levels.append(level)
    paths = levels[0]
    for lv in levels[1:]:
        paths = paths.unionByName(lv)
    paths = paths.join(kinds.select("node", "kind"), "node")
    depth = paths.filter(F.col("kind").isin(LEAF_KINDS)).groupBy("token").agg(F.min("level").alias("depth"))
    return paths.join(depth, "token").filter(F.col("level") <= F.col("depth")).select(
        "token", "level", "node", "kind", "depth"
    )


def _series_presence(state: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Distinct ``contract, field, arg`` series, optionally of some fields only (the filter reaches the scan)."""
    if fields is not None:
        state = state.filter(F.col("field").isin(fields))
    return state.select("contract", "field", "arg").distinct()


def _node_reads(tokens: DataFrame, state: DataFrame) -> DataFrame:
    """The state series each token's own factor needs: ``node, contract, field, arg``."""
    series = _series_presence(state, ["pricePerShare", "getAmountsOut"])
    t = tokens.select(F.col("token").alias("node"), "kind", "feed")
    has_pps = series.filter(F.col("field") == "pricePerShare").select(F.col("contract").alias("node")).distinct()
    vaults = t.filter(F.col("kind") == "vault").join(
        has_pps.withColumn("_pps", F.lit(True)), "node", "left"
    ).select("node", F.col("node").alias("contract"),
             F.when(F.col("_pps"), F.lit("pricePerShare")).otherwise(F.lit("getPricePerFullShare")).alias("field"),
             F.lit("").alias("arg"))
    own = t.filter(F.col("kind").isin("curve_lp", "lending")).select(
        "node", F.col("node").alias("contract"),
        F.when(F.col("kind") == "curve_lp", F.lit("get_virtual_price")).otherwise(F.lit("exchangeRateStored"))
        .alias("field"), F.lit("").alias("arg"),
    )
    feeds = t.filter((F.col("kind") == "feed") & F.col("feed").isNotNull()).select(
        "node", F.col("feed").alias("contract"), F.lit("latestAnswer").alias("field"), F.lit("").alias("arg")
    )
    venues = series.filter(F.col("field") == "getAmountsOut").select(
        F.col("arg").alias("node"), "contract", "field", "arg"
    )
    plain = t.filter(F.col("kind") == "plain").select("node").join(venues, "node")
    return vaults.unionByName(own).unionByName(feeds).unionByName(plain)


# Every state field a price factor reads (see _node_reads); filtering on them lets the scan skip the rest.
FACTOR_FIELDS = ["pricePerShare", "getPricePerFullShare", "get_virtual_price", "exchangeRateStored", "latestAnswer",
                 "getAmountsOut"]


def router_quote_price(value: Column) -> Column:
    """USD per whole token from a two-hop router quote in 6-decimal stable units; 0 or null gives null."""
    return F.when(value != 0, scaled(value, ROUTER_OUT_DECIMALS) / F.lit(ROUTER_FEE_FACTOR))


def node_factors(tokens: DataFrame, state: DataFrame, node_probes: DataFrame) -> DataFrame:
    """Factor of each (node, block): a leaf's direct price or a wrapper's weight on its underlying."""
    # Token-list sized; written once so the state scan behind it is not repeated in every branch.
    reads = cut_lineage(_node_reads(tokens, state))
    probes = node_probes.join(reads, "node")
    vals = state_at(state.filter(F.col("field").isin(FACTOR_FIELDS)), probes)
    und = tokens.select(F.col("token").alias("underlying"), F.col("decimals").alias("u_decimals"))
    info = tokens.select(F.col("token").alias("node"), "kind", "decimals", "underlying").join(und, "underlying", "left")
    per = vals.groupBy("node", "block").agg(
        F.max_by("value", "field").alias("own"),
        F.min_by("value", F.when(F.col("value") != 0, F.col("contract"))).alias("routed"),
        F.max("field").alias("field"),
    )
    f = node_probes.join(per, ["node", "block"], "left").join(info, "node", "left")
    v = F.col("own").cast("double")
    factor = (
        F.when(F.col("kind") == "stable", F.lit(1.0))
        .when(F.col("kind") == "feed", F.when(v != 0, v / F.lit(10.0 ** ORACLE_DECIMALS)))
        .when(F.col("kind") == "plain", router_quote_price(F.col("routed")))
        .when((F.col("kind") == "vault") & (F.col("field") == "pricePerShare"), scaled("own", "decimals"))
        .when(F.col("kind") == "vault", v / F.lit(ONE_E18))
        .when(F.col("kind") == "curve_lp", v / F.lit(ONE_E18))
        .when(F.col("kind") == "lending",
              v / F.lit(ONE_E18) * F.pow(F.lit(10.0), (F.col("decimals") - F.col("u_decimals")).cast("double")))
    )
    return f.select("node", "block", factor.alias("factor"))


def prices_at(tokens: DataFrame, state: DataFrame, probes: DataFrame) -> DataFrame:
    """USD price of each probe ``(token, block)``; null when a read, leg or path is missing."""
    paths = cut_lineage(token_paths(tokens))
    probes = probes.select("token", "block").distinct()
    legs = probes.join(paths, "token")
    node_probes = legs.select("node", "block").distinct()
    factors = node_factors(tokens, state, node_probes)
    legs = legs.join(factors, ["node", "block"], "left")
    per = legs.groupBy("token", "block").agg(
        F.max("depth").alias("depth"),
        *[F.max(F.when(F.col("level") == i, F.struct(F.col("factor").alias("v")))).alias(f"f{i}")
          for i in range(MAX_DEPTH + 1)],
    )
    price = None
    for i in range(MAX_DEPTH, -1, -1):
        here = F.col(f"f{i}")["v"]
        price = F.when(F.col("depth") == i, here) if price is None else \
            F.when(F.col("depth") == i, here).when(F.col("depth") > i, here * price)
    priced = per.select("token", "block", price.alias("price"))
    return probes.join(priced, ["token", "block"], "left")


def price_spans(tokens: DataFrame, state: DataFrame, wanted: DataFrame, blocks: DataFrame) -> DataFrame:
    """Price of each ``wanted`` token over the range of ``blocks``: ``token, since, until, price``.

    A token is priced only at the first block and where a read on its path changes, so the
    work grows with the reads, not with tokens times blocks.  ``until`` is null while a price holds.
    """
    first, last = block_range(blocks) or (0, 0)
    wanted = wanted.select("token").distinct()
    reads = cut_lineage(_node_reads(tokens, state))
    moved = state.filter(F.col("field").isin(FACTOR_FIELDS) & (F.col("block") > first) & (F.col("block") <= last)).join(
        reads, ["contract", "field", "arg"]).select("node", "block").distinct()
    paths = token_paths(tokens).join(wanted, "token", "left_semi").select("token", "node")
    changes = paths.join(moved, "node").select("token", "block").unionByName(
        wanted.select("token", F.lit(first).cast("bigint").alias("block"))).distinct()
    until = F.lead("block").over(Window.partitionBy("token").orderBy("block"))
    return prices_at(tokens, state, cut_lineage(changes)).select("token", F.col("block").alias("since"), until.alias("until"), "price")


def price_at_blocks(tokens: DataFrame, state: DataFrame, blocks: DataFrame) -> DataFrame:
    """Price of every token at every block."""
    rng = block_range(blocks)
    dim = tokens.select("token", F.lit(rng[0] if rng else 0).cast("bigint").alias("_start"))
    probes = spine_after(dim, blocks.select("block"), "_start").select("token", "block")
    return prices_at(tokens, state, probes)


def price_gaps(tokens: DataFrame, transfers: DataFrame, state: DataFrame, blocks: DataFrame, stored: DataFrame) -> DataFrame:
    """Price of every (token, block) that is needed but not stored with a price; null where it cannot be priced.

    A token's price is needed at each block in which it, or a token that wraps it, is
    transferred, and at each complete day's last block from its own first transfer on.
    """
    moved = cut_lineage(transfers.select("token", "block").distinct())
    wraps = dependent_tokens(tokens).select("root", F.col("dependent").alias("token"))
    used = moved.join(wraps, "token").select(F.col("root").alias("token"), "block")
    first = moved.join(tokens, "token", "left_semi").groupBy("token").agg(F.min("block").alias("first_block"))
    ends = spine_after(first, day_end_blocks(blocks).select("block"), "first_block").select("token", "block")
    known = stored.filter(F.col("price").isNotNull()).select(lower_addr("token").alias("token"), "block")
    needed = used.union(ends).join(known, ["token", "block"], "left_anti").distinct()
    return prices_at(tokens, state, cut_lineage(needed))


def classify_tokens(tokens: DataFrame, state: DataFrame, vaults: DataFrame) -> DataFrame:
    """Pricing method of every token; the first matching rule wins."""
    series = _series_presence(state)
    flags = series.select(
        F.when(F.col("field") == "getAmountsOut", F.col("arg")).otherwise(F.col("contract")).alias("addr"),
        (F.col("field") == "latestAnswer").alias("answer"),
        (F.col("field") == "get_virtual_price").alias("vp"),
        (F.col("field") == "exchangeRateStored").alias("er"),
        (F.col("field") == "getAmountsOut").alias("routed"),
    ).groupBy("addr").agg(*[F.bool_or(c).alias(c) for c in ["answer", "vp", "er", "routed"]])
    by_token = flags.select(F.col("addr").alias("token"), "vp", "er", "routed")
    by_feed = flags.select(F.col("addr").alias("feed"), "answer")
    share = vaults.filter(F.col("product").isin("v1", "v2", "earn", "special")).select(
        F.col("vault").alias("token"), F.lit(True).alias("is_vault")
    ).distinct()
    t = tokens.join(by_token, "token", "left").join(by_feed, "feed", "left").join(share, "token", "left")
    method = (
        F.when(F.col("kind") == "stable", "stable")
        .when(F.col("feed").isNotNull() & F.coalesce("answer", F.lit(False)), "oracle")
        .when(F.coalesce("is_vault", F.lit(False)), "vault")
        .when(F.coalesce("vp", F.lit(False)), "stable_swap_lp")
        .when(F.coalesce("er", F.lit(False)), "lending")
        .when(F.coalesce("routed", F.lit(False)), "router")
        .otherwise("plain")
    )
    return t.select("token", method.alias("method"))


def oracle_prices(tokens: DataFrame, state: DataFrame, blocks: DataFrame) -> DataFrame:
    """Feed price of every feed token at every block: ``latestAnswer / 1e8``, no staleness limit."""
    rng = block_range(blocks)
    dim = tokens.filter(F.col("feed").isNotNull()).select("token", "feed",
                                                          F.lit(rng[0] if rng else 0).cast("bigint").alias("_s"))
    probes = spine_after(dim, blocks.select("block"), "_s").select(
        "token", F.col("feed").alias("contract"), F.lit("latestAnswer").alias("field"), F.lit("").alias("arg"), "block"
    )
    return state_at(state.filter(F.col("field") == "latestAnswer"), probes).select(
        "token", "block", (F.col("value").cast("double") / F.lit(10.0 ** ORACLE_DECIMALS)).alias("price")
    )


def router_prices(state: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every router quote series at every block from its first read, with the preferred venue."""
    from vaultscope.operators.state import series_first_blocks

    state = state.filter(F.col("field") == "getAmountsOut")
    series = series_first_blocks(state)
    probes = spine_after(series, blocks.select("block"), "first_block").select("contract", "field", "arg", "block")
    q = state_at(state, probes).select(
        F.col("arg").alias("token"), F.col("contract").alias("venue"), "block",
        router_quote_price(F.col("value")).alias("price"),
    )
    best = q.filter(F.col("price").isNotNull()).groupBy("token", "block").agg(F.min("venue").alias("_best"))
    return q.join(best, ["token", "block"], "left").select(
        "token", "venue", "block", "price", F.coalesce(F.col("venue") == F.col("_best"), F.lit(False)).alias("preferred")
    )


def price_edges(tokens: DataFrame, state: DataFrame, blocks: DataFrame) -> DataFrame:
    """Weight of the underlying in one unit of each wrapper token, at every block.

    A weight is worked out only at the first block and where one of its reads changed; each then
    grows into the blocks for which it holds, so that what is sorted grows with the reads alone.
    """
    rng = block_range(blocks)
    wrappers = tokens.filter(F.col("kind").isin(WRAPPER_KINDS) & F.col("underlying").isNotNull()).select(
        F.col("token").alias("node"), "underlying")
    first = F.lit(rng[0] if rng else 0).cast("bigint")
    read = state.filter(F.col("field").isin(FACTOR_FIELDS) & (F.col("arg") == "") & (F.col("block") > first)).select(
        F.col("contract").alias("node"), "block")
    changes = read.join(wrappers, "node", "left_semi").unionByName(wrappers.select("node", first.alias("block"))).distinct()
    until = F.lead("block").over(Window.partitionBy("node").orderBy("block"))
    spans = node_factors(tokens, state, changes).select("node", F.col("block").alias("since"), until.alias("until"), "factor")
    return over_blocks(spans.join(wrappers, "node"), blocks).select(
        F.col("node").alias("token"), "block", "underlying", F.col("factor").alias("weight"))
