"""Registry and strategy replays, version backfill, token lists and transaction labels.

Replays depend only on the (block, log_index) order of events, never on the
order rows arrive in: each result is a grouped ``max_by``/``min_by`` over that
position, so it is computed with partial aggregation and no sort of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VAULT_EVENTS = ["NewVault", "NewExperimentalVault"]
# Calls that move funds out and are never harvests.
NON_HARVEST_FUNCTIONS = ["withdraw", "withdrawAll", "withdrawETH", "withdrawAllETH", "ZapOut", "migrateAll"]
MAX_SYMBOL_CHARS = 20


def _pos():
    return F.struct("block", "log_index")


def _upto(events: DataFrame, as_of: int | None) -> DataFrame:
    return events if as_of is None else events.filter(F.col("block") <= F.lit(as_of))


def vault_positions(registry_events: DataFrame) -> DataFrame:
    """What a vault's events so far say of it, one row per vault; also over a stream."""
    ev = registry_events.filter(F.col("event").isin(VAULT_EVENTS) & F.col("vault").isNotNull())
    is_new = F.col("event") == "NewVault"
    return ev.groupBy("vault").agg(
        F.max_by(F.struct("registry", "token", "api_version"), _pos()).alias("latest"),
        F.min("block").alias("first_block"),
        F.max(F.when(is_new, _pos())).alias("last_new"),
        F.max(F.when(~is_new, _pos())).alias("last_exp"),
    )


def registry_vaults(registry_events: DataFrame, tokens: DataFrame, as_of: int | None = None) -> DataFrame:
    """The v2 vault list with endorsed and experimental flags and display names."""
    return describe_registered(vault_positions(_upto(registry_events, as_of)), tokens)


def describe_registered(per: DataFrame, tokens: DataFrame) -> DataFrame:
    """Rows of ``vault_positions`` as the vault list shows them."""
    endorsed = F.col("last_new").isNotNull()
    experimental = F.col("last_exp").isNotNull() & (F.col("last_new").isNull() | (F.col("last_exp") > F.col("last_new")))
    sym = tokens.select(F.col("token").alias("vault"), "symbol")
    out = per.select(
        "vault", F.col("latest.registry").alias("registry"), F.col("latest.token").alias("token"),
        F.col("latest.api_version").alias("api_version"), endorsed.alias("endorsed"),
        experimental.alias("experimental"), "first_block",
    ).join(sym, "vault", "left")
    name = F.concat_ws(" ", "symbol", "api_version")
    name = F.when(F.col("symbol").isNull(), F.lit(None)).when(
        F.col("experimental"), F.concat(name, F.lit(" "), F.substring(F.lower("vault"), 1, 8))
    ).otherwise(name)
    return out.select("vault", "registry", "token", "api_version", "endorsed", "experimental",
                      name.alias("name"), "first_block")


def registry_settings(registry_events: DataFrame, as_of: int | None = None) -> DataFrame:
    """Governance, each release's template and each vault's tag; the last write wins."""
    ev = _upto(registry_events, as_of)
    rows = ev.select(
        F.when(F.col("event") == "NewGovernance", "governance").when(F.col("event") == "NewRelease", "release")
        .when(F.col("event") == "VaultTagged", "tag").alias("kind"),
        F.when(F.col("event") == "NewGovernance", F.lit("")).when(F.col("event") == "NewRelease", F.col("api_version"))
        .when(F.col("event") == "VaultTagged", F.lower("vault")).alias("key"),
        F.when(F.col("event") == "NewGovernance", F.col("governance")).when(F.col("event") == "NewRelease", F.col("template"))
        .when(F.col("event") == "VaultTagged", F.col("tag")).alias("value"),
        "block", "log_index",
    ).filter(F.col("kind").isNotNull() & F.col("key").isNotNull())
    return rows.groupBy("kind", "key").agg(F.max_by(F.struct("value", "block"), _pos()).alias("w")).select(
        "kind", "key", "w.value", "w.block"
    )


def strategy_actions(strategy_events: DataFrame) -> DataFrame:
    """One row per strategy touched by an event: ``vault, strategy, block, log_index, sub, activate``."""
    e = strategy_events
    acts = F.when(F.col("event") == "StrategyAdded", F.array(F.struct(F.col("strategy").alias("s"), F.lit(0).alias("sub"),
                                                                       F.lit(True).alias("on")))) \
        .when(F.col("event") == "StrategyRevoked", F.array(F.struct(F.col("strategy").alias("s"), F.lit(0).alias("sub"),
                                                                     F.lit(False).alias("on")))) \
        .when(F.col("event") == "StrategyMigrated", F.array(
            F.struct(F.col("old_strategy").alias("s"), F.lit(0).alias("sub"), F.lit(False).alias("on")),
            F.struct(F.col("new_strategy").alias("s"), F.lit(1).alias("sub"), F.lit(True).alias("on"))))
    return e.select("vault", "block", "log_index", F.explode(F.coalesce(acts, F.array())).alias("a")).select(
        "vault", F.col("a.s").alias("strategy"), "block", "log_index", F.col("a.sub").alias("sub"),
        F.col("a.on").alias("activate"),
    ).filter(F.col("strategy").isNotNull())


def strategy_lifecycle(strategy_events: DataFrame, as_of: int | None = None) -> DataFrame:
    """Each vault's strategies: active after the last event, ever revoked, first and last event block."""
    acts = strategy_actions(_upto(strategy_events, as_of))
    return acts.groupBy("vault", "strategy").agg(
        F.max_by("activate", F.struct("block", "log_index", "sub")).alias("active"),
        F.bool_or(~F.col("activate")).alias("revoked"),
        F.min("block").alias("first_block"),
        F.max("block").alias("last_block"),
    )


def harvest_history(harvests: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Per v2 vault, the ordered harvest blocks of its active strategies, count, last and third."""
    active = lifecycle.filter(F.col("active")).select("vault", "strategy")
    h = harvests.join(active, ["vault", "strategy"], "left_semi")
    per = h.groupBy("vault").agg(
        F.array_sort(F.collect_list("block")).alias("harvest_blocks"),
        F.count(F.lit(1)).cast("int").alias("harvest_count"),
        F.max("block").alias("last_harvest"),
    )
    return per.select("vault", "harvest_blocks", "harvest_count", "last_harvest",
                      F.try_element_at("harvest_blocks", F.lit(3)).alias("inception_block"))


def backfill_versions(vaults: DataFrame, registry_events: DataFrame) -> DataFrame:
    """Fill null API versions of v2 vaults from their latest registry event; known ones stay."""
    latest = registry_events.filter(F.col("event").isin(VAULT_EVENTS) & F.col("vault").isNotNull()).groupBy(
        "vault").agg(F.max_by("api_version", _pos()).alias("reg_version"), F.lit(True).alias("_seen"))
    v = vaults.select("vault", "product", "api_version").join(latest, "vault", "left")
    stored = F.col("api_version").isNotNull()
    is_v2 = F.col("product") == "v2"
    version = F.when(stored, F.col("api_version")).when(is_v2 & F.col("_seen"), F.col("reg_version")) \
        .when(is_v2, F.lit("None"))
    source = F.when(stored, "stored").when(is_v2 & F.col("_seen"), "registry").when(is_v2, "none")
    return v.select("vault", version.alias("api_version"), source.alias("source"))


def label_transactions(chain_txs: DataFrame) -> DataFrame:
    """Function names for unlabelled transactions from the names known for their selector.

    The known name of a selector is its most frequent non-empty label (ties:
    the smallest name).  A transaction without selector is a fallback call
    (``''``); a selector with no known name stays null.
    """
    tx = chain_txs.select("tx_hash", F.lower(F.trim("selector")).alias("selector"), "function_name")
    counts = tx.filter(F.col("selector").isNotNull() & (F.col("function_name") != "")).groupBy(
        "selector", "function_name").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("selector").agg(F.max("n").alias("n"))
    best = counts.join(top, ["selector", "n"]).groupBy("selector").agg(F.min("function_name").alias("known"))
    todo = tx.filter(F.col("function_name").isNull()).join(best, "selector", "left")
    return todo.select("tx_hash", "selector",
                       F.when(F.col("selector").isNull(), F.lit("")).otherwise(F.col("known")).alias("function_name"))
