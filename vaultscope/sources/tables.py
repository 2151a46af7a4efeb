"""Declared schemas of the landed ledger tables and a reader for one table root.

Every table is read with its declared schema, so Parquet files with extra or
reordered columns load the same way and no job depends on schema inference.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultscope.functions.addresses import lower_addr

AMOUNT = "decimal(38,0)"

SCHEMAS: dict[str, str] = {
    "blocks": "block bigint, ts timestamp, block_hash string",
    "chain_txs": "tx_hash string, block bigint, tx_index int, sender string, selector string, function_name string",
    "token_transfers": (
        "block bigint, log_index int, tx_hash string, token string, sender string, receiver string, "
        f"value {AMOUNT}, observed_at timestamp"
    ),
    "state_reads": f"contract string, field string, arg string, block bigint, value {AMOUNT}",
    "harvest_reports": (
        "block bigint, log_index int, tx_hash string, vault string, strategy string, "
        f"profit {AMOUNT}, loss {AMOUNT}, debt_payment {AMOUNT}, debt_outstanding {AMOUNT}"
    ),
    "strategy_events": (
        "block bigint, log_index int, vault string, event string, strategy string, "
        "old_strategy string, new_strategy string"
    ),
    "vault_metrics": "metric string, labels map<string,string>, ts timestamp, value double",
    "vaults": (
        "vault string, product string, name string, token string, price_token string, decimals int, "
        "api_version string, created bigint, rewards string"
    ),
    "tokens": "token string, symbol string, name string, decimals int, kind string, underlying string, feed string",
    "wrappers": "partner string, name string, treasury string, vault string, wrapper string",
    "registry_events": (
        "block bigint, log_index int, registry string, event string, vault string, token string, "
        "api_version string, template string, governance string, tag string"
    ),
    "position_reads": f"contract string, field string, arg string, block bigint, value {AMOUNT}",
    "contract_roles": "contract string, role string, target string, tokens array<string>, block bigint",
    "exit_transfers": (
        "block bigint, log_index int, tx_hash string, tx_sender string, token string, sender string, "
        f"receiver string, value {AMOUNT}, sender_is_contract boolean"
    ),
    "harvest_receipts": (
        "tx_hash string, block bigint, ts timestamp, function_name string, vault string, api_version string, "
        f"decimals int, rewards string, price_per_share {AMOUNT}, performance_bps int, management_bps int, "
        f"reports array<struct<log_index:int,strategy:string,profit:{AMOUNT},loss:{AMOUNT},debt_payment:{AMOUNT},"
        f"credit:{AMOUNT},debt_before:{AMOUNT},debt_after:{AMOUNT},delegated_before:{AMOUNT},delegated_after:{AMOUNT},"
        "last_report:bigint,strategist_bps:int>>, "
        f"transfers array<struct<log_index:int,sender:string,receiver:string,shares:{AMOUNT}>>"
    ),
    "refund_campaigns": (
        "campaign string, vaults array<string>, fee_token string, payers array<string>, collector string, "
        "from_block bigint, to_block bigint, excluded array<string>"
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def clean_strategy_events(raw: DataFrame) -> DataFrame:
    """Strategy events with addresses in one spelling."""
    return raw.select(
        "block", "log_index", lower_addr("vault").alias("vault"), "event",
        lower_addr("strategy").alias("strategy"), lower_addr("old_strategy").alias("old_strategy"),
        lower_addr("new_strategy").alias("new_strategy"),
    )


def clean_registry_events(raw: DataFrame) -> DataFrame:
    """Registry events with addresses in one spelling."""
    return raw.select(
        "block", "log_index", lower_addr("registry").alias("registry"), "event",
        lower_addr("vault").alias("vault"), lower_addr("token").alias("token"), "api_version",
        lower_addr("template").alias("template"), lower_addr("governance").alias("governance"), "tag",
    )


class Ledger:
    """The landed tables under one root folder, raw and with addresses in one spelling.

    Raw tables are ``ledger.raw(name)``.  The cleaned dimension and fact views
    lower-case every address column; facts that may hold redelivered rows are
    deduplicated by their natural key.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def blocks(self) -> DataFrame:
        return self.raw("blocks").select("block", "ts")

    @cached_property
    def vaults(self) -> DataFrame:
        return self.raw("vaults").select(
            lower_addr("vault").alias("vault"), "product", "name", lower_addr("token").alias("token"),
            lower_addr("price_token").alias("price_token"), "decimals", "api_version", "created",
            lower_addr("rewards").alias("rewards"),
        )

    @cached_property
    def tokens(self) -> DataFrame:
        return self.raw("tokens").select(
            lower_addr("token").alias("token"), "symbol", "name", "decimals", "kind",
            lower_addr("underlying").alias("underlying"), lower_addr("feed").alias("feed"),
        )

    @cached_property
    def wrappers(self) -> DataFrame:
        return self.raw("wrappers").select(
            "partner", "name", lower_addr("treasury").alias("treasury"), lower_addr("vault").alias("vault"),
            lower_addr("wrapper").alias("wrapper"),
        ).dropDuplicates(["vault", "wrapper", "partner"])

    @cached_property
    def state(self) -> DataFrame:
        """State change log with one row per (contract, field, arg, block)."""
        return self._reads("state_reads")

    @cached_property
    def positions(self) -> DataFrame:
        """More contract reads in the same form: reward programmes, pools, v1 strategies and escrows."""
        return self._reads("position_reads")

    def _reads(self, name: str) -> DataFrame:
        s = self.raw(name).select(
            lower_addr("contract").alias("contract"), "field", lower_addr("arg").alias("arg"), "block", "value"
        )
        return s.groupBy("contract", "field", "arg", "block").agg(F.max("value").alias("value"))

    @cached_property
    def roles(self) -> DataFrame:
        """What further contracts belong to, one row per contract."""
        return self.raw("contract_roles").select(
            lower_addr("contract").alias("contract"), "role", lower_addr("target").alias("target"),
            F.transform("tokens", lower_addr).alias("tokens"), "block",
        )

    @cached_property
    def exits(self) -> DataFrame:
        """Share burns and fees of retired vaults, one row per (block, log_index)."""
        e = self.raw("exit_transfers")
        addresses = [lower_addr(c).alias(c) for c in ("tx_hash", "tx_sender", "token", "sender", "receiver")]
        return e.select("block", "log_index", *addresses, "value", "sender_is_contract").dropDuplicates(
            ["block", "log_index"])

    @cached_property
    def transactions(self) -> DataFrame:
        return self.raw("chain_txs").select(
            F.lower("tx_hash").alias("tx_hash"), "block", "tx_index", lower_addr("sender").alias("sender"),
            F.lower("selector").alias("selector"), "function_name",
        )

    @cached_property
    def harvests(self) -> DataFrame:
        """Harvest reports, one row per (block, log_index)."""
        h = self.raw("harvest_reports").select(
            "block", "log_index", F.lower("tx_hash").alias("tx_hash"), lower_addr("vault").alias("vault"),
            lower_addr("strategy").alias("strategy"), "profit", "loss", "debt_payment", "debt_outstanding",
        )
        return h.dropDuplicates(["block", "log_index"])

    @cached_property
    def strategy_events(self) -> DataFrame:
        return clean_strategy_events(self.raw("strategy_events")).dropDuplicates(["block", "log_index"])

    @cached_property
    def registry_events(self) -> DataFrame:
        return clean_registry_events(self.raw("registry_events")).dropDuplicates(["block", "log_index"])

    @cached_property
    def metrics(self) -> DataFrame:
        return self.raw("vault_metrics")

    @cached_property
    def transfers(self) -> DataFrame:
        """Clean transfers: one row per log, addresses lower case (see ``ingest_transfers``)."""
        from vaultscope.operators.transfers import clean_transfers

        return clean_transfers(self.raw("token_transfers"))

    @cached_property
    def movements(self) -> DataFrame:
        """The clean transfers without their transaction hashes, which make up much of what is shuffled."""
        from vaultscope.operators.transfers import clean_transfers

        return clean_transfers(self.raw("token_transfers").drop("tx_hash"))
