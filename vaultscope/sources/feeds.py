"""Names and figures that others publish as JSON lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultscope.functions.addresses import lower_addr

ALIASES = "address string, name string, symbol string"
YIELDS = "address string, sevenDay double, thirtyDay double, tvl double"


def read_json_feed(spark: SparkSession, path: str, schema: str = ALIASES, key: str = "address") -> DataFrame:
    """The entries of landed JSON lists, one for each ``key``: the last entry of the last file by name.

    Each file is one list.  Addresses are put in lower case; entries without a key and files that hold no list give no rows.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file"), "value")
    entries = files.select("file", F.posexplode(F.from_json("value", f"array<struct<{schema}>>")).alias("at", "entry"))
    last = entries.filter(F.col(f"entry.{key}").isNotNull()).groupBy(lower_addr(f"entry.{key}").alias("key")).agg(
        F.max_by("entry", F.struct("file", "at")).alias("entry"))
    return last.select(F.col("key").alias(key), *[f"entry.{f}" for f in last.schema["entry"].dataType.names if f != key])


def apply_aliases(rows: DataFrame, aliases: DataFrame, key: str = "token", columns: tuple[str, ...] = ("name", "symbol")) -> DataFrame:
    """``rows`` with the curated value of each column where there is one that is not blank."""
    own = aliases.select(F.col("address").alias(key), *[F.nullif(F.trim(c), F.lit("")).alias(f"_own_{c}") for c in columns])
    both = rows.join(own, key, "left")
    return both.select(*[F.coalesce(f"_own_{c}", c).alias(c) if c in columns else F.col(c) for c in rows.columns])


def external_yields(feed: DataFrame) -> DataFrame:
    """Yields of vaults run elsewhere, as fractions, from the percentages of their own feed.

    The 30-day figure stands for every longer span and for the yield before and after fees.
    """
    month = F.col("thirtyDay") / 100
    return feed.select(F.col("address").alias("vault"), month.alias("gross_apr"), month.alias("net_apy"),
                       (F.col("sevenDay") / 100).alias("week_ago"), month.alias("month_ago"), month.alias("inception"), "tvl")
