"""Reading the stored tables of a data folder.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Readers return
lazy DataFrames, so filters and column selections reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.markets import MarketSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a named table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def sightings(spark: SparkSession, root: str, market: MarketSpec) -> DataFrame:
    """The raw crawl log of one market."""
    return read_table(spark, root, market.sightings_table)


def stored_snapshot(spark: SparkSession, root: str, market: MarketSpec) -> DataFrame:
    """The stored version history of one market, repeated rows counted once."""
    return read_table(spark, root, market.snapshot_table).dropDuplicates(["scd_id"])


def manifests(spark: SparkSession, root: str, market: str | None = None) -> DataFrame:
    """Finished-crawl manifests, repeats counted once, optionally for one market."""
    m = read_table(spark, root, "crawl_manifests")
    if market is not None:
        m = m.where(F.col("market") == market)
    return m.dropDuplicates(["crawl_id"])


def rows_of_crawls(log: DataFrame, crawl_ids: Iterable[int]) -> DataFrame:
    """The rows of the given crawls.

    The ids are literals, so the Parquet scan skips row groups outside their
    range, and a log partitioned by crawl reads only their folders.
    """
    return log.where(F.col("crawl_id").isin(list(crawl_ids)))


def latest_crawl_id(log: DataFrame) -> int | None:
    """The greatest crawl id of a log (one scalar reaches the driver)."""
    row = log.agg(F.max("crawl_id").alias("c")).first()
    return None if row is None else row["c"]


def crawl_rows(log: DataFrame, crawl_id: int | None = None) -> DataFrame:
    """The rows of one crawl; the latest crawl when none is named.

    The crawl id is resolved to a literal first, so the equality reaches the
    Parquet scan as a pushed filter (and prunes partitions of a log
    partitioned by crawl).
    """
    c = latest_crawl_id(log) if crawl_id is None else crawl_id
    if c is None:
        return log.limit(0)
    return log.where(F.col("crawl_id") == F.lit(c).cast("bigint"))
