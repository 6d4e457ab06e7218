"""Ingest jobs: landed pages to raw rows, capped scans and log merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.markets import CARS
from listingscope.sources import feed
from listingscope.sources.tables import manifests, sightings, table_path


def ingest_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened raw rows of every landed page of both markets."""
    return feed.flattened_feed(feed.read_pages(spark, table_path(data_dir, "feed_pages")))


def capped_crawl_scan(spark: SparkSession, data_dir: str, market: str = "cars", crawl_id: int | None = None,
                      max_items: int = 150) -> DataFrame:
    """Raw rows of one crawl capped in whole pages, as a partial download gives.

    The crawl defaults to the market's latest landed crawl.
    """
    pages = feed.read_pages(spark, table_path(data_dir, "feed_pages")).where(F.col("market") == market)
    if crawl_id is None:
        crawl_id = pages.agg(F.max("crawl_id").alias("c")).first()["c"]
    one = pages.where(F.col("crawl_id") == F.lit(crawl_id).cast("bigint"))
    return feed.flatten_items(feed.latest_reads(feed.cap_pages(one, max_items)))


def merge_crawls(log: DataFrame, feed_rows: DataFrame, finished: DataFrame) -> DataFrame:
    """Replace whole crawls of a log with the feed's rows of finished crawls.

    ``finished`` lists finished crawl ids.  Only feed crawls among them are
    taken; the log's rows of those crawls are dropped, all others kept as
    they are.  Running it again gives the same log.  The crawl-id sets are
    one row per crawl, so they are broadcast.
    """
    cols = log.columns
    incoming = feed_rows.join(F.broadcast(finished.select("crawl_id").distinct()), "crawl_id", "left_semi")
    replaced = incoming.select("crawl_id").distinct()
    kept = log.join(F.broadcast(replaced), "crawl_id", "left_anti")
    return kept.select(*cols).unionByName(incoming.select(*cols))


def crawl_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The car crawl log with every finished feed crawl merged in."""
    rows = ingest_feed_pages(spark, data_dir).where(F.col("market") == CARS.name)
    return merge_crawls(sightings(spark, data_dir, CARS), rows, manifests(spark, data_dir, CARS.name))
