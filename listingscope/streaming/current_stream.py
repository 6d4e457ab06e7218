"""Keep the published current listings equal to the latest finished crawl.

When a manifest names a crawl later than any published one, and the crawl
landed rows, its current listings are written to a new folder; the state
file then points readers at it (an atomic switch).  Older or repeated
manifests change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.markets import CARS, MarketSpec
from listingscope.operators.listings import current_listings
from listingscope.session import work_dir
from listingscope.sources.tables import sightings, table_path
from listingscope.streaming.common import JobState, manifest_stream, run_until_caught_up


def current_batch_handler(spark: SparkSession, data_dir: str, market: MarketSpec, root: str):
    state = JobState(spark, root)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        st = state.load({"crawl_id": None, "crawl_ts": None, "path": None})
        rows = (batch.where(F.col("market") == market.name).select("crawl_id", "crawl_ts")
                     .dropDuplicates(["crawl_id"]).orderBy(F.col("crawl_ts").desc()).collect())
        log = sightings(spark, data_dir, market)
        for r in rows:
            if st["crawl_ts"] is not None and str(r["crawl_ts"]) <= st["crawl_ts"]:
                return
            crawl = log.where(F.col("crawl_id") == F.lit(r["crawl_id"]).cast("bigint"))
            if crawl.limit(1).count() == 0:
                continue
            path = f"{root}/crawl_id={r['crawl_id']}"
            current_listings(crawl, market).write.mode("overwrite").parquet(path)
            state.save({"crawl_id": r["crawl_id"], "crawl_ts": str(r["crawl_ts"]), "path": path})
            return

    return handle


def keep_current_listings(spark: SparkSession, data_dir: str, market: MarketSpec = CARS,
                          root: str | None = None, checkpoint: str | None = None,
                          manifests_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the manifest stream until caught up; return the published listings."""
    root = root or work_dir(spark, f"{market.name}-current")
    stream = manifest_stream(spark, manifests_path or table_path(data_dir, "crawl_manifests"), files_per_batch)
    run_until_caught_up(stream, current_batch_handler(spark, data_dir, market, root),
                        checkpoint or f"{root}/_checkpoint")
    st = JobState(spark, root).load({"path": None})
    if st["path"] is None:
        return current_listings(sightings(spark, data_dir, market).limit(0), market)
    return spark.read.parquet(st["path"]).select(*market.current_columns)


def streaming_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current car listings kept equal to the latest finished crawl."""
    return keep_current_listings(spark, data_dir, CARS)
