"""Keep a market's version history current as crawl manifests arrive.

Each new manifest names a finished crawl, which is then read whole from the
log as a batch (never a partial crawl from a file stream).  New crawls later
than everything applied are applied together in one pass to the open
versions only; a manifest for a crawl older than one already applied makes
the job rebuild the history from the stored base, in one pass, as a new
generation of the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.markets import CARS, MarketSpec
from listingscope.plans.history import apply_finished
from listingscope.session import work_dir
from listingscope.sources.store import SnapshotStore
from listingscope.sources.tables import stored_snapshot, table_path
from listingscope.streaming.common import manifest_stream, run_until_caught_up


def history_batch_handler(spark: SparkSession, data_dir: str, market: MarketSpec, store: SnapshotStore):
    """The ``foreachBatch`` function applying a micro-batch of manifests."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = (batch.where(F.col("market") == market.name).select("crawl_id", "crawl_ts")
                     .dropDuplicates(["crawl_id"]).collect())
        apply_finished(spark, data_dir, market, store, [(r["crawl_id"], r["crawl_ts"]) for r in rows])

    return handle


def keep_history_current(spark: SparkSession, data_dir: str, market: MarketSpec = CARS,
                         store_root: str | None = None, checkpoint: str | None = None,
                         manifests_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the manifest stream until caught up; return the published history."""
    root = store_root or work_dir(spark, f"{market.name}-history-stream")
    store = SnapshotStore(spark, root, market.snapshot_schema())
    stream = manifest_stream(spark, manifests_path or table_path(data_dir, "crawl_manifests"), files_per_batch)
    run_until_caught_up(stream, history_batch_handler(spark, data_dir, market, store),
                        checkpoint or f"{root}/_checkpoint")
    if store.last_commit() is None:
        store.publish_full(stored_snapshot(spark, data_dir, market), [])
    return store.snapshot()


def incremental_history_stream(spark: SparkSession, data_dir: str, store_root: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Car history kept current from the manifest stream; give ``store_root`` to resume an earlier run."""
    return keep_history_current(spark, data_dir, CARS, store_root, checkpoint)
