"""Land result pages as they arrive, flattened into the raw log exactly once.

Rows are only ever added, in parts partitioned by market and crawl.  Beside
them every page read is recorded, also one without items, and the landed log is
the rows of each page's latest read.  So a page read again replaces the earlier
read, an older read arriving late changes nothing, and no batch reads or
rewrites rows that landed before.  A replayed batch adds the same reads once
more, and of equal reads one counts.

Layout::

    rows/part=<N>/market=<M>/crawl_id=<C>/   flattened items of a batch
    reads/part=<N>/                          its page reads, written last
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingscope.session import work_dir
from listingscope.sources import feed
from listingscope.sources.store import HadoopFiles
from listingscope.sources.tables import table_path
from listingscope.streaming.common import run_until_caught_up, table_stream


ROW_COLUMNS = [*feed.PAGE_COLUMNS, *(name for name, _ in feed.RAW_ITEM_COLUMNS)]


def feed_batch_handler(spark: SparkSession, out: str):
    files = HadoopFiles(spark, out)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        landed = [int(n.split("=")[1]) for n in files.list_names(f"{out}/reads") if n.startswith("part=")]
        part = max(landed, default=-1) + 1
        pages = feed.latest_reads(batch)
        feed.flatten_items(pages).write.mode("overwrite").partitionBy("market", "crawl_id") \
            .parquet(f"{out}/rows/part={part}")
        pages.select(*feed.PAGE_KEY, "fetched_at").write.mode("overwrite").parquet(f"{out}/reads/part={part}")

    return handle


def landed_rows(spark: SparkSession, out: str) -> DataFrame:
    """The landed raw log: the rows of the latest read of every page."""
    schema = feed.flatten_items(spark.createDataFrame([], feed.page_schema())).schema
    if not HadoopFiles(spark, out).exists(f"{out}/reads"):
        return spark.createDataFrame([], schema)
    reads = spark.read.parquet(f"{out}/reads")
    latest = reads.groupBy(*feed.PAGE_KEY).agg(F.max(F.struct("fetched_at", "part"))["part"].alias("part"))
    rows = spark.read.schema(T.StructType([*schema, T.StructField("part", T.IntegerType())])).parquet(f"{out}/rows")
    return rows.join(latest, [*feed.PAGE_KEY, "part"], "left_semi").select(*ROW_COLUMNS)


def land_feed_stream(spark: SparkSession, pages_path: str, out: str | None = None,
                     checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the page stream until caught up; return the landed raw rows."""
    out = out or work_dir(spark, "feed-landing")
    stream = table_stream(spark, pages_path, feed.page_schema(), files_per_batch)
    run_until_caught_up(stream, feed_batch_handler(spark, out),
                        checkpoint or f"{out}_checkpoint")
    return landed_rows(spark, out)


def streaming_feed_ingest(spark: SparkSession, data_dir: str, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Raw rows landed from the stream of result pages; give ``out`` to resume an earlier run."""
    return land_feed_stream(spark, table_path(data_dir, "feed_pages"), out, checkpoint)
