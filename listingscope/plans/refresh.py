"""The daily refresh of both markets as one Spark application.

1. Land the result pages: flatten every page (latest read per page) and
   write each market's raw rows partitioned by crawl, replacing only the
   crawls landed, while counting the rows written per market and crawl.
2. Update each market's history with its finished landed crawls, in one
   pass over the open versions, and publish the new snapshot.
3. Rebuild current listings from the latest finished crawl, the daily price
   series and the calendar, each written to the run's output folder.
4. Run the sixteen data checks and write the report.  ``fail_on_check``
   makes the run fail after the report is written when any check fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.functions.calendar import calendar_dimension
from listingscope.markets import CARS, MOTORCYCLES
from listingscope.operators import history as H
from listingscope.operators import prices as PR
from listingscope.operators.listings import current_listings
from listingscope.plans.history import number_crawls, snapshot_max_time
from listingscope.plans.quality import quality_report
from listingscope.session import work_dir
from listingscope.sources import feed
from listingscope.sources.store import SnapshotStore
from listingscope.sources.tables import manifests, read_table, table_path


class DataQualityError(RuntimeError):
    """Raised after the report is written when a data check failed."""


def refresh_datasets(spark: SparkSession, data_dir: str, out: str | None = None,
                     fail_on_check: bool = False) -> DataFrame:
    """Run the refresh and return its data-check report."""
    out = out or work_dir(spark, "refresh")
    pages = feed.read_pages(spark, table_path(data_dir, "feed_pages"))
    flat = feed.flattened_feed(pages)
    finished = manifests(spark, data_dir)
    relations, as_of = {}, {}
    landed_metrics = []
    for m in (CARS, MOTORCYCLES):
        raw_path = f"{out}/raw/{m.name}"
        rows = flat.where(F.col("market") == m.name).select("crawl_id", "crawl_ts", "page", "position",
                                                            "fetched_at", *m.log_columns)
        obs = feed.land_rows(rows, raw_path)
        landed_metrics.append((m.name, obs.get.get("rows", 0)))
        raw = spark.read.schema(rows.schema).parquet(raw_path)  # a market without pages has no files
        raw.createOrReplaceTempView(f"raw_{m.name}")

        # History: the stored snapshot, then every finished landed crawl after it.
        store = SnapshotStore(spark, f"{out}/history/{m.name}", m.snapshot_schema())
        base = read_table(spark, data_dir, m.snapshot_table).dropDuplicates(["scd_id"])
        if store.last_commit() is None:
            store.publish_full(base, [])
        landed_crawls = raw.select("crawl_id").distinct()
        done = dict(store.applied())
        crawls = (finished.where(F.col("market") == m.name).select("crawl_id", "crawl_ts")
                  .join(landed_crawls, "crawl_id", "left_semi")
                  .where(~F.col("crawl_id").isin(list(done)) if done else F.lit(True)))
        todo = [(r["crawl_id"], r["crawl_ts"]) for r in number_crawls(crawls, snapshot_max_time(base)).collect()]
        # A crawl older than one applied before changes what followed: rebuild from the stored snapshot.
        late = bool(todo and done) and min(t for _, t in todo) < max(done.values())
        if todo:
            listed = sorted([*done.items(), *todo] if late else todo, key=lambda x: (x[1], x[0]))
            numbered = number_crawls(spark.createDataFrame(listed, "crawl_id bigint, crawl_ts timestamp_ntz"))
            obs_rows = H.tracked_per_crawl(raw.join(F.broadcast(numbered.select("crawl_id")), "crawl_id",
                                                    "left_semi"), m)
            history = H.backfill(base if late else store.open_versions(), obs_rows, numbered, m)
            (store.publish_full if late else store.publish_step)(history, todo)
        snapshot = store.snapshot()

        # Current listings from the latest finished landed crawl.
        latest = (finished.where(F.col("market") == m.name).join(landed_crawls, "crawl_id", "left_semi")
                  .orderBy(F.col("crawl_ts").desc()).first())
        if latest is not None:
            cur = current_listings(raw.where(F.col("crawl_id") == latest["crawl_id"]), m)
        else:
            cur = current_listings(raw.limit(0), m)
        cur.write.mode("overwrite").parquet(f"{out}/current/{m.name}")
        cur = spark.read.parquet(f"{out}/current/{m.name}")
        cur.createOrReplaceTempView(f"current_{m.name}")

        hist = H.clean_history(snapshot, m)
        day = snapshot_max_time(snapshot)
        as_of[m.name] = None if day is None else day.date()
        daily = PR.daily_prices(hist, as_of[m.name])
        daily.write.mode("overwrite").parquet(f"{out}/daily_prices/{m.name}")
        daily = spark.read.parquet(f"{out}/daily_prices/{m.name}")
        relations[m.name] = (cur, hist, daily)

    cal_day = max(d for d in as_of.values() if d is not None)
    calendar_dimension(spark, cal_day).write.mode("overwrite").parquet(f"{out}/calendar")
    report = quality_report(relations, as_of)
    report.write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    if fail_on_check and report.where(~F.col("passed")).limit(1).count() > 0:
        raise DataQualityError(f"data checks failed; report at {out}/report")
    return report
