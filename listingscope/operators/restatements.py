"""Prices shown after a nightly refresh that a late crawl later proved wrong.

What a history shows at midnight follows from the crawls applied before it: a listing
is live if the last of them has it, at the price it has there.  Only a listing that was
stored with several open versions can outlive an absence: each absence closes one.
So two histories are compared from their last crawls, and neither has to be rebuilt.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingscope.markets import MarketSpec
from listingscope.operators.history import rank_open_versions, tracked_per_crawl
from listingscope.sources.tables import rows_of_crawls

SCHEMA = ("run_at timestamp_ntz, id string, known_live boolean, known_price double, "
          "final_live boolean, final_price double")
Crawl = tuple[int, datetime, datetime]


def unsure_nights(crawls: list[Crawl]) -> list[datetime]:
    """The midnights after a crawl at which its manifest had not arrived yet."""
    nights = set()
    for _, taken, finished in crawls:
        night = datetime(taken.year, taken.month, taken.day) + timedelta(days=1)
        while night < finished:
            nights.add(night)
            night += timedelta(days=1)
    return sorted(nights)


def restated_prices(log: DataFrame, snapshot: DataFrame, crawls: list[Crawl], market: MarketSpec) -> DataFrame:
    """Listings whose state or price at a midnight differs between the crawls known then and those known now.

    ``crawls`` lists the finished crawls of the log that are later than the stored
    ``snapshot``, as (crawl_id, crawl_ts, finished_at).  Returns run_at, id, and
    whether the listing was live and its price, as known then and finally.
    """
    spark = log.sparkSession
    ordered = sorted(crawls, key=lambda c: (c[1], c[0]))
    views = [(night, known, [c for c, taken, finished in ordered if taken < night and (finished <= night or not known)])
             for night in unsure_nights(crawls) for known in (True, False)]
    if not views:
        return spark.createDataFrame([], SCHEMA)
    small = lambda rows, schema: F.broadcast(spark.createDataFrame(rows, schema))

    last = [(night, known, applied[-1]) for night, known, applied in views if applied]
    prices = tracked_per_crawl(rows_of_crawls(log, {c for *_, c in last}), market).select("crawl_id", "id", "price_amount")
    seen = prices.join(small(last, "run_at timestamp_ntz, known boolean, crawl_id bigint"), "crawl_id") \
        .select("run_at", "known", "id", "price_amount", F.lit(1).alias("seen"))

    # versions below the compared one come to light one absence at a time
    stored = rank_open_versions(snapshot).select("id", "_r", "price_amount")
    if all(applied for *_, applied in views):
        stored = stored.where("_r > 1")
    members = [(i, c) for i, (*_, applied) in enumerate(views) for c in applied]
    found = rows_of_crawls(log, {c for _, c in members}).select("crawl_id", "id") \
        .join(stored.where("_r > 1").select("id"), "id", "left_semi").distinct() \
        .join(small(members, "view int, crawl_id bigint"), "crawl_id").groupBy("view", "id").agg(F.count(F.lit(1)).alias("present"))
    sizes = small([(i, night, known, len(applied)) for i, (night, known, applied) in enumerate(views)],
                  "view int, run_at timestamp_ntz, known boolean, applied int")
    absences = F.col("applied") - F.coalesce("present", F.lit(0))
    left = stored.withColumn("view", F.explode(F.sequence(F.lit(0), F.lit(len(views) - 1)))).join(sizes, "view") \
        .join(found, ["view", "id"], "left").where(F.col("_r") == absences + 1) \
        .select("run_at", "known", "id", "price_amount", F.lit(0).alias("seen"))

    def state(known: bool):
        mine = F.col("known") == known
        return F.max_by(F.when(mine, F.struct("price_amount")), F.when(mine, F.col("seen")))

    both = seen.unionByName(left).groupBy("run_at", "id").agg(state(True).alias("then"), state(False).alias("final"))
    return both.where(~F.col("then").eqNullSafe(F.col("final"))).select(
        "run_at", "id", F.col("then").isNotNull().alias("known_live"), F.col("then.price_amount").alias("known_price"),
        F.col("final").isNotNull().alias("final_live"), F.col("final.price_amount").alias("final_price"))
