"""Jobs share one history store, which grows by missing crawls only."""

import datetime as dt
import os

from pyspark.sql import functions as F

from listingscope.markets import CARS
from listingscope.operators import prices as PR
from listingscope.plans import history, prices, quality
from listingscope.session import checkpoint_root
from listingscope.sources.tables import read_table
from tests.helpers import spark_rows


def _files(spark):
    root = f"{checkpoint_root(spark).removeprefix('file:')}/listingscope/history"
    return {os.path.join(at, n) for at, _, names in os.walk(root) for n in names if not n.endswith(".crc")}


def test_a_history_is_written_once_and_grows_by_new_crawls(spark, small_dir, tmp_path):
    for name in ("car_snapshot", "car_sightings"):
        read_table(spark, small_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    finished = read_table(spark, small_dir, "crawl_manifests").where("market = 'cars'").dropDuplicates(["crawl_id"])
    landed = read_table(spark, small_dir, "car_sightings").select("crawl_id").distinct()
    crawls = [r["crawl_id"] for r in finished.join(landed, "crawl_id", "left_semi").orderBy("crawl_ts").collect()][:9]

    def arrive(ids):
        finished.where(F.col("crawl_id").isin(ids)).write.mode("append").parquet(f"{tmp_path}/crawl_manifests.parquet")
        before = _files(spark)
        found = history.shared_history(spark, str(tmp_path), CARS)
        assert spark_rows(found) == spark_rows(history.backfilled(spark, str(tmp_path), CARS))
        assert before <= _files(spark)  # nothing is rewritten or removed
        return found, len(_files(spark) - before)

    first, _ = arrive(crawls[:4])
    rows = spark_rows(first)
    assert arrive(crawls[:1])[1] == 0  # a repeated manifest: no new files
    assert arrive(crawls[4:6] + crawls[7:])[1] > 0
    arrive(crawls[6:7])  # a late crawl
    assert spark_rows(first) == rows  # results handed out earlier stay readable


HISTORY = """
    select * from values
      ('a', 'a1', 10.0, timestamp_ntz'2024-01-01 08:00:00', timestamp_ntz'2024-01-03 08:00:00'),
      ('a', 'a2', 12.0, timestamp_ntz'2024-01-03 08:00:00', timestamp_ntz'2040-01-01 00:00:00'),
      ('b', 'b1', 20.0, timestamp_ntz'2024-01-02 08:00:00', timestamp_ntz'2040-01-01 00:00:00')
    as t(id, scd_id, price, valid_from, valid_to)"""


def test_daily_prices_of_some_listings_and_days(spark):
    """'a' was created first and 'b' last, so the bounds of the market come from both."""
    versions = spark.sql(HISTORY).withColumn(
        "creation_date", F.when(F.col("id") == "a", F.lit("2024-01-01")).otherwise(F.lit("2024-01-04")).cast("timestamp_ntz"))
    only_a = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    day = lambda n: dt.date(2024, 1, n)

    def got(**narrowed):
        daily = PR.daily_prices(versions, day(9), **narrowed)
        return sorted((r["date_key"], r["id"], r["price"]) for r in daily.collect())

    a = [(day(1), "a", 10.0), (day(2), "a", 10.0), (day(3), "a", 12.0), (day(4), "a", 12.0)]
    assert got(wanted=only_a) == a
    assert got() == sorted([*a, (day(2), "b", 20.0), (day(3), "b", 20.0), (day(4), "b", 20.0)])
    assert got(days=6) == [(day(4), "a", 12.0), (day(4), "b", 20.0)]
    assert got(days=5) == []


def test_price_series_of_requested_listings(spark, small_dir):
    """The narrowed plan gives what expanding the whole market and then joining gives."""
    asked = read_table(spark, small_dir, "detail_requests").where("market = 'cars'")
    daily = prices.daily_car_prices(spark, small_dir)
    want = asked.join(daily, asked["listing_id"] == daily["id"]).select("request_id", "date_key", "scd_id", "price")
    cars = asked.select("request_id")
    got = prices.price_over_time(spark, small_dir).join(cars, "request_id", "left_semi")
    assert spark_rows(got) == spark_rows(want) != []


def test_failing_sightings_are_set_aside_whole(spark, small_dir, tmp_path):
    """The test itself takes away some prices and links."""
    read_table(spark, small_dir, "car_sightings") \
        .withColumn("price_amount", F.when(F.col("position") % 5 > 0, F.col("price_amount"))) \
        .withColumn("url", F.when(F.col("position") % 10 > 0, F.col("url"))).write.parquet(f"{tmp_path}/car_sightings.parquet")
    log = read_table(spark, str(tmp_path), "car_sightings")
    failures = quality.validate_sightings(spark, str(tmp_path), f"{tmp_path}/bad")
    bad, good = spark.read.parquet(f"{tmp_path}/bad"), quality.valid_sightings(spark, str(tmp_path))
    assert bad.drop("reasons").exceptAll(log).isEmpty() and good.columns == log.columns
    assert bad.count() + good.count() == log.count() and 0 < bad.count() < failures.count()
