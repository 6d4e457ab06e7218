"""Daily price jobs and the questions answered from them.

Versions come from the market's shared history (stored snapshot plus every
later finished crawl), which all jobs read from one store and which is only
written when crawls are missing in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.functions.calendar import calendar_dimension as _calendar
from listingscope.markets import CARS, MOTORCYCLES, MarketSpec, market_spec
from listingscope.operators import history as H
from listingscope.operators import prices as PR
from listingscope.operators import search as S
from listingscope.operators import reposts
from listingscope.plans.history import shared_history
from listingscope.plans.listings import current_by_market
from listingscope.sources.tables import read_table, sightings


def default_as_of(spark: SparkSession, data_dir: str, market: MarketSpec):
    """The date of the market's latest crawl."""
    return sightings(spark, data_dir, market).agg(F.to_date(F.max("crawl_ts")).alias("d")).first()["d"]


def rebuilt_history(spark: SparkSession, data_dir: str, market: MarketSpec) -> DataFrame:
    """Cleaned versions of the market's shared history."""
    return H.clean_history(shared_history(spark, data_dir, market), market)


def daily_prices_for(spark: SparkSession, data_dir: str, market: MarketSpec | str, as_of=None,
                     carry: tuple[str, ...] = (), wanted: DataFrame | None = None,
                     days: int | None = None) -> DataFrame:
    m = market_spec(market)
    as_of = default_as_of(spark, data_dir, m) if as_of is None else as_of
    return PR.daily_prices(rebuilt_history(spark, data_dir, m), as_of, carry, wanted, days)


def daily_car_prices(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """End-of-day price of every live car listing for each day of the trailing year."""
    return daily_prices_for(spark, data_dir, CARS, as_of)


def daily_motorcycle_prices(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """End-of-day price of every live motorcycle listing for each day of the trailing year."""
    return daily_prices_for(spark, data_dir, MOTORCYCLES, as_of)


def calendar_dimension(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The calendar of the trailing year up to the car log's latest crawl date."""
    as_of = default_as_of(spark, data_dir, CARS) if as_of is None else as_of
    return _calendar(spark, as_of)


def creation_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest creation date per market over the kept versions."""
    rows = []
    for m in (CARS, MOTORCYCLES):
        kept = PR.last_version_of_day(rebuilt_history(spark, data_dir, m))
        lo, hi = PR.creation_bounds(kept)
        rows.append((m.name, lo, hi))
    return spark.createDataFrame(rows, "market string, min_creation date, max_creation date")


def _daily_of(spark: SparkSession, data_dir: str, wanted: DataFrame) -> DataFrame:
    """Daily prices of the wanted listings (market, id) only."""
    parts = [daily_prices_for(spark, data_dir, m, wanted=wanted.where(F.col("market") == m.name).select("id"))
             .withColumn("market", F.lit(m.name)) for m in (CARS, MOTORCYCLES)]
    return parts[0].unionByName(parts[1])


def price_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price series of every requested listing, in date order."""
    req = read_table(spark, data_dir, "detail_requests").where(F.col("listing_id").isNotNull())
    daily = _daily_of(spark, data_dir, req.select("market", F.col("listing_id").alias("id")))
    j = req.join(daily, (req["market"] == daily["market"]) & (req["listing_id"] == daily["id"]))
    return j.select("request_id", "date_key", "scd_id", "price").orderBy("request_id", "date_key", "scd_id")


def listing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Details card of each requested current listing: facts, first images, price history.

    Price histories are expanded only for requested listings, and every
    request is answered by one plan.
    """
    req = read_table(spark, data_dir, "detail_requests")
    facts = S.requested_listings(req, current_by_market(spark, data_dir),
                                 ["id", "title", "km", "price", "year", "fuel_type", "main_province", "resources"])
    asked = req.select("market", F.col("listing_id").alias("id"))
    series = (_daily_of(spark, data_dir, asked).groupBy("market", "id")
                   .agg(F.array_sort(F.collect_list(F.struct("date_key", "scd_id", "price"))).alias("_s")))
    series = series.select(F.col("market").alias("_sm"), F.col("id").alias("_sid"),
                           F.transform("_s", lambda x: F.struct(x["date_key"].alias("date_key"),
                                                                x["price"].alias("price"))).alias("price_history"))
    j = facts.join(series, (facts["_market"] == series["_sm"]) & (facts["id"] == series["_sid"]), "left")
    empty_hist = F.array().cast("array<struct<date_key:date,price:double>>")
    return j.select(
        "request_id", "id", "title", "km", "price", "year", "fuel_type", "main_province",
        F.coalesce(F.transform(F.slice("resources", 1, 5), lambda r: r["url"]),
                   F.array().cast("array<string>")).alias("images"),
        F.coalesce("price_history", empty_hist).alias("price_history"))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change of a car listing between consecutive versions."""
    return PR.price_change_events(rebuilt_history(spark, data_dir, CARS))


def listing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per car listing over its whole rebuilt history."""
    return PR.listing_lifecycle(shared_history(spark, data_dir, CARS))


def market_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: live car listings and their price level."""
    return PR.daily_summary(daily_car_prices(spark, data_dir))


def monthly_price_by_fuel(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Average daily car price per calendar month and fuel type.

    The fuel type travels with each version onto its days (it is a column of
    the version the day belongs to), and the calendar -- at most 367 rows --
    is broadcast to give each day its month.
    """
    as_of = default_as_of(spark, data_dir, CARS) if as_of is None else as_of
    daily = daily_prices_for(spark, data_dir, CARS, as_of, carry=("fuel_type",))
    cal = _calendar(spark, as_of).select("date_key", "month_key")
    j = daily.join(F.broadcast(cal), "date_key")
    return j.groupBy("month_key", "fuel_type").agg(
        F.count(F.lit(1)).alias("listing_days"),
        F.countDistinct("id").alias("listings"),
        F.avg("price").alias("avg_price"))


def approx_listings_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct live car listings per day (HyperLogLog++, mergeable partials)."""
    return daily_car_prices(spark, data_dir).groupBy("date_key").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_listings"))


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price index of each market that a changing mix of listings does not move."""
    cars, motorcycles = (daily_prices_for(spark, data_dir, m).withColumn("market", F.lit(m.name)) for m in (CARS, MOTORCYCLES))
    return PR.price_index(cars.unionByName(motorcycles))


def viewed_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listing opened for details, the price it had at that moment and its price now."""
    columns = ["id", "scd_id", "valid_from", "valid_to", "price_amount"]
    cars, motorcycles = (shared_history(spark, data_dir, m).select(F.lit(m.name).alias("market"), *columns)
                         for m in (CARS, MOTORCYCLES))
    return PR.prices_when_viewed(read_table(spark, data_dir, "detail_requests"), cars.unionByName(motorcycles))


def reposted_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with the vehicle it belongs to, also where that was advertised before under other ids."""
    columns = ["id", "scd_id", "valid_from", "valid_to", "title", "year", "km", "price_amount"]
    cars, motorcycles = (shared_history(spark, data_dir, m).select(F.lit(m.name).alias("market"), *columns)
                         for m in (CARS, MOTORCYCLES))
    return reposts.reposted_vehicles(cars.unionByName(motorcycles))
