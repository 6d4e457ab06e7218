"""Jobs over current listings: each takes a session and a data folder.

A data folder holds the raw logs (``car_sightings``, ``moto_sightings``) and
the request tables as Parquet.  The crawl defaults to the latest one of each
log; ``host`` defaults to the market's configured site host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.functions.cleaning import iso_instant
from listingscope.markets import CARS, MOTORCYCLES, MarketSpec, market_spec
from listingscope.operators import search as S
from listingscope.operators import comparables
from listingscope.operators.activity import SEARCHED, search_activity
from listingscope.operators import price_drivers as drivers
from listingscope.operators.listings import current_listings, latest_per_listing, tracked_values
from listingscope.plans.history import finished_crawls, number_crawls
from listingscope.session import checkpoint_root
from listingscope.sources.tables import crawl_rows, read_table, rows_of_crawls, sightings


def current_for(spark: SparkSession, data_dir: str, market: MarketSpec | str,
                crawl_id: int | None = None, host: str | None = None) -> DataFrame:
    m = market_spec(market)
    return current_listings(crawl_rows(sightings(spark, data_dir, m), crawl_id), m, host)


def current_by_market(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {m.name: current_for(spark, data_dir, m) for m in (CARS, MOTORCYCLES)}


def current_cars(spark: SparkSession, data_dir: str, crawl_id: int | None = None,
                 host: str | None = None) -> DataFrame:
    """Cleaned current car listings of one crawl (default: the latest)."""
    return current_for(spark, data_dir, CARS, crawl_id, host)


def current_motorcycles(spark: SparkSession, data_dir: str, crawl_id: int | None = None,
                        host: str | None = None) -> DataFrame:
    """Cleaned current motorcycle listings of one crawl (default: the latest)."""
    return current_for(spark, data_dir, MOTORCYCLES, crawl_id, host)


def tracked_cars(spark: SparkSession, data_dir: str, crawl_id: int | None = None) -> DataFrame:
    """Tracked raw car columns per listing of one crawl, as the history compares them."""
    return tracked_values(crawl_rows(sightings(spark, data_dir, CARS), crawl_id), CARS)


def tracked_motorcycles(spark: SparkSession, data_dir: str, crawl_id: int | None = None) -> DataFrame:
    """Tracked raw motorcycle columns per listing of one crawl."""
    return tracked_values(crawl_rows(sightings(spark, data_dir, MOTORCYCLES), crawl_id), MOTORCYCLES)


def market_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fuel types, offer types and provinces per market, for search menus."""
    return S.market_facets(current_by_market(spark, data_dir))


def search_listings(spark: SparkSession, data_dir: str, market: str = "motorcycles", title=None,
                    km_min=0, km_max=100000, price_min=0, price_max=100000,
                    fuel=None, offer=None, provinces=None) -> DataFrame:
    """Keyword, range and facet search over one market's current listings.

    The defaults are the search form's opening state: motorcycles up to
    100,000 km and 100,000 euros, every facet value allowed.
    """
    cur = current_for(spark, data_dir, market)
    return S.search_listings(cur, title, km_min, km_max, price_min, price_max, fuel, offer, provinces)


def saved_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All matches of every saved search against its market's current listings."""
    cur = current_by_market(spark, data_dir)
    listings = None
    for market, df in cur.items():
        part = df.select("id", "title", "km", "price", "fuel_type", "offer_type", "main_province",
                         F.lit(market).alias("market"))
        listings = part if listings is None else listings.unionByName(part)
    checkpoint_root(spark)
    # Every routing branch reads the listings; build them once (a reliable
    # checkpoint in the shared folder) instead of once per branch.
    listings = listings.checkpoint(eager=True)
    return S.saved_search_matches(read_table(spark, data_dir, "saved_searches"), listings).select("search_id", "id")


def saved_search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches of every saved search at every finished crawl since it was created, and how active it is."""
    listings, crawls = [], []
    for m in (CARS, MOTORCYCLES):
        numbered = number_crawls(finished_crawls(spark, data_dir, m))
        log = rows_of_crawls(sightings(spark, data_dir, m), [r["crawl_id"] for r in numbered.collect()])
        current = current_listings(log, m, by=("crawl_id",)).join(F.broadcast(numbered), "crawl_id")
        listings.append(current.select(F.lit(m.name).alias("market"), "k", *SEARCHED))
        crawls.append(numbered.withColumn("market", F.lit(m.name)))
    return search_activity(read_table(spark, data_dir, "saved_searches"), listings[0].unionByName(listings[1]),
                           crawls[0].unionByName(crawls[1]))


def refine_results(spark: SparkSession, data_dir: str, conditions=(("price", ">=", 2000), ("title", "contains", "a")),
                   **search) -> DataFrame:
    """A search result narrowed by AND-ed column conditions."""
    return S.refine_results(search_listings(spark, data_dir, **search), conditions)


def page_results(spark: SparkSession, data_dir: str, sort: str = "price", direction: str = "asc",
                 page: int = 0, size: int = 10, **search) -> DataFrame:
    """One sorted page of a search result."""
    return S.page_results(search_listings(spark, data_dir, **search), sort, direction, page, size)


def listing_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The image list of each requested listing."""
    return S.listing_resources(read_table(spark, data_dir, "detail_requests"), current_by_market(spark, data_dir))


def first_image_urls(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The first five image URLs of each requested listing."""
    return S.first_image_urls(read_table(spark, data_dir, "detail_requests"), current_by_market(spark, data_dir), k)


def scatter_points(spark: SparkSession, data_dir: str, x: str = "price", y: str = "km",
                   colour: str = "year") -> DataFrame:
    """Scatter points of current car listings; car detail requests are the selection."""
    req = read_table(spark, data_dir, "detail_requests")
    selected = req.where(F.col("market") == "cars").select(F.col("listing_id").alias("id"))
    return S.scatter_points(current_for(spark, data_dir, CARS), selected, x, y, colour)


def newest_listings(spark: SparkSession, data_dir: str, k: int = 100, crawl_id: int | None = None) -> DataFrame:
    """Top k newest car listings of a crawl by publication time, one per id."""
    crawl = crawl_rows(sightings(spark, data_dir, CARS), crawl_id)
    latest = latest_per_listing(crawl.select("id", "publishedDate", "page", "position", "title", "price_amount"))
    ranked = latest.select("id", iso_instant("publishedDate").alias("published_at"), "title", "price_amount")
    top = S.page_results(ranked, sort="published_at", direction="desc", page=0, size=k)
    return top.select("rank", "id", "published_at", "title", "price_amount")


def comparable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price of every current listing against the median price of similar ones, to find good offers."""
    checkpoint_root(spark)
    parts = [df.select(F.lit(market).alias("market"), "id", "title", "year", F.col("price").cast("double").alias("price"))
             for market, df in current_by_market(spark, data_dir).items()]
    return comparables.comparable_prices(parts[0].unionByName(parts[1]).checkpoint())


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much mileage, year, fuel type and province each change the price of a vehicle, per market."""
    cars, motorcycles = (df.select(F.lit(market).alias("market"), "km", "year", "fuel_type", "main_province", "price")
                         for market, df in current_by_market(spark, data_dir).items())
    return drivers.price_drivers(cars.unionByName(motorcycles))
