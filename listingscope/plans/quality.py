"""Check jobs over current listings, histories and daily prices, and
diagnostics of the raw crawl log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.markets import CARS, MOTORCYCLES
from listingscope.operators import history as H
from listingscope.operators import quality as Q
from listingscope.operators.drift import feed_drift
from listingscope.plans.listings import current_for
from listingscope.plans.prices import daily_prices_for, default_as_of
from listingscope.session import work_dir
from listingscope.sources.tables import manifests, read_table, sightings

MARKET_RELATIONS = {
    CARS.name: ("current_cars", "car_history", "daily_car_prices"),
    MOTORCYCLES.name: ("current_motorcycles", "motorcycle_history", "daily_motorcycle_prices"),
}


def _relations(spark: SparkSession, data_dir: str, with_daily: bool = True):
    """Per market: current listings, cleaned stored history, daily prices."""
    out = {}
    for m in (CARS, MOTORCYCLES):
        cur = current_for(spark, data_dir, m)
        hist = H.clean_history(read_table(spark, data_dir, m.snapshot_table), m)
        daily = daily_prices_for(spark, data_dir, m) if with_daily else None
        out[m.name] = (cur, hist, daily)
    return out


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the columns that must never be NULL."""
    parts = []
    for market, (cur, hist, daily) in _relations(spark, data_dir).items():
        rc, rh, rd = MARKET_RELATIONS[market]
        parts += [Q.not_null_failures(cur, rc, ["id"]), Q.not_null_failures(hist, rh, ["scd_id", "id"]),
                  Q.not_null_failures(daily, rd, ["price"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values in columns that must be unique."""
    parts = []
    for market, (cur, hist, _) in _relations(spark, data_dir, with_daily=False).items():
        rc, rh, _ = MARKET_RELATIONS[market]
        parts += [Q.duplicate_values(cur, rc, "id"), Q.duplicate_values(hist, rh, "scd_id")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with more than one current version in a stored history."""
    parts = [Q.duplicate_current(H.clean_history(read_table(spark, data_dir, m.snapshot_table), m),
                                 MARKET_RELATIONS[m.name][1]) for m in (CARS, MOTORCYCLES)]
    return parts[0].unionByName(parts[1])


def check_unique_recent(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Listing-days with more than one price among the last four days."""
    parts = []
    for m in (CARS, MOTORCYCLES):
        d = default_as_of(spark, data_dir, m) if as_of is None else as_of
        parts.append(Q.duplicate_recent(daily_prices_for(spark, data_dir, m, d, days=4), MARKET_RELATIONS[m.name][2], d))
    return parts[0].unionByName(parts[1])


def quality_report(relations: dict, as_of_by_market: dict) -> DataFrame:
    """The sixteen checks of a refresh as (relation, check, column, failures, passed)."""
    parts = []
    for market, (cur, hist, daily) in relations.items():
        rc, rh, rd = MARKET_RELATIONS[market]

        def nn(df, rel, col):
            return df.agg(F.count_if(F.col(col).isNull()).alias("failures")).select(
                F.lit(rel).alias("relation"), F.lit("not_null").alias("check_name"),
                F.lit(col).alias("column_name"), "failures")

        def counted(df, rel, check, col):
            return df.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(rel).alias("relation"), F.lit(check).alias("check_name"),
                F.lit(col).alias("column_name"), "failures")

        parts += [
            nn(cur, rc, "id"),
            counted(Q.duplicate_values(cur, rc, "id"), rc, "unique", "id"),
            nn(hist, rh, "scd_id"),
            counted(Q.duplicate_values(hist, rh, "scd_id"), rh, "unique", "scd_id"),
            nn(hist, rh, "id"),
            counted(Q.duplicate_current(hist, rh), rh, "unique_current", "id"),
            nn(daily, rd, "price"),
            counted(Q.duplicate_recent(daily, rd, as_of_by_market[market]), rd, "unique_recent", "date_key,id"),
        ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "passed", F.col("failures") == 0)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sixteen data checks, each passed or failed with its failure count."""
    as_of = {m.name: default_as_of(spark, data_dir, m) for m in (CARS, MOTORCYCLES)}
    return quality_report(_relations(spark, data_dir), as_of)


def snapshot_interval_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of car versions of one listing whose validity intervals overlap."""
    snap = read_table(spark, data_dir, CARS.snapshot_table).dropDuplicates(["scd_id"])
    return Q.interval_overlaps(snap)


def validate_sightings(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Car sightings failing a required-value rule, one row per failure.

    The failing rows are written whole, with their ``reasons``, to the
    ``quarantine`` folder; ``valid_sightings`` gives the others.
    """
    path = quarantine or work_dir(spark, "quarantine")
    failing = sightings(spark, data_dir, CARS).withColumn("reasons", Q.failed_rules()).where(F.size("reasons") > 0)
    failing.write.parquet(path)
    return spark.read.schema(failing.schema).parquet(path) \
        .select("crawl_id", "id", "page", "position", F.explode("reasons").alias("reason"))


def valid_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car sightings that pass every required-value rule, unchanged."""
    return sightings(spark, data_dir, CARS).where(F.size(Q.failed_rules()) == 0)


def raw_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids seen more than once within one crawl of the raw car log."""
    return Q.repeated_ids(sightings(spark, data_dir, CARS))


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, listings and pages landed per market and crawl."""
    return Q.load_metrics(sightings(spark, data_dir, CARS), CARS.name).unionByName(
        Q.load_metrics(sightings(spark, data_dir, MOTORCYCLES), MOTORCYCLES.name))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete or incomplete per market and crawl, from the manifests."""
    logs = {m.name: sightings(spark, data_dir, m).select("crawl_id", "crawl_ts") for m in (CARS, MOTORCYCLES)}
    return Q.crawl_completeness(logs, manifests(spark, data_dir))


def feed_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing pages of each landed crawl."""
    return Q.page_gaps(read_table(spark, data_dir, "feed_pages"))


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl and listing column of both markets: values missing, values never seen before, vanished columns."""
    cars, motorcycles = (feed_drift(sightings(spark, data_dir, m)).select(F.lit(m.name).alias("market"), "*")
                         for m in (CARS, MOTORCYCLES))
    return cars.unionByName(motorcycles)
