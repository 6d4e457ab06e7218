"""Jobs that store their results under lasting names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.markets import CARS, MOTORCYCLES
from listingscope.operators import history as H
from listingscope.operators.stats import time_on_market, time_on_market_summary
from listingscope.plans import listings, prices
from listingscope.plans.history import shared_history
from listingscope.sources.relations import Relations
from listingscope.sources.tables import read_table


def published_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the seven tables that analysts query, store each under its name and report its rows.

    A later session reads them with ``Relations(spark).read(name)``, or by SQL
    after ``Relations(spark).attach()``.
    """
    relations = Relations(spark, root)
    built = {
        "current_cars": listings.current_cars,
        "current_motorcycles": listings.current_motorcycles,
        "car_history": lambda *at: prices.rebuilt_history(*at, CARS),
        "motorcycle_history": lambda *at: prices.rebuilt_history(*at, MOTORCYCLES),
        "daily_car_prices": prices.daily_car_prices,
        "daily_motorcycle_prices": prices.daily_motorcycle_prices,
        "calendar_dimension": prices.calendar_dimension,
    }
    counts = [(name, relations.publish(name, build(spark, data_dir))) for name, build in built.items()]
    return spark.createDataFrame(counts, "relation string, rows bigint")


def repaired_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Repair both stored histories, store the results beside them and show what changed.

    The corrected histories, with all columns, are the relations
    ``repaired_cars_history`` and ``repaired_motorcycles_history``.
    """
    relations, changes = Relations(spark, root), []
    for m in (CARS, MOTORCYCLES):
        name = f"repaired_{m.name}_history"
        stored = read_table(spark, data_dir, m.snapshot_table)
        relations.publish(name, H.repair(stored).drop("was_repaired"))
        repaired = relations.read(name)
        H.check_repaired(repaired)
        before = stored.groupBy("scd_id").agg(F.any_value("valid_to").alias("_before"))
        changes.append(repaired.join(before, "scd_id").select(
            F.lit(m.name).alias("market"), "scd_id", "id", "valid_from", "valid_to",
            (~F.col("valid_to").eqNullSafe(F.col("_before"))).alias("was_repaired")))
    return changes[0].unionByName(changes[1])


def listing_time_on_market(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """How long listings stay on the market, by market, province and fuel type.

    The days of every listing are stored as the relation ``days_on_market``, and
    those of removed ones are summed up.
    """
    relations = Relations(spark, root)
    cars, motorcycles = (shared_history(spark, data_dir, m).select(
        F.lit(m.name).alias("market"), "id", "scd_id", "valid_from", "valid_to", "location_mainProvince", "fuelType")
        for m in (CARS, MOTORCYCLES))
    relations.publish("days_on_market", time_on_market(cars.unionByName(motorcycles)))
    return time_on_market_summary(relations.read("days_on_market"))
