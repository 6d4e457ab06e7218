"""Statistics jobs over current car listings and the raw car log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingscope.markets import CARS
from listingscope.operators import stats as ST
from listingscope.plans.listings import current_for
from listingscope.sources.tables import sightings


def _colour_group(df: DataFrame, colour: str | None) -> str | None:
    """A text colour column splits the fit per value; a numeric one does not."""
    if colour is None:
        return None
    return colour if dict(df.dtypes)[colour] == "string" else None


def ols_trend(spark: SparkSession, data_dir: str, x: str = "price", y: str = "km",
              colour: str | None = "year") -> DataFrame:
    """Least-squares trend line of y on x over current car listings."""
    cur = current_for(spark, data_dir, CARS)
    return ST.ols_fit(cur, x, y, _colour_group(cur, colour))


def trend_fitted_values(spark: SparkSession, data_dir: str, x: str = "price", y: str = "km",
                        colour: str | None = "year") -> DataFrame:
    """Fitted value and residual of every current car listing against its trend line."""
    cur = current_for(spark, data_dir, CARS)
    return ST.fitted_values(cur, x, y, _colour_group(cur, colour))


def box_summary(spark: SparkSession, data_dir: str, value: str = "price", group: str | None = None) -> DataFrame:
    """Box-plot summary (midpoint quartile rule) of a current car listing column."""
    return ST.box_summary(current_for(spark, data_dir, CARS), value, group, "midpoint")


def box_summary_linear(spark: SparkSession, data_dir: str, value: str = "price",
                       group: str | None = None) -> DataFrame:
    """Box-plot summary with the linear quartile rule, position (n-1)p + 1."""
    return ST.box_summary(current_for(spark, data_dir, CARS), value, group, "linear")


def province_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current car listings and their price level per province and fuel type."""
    return ST.price_summary(current_for(spark, data_dir, CARS), ["main_province", "fuel_type"])


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price deciles per fuel type over current car listings."""
    return ST.approx_deciles(current_for(spark, data_dir, CARS), "fuel_type", "price")


def approx_distinct_per_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct listings and provinces per car crawl."""
    return ST.approx_distinct_per_crawl(sightings(spark, data_dir, CARS))
