"""What mileage, year, fuel type and province each do to a price when the others stay equal.

The fit needs no row of its own per listing: counts, means and covariances per fuel type
and province hold all that least squares uses.  Spark builds them in one aggregation; the
fit itself then works on at most one row per fuel type and province of a market.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "market string, attribute string, value string, listings bigint, price_factor double"
MEASURES = ("km", "year", "log_price")
#: Directions in which the listings vary less than this share of the greatest one are taken for rounding errors.
TOLERANCE = 1e-7


def _shares(keys: pd.Series, listings: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
    """The distinct values of an attribute, their listings, and a column for each (1 where it holds)."""
    codes, values = pd.factorize(keys, use_na_sentinel=False)
    dummies = np.eye(len(values))[codes]
    return [None if pd.isna(v) else v for v in values], listings @ dummies, dummies


def fit_market(cells: pd.DataFrame) -> pd.DataFrame:
    """The least-squares fit of one market from its cells (one per fuel type and province)."""
    n = cells["n"].to_numpy(float)
    means = cells[[f"mean_{m}" for m in MEASURES]].to_numpy(float)
    fuels, fuel_n, fuel_x = _shares(cells["fuel_type"], n)
    provinces, province_n, province_x = _shares(cells["main_province"], n)

    between = np.hstack([means[:, :2], fuel_x, province_x, means[:, 2:]])
    between = np.sqrt(n)[:, None] * (between - n @ between / n.sum())
    inside = np.zeros((3, 3))
    for i, a in enumerate(MEASURES):
        for j, b in enumerate(MEASURES[i:], i):
            inside[i, j] = inside[j, i] = n @ cells[f"{a}_{b}"].to_numpy(float)
    # three rows with the same squares and products as all listings around the means of their cells
    sizes, axes = np.linalg.eigh(inside)
    root = np.sqrt(np.clip(sizes, 0, None))[:, None] * axes.T
    within = np.hstack([root[:, :2], np.zeros((3, between.shape[1] - 3)), root[:, 2:]])
    rows = np.vstack([between, within])

    # the effects of an attribute's values average 0 over the listings
    balance = np.zeros((2, rows.shape[1] - 1))
    balance[0, 2:2 + len(fuels)], balance[1, 2 + len(fuels):] = fuel_n, province_n
    free = np.linalg.svd(balance)[2][2:].T
    effects = free @ np.linalg.lstsq(rows[:, :-1] @ free, rows[:, -1], rcond=TOLERANCE)[0]

    attributes = ["km", "year"] + ["fuel_type"] * len(fuels) + ["main_province"] * len(provinces)
    return pd.DataFrame({"market": cells["market"].iloc[0], "attribute": attributes, "value": [None, None, *fuels, *provinces],
                         "listings": np.concatenate([[n.sum()] * 2, fuel_n, province_n]).round().astype("int64"),
                         "price_factor": np.exp(effects)})


def price_drivers(listings: DataFrame) -> DataFrame:
    """The factor by which each attribute changes a price: per 10,000 km, per year, per fuel type and per province.

    ``listings`` has market, km, year, fuel_type, main_province and price.  Rows
    without a year or a positive, finite price are left out.  NULL is a fuel type
    or province like any other.  Where several fits are equally good, the one with
    the smallest effects is taken, so attributes that cannot be told apart share
    their effect and one that never varies has factor 1.
    """
    price = F.col("price").cast("double")
    usable = F.col("year").isNotNull() & (price > 0) & (price < F.lit(float("inf")))  # NaN is greater than infinity
    rows = listings.where(usable).select(
        "market", "fuel_type", "main_province", (F.col("km") / 10000).alias("km"),
        (F.col("year") - 2000).cast("double").alias("year"), F.log(price).alias("log_price"))
    means = [F.avg(m).alias(f"mean_{m}") for m in MEASURES]
    spreads = [F.covar_pop(a, b).alias(f"{a}_{b}") for i, a in enumerate(MEASURES) for b in MEASURES[i:]]
    cells = rows.groupBy("market", "fuel_type", "main_province").agg(F.count(F.lit(1)).alias("n"), *means, *spreads)
    return cells.groupBy("market").applyInPandas(fit_market, SCHEMA)
