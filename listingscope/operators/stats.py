"""Statistics over listings: trend lines, box summaries, group summaries and
approximate quantiles and counts.

All are grouped aggregates.  Box summaries work on counts per distinct value
(a partial aggregate before any shuffle) instead of sorting every row of a
group in one task, so a group holding a third of all rows stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingscope.operators.ranks import median, running_counts, same_keys, value_at


def _group_col(df: DataFrame, group: str | None) -> Column:
    return F.col(group).cast("string") if group else F.lit(None).cast("string")


def ols_fit(df: DataFrame, x: str = "price", y: str = "km", group: str | None = None) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group (NULL group when ``group`` is None).

    Pairs with a NULL are skipped; a constant ``x`` or fewer than two pairs
    gives NULL slope, intercept and r2.
    """
    d = df.select(_group_col(df, group).alias("grp"), F.col(x).cast("double").alias("_x"),
                  F.col(y).cast("double").alias("_y"))
    fit = d.groupBy("grp").agg(
        F.regr_count("_y", "_x").alias("n"),
        F.regr_slope("_y", "_x").alias("slope"),
        F.regr_intercept("_y", "_x").alias("intercept"),
        F.regr_r2("_y", "_x").alias("r2"))
    ok = F.col("slope").isNotNull() & (F.col("n") >= 2)
    return fit.select("grp", F.col("n").cast("bigint").alias("n"),
                      F.when(ok, F.col("slope")).alias("slope"),
                      F.when(ok, F.col("intercept")).alias("intercept"),
                      F.when(ok, F.col("r2")).alias("r2"))


def fitted_values(df: DataFrame, x: str = "price", y: str = "km", group: str | None = None) -> DataFrame:
    """Fitted value and residual of every listing against its group's line.

    The fits have one row per group; they are joined back null-safely on the
    group, and broadcast only when a group column is absent (a single row).
    """
    fits = ols_fit(df, x, y, group).where(F.col("slope").isNotNull())
    d = df.select("id", _group_col(df, group).alias("grp"), F.col(x).cast("double").alias("x"),
                  F.col(y).cast("double").alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    f = fits.select(F.col("grp").alias("_g"), "slope", "intercept")
    if group is None:
        f = F.broadcast(f)
    j = d.join(f, d["grp"].eqNullSafe(f["_g"]))
    fitted = F.col("intercept") + F.col("slope") * F.col("x")
    return j.select("id", "grp", "x", "y", fitted.alias("fitted"), (F.col("y") - fitted).alias("residual"))


def box_summary(df: DataFrame, value: str = "price", group: str | None = None, method: str = "midpoint") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outliers per group.

    ``method='midpoint'`` puts quantile p at 1-based position ``n*p + 0.5``;
    ``method='linear'`` at ``(n-1)*p + 1``; both interpolate linearly between
    neighbours and clamp to the extremes.  ``outliers`` repeats every value
    outside the whiskers, so it grows with their number.
    """
    if method not in ("midpoint", "linear"):
        raise ValueError("method must be 'midpoint' or 'linear'")
    d = df.select(_group_col(df, group).alias("grp"), F.col(value).cast("double").alias("v")).where(
        F.col("v").isNotNull())
    ranked = running_counts(d.groupBy("grp", "v").agg(F.count(F.lit(1)).alias("n")), ["grp"], "v")

    def quantile(p):
        n = F.col("total").cast("double")
        raw = n * p + 0.5 if method == "midpoint" else (n - 1) * p + 1
        position = F.least(F.greatest(raw, F.lit(1.0)), n)
        below = F.floor(position)
        left, right = value_at(below, "v"), value_at(F.least(below + 1, F.col("total")), "v")
        return left + F.max(position - below) * (right - left)

    boxes = ranked.groupBy("grp").agg(F.max("total").alias("n"), quantile(0.25).alias("q1"), quantile(0.5).alias("median"),
                                      quantile(0.75).alias("q3"))
    # boxes meet the values part by part, so that a large group stays spread out
    placed = ranked.select("grp", "part").distinct()
    by_group = boxes.withColumnRenamed("grp", "_grp")
    placed = placed.join(by_group, same_keys(placed, by_group, ["grp"])).drop("_grp").withColumnsRenamed({"grp": "_grp", "part": "_part"})
    counts = ranked.select("grp", "part", "v", F.col("n").alias("c"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    low, high = F.col("v") < F.col("q1") - reach, F.col("v") > F.col("q3") + reach
    return counts.join(placed, same_keys(counts, placed, ["grp", "part"])).groupBy("grp").agg(
        *(F.max(c).alias(c) for c in ("n", "q1", "median", "q3")),
        F.min(F.when(~low, F.col("v"))).alias("lower_whisker"), F.max(F.when(~high, F.col("v"))).alias("upper_whisker"),
        F.array_sort(F.flatten(F.collect_list(F.when(low | high, F.array_repeat("v", F.col("c").cast("int")))))).alias("outliers"))


def time_on_market(versions: DataFrame) -> DataFrame:
    """How long each listing was offered: market, id, main_province, fuel_type and days (NULL while it still is).

    ``versions`` is a version history with its market.  Times when a listing was
    gone in between count.  Province and fuel type are those of its last version.
    """
    last = F.max_by(F.struct("location_mainProvince", "fuelType"), F.struct("valid_from", "scd_id"))
    seconds = F.expr("cast(cast(max(valid_to) - min(valid_from) as interval second) as decimal(20, 6))")
    return versions.groupBy("market", "id").agg(
        last.alias("last"), F.when(F.count_if(F.col("valid_to").isNull()) == 0, seconds / 86400).cast("double").alias("days")
    ).select("market", "id", F.col("last.location_mainProvince").alias("main_province"), F.col("last.fuelType").alias("fuel_type"), "days")


def time_on_market_summary(listings: DataFrame) -> DataFrame:
    """Listings, removed ones and their days on the market, per market, province and fuel type."""
    keys = ["market", "main_province", "fuel_type"]
    counts = listings.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"), F.count("days").alias("removed"),
                                         F.avg("days").alias("avg_days"), F.max("days").alias("max_days"))
    days = listings.where("days is not null").groupBy(*keys, "days").agg(F.count(F.lit(1)).alias("n"))
    medians = running_counts(days, keys, "days").groupBy(*(F.col(k).alias(f"_{k}") for k in keys)) \
        .agg(median("days").alias("median_days"))
    return counts.join(medians, same_keys(counts, medians, keys), "left") \
        .select(*keys, "listings", "removed", "avg_days", "median_days", "max_days")


def price_summary(df: DataFrame, keys: list[str]) -> DataFrame:
    """Listings, priced listings and price level per key."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("price").alias("priced"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))


def approx_deciles(df: DataFrame, key: str = "fuel_type", value: str = "price", accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per key, with exact counts.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error about
    1 / accuracy), so a huge group never needs its values in one place.
    """
    d = df.where(F.col(value).isNotNull())
    agg = d.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [0.1, 0.5, 0.9], accuracy).alias("_p"))
    return agg.select(key, F.col("n").cast("bigint"), F.col("_p")[0].cast("double").alias("p10"),
                      F.col("_p")[1].cast("double").alias("p50"), F.col("_p")[2].cast("double").alias("p90"))


def approx_distinct_per_crawl(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct ids and provinces per crawl."""
    return log.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids"),
        F.approx_count_distinct("location_mainProvince", rsd).cast("double").alias("approx_provinces"))
