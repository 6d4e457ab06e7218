"""Daily price series from a version history.

Each day a listing shows the version that was live at the end of that day.
Instead of a range join of versions against a calendar (a nested-loop join in
Spark), each kept version generates its own days with ``sequence`` between
clamped bounds -- the same rows, and the work is linear in the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingscope.operators.joins import left_join_split
from listingscope.operators.listings import task_parts


def last_version_of_day(history: DataFrame) -> DataFrame:
    """Per id and start date, keep only the version opened last that day."""
    w = Window.partitionBy("id", F.to_date("valid_from")).orderBy(
        F.col("valid_from").desc(), F.col("scd_id").desc())
    return history.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def creation_bounds(kept: DataFrame):
    """Least and greatest creation date over the kept versions (two scalars)."""
    row = kept.agg(F.min(F.to_date("creation_date")).alias("lo"),
                   F.max(F.to_date("creation_date")).alias("hi")).first()
    return row["lo"], row["hi"]


def daily_prices(history: DataFrame, as_of, carry: tuple[str, ...] = (), wanted: DataFrame | None = None,
                 days: int | None = None) -> DataFrame:
    """End-of-day price of every live listing for each day of the trailing year.

    ``history`` is a cleaned history (``valid_to`` never NULL).  The market's
    creation-date bounds clip the series; with no creation dates there are no
    rows.  ``carry`` names extra version columns to keep on each day.  Only the
    listings in ``wanted`` (a column ``id``) and the last ``days`` days are
    expanded, if given; the bounds are always those of the whole market.
    """
    kept = last_version_of_day(history)
    lo_c, hi_c = creation_bounds(kept)
    if lo_c is None or hi_c is None:
        return kept.limit(0).select(F.lit(None).cast("date").alias("date_key"), "id", "scd_id", "price", *carry)
    if wanted is not None:
        kept = last_version_of_day(history.join(wanted, "id", "left_semi"))
    end = F.lit(as_of).cast("date")
    since = F.add_months(end, -12) if days is None else F.greatest(F.add_months(end, -12), F.date_sub(end, days - 1))
    lo = F.greatest(F.to_date("valid_from"), F.lit(lo_c), since)
    hi = F.least(F.date_sub(F.to_date("valid_to"), 1), F.lit(hi_c), end)
    spans = kept.select("id", "scd_id", "price", *carry, lo.alias("_lo"), hi.alias("_hi"))
    # Bounds are checked first: sequence would count backwards otherwise.
    return (spans.where(F.col("_lo") <= F.col("_hi"))
                 .select(F.explode(F.sequence("_lo", "_hi")).alias("date_key"), "id", "scd_id", "price", *carry))


def price_change_events(history: DataFrame) -> DataFrame:
    """Every price change between consecutive versions of a listing."""
    w = Window.partitionBy("id").orderBy("version")
    h = history.select("id", "scd_id", "version", "valid_from", "price").withColumn(
        "old_price", F.lag("price").over(w))
    changed = h.where((F.col("version") > 1) & F.col("old_price").isNotNull() & F.col("price").isNotNull()
                      & (F.col("old_price") != F.col("price")))
    return changed.select(
        "id", "scd_id", F.col("valid_from").alias("changed_at"), "old_price", F.col("price").alias("new_price"),
        F.when(F.col("old_price") == 0, F.lit(None).cast("double"))
         .otherwise((F.col("price") - F.col("old_price")) / F.col("old_price")).alias("pct_change"))


def listing_lifecycle(snapshot: DataFrame) -> DataFrame:
    """One row per listing: versions, span, returns after removal, price range."""
    w = Window.partitionBy("id").orderBy("valid_from", "scd_id")
    s = snapshot.select("id", "valid_from", "valid_to", "price_amount", "scd_id").withColumn(
        "_prev_to", F.lag("valid_to").over(w))
    return s.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_seen"),
        F.when(F.count_if(F.col("valid_to").isNull()) > 0, F.lit(None).cast("timestamp_ntz"))
         .otherwise(F.max("valid_to")).alias("last_seen"),
        (F.count_if(F.col("valid_to").isNull()) > 0).alias("is_live"),
        F.count_if(F.col("valid_from") > F.col("_prev_to")).alias("returns"),
        F.min("price_amount").alias("min_price"),
        F.max("price_amount").alias("max_price"))


def daily_summary(daily: DataFrame) -> DataFrame:
    """Per day: distinct live listings, priced rows and price level."""
    return daily.groupBy("date_key").agg(
        F.countDistinct("id").alias("listings"),
        F.count("price").alias("priced"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))


def price_index(daily: DataFrame) -> DataFrame:
    """Chained price index per market: daily changes of the listings priced on both days.

    ``daily`` has market, date_key, id and price.  A listing counts on a date if it
    has one row there, with a price above 0.  Every date between a market's
    first and last has a row; a date without matched listings changes nothing.
    """
    # every day of a listing is in one part, for both the groups and the steps between days
    dealt = daily.repartition(task_parts(daily, part_rows=1_000_000), "market", "id")
    one = dealt.groupBy("market", "date_key", "id").agg(F.count(F.lit(1)).alias("n"), F.max("price").alias("price"))
    priced = one.where((F.col("n") == 1) & (F.col("price") > 0) & ~F.isnan("price"))
    days = Window.partitionBy("market", "id").orderBy("date_key")
    step = F.when(F.lag("date_key").over(days) == F.date_sub("date_key", 1), F.log("price") - F.log(F.lag("price").over(days)))
    changes = priced.withColumn("step", step).groupBy("market", "date_key").agg(
        F.count("step").alias("matched"), F.avg("step").alias("step"))
    dates = daily.groupBy("market").agg(F.min("date_key").alias("low"), F.max("date_key").alias("high")) \
        .select("market", F.explode(F.sequence("low", "high")).alias("date_key"))
    upto = Window.partitionBy("market").orderBy("date_key")  # a year of days at most
    return dates.join(changes, ["market", "date_key"], "left").select(
        "market", "date_key", F.coalesce("matched", F.lit(0)).alias("matched"),
        F.exp(F.coalesce("step", F.lit(0.0))).alias("change"),
        (100 * F.exp(F.sum(F.coalesce("step", F.lit(0.0))).over(upto))).alias("price_index"))


def prices_when_viewed(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """The price of a listing when it was opened for details, and its price now.

    ``requests`` has request_id, market, listing_id and requested_at;
    ``versions`` the versions of both markets with their ``market``.  The
    versions of a listing meet its requests as one array, so there is no range
    join; a listing that is opened very often is not sent to one task.
    """
    # a request without a listing gets a key of its own instead of meeting all others
    key = F.coalesce(F.concat(F.lit("="), "listing_id"), F.concat(F.lit("-"), F.col("request_id").cast("string")))
    asked = requests.select("request_id", "listing_id", "requested_at", "market", key.alias("_key"))
    keyed = versions.select("market", F.concat(F.lit("="), "id").alias("_key"),
                            F.struct("valid_from", "scd_id", "valid_to", "price_amount").alias("_version"))
    wanted = keyed.join(asked.select("market", "_key").distinct(), ["market", "_key"], "left_semi")
    histories = wanted.groupBy("market", "_key").agg(F.collect_list("_version").alias("_versions"))
    found = left_join_split(asked, histories, ["market", "_key"])
    latest = lambda keep: F.array_max(F.filter("_versions", keep))
    then = latest(lambda v: (v["valid_from"] <= F.col("requested_at"))
                  & (v["valid_to"].isNull() | (v["valid_to"] > F.col("requested_at"))))
    return found.withColumn("_then", then).withColumn("_now", latest(lambda v: v["valid_to"].isNull())).select(
        "request_id", "listing_id", F.col("_then.scd_id").alias("scd_id"), F.col("_then.price_amount").alias("price_then"),
        F.col("_now").isNotNull().alias("is_live"), F.col("_now.price_amount").alias("price_now"),
        (F.col("_now.price_amount") - F.col("_then.price_amount")).alias("price_change"))
