"""Data checks and crawl-log diagnostics.

A check returns its offending rows (or their count) and passes when there
are none.  Every check is one aggregation pass with map-side partial
aggregation, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingscope.functions.cleaning import is_iso_datetime


def not_null_failures(df: DataFrame, relation: str, columns: list[str]) -> DataFrame:
    """One row per column: how many rows hold NULL there."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(relation).alias("relation"), F.lit(c).alias("column_name"), F.col(c).alias("failures"))
        for c in columns])).alias("_r")).select("_r.*")


def duplicate_values(df: DataFrame, relation: str, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1)
              .select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
                      F.col(column).cast("string").alias("value"), "n"))


def duplicate_current(history: DataFrame, relation: str) -> DataFrame:
    """Listings with more than one current version."""
    return (history.where(F.col("is_current_version")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > 1).select(F.lit(relation).alias("relation"), "id", "n"))


def duplicate_recent(daily: DataFrame, relation: str, as_of, days: int = 4) -> DataFrame:
    """Listing-days with more than one row among the last ``days`` dates up to ``as_of``."""
    end = F.lit(as_of).cast("date")
    recent = daily.where((F.col("date_key") >= F.date_sub(end, days - 1)) & (F.col("date_key") <= end))
    return (recent.groupBy("date_key", "id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                  .select(F.lit(relation).alias("relation"), "date_key", "id", "n"))


def interval_overlaps(snapshot: DataFrame, distant_future: str = "2040-01-01 00:00:00") -> DataFrame:
    """Pairs of versions of one id whose ``[valid_from, valid_to)`` intervals overlap.

    Output-sensitive: a running maximum of earlier interval ends flags the
    versions that overlap anything before them, and only those few are paired
    with the versions of their id -- no all-pairs self-join.
    """
    end = F.coalesce(F.col("valid_to"), F.lit(distant_future).cast("timestamp_ntz"))
    v = snapshot.select("id", "scd_id", "valid_from", end.alias("_to"))
    w = Window.partitionBy("id").orderBy("valid_from", "scd_id").rowsBetween(Window.unboundedPreceding, -1)
    flagged = v.withColumn("_max_prev_to", F.max("_to").over(w)).where(
        (F.col("_max_prev_to") > F.col("valid_from")) & (F.col("_to") > F.col("valid_from")))
    b = flagged.select(F.col("id").alias("b_id"), F.col("scd_id").alias("b_scd"),
                       F.col("valid_from").alias("b_from"), F.col("_to").alias("b_to"))
    a = v.join(b.select(F.col("b_id").alias("id")).distinct(), "id", "left_semi")
    pairs = a.join(b, (a["id"] == b["b_id"]) & (a["scd_id"] != b["b_scd"])
                   & ((a["valid_from"] < b["b_from"]) | ((a["valid_from"] == b["b_from"]) & (a["scd_id"] < b["b_scd"])))
                   & (a["valid_from"] < b["b_to"]) & (b["b_from"] < a["_to"]))
    return pairs.select(
        "id", F.least("scd_id", "b_scd").alias("scd_id_a"), F.greatest("scd_id", "b_scd").alias("scd_id_b")
    ).distinct()


def failed_rules() -> Column:
    """The required-value rules a sighting fails: unreadable dates, bad price, no URL."""
    reasons = F.array(
        F.when(~is_iso_datetime("creationDate"), F.lit("creation_date")),
        F.when(~is_iso_datetime("publishedDate"), F.lit("published_date")),
        F.when(F.col("price_amount").isNull() | F.isnan("price_amount") | (F.col("price_amount") < 0), F.lit("price")),
        F.when(F.col("url").isNull(), F.lit("url")),
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def repeated_ids(log: DataFrame) -> DataFrame:
    """Ids seen in more than one row of a crawl, with their row count."""
    return (log.groupBy("crawl_id", "id").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).select("crawl_id", "id", "n"))


def load_metrics(log: DataFrame, market: str) -> DataFrame:
    """Rows, distinct listings and pages landed per crawl."""
    return log.groupBy("crawl_id").agg(
        F.max("crawl_ts").alias("crawl_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("listings"),
        F.countDistinct("page").alias("pages"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    ).select(F.lit(market).alias("market"), "crawl_id", "crawl_ts", "rows", "listings", "pages",
             "first_fetch", "last_fetch")


def crawl_completeness(logs: dict[str, DataFrame], manifests: DataFrame) -> DataFrame:
    """Complete or incomplete per crawl, with whether its manifest arrived late.

    ``manifests`` are deduplicated finished-crawl rows.  A manifest is late
    when a later crawl of the same market finished earlier.  The manifest
    table holds one row per crawl, so the per-market window stays small.
    """
    seen = None
    for market, log in logs.items():
        part = log.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("rows"), F.max("crawl_ts").alias("_log_ts")) \
                  .withColumn("market", F.lit(market))
        seen = part if seen is None else seen.unionByName(part)
    w = Window.partitionBy("market").orderBy(F.col("crawl_ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    m = manifests.select("market", "crawl_id", "crawl_ts", "finished_at").withColumn(
        "_min_later_finish", F.min("finished_at").over(w))
    m = m.withColumn("late", F.coalesce(F.col("_min_later_finish") < F.col("finished_at"), F.lit(False)))
    j = seen.join(m, ["market", "crawl_id"], "full_outer")
    return j.select(
        "market", "crawl_id", F.coalesce("crawl_ts", "_log_ts").alias("crawl_ts"),
        F.col("finished_at").isNotNull().alias("complete"), "finished_at",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("late"), F.lit(False)).alias("late"))


def page_gaps(pages: DataFrame) -> DataFrame:
    """Missing page numbers of each crawl, from the page count its first page reports."""
    w = Window.partitionBy("market", "crawl_id", "page").orderBy(F.col("fetched_at").desc())
    latest = pages.select("market", "crawl_id", "page", "total_pages", "fetched_at").withColumn(
        "_r", F.row_number().over(w)).where(F.col("_r") == 1)
    # A count below 1 expects no pages (and must not make sequence count down).
    expected = latest.where((F.col("page") == 1) & (F.col("total_pages") >= 1)).select(
        "market", "crawl_id", F.explode(F.sequence(F.lit(1), F.col("total_pages"))).alias("missing_page"))
    have = latest.select("market", "crawl_id", F.col("page").alias("missing_page"))
    return expected.join(have, ["market", "crawl_id", "missing_page"], "left_anti")
