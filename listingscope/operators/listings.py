"""Current listings and tracked values from one crawl of the raw log.

A listing is normally seen once per crawl, but pagination shows it again on
the next page and pages can land twice.  ``latest_per_listing`` keeps one row
per id: the latest publication instant (unreadable or NULL last), then the
greatest page, then the greatest position.  Rows equal in crawl, id, page and
position are copies, so the choice is deterministic.

Plan shape: ``row_number() == 1`` over ``id`` plans as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so a
promoted listing repeated on thousands of pages is cut to one row per map
task before it reaches a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingscope.functions.cleaning import clean_columns, iso_instant
from listingscope.markets import MarketSpec


def latest_per_listing(log: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per key: the latest sighting by publication, page, position.

    ``keys`` is ``("id",)`` within one crawl, or ``("crawl_id", "id")`` to
    reduce many crawls at once.
    """
    order = [
        iso_instant("publishedDate").desc_nulls_last(),
        F.col("page").desc_nulls_last(),
        F.col("position").desc_nulls_last(),
    ]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (log.withColumn("_rank", F.row_number().over(w))
               .where(F.col("_rank") == 1)
               .drop("_rank"))


def task_parts(rows: DataFrame, part_rows: int = 100_000, most: int | None = 200) -> int:
    """Into how many parts to deal rows so that one task can sort its part in memory.

    It is 200 at most: up to that number Spark writes the parts without holding
    them in memory, as rows read from large files need.  Rows that already lie in
    small parts can be dealt into any number of them (``most=None``).
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // part_rows + 1)
    return parts if most is None else min(most, parts)


def latest_per_crawl(log: DataFrame) -> DataFrame:
    """``latest_per_listing`` of every crawl of a log.

    Rows take far more memory than space in a compressed file, so they are dealt
    out before they are sorted, not sorted where they are read.
    """
    return latest_per_listing(log.repartition(task_parts(log), "crawl_id", "id"), ("crawl_id", "id"))


def unchanged_runs(seen: DataFrame, columns: list[str]) -> DataFrame:
    """Runs of successive crawls in which a listing keeps the same values.

    ``seen`` has one row for each listing ``id`` and crawl number ``k`` with it.
    Returns id, the first and last crawl of the run (``k``, ``k_end``), how many
    crawls up to ``k`` lack the listing (``absences``), ``before``, its values at
    the crawl just before (NULL if that lacks it), and the columns.
    """
    by_id = Window.partitionBy("id").orderBy("k")
    whole = by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    now = F.struct(*columns)
    rows = seen.select(
        "id", "k", *[c for c in columns if c != "id"], F.row_number().over(by_id).alias("_n"), F.max("k").over(whole).alias("_end"),
        F.lag("k").over(by_id).alias("_seen_k"), F.lag(now).over(by_id).alias("_seen"))
    before = F.when(F.col("_seen_k") == F.col("k") - 1, F.col("_seen"))
    starts = rows.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(now))
    return starts.select("id", "k", F.coalesce(F.lead("_seen_k").over(by_id), "_end").alias("k_end"),
                         (F.col("k") - F.col("_n")).alias("absences"), "before", *[c for c in columns if c != "id"])


def tracked_values(crawl: DataFrame, market: MarketSpec) -> DataFrame:
    """The tracked raw columns of each listing of one crawl, uncleaned."""
    cols = list(market.tracked_columns)
    needed = sorted(set(cols) | {"publishedDate", "page", "position"})
    return latest_per_listing(crawl.select(*needed)).select(*cols)


def current_listings(crawl: DataFrame, market: MarketSpec, host: str | None = None,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned current listings: one row per id of one crawl.

    ``by`` names extra grouping columns (such as ``crawl_id``) that are kept
    in front, to build the listings of several crawls in one pass.
    """
    raw_needed = {
        "id", "creationDate", "title", "url", "km", "year", "cubicCapacity",
        "location_mainProvince", "fuelType", "isFinanced", "isCertified", "isProfessional",
        "publishedDate", "price_amount", "offerType_literal", "resources", "page", "position",
    }
    raw_needed |= {c for c in ("price_financedAmount", "price_hasTaxes", "warranty_months", "hasStock",
                               "environmentalLabel", "warranty_literal") if c in market.tracked_columns}
    needed = crawl.select(*by, *sorted(raw_needed))
    latest = latest_per_crawl(needed) if by == ("crawl_id",) else latest_per_listing(needed, keys=(*by, "id"))
    return latest.select(*by, *clean_columns(market, market.current_columns, host))
