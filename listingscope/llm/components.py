"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingscope.llm.shared import settled


def _hang_on_smallest(links: DataFrame, upper_only: bool) -> DataFrame:
    """Hang the neighbours of each node (``a`` > ``b``) on the smallest of them and the node itself."""
    if upper_only:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        out = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        out = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .unionByName(low.select("a", F.col("low").alias("b")))
    return out.where("a != b").distinct()


def connect(links: DataFrame) -> DataFrame:
    """Components of the links (a, b): every node but the smallest of its component, as (id, group).

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until the links form stars; ``group`` is the smallest id of the component.
    """
    mark = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    stars = settled(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = mark(stars)
    while before[0]:
        stars = settled(_hang_on_smallest(_hang_on_smallest(stars, True), False))
        after = mark(stars)
        if tuple(after) == tuple(before):
            break
        before = after
    return stars.select(F.col("a").alias("id"), F.col("b").alias("group"))
