"""Vehicles advertised again under a new id after their listing was removed.

A later listing of the same kind (market, year and title words) that starts once an
earlier one has ended, with no fewer kilometres, may be the same vehicle.  Each listing
chooses its nearest successor and predecessor, and mutual choices link them.

No pairs are built to find the nearest.  The kilometres of a kind are ranked, and two
ranks are compared by the highest bit in which they differ: a listing waits at the nodes
of a binary tree whose ranks are greater than its own, and meets there the later ones
that lie below them.  At each node one sorted pass finds the nearest in time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingscope.operators.comparables import title_words


def listing_spans(versions: DataFrame) -> DataFrame:
    """One row per market and id: start, end (NULL while a version is open), first_price, and kind and km of the last version."""
    at = F.struct("valid_from", "scd_id")
    spans = versions.groupBy("market", "id").agg(
        F.min("valid_from").alias("start"),
        F.when(F.count_if(F.col("valid_to").isNull()) == 0, F.max("valid_to")).alias("end"),
        F.min_by(F.struct("price_amount"), at).alias("_first"),
        F.max_by(F.struct("title", "year", F.coalesce("km", F.lit(0)).alias("km")), at).alias("_last"))
    # NULL without a year or title words
    kind = F.md5(F.concat(F.col("_last.year").cast("string"), F.lit(" "), F.array_join(title_words(F.col("_last.title")), " ")))
    return spans.select("market", "id", "start", "end", F.col("_first.price_amount").alias("first_price"),
                        kind.alias("kind"), F.col("_last.km").alias("km"))


def successions(spans: DataFrame) -> DataFrame:
    """Pairs (market, id, previous) of listings that chose each other."""
    kind = ["market", "kind"]
    ranked = spans.where("kind is not null").select(*kind, "id", "start", "end", "km") \
        .withColumn("rank", F.dense_rank().over(Window.partitionBy(*kind).orderBy("km")) - 1)
    ranked = ranked.withColumn("levels", F.length(F.bin(F.max("rank").over(Window.partitionBy(*kind)))))
    levels = F.sequence(F.lit(0), F.col("levels") - 1)
    node = lambda level, step=0: F.struct(level.alias("level"), (F.call_function("shiftright", "rank", level) + step).alias("node"))
    odd = lambda level: F.call_function("shiftright", "rank", level) % 2 == 1
    same = F.array(node(F.lit(0)).withField("level", F.lit(-1)))  # equal kilometres

    # at equal times: endings (0), then starts (1), then listings that ended as they started (2)
    later = ranked.select(*kind, "id", F.col("start").alias("at"), F.lit(1).alias("order"),
                          F.inline(F.concat(same, F.transform(F.filter(levels, odd), lambda x: node(x)))))
    earlier = ranked.where("end is not null").select(
        *kind, "id", F.greatest("end", "start").alias("at"), F.when(F.col("end") > F.col("start"), 0).otherwise(2).alias("order"),
        F.inline(F.concat(same, F.transform(F.filter(levels, lambda x: ~odd(x)), lambda x: node(x, 1)))))
    met = later.unionByName(earlier)
    starts = F.col("order") == 1
    tree = Window.partitionBy(*kind, "level", "node")
    upto_here = (Window.unboundedPreceding, Window.currentRow)
    age = F.lit(datetime(2100, 1, 1)).cast("timestamp_ntz") - F.col("at")  # least for the latest
    following = F.min(F.when(starts, F.struct("at", "id"))).over(tree.orderBy(F.desc("at"), F.desc("order")).rowsBetween(*upto_here))
    preceding = F.min(F.when(~starts, F.struct(age.alias("age"), "id"))).over(tree.orderBy("at", "order").rowsBetween(*upto_here))
    chosen = met.withColumn("next", F.when(~starts, following)).withColumn("previous", F.when(starts, preceding)) \
        .groupBy("market", "id").agg(F.min("next")["id"].alias("next"), F.min("previous")["id"].alias("previous"))
    back = chosen.where("next is not null").select("market", F.col("id").alias("previous"), F.col("next").alias("id"))
    return chosen.where("previous is not null").select("market", "id", "previous").join(back, ["market", "id", "previous"])


def reposted_vehicles(versions: DataFrame) -> DataFrame:
    """Every listing with its vehicle: vehicle_id, listing_number, offered_since and first_price.

    ``versions`` has market, id, scd_id, valid_from, valid_to, title, year, km and
    price_amount.  A listing without a year or title words is a vehicle of its own.
    """
    spans = listing_spans(versions).checkpoint()
    steps = successions(spans).select("market", "id", F.col("previous").alias("vehicle_id"), F.lit(1).alias("before")).checkpoint()
    while True:  # each round doubles how far a listing looks back
        onward = steps.select("market", F.col("id").alias("vehicle_id"), F.col("vehicle_id").alias("_to"), F.col("before").alias("_more"))
        if steps.join(onward, ["market", "vehicle_id"], "left_semi").isEmpty():
            break
        steps = steps.join(onward, ["market", "vehicle_id"], "left").select(
            "market", "id", F.coalesce("_to", "vehicle_id").alias("vehicle_id"),
            (F.col("before") + F.coalesce("_more", F.lit(0))).alias("before")).checkpoint()
    first = spans.select("market", F.col("id").alias("vehicle_id"), F.col("start").alias("offered_since"), "first_price")
    return spans.select("market", "id").join(steps, ["market", "id"], "left") \
        .select("market", "id", F.coalesce("vehicle_id", "id").alias("vehicle_id"),
                (F.coalesce("before", F.lit(0)) + 1).cast("long").alias("listing_number")) \
        .join(first, ["market", "vehicle_id"]) \
        .select("market", "id", "vehicle_id", "listing_number", "offered_since", "first_price")
