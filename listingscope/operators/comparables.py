"""Prices of similar listings: a set-similarity join on title words, then a median per listing.

Listings with the same market, year and title words are one *kind*, so a title
used a thousand times is compared once.  Two kinds are similar if their years
differ by one at most and they share half of all their words.  Such kinds have a
word in common among the rarest ones of each (prefix filtering), and only those are
joined: a make that every title names hardly ever meets itself.  The median comes
from counts by price, never from a list of all neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingscope.operators.joins import left_join_split

#: Words in more than this share of all (title, word) pairs are ranked by how frequent they are; at most 1 / share are.
FREQUENT_SHARE = 1e-4
#: Kinds that one task compares with each other for one word.
PART_KINDS = 2000


def title_words(title: Column) -> Column:
    """The distinct words of a title in lower case, sorted; NULL without any."""
    words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower(title), " "), lambda w: w != "")))
    return F.when(F.size(words) > 0, words)


def similar_kinds(kinds: DataFrame) -> DataFrame:
    """Pairs (kind, other) of similar kinds, in both directions and each with itself.

    ``kinds`` has one row for each ``kind``: market, year and words.
    """
    words = kinds.select("kind", F.explode("words").alias("word"))
    pairs = words.count()
    frequent = words.groupBy("word").agg(F.count(F.lit(1)).alias("uses")).where(F.col("uses") > FREQUENT_SHARE * pairs)
    ranked = words.join(F.broadcast(frequent), "word", "left").groupBy("kind").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word"))).alias("ranked"))
    # sets that share half of their union have a word in common among these
    prefix = F.slice("ranked.word", F.lit(1), F.size("words") - F.ceil(F.size("words") / 2).cast("int") + 1)
    kinds = kinds.join(ranked, "kind").select("kind", "market", "year", "words", prefix.alias("prefix"))

    keyed = kinds.withColumn("word", F.explode("prefix"))
    key = ["market", "word", "year"]
    parts = keyed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / PART_KINDS).alias("parts"))
    held = keyed.join(parts, key).withColumn("part", F.pmod(F.xxhash64("kind"), "parts")).drop("parts")
    asking = keyed.withColumn("year", F.explode(F.array(F.col("year") - 1, F.col("year"), F.col("year") + 1))) \
        .join(parts, key).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    asking = asking.select(*key, "part", F.col("kind").alias("asks"), F.col("words").alias("a"), F.col("prefix").alias("a_prefix"))
    shared = F.size(F.array_intersect("words", "a"))
    first = F.array_sort(F.array_intersect("prefix", "a_prefix"))[0] == F.col("word")  # several words may lead to a pair
    close = 3 * shared >= F.size("words") + F.size("a")
    fits = (2 * F.size("words") >= F.size("a")) & (2 * F.size("a") >= F.size("words"))
    return held.join(asking, [*key, "part"]).where(fits & first & close).select(F.col("asks").alias("kind"), F.col("kind").alias("other"))


def comparable_prices(listings: DataFrame) -> DataFrame:
    """Each listing's price against the median price of similar listings of its market.

    ``listings`` has market, id, title, year and price, one row per id.  Listings
    are comparable if their years differ by at most one and they share at least
    half of all words found in either title; those without a title word, year or
    price are comparable to none.  Returns market, id, price, comparables,
    median_price and price_ratio.
    """
    usable = F.col("year").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
    words = F.when(usable, title_words(F.col("title")))
    rows = listings.select("market", "id", "price", "year", words.alias("words")) \
        .withColumn("kind", F.md5(F.concat_ws(" ", "market", F.col("year").cast("string"), F.array_join("words", " "))))
    rows = rows.withColumn("kind", F.when(F.col("words").isNotNull(), F.col("kind")).otherwise(F.concat(F.lit("-"), "id")))
    priced = rows.where("words is not null").groupBy("kind", "price").agg(
        F.count(F.lit(1)).alias("n"), *[F.any_value(c).alias(c) for c in ("market", "year", "words")]).checkpoint()
    kinds = priced.groupBy("kind").agg(*[F.any_value(c).alias(c) for c in ("market", "year", "words")])

    near = similar_kinds(kinds).join(priced.select(F.col("kind").alias("other"), "price", "n"), "other") \
        .groupBy("kind", "price").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("kind")
    upto = near.withColumn("upto", F.sum("n").over(whole.orderBy("price"))).withColumn("total", F.sum("n").over(whole))
    # the values around the middle, counted with the listing's own price
    middle = F.floor(F.col("total") / 2)
    at = [F.min(F.when(F.col("upto") >= middle + i, F.col("price"))).alias(f"at_{i}") for i in range(3)]
    stats = upto.groupBy("kind").agg(F.max("total").alias("total"), *at)

    others = F.coalesce(F.col("total") - 1, F.lit(0))
    without_own = lambda i: F.when(F.col(f"at_{i}") < F.col("price"), F.col(f"at_{i}")).otherwise(F.col(f"at_{i + 1}"))
    upper = F.when(F.col("total") % 2 == 0, without_own(0)).otherwise(without_own(1))
    median = F.when(others > 0, (without_own(0) + upper) / 2)
    found = left_join_split(rows.select("market", "id", "price", "kind"), stats, ["kind"])
    return found.select("market", "id", "price", others.alias("comparables"), median.alias("median_price")) \
        .withColumn("price_ratio", F.when(F.col("median_price") != 0, F.col("price") / F.col("median_price")))
