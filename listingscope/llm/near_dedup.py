"""Near-duplicate documents by circulant MinHash.

A document is its set of five-word shingles.  One permutation deals shingles
to positions of a fixed universe, a second one orders the positions; shifting
the second one circularly gives every further coordinate of the signature, so
128 coordinates are the minimum over 128 neighbouring entries of one table.
Documents that agree in a band of four coordinates are candidates.  Whether
two are linked is decided on their full sets.

Texts with equal sets are one class, found before any comparison, and only
classes are compared.  A band shared by many classes is not expanded into all
pairs: members are compared with a few pivots, the classes found linked are
merged, and further pivots are drawn only while the band still holds different
groups.  Every pair of different groups in a band is compared in the end, unless
a 1024-bit summary of their sets already proves that they share too little.  A
crowded band is split over several tasks, and each gets the band's pivots.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingscope.llm.components import connect
from listingscope.llm.shared import settled, table
from listingscope.llm.words import mixed, shingles

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: Sets are that similar if this many times their symmetric difference is at most the sum of their sizes.
MOST_APART = (100 + MIN_PERCENT) // (100 - MIN_PERCENT)
#: 32 bands of 4 coordinates miss a pair at 75 % similarity five times in a million.
BANDS, BAND_ROWS = 32, 4
UNIVERSE_BITS = 22
#: Each shingle of a set marks one bit of this many 64-bit words.
MARK_WORDS = 16
#: Members of a band that one task compares with the pivots.
BAND_PART = 512
#: Pivots grow by this factor from round to round, up to the most a band gets at once.
PIVOT_GROWTH, MOST_PIVOTS = 64, 4096
SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
MARKS = [f"mark{i}" for i in range(MARK_WORDS)]
SET_SCHEMA = "id long, items array<long>, size long, " + ", ".join(f"{m} long" for m in MARKS)


@lru_cache(maxsize=1)
def _order() -> np.ndarray:
    """The second permutation, continued from its start so that every shift is a plain slice."""
    size, coordinates = 1 << UNIVERSE_BITS, BANDS * BAND_ROWS
    order = np.random.default_rng(20).permutation(np.arange(size, dtype=np.uint32))
    return np.concatenate([order, order[:coordinates - 1]])


def signature(items: np.ndarray) -> np.ndarray:
    """The MinHash coordinates of a non-empty set of hashed shingles."""
    shifted = sliding_window_view(_order(), BANDS * BAND_ROWS)
    at = (mixed(items) >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)
    return np.minimum.reduce([shifted[at[i:i + 4096]].min(axis=0) for i in range(0, len(at), 4096)])


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    h = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
    for column in coordinates.astype(np.uint64).reshape(BANDS, BAND_ROWS).T:
        h = mixed(h * np.uint64(0x9E3779B97F4A7C15) + column)
    return h.view(np.int64)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            items = shingles(text, SHINGLE_WORDS)
            a, b = (np.bitwise_xor.reduce(mixed(items + np.uint64(k))) for k in (1, 2)) if len(items) else (0, 0)
            bands = band_keys(signature(items)) if len(items) else []
            out.append((doc_id, len(items), np.uint64(a).astype(np.int64), np.uint64(b).astype(np.int64), bands))
        yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t, SHINGLE_WORDS) for t in batch["text"]]
        marks = np.array([_marks(s) for s in sets], dtype=np.int64).reshape(-1, MARK_WORDS)
        yield pd.DataFrame({"id": batch["doc_id"], "items": [s.view(np.int64) for s in sets],
                            "size": [len(s) for s in sets], **dict(zip(MARKS, marks.T))})


def _marks(items: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * MARK_WORDS, dtype=bool)
    bits[(items % np.uint64(len(bits))).astype(np.int64)] = True
    return np.packbits(bits).view(np.int64)


def _may_link(size_a: Column, size_b: Column) -> Column:
    """Whether sets of these sizes and marks can share 75 % of their union.

    They do if at most a seventh of their summed sizes lies in only one of them.
    Every mark that only one set has stands for at least one such shingle.
    """
    marks = (F.bit_count(F.col(m).bitwiseXOR(F.col(f"a_{m}"))) for m in MARKS)
    most = size_a + size_b
    return (MOST_APART * F.abs(size_a - size_b) <= most) & (MOST_APART * sum(marks, F.lit(0)) <= most)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left, right = (sets.select(F.col("id").alias(x), F.col("items").alias(f"{x}_items")) for x in "ab")
    shared = F.size(F.array_intersect("a_items", "b_items"))
    return pairs.join(left, "a").join(right, "b").withColumn("shared", shared) \
        .where(100 * F.col("shared") >= MIN_PERCENT * (F.size("a_items") + F.size("b_items") - F.col("shared"))) \
        .select("a", "b")


def _groups(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Connected groups of the classes that meet in bands: id, group (its smallest id), for linked ones only."""
    groups, pivots = None, 1
    while True:
        if groups is None:
            known = members.withColumn("group", F.col("id"))
        else:
            known = members.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
        # bands that still hold different groups
        mixed_bands = known.groupBy("band") \
            .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("n")) \
            .where("low < high").select("band", F.ceil(F.col("n") / BAND_PART).alias("parts"))
        known = settled(known.join(mixed_bands, "band"))
        if known.isEmpty():
            return groups
        rank = F.row_number().over(Window.partitionBy("band").orderBy("turn", "id"))
        # small groups first: they are what a large group may still have to take in
        sizes = known.groupBy("band", "group").agg(F.count(F.lit(1)).alias("turn"))
        turns = known.join(sizes, ["band", "group"]) if groups is not None else known.withColumn("turn", F.lit(0))
        chosen = settled(turns.withColumn("rank", rank).where(F.col("rank") <= pivots)
                         .select("band", "parts", F.col("id").alias("a"), F.col("group").alias("a_group"),
                                 *(F.col(c).alias(f"a_{c}") for c in ["size", *MARKS])))
        dealt = known.withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        pivot_copies = chosen.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        pairs = dealt.join(pivot_copies, ["band", "part"]).where((F.col("group") != F.col("a_group")) & _may_link(F.col("size"), F.col("a_size"))) \
            .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
        links = settled(_linked(pairs, sets))
        if groups is None:
            groups = connect(links)
        elif not links.isEmpty():
            groups = connect(links.unionByName(groups.select(F.col("group").alias("a"), F.col("id").alias("b"))))
        members = known.drop("group", "parts").join(
            chosen.select("band", F.col("a").alias("id")), ["band", "id"], "left_anti")
        pivots = min(MOST_PIVOTS, pivots * PIVOT_GROWTH)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates of every document: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their shingle sets share 75 % of their union;
    component_id is the smallest doc_id that links lead to.  Texts without
    words (NULL, empty, white space) are linked with nothing.  Repeated rows of
    one doc_id get the same result each.
    """
    signed = settled(docs.select("doc_id", "text").mapInPandas(_sign, SIGNATURE_SCHEMA))
    classes = settled(signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min_by("bands", "doc_id").alias("bands")))
    entries = classes.select(F.explode("bands").alias("band"), "id")
    crowded = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = settled(entries.join(crowded, "band"))
    compared = members.select(F.col("id").alias("doc_id")).distinct()
    sets = settled(docs.select("doc_id", "text").join(compared, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                   .mapInPandas(_sets, SET_SCHEMA))
    groups = _groups(settled(members.join(sets.drop("items"), "id")), sets)
    component = F.col("id")
    if groups is not None:
        classes, component = classes.join(groups, "id", "left"), F.coalesce("group", "id")
    shared = classes.select("set_a", "set_b", "copies", "id", component.alias("component")) \
        .where("copies > 1 or component != id").select("set_a", "set_b", "component")
    own = F.coalesce("component", "doc_id")
    return signed.drop("bands").join(shared, ["set_a", "set_b"], "left") \
        .select("doc_id", "n_shingles", own.alias("component_id"), (own == F.col("doc_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every group of near-duplicates, all columns unchanged."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document in the table."""
    return near_duplicates(table(spark, data_dir, "documents"))
