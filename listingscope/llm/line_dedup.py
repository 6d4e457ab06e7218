"""Remove lines that many documents share, from a corpus that grows and shrinks.

An index holds, for every long line, an exact count of the documents that have it
and the largest doc_id among them.  Lines with enough holders are *common*: they go
from all documents but that last one.  Adding documents raises counts and deleting
them lowers counts, so a line that is no longer common comes back by itself.

Common lines are also kept in cuckoo filters, one for each shard of the lines' hashes.
Most lines of a document are in no filter and need no look at the exact counts; the
few others are confirmed there.  Unlike a Bloom filter, a cuckoo filter can forget a line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.llm.cuckoo import CuckooFilter
from listingscope.llm.shared import ascii_lower, settled, table, text_of

MIN_LENGTH, MIN_HOLDERS = 20, 3
#: Filters up to this total size are sent to all executors; beyond it all lines meet the exact counts.
MAX_FILTER_BYTES = 64 << 20
#: A line in more than this share of all (document, line) pairs is joined by broadcast: at most 1 / share lines are.
HOT_SHARE = 1e-4
LINE = ["line_a", "line_b"]
SPACE = " \t\n\x0b\x0c\r"


@dataclass
class LineIndex:
    """Save the tables to go on with the index later."""

    holders: DataFrame  # line_a, line_b, doc_id: the long lines of every document
    counts: DataFrame   # line_a, line_b, docs, last: how many documents hold a line, and the largest doc_id of them
    filters: DataFrame  # shard, filter: the common lines
    shards: int = 64


def _lines(text: Column) -> Column:
    """Every line without white space around it, A-Z in lower case."""
    return F.transform(F.split(ascii_lower(text), "\n"), lambda line: F.btrim(line, F.lit(SPACE)))


def _hashed(lines: DataFrame) -> DataFrame:
    """Replace the column ``line`` by 128 bits of hash; lines count as equal if these are."""
    return lines.withColumn("line_a", F.xxhash64("line")).withColumn("line_b", F.xxhash64(F.lit("line"), "line")).drop("line")


def _held_lines(docs: DataFrame) -> DataFrame:
    """Each long line of each document once."""
    long = F.array_distinct(F.filter(_lines(text_of()), lambda line: F.length(line) >= MIN_LENGTH))
    return _hashed(docs.select("doc_id", F.explode(long).alias("line")))


def _shard(shards: int) -> Column:
    return F.pmod("line_b", F.lit(shards)).cast("int")


def _update_filter(filters: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    known = CuckooFilter(filters["filter"].iloc[0] if len(filters) else b"")
    keys = changes["line_a"].to_numpy(np.int64).view(np.uint64)
    common = changes["common"].to_numpy(bool)
    known.remove(keys[~common])
    known.add(keys[common])
    shard = (filters if len(filters) else changes)["shard"].iloc[0]
    return pd.DataFrame({"shard": [shard], "filter": [known.stored()]})


def _with_counts(index: LineIndex, holders: DataFrame, counts: DataFrame) -> LineIndex:
    """The index with new counts, and its filters told which lines became common or ceased to be."""
    common = [c.where(F.col("docs") >= MIN_HOLDERS).select(*LINE) for c in (index.counts, counts)]
    changes = common[1].join(common[0], LINE, "left_anti").withColumn("common", F.lit(True)) \
        .unionByName(common[0].join(common[1], LINE, "left_anti").withColumn("common", F.lit(False)))
    filters = index.filters.groupBy("shard").cogroup(changes.withColumn("shard", _shard(index.shards)).groupBy("shard")) \
        .applyInPandas(_update_filter, "shard int, filter binary")
    return LineIndex(holders, counts, settled(filters), index.shards)


def empty_index(spark: SparkSession, shards: int = 64) -> LineIndex:
    return LineIndex(spark.createDataFrame([], "doc_id long, line_a long, line_b long"),
                     spark.createDataFrame([], "line_a long, line_b long, docs long, last long"),
                     spark.createDataFrame([], "shard int, filter binary"), shards)


def add(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with more documents, whose doc_ids it must not hold yet."""
    held = settled(_held_lines(docs))
    new = held.groupBy(LINE).agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last"))
    counts = index.counts.unionByName(new).groupBy(LINE).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))
    return _with_counts(index, index.holders.unionByName(held), settled(counts))


def remove(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without some documents (doc_id), as if they had never been added; unknown ones are ignored."""
    gone = index.holders.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    touched = settled(gone.groupBy(LINE).agg(F.count(F.lit(1)).alias("fewer"), F.max("doc_id").alias("top")))
    holders = settled(index.holders.join(doc_ids, "doc_id", "left_anti"))
    rest = index.counts.join(touched, LINE, "left").withColumn("docs", F.col("docs") - F.coalesce("fewer", F.lit(0))) \
        .where("docs > 0")
    # only lines that lost their last holder need another one
    orphans = rest.where(F.col("top") == F.col("last")).select(*LINE)
    heirs = holders.join(orphans, LINE, "left_semi").groupBy(LINE).agg(F.max("doc_id").alias("heir"))
    counts = rest.join(heirs, LINE, "left").select(*LINE, "docs", F.coalesce("heir", "last").alias("last"))
    return _with_counts(index, holders, settled(counts))


def _maybe_common(lines: DataFrame, index: LineIndex) -> DataFrame:
    """Leave out lines that are in no filter."""
    if (index.filters.agg(F.sum(F.length("filter"))).first()[0] or 0) > MAX_FILTER_BYTES:
        return lines
    stored = lines.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["filter"]) for r in index.filters.collect()})

    @F.pandas_udf("boolean")
    def found(keys: pd.Series, shards: pd.Series) -> pd.Series:
        keys, out = keys.to_numpy(np.int64).view(np.uint64), np.zeros(len(keys), dtype=bool)
        for shard in shards.unique():
            at = np.flatnonzero(shards == shard)
            out[at] = CuckooFilter(stored.value.get(shard, b"")).holds(keys[at])
        return pd.Series(out)

    return lines.where(found("line_a", _shard(index.shards)))


def _kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, dropped in zip(batch["doc_id"], batch["text"], batch["dropped"]):
            dropped = set(dropped)
            kept = "\n".join(line for at, line in enumerate(text.split("\n")) if at not in dropped)
            out.append((doc_id, len(dropped), kept, hashlib.sha256(kept.encode()).hexdigest()))
        yield pd.DataFrame(out, columns=["doc_id", "n_dropped", "kept_text", "kept_sha256"])


def clean(index: LineIndex, docs: DataFrame) -> DataFrame:
    """What stays of documents that are in the index: doc_id, n_lines, n_dropped, kept_text, kept_sha256.

    kept_text is NULL where no line was dropped, so that untouched texts are not
    moved.  NULL and empty texts have one empty line.  Lines shorter than twenty
    characters always stay.  doc_id must be unique; other columns are ignored; an
    empty table gives no rows.
    """
    places = _hashed(docs.select("doc_id", F.posexplode(_lines(text_of())).alias("at", "line"))
                     .where(F.length("line") >= MIN_LENGTH))
    common = index.counts.where(F.col("docs") >= MIN_HOLDERS)
    pairs = index.counts.agg(F.sum("docs")).first()[0] or 0
    hot = F.col("docs") > HOT_SHARE * pairs
    suspects = settled(_maybe_common(places, index))
    found = [suspects.join(F.broadcast(common.where(hot)), LINE),
             suspects.join(F.broadcast(common.where(hot).select(*LINE)), LINE, "left_anti").join(common.where(~hot), LINE)]
    drops = found[0].unionByName(found[1]).where(F.col("doc_id") != F.col("last")) \
        .groupBy("doc_id").agg(F.collect_list("at").alias("dropped"))
    cut = docs.select("doc_id", "text").join(drops, "doc_id") \
        .mapInPandas(_kept, "doc_id long, n_dropped long, kept_text string, kept_sha256 string")
    whole = docs.select("doc_id", F.size(F.split(text_of(), "\n")).cast("long").alias("n_lines"),
                        F.sha2(text_of().cast("binary"), 256).alias("_sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "kept_text",
        F.coalesce("kept_sha256", "_sha256").alias("kept_sha256"))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how many lines go because others share them, and a digest of the rest."""
    docs = table(spark, data_dir, "documents")
    return clean(add(empty_index(spark), docs), docs).drop("kept_text")
