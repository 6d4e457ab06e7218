"""Exact deduplication against an index of the texts seen before.

The index is a minimal perfect hash over the distinct SHA-256 digests of the
earlier texts, cut into buckets of bounded size.  A slot holds the whole
digest, the document that stays and the number of copies, so a lookup is
settled by comparing bytes.  Digests that are not in the index form groups of
their own.  Copies are counted before anything is shuffled by digest, so one
text repeated a billion times costs one row per task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.llm import perfect_hash
from listingscope.llm.shared import settled, table, text_of

#: Distinct digests that one bucket of the index holds on average.
BUCKET_DIGESTS = 500
INDEX_SCHEMA = "bucket long, sizes array<long>, bits binary, slots binary"
GROUP_SCHEMA = "digest binary, keep_id long, group_size long"


def digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of the whole text; NULL counts as empty."""
    return docs.select("doc_id", F.unhex(F.sha2(text_of().cast("binary"), 256)).alias("digest"))


def _distinct(rows: DataFrame, buckets: int) -> DataFrame:
    """One row per digest with the largest doc_id, dealt to the index's buckets."""
    return rows.groupBy("digest").agg(F.max("doc_id").alias("winner"), F.count(F.lit(1)).alias("copies")) \
        .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))


def _index_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    words = perfect_hash.as_words(list(rows["digest"]))
    sizes, bits, owners = perfect_hash.build(words)
    slots = np.zeros(len(rows), dtype=perfect_hash.SLOT)
    slots["digest"] = words[owners].view(f"V{perfect_hash.DIGEST_BYTES}")[:, 0]
    slots["winner"] = rows["winner"].fillna(-1).to_numpy(np.int64)[owners]
    slots["copies"] = rows["copies"].to_numpy(np.int64)[owners]
    return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "sizes": [sizes],
                         "bits": [np.packbits(bits).tobytes()], "slots": [slots.tobytes()]})


def build_index(history: DataFrame, buckets: int) -> DataFrame:
    """Index the digests (doc_id, digest) of earlier documents; save it as a table to use it again."""
    return _distinct(history, buckets).groupBy("bucket").applyInPandas(_index_bucket, INDEX_SCHEMA)


def _resolve_bucket(index: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    known = np.zeros(0, dtype=perfect_hash.SLOT)
    if len(index):
        known = np.frombuffer(index["slots"].iloc[0], dtype=perfect_hash.SLOT).copy()
    fresh = rows
    if len(index) and len(rows):
        words = perfect_hash.as_words(list(rows["digest"]))
        sizes = [int(s) for s in index["sizes"].iloc[0]]
        bits = np.unpackbits(np.frombuffer(index["bits"].iloc[0], dtype=np.uint8), count=sum(sizes)).astype(bool)
        slot = perfect_hash.slots(words, sizes, bits)
        stored = known["digest"][slot].copy().view("<u8").reshape(words.shape)
        member = (slot >= 0) & (stored == words).all(axis=1)
        at = slot[member]
        known["winner"][at] = np.maximum(known["winner"][at], rows["winner"].to_numpy(np.int64)[member])
        known["copies"][at] += rows["copies"].to_numpy(np.int64)[member]
        fresh = rows[~member]
    return pd.DataFrame({"digest": [d.tobytes() for d in known["digest"]] + list(fresh["digest"]),
                         "keep_id": np.concatenate([known["winner"], fresh["winner"].to_numpy(np.int64)]),
                         "group_size": np.concatenate([known["copies"], fresh["copies"].to_numpy(np.int64)])})


def resolve(index: DataFrame, incoming: DataFrame, buckets: int) -> DataFrame:
    """Look new digests up in the index: every distinct text of both, with the document that stays."""
    return index.groupBy("bucket").cogroup(_distinct(incoming, buckets).groupBy("bucket")) \
        .applyInPandas(_resolve_bucket, GROUP_SCHEMA)


def drop_repeats(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Mark the documents of both tables whose text repeats in a document with a larger doc_id.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every row.
    NULL and empty texts are equal; other columns are ignored; empty tables
    give no rows.
    """
    old, new = settled(digests(history)), settled(digests(incoming))
    buckets = 1 + old.count() // BUCKET_DIGESTS
    repeated = resolve(build_index(old, buckets), new, buckets).where("group_size > 1")
    return old.unionByName(new).join(repeated, "digest", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents: the older half is indexed, the newer half looked up in it."""
    docs = table(spark, data_dir, "documents")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = ((low or 0) + (high or 0)) // 2
    return drop_repeats(docs.where(F.col("doc_id") <= middle), docs.where(F.col("doc_id") > middle))
