"""Phrases whose words keep together: collocations of two or three words, for each language.

The corpus is mined by partitioning (SON).  A phrase that occurs ``min_count`` times
in all occurs at least ``min_count / shards`` times in one of the shards, so each shard
is mined completely at that lower support, first for pairs, then for triples of frequent
pairs.  The union of what is frequent somewhere holds every frequent phrase.  A last
pass counts the phrases of this union, and all words, exactly.

The union is kept as a bitmap of fixed size over phrase hashes.  It may let a rare
phrase through, never hold a frequent one back, and counts are taken on the words
themselves.  In a corpus too large for the bitmap more phrases are counted in vain;
the result is the same.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingscope.llm.shared import settled, shuffles_freed, table
from listingscope.llm.words import mixed, run_hashes, word_hashes

SHARDS, BITMAP_BITS = 2, 26
#: Texts are cut into parts of about this many bytes.  A task sums up its phrases when it holds this many.
PART_BYTES, BUFFERED, COUNTED = 1 << 20, 1 << 20, 1 << 17
#: Mining needs no more of a phrase's hash; phrases that look alike only add candidates.
MINED_BITS = 40
BREAK = b"\xff"  # no byte of UTF-8 text
ALL_WORDS = (b"",)  # stands for any word
_TABLE = bytearray(range(256))
for _mark in b".,;:!?\n\x0b\x0c\r":
    _TABLE[_mark] = BREAK[0]
_BREAK_HASH = word_hashes([BREAK])[0]
_PIECE = 32768  # bits in one row of Spark's bitmap functions
RANKED_PARTS = 16


def word_parts(text: str | None) -> Iterator[tuple[list[bytes], int]]:
    """The words of a text with BREAK between pieces, part by part, and how many of them the part before had already."""
    raw, start, before = (text or "").encode().lower().translate(bytes(_TABLE)), 0, []
    while start < len(raw):
        end = start + PART_BYTES
        while end < len(raw) and raw[end] not in b" \t\xff":
            end += 1
        words = before + raw[start:end].replace(BREAK, b" \xff ").split()
        yield words, len(before)
        start, before = end, words[-2:]


def phrase_hashes(hashes: np.ndarray, length: int, seen: int, salt: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of words, and which runs are phrases: inside a piece and not all in the first ``seen`` words."""
    runs = run_hashes(hashes, length)
    breaks = np.concatenate([[0], np.cumsum(hashes == _BREAK_HASH)])
    phrase = breaks[length:] == breaks[:-length] if len(runs) else np.zeros(0, dtype=bool)
    phrase[:max(0, seen - length + 1)] = False
    return mixed(runs ^ salt), phrase


def _in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _salt(lang: str) -> np.uint64:
    return word_hashes([lang.encode()])[0]


def _miner(length: int, pairs: Broadcast | None) -> Callable:
    def mine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, shard = [], 0, 0
        for batch in batches:
            for shard, lang, text in zip(batch["shard"], batch["lang"], batch["text"]):
                salt = _salt(lang)
                for words, seen in word_parts(text):
                    hashes = word_hashes(words)
                    phrases, good = phrase_hashes(hashes, length, seen, salt)
                    if pairs is not None and len(phrases):
                        pair = _in_bitmap(pairs.value, phrase_hashes(hashes, 2, 0, salt)[0])
                        good &= pair[:-1] & pair[1:]
                    held.append(phrases[good])
                    size += len(held[-1])
                    if size > BUFFERED:
                        yield _summed(shard, held)
                        held, size = [], 0
        if size:
            yield _summed(shard, held)

    return mine


def _summed(shard: int, phrases: list[np.ndarray]) -> pd.DataFrame:
    found, n = np.unique(np.concatenate(phrases) >> np.uint64(64 - MINED_BITS), return_counts=True)
    return pd.DataFrame({"shard": np.int32(shard), "phrase": found.view(np.int64), "n": n})


def _mined(docs: DataFrame, length: int, min_count: int, shards: int, pairs: Broadcast | None = None) -> np.ndarray:
    """A bitmap of the phrases that are frequent in some shard and may be so in all.

    Where a phrase is not frequent, it occurs ``support - 1`` times at most.
    """
    support = math.ceil(min_count / shards)
    counts = docs.mapInPandas(_miner(length, pairs), "shard int, phrase long, n long")
    local = counts.groupBy("shard", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= support)
    frequent = local.groupBy("phrase").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("found_in")) \
        .where(F.col("n") + (shards - F.col("found_in")) * (support - 1) >= min_count)
    bit = F.shiftrightunsigned("phrase", MINED_BITS - BITMAP_BITS)
    rows = frequent.groupBy(F.floor(bit / _PIECE).alias("piece")) \
        .agg(F.bitmap_construct_agg(bit % _PIECE).alias("bits")).collect()
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, dtype=np.uint8)
    for row in rows:  # at most 2 ** BITMAP_BITS bits in all
        bitmap[row["piece"] * _PIECE // 8:][:_PIECE // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap


def _counter(pairs: Broadcast, triples: Broadcast) -> Callable:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                salt, found = _salt(lang), Counter()
                for text in texts:
                    for words, seen in word_parts(text):
                        hashes = word_hashes(words)
                        for length, bitmap in ((1, None), (2, pairs), (3, triples)):
                            phrases, good = phrase_hashes(hashes, length, seen, salt)
                            if bitmap:
                                good &= _in_bitmap(bitmap.value, phrases)
                            else:
                                found[ALL_WORDS] += int(good.sum())
                            found.update(compress(zip(*(words[i:] for i in range(length))), good.tolist()))
                        if len(found) > COUNTED:
                            yield _tally(lang, found)
                            found = Counter()
                if found:
                    yield _tally(lang, found)

    return count


def _tally(lang: str, found: Counter[tuple[bytes, ...]]) -> pd.DataFrame:
    return pd.DataFrame({"lang": [lang] * len(found), "phrase": [b" ".join(p).decode() for p in found], "n": list(found.values())})


def phrase_counts(docs: DataFrame, min_count: int = 10, shards: int = SHARDS) -> DataFrame:
    """lang, phrase, words (1 to 3) and f: all that occur ``min_count`` times or more; the empty phrase counts all words."""
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text",
                       (F.spark_partition_id() % shards).alias("shard")).where(F.col("text").isNotNull())
    with shuffles_freed(docs.sparkSession):
        pairs = context.broadcast(_mined(docs, 2, min_count, shards))
        triples = context.broadcast(_mined(docs, 3, min_count, shards, pairs))
    counts = docs.select("lang", "text").mapInPandas(_counter(pairs, triples), "lang string, phrase string, n long") \
        .groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
    return counts.where((F.col("f") >= min_count) | (F.col("phrase") == "")) \
        .withColumn("words", F.when(F.col("phrase") != "", F.size(F.split("phrase", " "))).otherwise(0))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a² / (left * right)), exact beyond 64 bits."""
    wide = lambda c: c.cast("decimal(16,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide(a) * wide(a)), wide(left) * wide(right)).cast("long")


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, absorbed_percent: int = 50) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts it is cut into where they
    attract each other least, ``n`` all words of the language.  A phrase goes if a
    longer one that holds it occurs at least ``absorbed_percent`` as often.

    NULL texts count as empty, NULL languages as ``und``.  Repeated rows count as
    often as they occur; other columns are ignored; an empty table gives no rows.
    """
    counts = settled(phrase_counts(docs, min_count))
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    frequent = counts.where("words > 0")
    phrases = frequent.where("words > 1")

    word = F.split("phrase", " ")
    cut = lambda first, last: F.array_join(F.slice(word, first, last - first + 1), " ")
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "words",
                          F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")) \
        .withColumn("left", cut(F.lit(1), F.col("k"))).withColumn("right", cut(F.col("k") + 1, F.col("words")))
    part = lambda side, f: frequent.select("lang", F.col("phrase").alias(side), F.col("f").alias(f))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]) \
        .withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("c")) \
        .select("lang", "phrase", "a", "c.l", "c.r", "c.score")

    inside = phrases.where("words = 3").select("lang", F.explode(F.array(cut(F.lit(1), F.lit(2)), cut(F.lit(2), F.lit(3)))).alias("phrase"), "f") \
        .groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    free = weakest.join(inside, ["lang", "phrase"], "left") \
        .where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))
    # first within parts of a language, so that the last step reads no more than RANKED_PARTS * top rows
    for group in (["lang", F.pmod(F.hash("phrase"), F.lit(RANKED_PARTS))], ["lang"]):
        best = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        free = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return free.join(totals, "lang") \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in all documents."""
    return collocations(table(spark, data_dir, "documents"))
