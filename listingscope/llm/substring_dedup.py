"""Remove passages of fifty words or more that an earlier document holds already.

A window is fifty consecutive words.  A word goes if it lies in a window whose
word sequence also starts in a document with a smaller doc_id.  Comparing every
window would move the corpus many times over, so each window has an anchor: the
smallest hash among its runs of 25 words.  Equal windows have equal anchors, and
neighbouring windows mostly share one, so only a few percent as many anchors are
shuffled to find those that several documents hold.  Only the windows under such
anchors are then compared themselves.  No passage is missed.

Documents with equal word sequences are compared once, as one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.llm.shared import settled, table
from listingscope.llm.words import run_hashes, word_hashes

WINDOW_WORDS, ANCHOR_WORDS = 50, 25


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def window_anchors(hashes: np.ndarray) -> np.ndarray:
    """The anchor of every window, in order."""
    if len(hashes) < WINDOW_WORDS:
        return hashes[:0]
    return sliding_window_view(run_hashes(hashes, ANCHOR_WORDS), WINDOW_WORDS - ANCHOR_WORDS + 1).min(axis=1)


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = _words(text)
            anchors = np.unique(window_anchors(word_hashes(words))).view(np.int64)
            out.append((doc_id, len(words), _digest(words), anchors))
        yield pd.DataFrame(out, columns=["doc_id", "n_words", "words_sha256", "anchors"])


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, shared in zip(batch["doc_id"], batch["text"], batch["shared"]):
            hashes = word_hashes(_words(text))
            starts = np.flatnonzero(np.isin(window_anchors(hashes), np.asarray(shared).view(np.uint64)))
            out.append((doc_id, starts.astype(np.int32), run_hashes(hashes, WINDOW_WORDS)[starts].view(np.int64)))
        yield pd.DataFrame(out, columns=["doc_id", "starts", "windows"])


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, starts in zip(batch["doc_id"], batch["text"], batch["starts"]):
            words = _words(text)
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, np.asarray(starts) + WINDOW_WORDS, -1)
            kept = [w for w, covered in zip(words, np.cumsum(edges)) if not covered]
            out.append((doc_id, len(words) - len(kept), b" ".join(kept).decode(), _digest(kept)))
        yield pd.DataFrame(out, columns=["doc_id", "n_removed", "kept_text", "kept_sha256"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """What stays of every document: doc_id, n_words, n_removed, kept_text, kept_sha256.

    kept_text has the words that stay, joined by spaces; it is NULL where
    nothing was removed, so that untouched texts are not moved.  NULL and
    empty texts have no words.  doc_id must be unique; an empty table gives no rows.
    """
    texts = docs.select("doc_id", "text")
    read = settled(texts.mapInPandas(_anchors, "doc_id long, n_words long, words_sha256 string, anchors array<long>"))
    copies = read.where(F.col("n_words") >= WINDOW_WORDS).groupBy("words_sha256") \
        .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    marked = settled(read.drop("anchors").join(copies, "words_sha256", "left")
                     .withColumn("copy", F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))).drop("first"))

    anchors = read.join(marked.where("copy").select("doc_id"), "doc_id", "left_anti") \
        .select("doc_id", F.explode("anchors").alias("anchor"))
    common = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").select("anchor")
    shared = anchors.join(common, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("shared"))
    suspects = settled(texts.join(shared, "doc_id"))

    windows = settled(suspects.mapInPandas(_windows, "doc_id long, starts array<int>, windows array<long>")) \
        .select("doc_id", F.explode(F.arrays_zip("starts", "windows")).alias("w")) \
        .select("doc_id", F.col("w.starts").alias("start"), F.col("w.windows").alias("window"))
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")) \
        .where("first < last").select("window", "first")
    repeats = windows.join(first, "window").where("doc_id > first") \
        .groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    cut = suspects.select("doc_id", "text").join(repeats, "doc_id") \
        .mapInPandas(_without, "doc_id long, n_removed long, kept_text string, kept_sha256 string")

    return marked.join(cut, "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(F.col("copy"), "").otherwise(F.col("kept_text")).alias("kept_text"),
        F.when(F.col("copy"), _digest([])).otherwise(F.coalesce("kept_sha256", "words_sha256")).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how many words repeat earlier documents, and a digest of the rest."""
    return cut_repeats(table(spark, data_dir, "documents")).drop("kept_text")
