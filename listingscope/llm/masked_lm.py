"""Score texts with a masked language model: how well each word fits what stands on both sides.

A small network sees two words before and two after a masked position and
predicts the symbol there.  Words are hashed to 4,096 symbols, a symbol being one
of 64 classes and one of 64 members, so two small softmax layers give its
probability.  How likely a word is within its symbol comes from a table that
counts every word of the corpus, so a rare word does not profit from a common one
with the same symbol.

The corpus is cut by a hash into parts of about equal size.  In each round some of
the parts train a copy of the network by gradient descent in numpy, and the next
round starts from the average of the copies.  Rounds and parts per round both grow
with the square root of the corpus, and neither depends on how its files are cut.
The sum of the conditional log-probabilities of all words is the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.llm.shared import settled, table, text_of
from listingscope.llm.words import word_hashes
from listingscope.session import work_dir

SIDE = 64
SYMBOLS, DIMENSIONS, REACH = SIDE * SIDE, 16, 2
BATCH, RATE = 4096, 0.3
#: The network's arrays; the last symbol stands for the edge of a text.
SHAPES = {"words": (SYMBOLS + 1, DIMENSIONS), "classes": (SIDE, DIMENSIONS), "to_class": (DIMENSIONS, SIDE),
          "class_bias": (SIDE,), "to_member": (DIMENSIONS, SIDE), "member_bias": (SIDE, SIDE)}
#: Parameters travel in blocks of this length.
BLOCK = 2048
#: Words that one copy of the network learns from in a round, on average.
PART_WORDS = 400_000
#: A word that makes up one in so many words is common.  Executors hold the counts of common words; others are joined.
COMMON_ONE_IN = 1_000_000
Network = dict[str, np.ndarray]


@dataclass
class Model:
    """The network, and the count of every word (word, n) with what scoring needs of it at hand."""

    network: Network
    counts: DataFrame
    common: np.ndarray
    common_counts: np.ndarray
    symbol_sizes: np.ndarray


def fresh_network(seed: int = 3) -> Network:
    rng = np.random.default_rng(seed)
    return {name: (np.zeros(shape) if "bias" in name else rng.normal(0, 0.1, shape)).astype(np.float32)
            for name, shape in SHAPES.items()}


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode().split())


def _symbols(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(SYMBOLS)).astype(np.int16)


def _in_a_row(texts: list[np.ndarray]) -> np.ndarray:
    """The symbols of all texts with edges around each."""
    edge = np.full(REACH, SYMBOLS, dtype=np.int16)
    return np.concatenate([edge, *(part for t in texts for part in (t, edge))])


def _stretches(row: np.ndarray) -> Iterator[np.ndarray]:
    """The row in batches that overlap by what the network sees on each side; those without words are left out."""
    for i in range(REACH, len(row) - REACH, BATCH):
        part = row[i - REACH:i + BATCH + REACH]
        if (part[REACH:-REACH] < SYMBOLS).any():
            yield part


def _forward(net: Network, part: np.ndarray):
    """Places of the words, what the layers see, and their outputs; one column per word."""
    seen, n = net["words"][part], len(part) - 2 * REACH
    at = np.flatnonzero(part[REACH:REACH + n] < SYMBOLS)
    around = sum(seen[d:d + n] for d in range(2 * REACH + 1) if d != REACH)
    context = (around[at] / np.float32(2 * REACH)).T
    kind, member = np.divmod(part[REACH + at], SIDE)
    chosen = np.zeros((SIDE, len(at)), dtype=np.float32)
    chosen[kind, np.arange(len(at))] = 1
    inner = context + net["classes"].T @ chosen
    return (at, context, inner, chosen, kind, member, net["to_class"].T @ context + net["class_bias"][:, None],
            net["to_member"].T @ inner + net["member_bias"].T @ chosen)


def _log_softmax_at(x: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=0)
    return x[wanted, np.arange(len(wanted))] - np.log(np.exp(x).sum(axis=0))


def _softmax_error(x: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=0))
    x /= x.sum(axis=0)
    x[wanted, np.arange(len(wanted))] -= 1
    return x


def log_probabilities(net: Network, row: np.ndarray) -> np.ndarray:
    """For each word in the row the log-probability of its symbol, given the words on both sides."""
    out = [np.zeros(0)]
    for part in _stretches(row):
        *_, kind, member, by_class, by_member = _forward(net, part)
        out.append(_log_softmax_at(by_class, kind) + _log_softmax_at(by_member, member))
    return np.concatenate(out)


def learn(net: Network, row: np.ndarray) -> None:
    """One pass of gradient descent over all words in the row, in place."""
    for part in _stretches(row):
        at, context, inner, chosen, kind, member, by_class, by_member = _forward(net, part)
        d_class, d_member = _softmax_error(by_class, kind), _softmax_error(by_member, member)
        d_inner = net["to_member"] @ d_member
        d_context = (net["to_class"] @ d_class + d_inner) / np.float32(2 * REACH)
        step, mean = np.float32(-RATE / len(at) ** 0.5), np.float32(-RATE / len(at))
        net["to_class"] += mean * (context @ d_class.T)
        net["class_bias"] += step * d_class.sum(axis=1)
        net["to_member"] += mean * (inner @ d_member.T)
        net["member_bias"] += step * (chosen @ d_member.T)
        net["classes"] += step * (chosen @ d_inner.T)
        d_seen = np.zeros((DIMENSIONS, len(part)), dtype=np.float32)
        for d in range(2 * REACH + 1):
            if d != REACH:
                d_seen[:, at + d] += d_context
        for k, weights in enumerate(d_seen):
            net["words"][:, k] += step * np.bincount(part, weights=weights, minlength=SYMBOLS + 1).astype(np.float32)


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words, n = np.unique(np.concatenate([_words(None), *map(_words, batch["text"])]), return_counts=True)
        yield pd.DataFrame({"word": words.view(np.int64), "n": n})


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (its 64-bit hash) occurs in all documents: word, n."""
    return docs.select("text").mapInPandas(_count_batches, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"place": batch["place"], "symbols": [_symbols(_words(t)).tobytes() for t in batch["text"]]})


def _average(copies: pd.DataFrame) -> pd.DataFrame:
    copies = copies.sort_values("part")
    mean = np.average(np.stack(copies["values"]), axis=0, weights=copies["seen"])
    return pd.DataFrame({"block": copies["block"].iloc[:1], "values": [mean.astype(np.float32)]})


def _train_round(parts: DataFrame, net: Network) -> Network:
    """Every part trains its own copy of the network; returns their average by the words they have seen."""
    start = parts.sparkSession.sparkContext.broadcast(net)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, texts in zip(batch["part"], batch["texts"]):
                own = {name: values.copy() for name, values in start.value.items()}
                row = _in_a_row([np.frombuffer(t, dtype=np.int16) for t in texts])
                learn(own, row)
                flat = np.concatenate([own[name].ravel() for name in SHAPES])
                blocks = [flat[i:i + BLOCK] for i in range(0, len(flat), BLOCK)]
                yield pd.DataFrame({"part": part, "block": range(len(blocks)), "seen": int((row < SYMBOLS).sum()),
                                    "values": blocks})

    copies = parts.mapInPandas(train, "part long, block int, seen long, values array<float>").where("seen > 0")
    blocks = copies.groupBy("block").applyInPandas(_average, "block int, values array<float>").toPandas()
    start.destroy()
    if not len(blocks):
        return net
    flat = np.concatenate(list(blocks.sort_values("block")["values"])).astype(np.float32)
    ends = np.cumsum([int(np.prod(shape)) for shape in SHAPES.values()])
    return {name: part.reshape(SHAPES[name]) for name, part in zip(SHAPES, np.split(flat, ends[:-1]))}


def _train_rounds(docs: DataFrame, n_words: int, part_words: int) -> Network:
    """Learn from every word of every document; an empty corpus gives the untrained network."""
    spark, net = docs.sparkSession, fresh_network()
    parts = math.ceil(n_words / part_words)
    rounds = math.ceil(parts ** 0.5)
    if not parts:
        return net
    path = work_dir(spark, "language-model")
    part = F.pmod("place", F.lit(parts))
    in_order = F.array_sort(F.collect_list(F.struct("place", "symbols")))
    docs.select(F.xxhash64("doc_id", text_of()).alias("place"), "text").mapInPandas(_encode, "place long, symbols binary") \
        .groupBy(part.alias("part")).agg(in_order["symbols"].alias("texts")) \
        .withColumn("round", F.col("part") % rounds).write.partitionBy("round").parquet(path)
    stored = spark.read.schema("part long, texts array<binary>, round int").parquet(path)
    for number in range(rounds):
        net = _train_round(stored.where(F.col("round") == number).select("part", "texts"), net)
    return net


def train_network(docs: DataFrame, part_words: int = PART_WORDS) -> Model:
    """Count all words and train the network on them."""
    counts = settled(count_words(docs))
    sizes = np.ones(SYMBOLS)
    # each word counts once more than it was seen, and one place per symbol is left for words never seen
    for r in counts.groupBy(F.col("word").bitwiseAND(SYMBOLS - 1).alias("symbol")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        sizes[r["symbol"]] += r["n"]
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * COMMON_ONE_IN >= total
    common = counts.where(is_common).toPandas()
    words = common["word"].to_numpy(np.int64)
    order = np.argsort(words)
    return Model(_train_rounds(docs, total, part_words), counts.where(~is_common), words[order],
                 common["n"].to_numpy(np.int64)[order], sizes)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_words, log_likelihood (sum over all words) and mean_log_likelihood of every document.

    Texts without words (NULL, empty) have the sum 0 and no mean.  Repeated rows
    give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.network, model.common, np.log1p(model.common_counts), np.log(model.symbol_sizes)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net, common, log_counts, log_sizes = shared.value
        for batch in batches:
            texts = [_words(t) for t in batch["text"]]
            lengths = [len(t) for t in texts]
            words, owner = np.concatenate([_words(None), *texts]), np.repeat(np.arange(len(texts)), lengths)
            symbols = [_symbols(t) for t in texts]
            each = log_probabilities(net, _in_a_row(symbols)) - log_sizes[_symbols(words)]
            words, rare = words.view(np.int64), np.ones(len(words), dtype=bool)
            if len(common):
                at = np.minimum(np.searchsorted(common, words), len(common) - 1)
                rare = common[at] != words
                each += np.where(rare, 0, log_counts[at])
            ends = np.cumsum(np.bincount(owner[rare], minlength=len(texts)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": lengths,
                                "log_likelihood": np.bincount(owner, weights=each, minlength=len(texts)),
                                "rare": np.split(words[rare], ends[:-1])})

    scored = settled(docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_words long, log_likelihood double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("word")).join(model.counts, "word") \
        .groupBy("row").agg(F.sum(F.log1p("n")).alias("rare_words"))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_words", (F.col("log_likelihood") + F.coalesce("rare_words", F.lit(0.0))).alias("log_likelihood")) \
        .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all documents and score each of them."""
    docs = table(spark, data_dir, "documents")
    return score(docs, train_network(docs))
