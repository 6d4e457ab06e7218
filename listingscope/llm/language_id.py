"""Language identification with averaged subword embeddings.

Every run of three or four bytes inside the letters of a text is hashed to an
embedding; their average goes through a linear softmax.  Both are trained by
stochastic gradient descent in numpy on a bounded sample of labelled documents.
A part of the sample calibrates the scores (temperature) and the score below
which a prediction is rejected.  Once trained, an n-gram's embedding times the
output layer is one small row, so a prediction is an average over such rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.llm.shared import table, text_of

BUCKETS, DIMENSIONS = 1 << 14, 16
EPOCHS, RATE = 5, 2.0
#: At most about this many labelled documents are used to learn, shared out evenly among the languages.
SAMPLE_DOCUMENTS = 3000
#: Share of right predictions on the calibration part that the rejection score may turn away.
REJECTED_SHARE = 0.001
CHUNK = 1 << 20
UNKNOWN = "und"
#: ASCII letters in lower case and all bytes of other letters; everything else separates words.
_FOLD = np.full(256, 32, dtype=np.uint32)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Hashed runs of three and four bytes, for one part of the text after the other."""
    raw = np.frombuffer(f" {text or ''} ".encode(), dtype=np.uint8)
    for start in range(0, len(raw), CHUNK):
        b = _FOLD[raw[start:start + CHUNK + 3]]
        if len(b) >= 4:
            three = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16)
            four = three | b[3:] << np.uint32(24)
            # runs of separators say nothing about the language
            words = ~((b[:-3] == 32) & (b[1:-2] == 32) | (b[1:-2] == 32) & (b[2:-1] == 32))
            for run in (three[words], four[words]):
                yield (run * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def counted(text: str | None) -> np.ndarray:
    return sum((np.bincount(g, minlength=BUCKETS) for g in ngrams(text)), np.zeros(BUCKETS, dtype=np.int64))


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # a row for each n-gram bucket, a column for each language
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, text: str | None) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for g in ngrams(text):
            total += np.bincount(g, minlength=BUCKETS) @ self.scores if len(g) > BUCKETS else self.scores[g].sum(axis=0)
            n += len(g)
        return total / max(1, n)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(counts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], seed: int = 7) -> LanguageModel:
    """Learn from n-gram counts (buckets, how often) of labelled documents; every fifth one calibrates."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    output = np.zeros((DIMENSIONS, len(languages)))
    rows = [(at, n / max(1, n.sum()), languages.index(label)) for (at, n), label in zip(counts, labels)]
    learn = [r for i, r in enumerate(rows) if i % 5 or len(rows) < 50]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(learn)):
            at, share, label = learn[i]
            hidden = share @ embeddings[at]
            error = _softmax(hidden @ output)
            error[label] -= 1
            back = output @ error
            output -= rate * np.outer(hidden, error)
            embeddings[at] -= rate * share[:, None] * back * len(at) ** 0.5
    model = LanguageModel(languages, embeddings @ output)
    tuned = [r for i, r in enumerate(rows) if i % 5 == 0]
    logits = np.array([share @ model.scores[at] for at, share, _ in tuned])
    truth = np.array([label for *_, label in tuned])
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    best = _softmax(logits / model.temperature)
    right = best.argmax(axis=1) == truth
    if right.any():
        model.reject_below = min(0.5, float(np.quantile(best.max(axis=1)[right], REJECTED_SHARE)))
    return model


def _sampled(labelled: DataFrame) -> DataFrame:
    """At most about SAMPLE_DOCUMENTS rows, chosen by a hash of doc_id, rare languages in full before common ones."""
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    left, limits = float(SAMPLE_DOCUMENTS), []
    for done, (lang, size) in enumerate(sorted(sizes.items(), key=lambda item: (item[1], item[0]))):
        taken = min(size, left / (len(sizes) - done))
        left -= taken
        limits.append((lang, min(2 ** 63 - 1, int(taken / size * 2 ** 64) - 2 ** 63)))
    chosen = labelled.sparkSession.createDataFrame(limits, "_lang string, _limit long")
    return labelled.join(F.broadcast(chosen), (F.col("lang") == F.col("_lang")) & (F.xxhash64("doc_id") <= F.col("_limit")), "left_semi")


def _packed_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [counted(t) for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"],
                            "at": [np.flatnonzero(n).astype(np.uint16).tobytes() for n in found],
                            "n": [n[n > 0].astype(np.uint32).tobytes() for n in found]})


def learn_from(labelled: DataFrame) -> LanguageModel:
    """Train on a bounded sample of documents (doc_id, text, lang), reduced to n-gram counts before they reach the driver."""
    rows = _sampled(labelled.select("doc_id", "text", "lang")) \
        .mapInPandas(_packed_counts, "doc_id long, lang string, at binary, n binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["lang"], r["at"], r["n"]))
    return train([(np.frombuffer(r["at"], np.uint16), np.frombuffer(r["n"], np.uint32)) for r in rows], [r["lang"] for r in rows])


def _guess(model: LanguageModel, spark: SparkSession) -> Column:
    """lang_pred, score and accepted of the column ``text``."""
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        m, out = shared.value, []
        for text in texts:
            p = _softmax(m.logits(text) / m.temperature)
            out.append((m.languages[int(p.argmax())], float(p.max())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    found = classify(text_of())
    return F.struct(F.when(letters, found["lang_pred"]).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(letters, found["score"]).otherwise(0.0).alias("score"),
                    (letters & (found["score"] >= model.reject_below)).alias("accepted"))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` plus lang_pred, score and accepted, which replace columns of these names.

    A text that is NULL or has no letter is ``und`` with score 0 and not
    accepted, and so is every text if nothing was learned.  Very long texts are
    read in parts.
    """
    rest = [c for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    return docs.select(*rest, _guess(model, docs.sparkSession).alias("_guess")).select(*rest, "_guess.*")


def keep_known(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language is recognised, all columns unchanged."""
    return docs.where(_guess(model, docs.sparkSession)["accepted"])


def held_out() -> Column:
    """Documents that training never sees: a third of them, by the CRC-32 of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learned(docs: DataFrame) -> LanguageModel:
    return learn_from(docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = table(spark, data_dir, "documents")
    found = predict(docs.select("doc_id", "text"), learned(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
