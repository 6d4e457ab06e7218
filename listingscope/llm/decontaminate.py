"""Find benchmark passages in training documents.

Every run of ten words of a benchmark item is a window; a shorter item is one
window.  The distinct windows, as normalised text, are broadcast as a hash
table, and the windows of every document are looked up in it, so a hit is an
equal text and needs no second check.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.llm.shared import ascii_lower, broadcast_if_small, let, table, text_of

WINDOW_WORDS = 10
#: With more distinct windows than this the lookup is a shuffled join.
BROADCAST_WINDOWS = 1_000_000
#: Texts of more bytes are cut into stretches of STRETCH_WORDS words, so that never all windows of a long text are held at once.
LONG_TEXT = 1 << 20
STRETCH_WORDS = 500
#: ASCII characters that separate words, once A-Z are in lower case.
SEPARATOR = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
FIRST_WORDS = rf"^(?:[^{SEPARATOR}]++[{SEPARATOR}]*+){{1,{WINDOW_WORDS - 1}}}+"
STRETCH = rf"[{SEPARATOR}]*+(?:[^{SEPARATOR}]++[{SEPARATOR}]*+){{1,{STRETCH_WORDS}}}+"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, f"[{SEPARATOR}]+"), lambda w: w != "")


def words_of() -> Column:
    return _words(ascii_lower(text_of()))


def _stretches() -> Column:
    """The text in lower case, cut after every STRETCH_WORDS words."""
    return F.regexp_extract_all(ascii_lower(text_of()), F.lit(STRETCH), F.lit(0))


def _overlapping_stretches() -> Column:
    """Stretches as (before, stretch): the words before it, and its text up to where the last window that starts in it ends.

    Other texts than long ones are a single stretch.
    """
    cut = let(_stretches(), lambda all_: F.transform(all_, lambda stretch, i: F.struct(
        (i * STRETCH_WORDS).alias("before"),
        F.concat(stretch, F.coalesce(F.regexp_extract(F.get(all_, i + 1), FIRST_WORDS, 0), F.lit(""))).alias("stretch"))))
    whole = F.array(F.struct(F.lit(0).alias("before"), ascii_lower(text_of()).alias("stretch")))
    return F.when(F.octet_length(text_of()) > LONG_TEXT, cut).otherwise(whole)


def count_words() -> Column:
    """The number of words of the text; those of a long text are never listed all at once."""
    cut = let(_stretches(), lambda all_: F.when(F.size(all_) == 0, 0).otherwise(
        (F.size(all_) - 1) * STRETCH_WORDS + F.size(_words(F.get(all_, F.size(all_) - 1)))))
    return F.when(F.octet_length(text_of()) > LONG_TEXT, cut).otherwise(F.size(words_of())).cast("long")


def _windows(words: Column, length: int) -> Column:
    """All runs of ``length`` words as (start, length, text)."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)) \
        .otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.lit(length).alias("length"), F.array_join(F.slice(words, i, length), " ").alias("window")))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows with the items they occur in."""
    items = benchmark.select("item_id", F.explode(F.array(words_of())).alias("words")).where(F.size("words") > 0)
    whole = F.array(F.struct(F.lit(1).alias("start"), F.size("words").alias("length"),
                             F.array_join("words", " ").alias("window")))
    windows = F.when(F.size("words") < WINDOW_WORDS, whole).otherwise(_windows(F.col("words"), WINDOW_WORDS))
    return items.select("item_id", F.inline(windows)).groupBy("window", "length") \
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold benchmark windows: doc_id, n_hit, items (sorted texts of item_id).

    ``n_hit`` counts the words inside any occurrence of a window.  NULL texts
    have no words; an empty benchmark finds nothing; very long texts are read in stretches.  Rows that share a doc_id
    are reported as one.
    """
    known = benchmark_windows(benchmark)
    lengths = sorted(r["length"] for r in known.select("length").distinct().collect())
    if not lengths:
        return docs.select("doc_id", F.lit(0).cast("long").alias("n_hit"),
                           F.array().cast("array<string>").alias("items")).limit(0)
    windows = let(_words(F.col("stretch")), lambda words: F.concat(*(_windows(words, n) for n in lengths)))
    hits = docs.select("doc_id", F.inline(_overlapping_stretches())).select("doc_id", "before", F.inline(windows)) \
        .withColumn("start", F.col("before") + F.col("start")) \
        .join(broadcast_if_small(known.withColumnRenamed("length", "_length"), BROADCAST_WINDOWS), "window")
    words = hits.select("doc_id", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)).alias("at"),
                        "items")
    each = words.groupBy("doc_id", "at").agg(F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    return each.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"),
                                      F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, unchanged."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how many words, and which benchmark items, leak into it."""
    docs = table(spark, data_dir, "documents")
    leaks = find_leaks(docs, table(spark, data_dir, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return docs.select("doc_id", count_words().alias("n_words")).join(leaks, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
