"""Pieces the text operators share: tables, words, sizes, cut lineage, numbering."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingscope.session import checkpoint_root

#: A word: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where the body's lambdas use it often."""
    return F.transform(F.array(value), body)[0]


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written to the shared checkpoint folder so that lost executors cost no recomputing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it has ended; otherwise they stay until the driver collects garbage.

    For queries built and collected inside, whose shuffles nothing reads again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcasting if it has at most ``max_rows`` rows; otherwise Spark joins by shuffling."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def numbered(df: DataFrame, key: str, order: str, out: str, bins: int = 1024) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, also where one key holds most rows.

    Rows are dealt into ``bins`` by a hash of ``order``; each bin is numbered
    on its own and starts where the bins before it end.
    """
    df = df.withColumn("_bin", F.pmod(F.xxhash64(order), F.lit(bins)).cast("int"))
    counts = df.groupBy(key, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(key, "_bin", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(key, "_bin").orderBy(order)) - 1
    return df.withColumn("_own", own).join(starts, [key, "_bin"]) \
        .withColumn(out, (F.col("_start") + F.col("_own")).cast("long")).drop("_bin", "_own", "_start")
