"""Landed result pages -> flattened raw rows.

A result page carries an ``items`` array of nested listing objects.  Pages
are read with an explicit schema (never an inferred one, which would change
with whichever optional fields a crawl happened to contain), exploded with
their position, and flattened into ``parent_child`` columns.  A page read
twice counts once: the read with the latest ``fetched_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingscope.markets import NESTED_ITEM_OBJECTS, RAW_ITEM_COLUMNS

PAGE_KEY = ["market", "crawl_id", "page"]
PAGE_COLUMNS = ["market", "crawl_id", "crawl_ts", "page", "position", "fetched_at"]


def item_schema() -> T.StructType:
    """The nested item layout of a result page, for both markets."""
    fields = []
    nested_done = set()
    for name, dtype in RAW_ITEM_COLUMNS:
        parent = name.split("_", 1)[0] if "_" in name else None
        if parent in NESTED_ITEM_OBJECTS:
            if parent not in nested_done:
                fields.append(T.StructField(parent, T.StructType(
                    [T.StructField(c, t) for c, t in NESTED_ITEM_OBJECTS[parent]])))
                nested_done.add(parent)
        else:
            fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


def page_schema() -> T.StructType:
    """Explicit schema of a landed result page."""
    return T.StructType([
        T.StructField("crawl_id", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("crawl_ts", T.TimestampNTZType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("total_pages", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("items", T.ArrayType(item_schema())),
    ])


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed pages with the explicit page schema."""
    return spark.read.schema(page_schema()).parquet(path)


def latest_reads(pages: DataFrame) -> DataFrame:
    """One read per (market, crawl, page): the latest ``fetched_at``."""
    w = Window.partitionBy(*PAGE_KEY).orderBy(F.col("fetched_at").desc())
    return pages.withColumn("_read", F.row_number().over(w)).where(F.col("_read") == 1).drop("_read")


def flatten_columns(item: Column, item_type: T.StructType, sep: str = "_", prefix: str = "") -> dict[str, Column]:
    """``parent_child`` name -> expression for every leaf of a nested struct.

    Structs are walked recursively; arrays stay whole.
    """
    out = {}
    for f in item_type.fields:
        c = item[f.name]
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.update(flatten_columns(c, f.dataType, sep, name + sep))
        else:
            out[name] = c
    return out


def flatten_items(pages: DataFrame) -> DataFrame:
    """One flattened row per item, duplicates kept, with its page and position.

    Every declared raw column is present; a field the input lacks is a NULL of
    its declared type.
    """
    exploded = pages.select(*[c for c in PAGE_COLUMNS if c != "position"],
                            F.posexplode("items").alias("position", "_item"))
    items_type = pages.schema["items"].dataType.elementType
    leaves = flatten_columns(F.col("_item"), items_type)
    cols = []
    for name, dtype in RAW_ITEM_COLUMNS:
        expr = leaves.get(name)
        cols.append((expr.cast(dtype) if expr is not None else F.lit(None).cast(dtype)).alias(name))
    return exploded.select(*[F.col(c) if c != "position" else F.col(c).cast("int").alias(c) for c in PAGE_COLUMNS],
                           *cols)


def flattened_feed(pages: DataFrame) -> DataFrame:
    """Flattened raw rows of every landed page (latest read per page)."""
    return flatten_items(latest_reads(pages))


def cap_pages(pages: DataFrame, max_items: int) -> DataFrame:
    """Keep whole pages 1..k with k = max(1, ceil(max_items / 100)); -1 keeps all.

    A filter on the page number, so a log partitioned by page prunes files
    instead of reading and then limiting rows.
    """
    if max_items == -1:
        return pages
    k = max(1, -(-max_items // 100))
    return pages.where((F.col("page") >= 1) & (F.col("page") <= k))


def land_rows(rows: DataFrame, path: str, partition: str = "crawl_id") -> Observation:
    """Write raw rows partitioned by crawl, replacing only the crawls written.

    Dynamic partition overwrite leaves every other crawl's files alone.  The
    returned observation holds the number of rows written.
    """
    obs = Observation("landed")
    observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(partition).parquet(path))
    return obs
