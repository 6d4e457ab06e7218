"""Joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_split(rows: DataFrame, facts: DataFrame, keys: list[str], hot_share: float = 0.001) -> DataFrame:
    """``rows`` left joined with ``facts`` (one row per key) without sending a frequent key to one task.

    Keys with more than ``hot_share`` of all rows, of which there can only be
    ``1 / hot_share``, get their facts by broadcast; the others are shuffled.
    """
    total = rows.count()
    hot = F.broadcast(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_share * total).drop("_n"))
    frequent = rows.join(hot, keys, "left_semi").join(F.broadcast(facts.join(hot, keys, "left_semi")), keys, "left")
    return rows.join(hot, keys, "left_anti").join(facts, keys, "left").unionByName(frequent)
