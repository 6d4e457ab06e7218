"""Calendar dimension: one row per day of the trailing year, 27 columns.

Every column is a built-in expression of the date, so the calendar needs no
join to build and no shuffle except the ordinal-weekday count, which is a
closed form of the date and the calendar's first day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_COLUMNS = [
    "date_key", "day_of_year", "week_key", "week_of_year", "day_of_week", "iso_day_of_week",
    "day_name", "first_day_of_week", "last_day_of_week", "month_key", "month_of_year",
    "day_of_month", "month_name_short", "month_name", "first_day_of_month", "last_day_of_month",
    "quarter_key", "quarter_of_year", "day_of_quarter", "quarter_desc_short", "quarter_desc",
    "first_day_of_quarter", "last_day_of_quarter", "year_key", "first_day_of_year",
    "last_day_of_year", "ordinal_weekday_of_month",
]


def month_key(d: Column) -> Column:
    """Year and zero-padded month as text, such as ``202207``."""
    return F.date_format(d, "yyyyMM")


def calendar_columns(d: Column, start: Column) -> list[Column]:
    """The calendar columns of date ``d`` in a calendar starting at ``start``."""
    q_start = F.trunc(d, "quarter")
    return [
        d.alias("date_key"),
        F.dayofyear(d).alias("day_of_year"),
        (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int").alias("week_key"),
        F.weekofyear(d).alias("week_of_year"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        (F.weekday(d) + 1).alias("iso_day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.trunc(d, "week").alias("first_day_of_week"),
        F.date_add(F.trunc(d, "week"), 6).alias("last_day_of_week"),
        month_key(d).alias("month_key"),
        F.month(d).alias("month_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        (F.year(d) * 10 + F.quarter(d)).cast("int").alias("quarter_key"),
        F.quarter(d).alias("quarter_of_year"),
        (F.datediff(d, q_start) + 1).cast("int").alias("day_of_quarter"),
        F.concat(F.lit("q"), F.quarter(d).cast("string")).alias("quarter_desc_short"),
        F.concat(F.lit("quarter "), F.quarter(d).cast("string")).alias("quarter_desc"),
        q_start.alias("first_day_of_quarter"),
        F.last_day(F.add_months(q_start, 2)).alias("last_day_of_quarter"),
        F.year(d).cast("int").alias("year_key"),
        F.trunc(d, "year").alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        # n-th such weekday of the month among the calendar's own days: the
        # first, partial month counts from the calendar's start.
        (F.floor(F.datediff(d, F.greatest(F.trunc(d, "month"), start)) / 7) + 1).cast("int")
        .alias("ordinal_weekday_of_month"),
    ]


def calendar_dimension(spark: SparkSession, as_of) -> DataFrame:
    """Every date from one calendar year before ``as_of`` to ``as_of``, inclusive."""
    end = F.lit(as_of).cast("date")
    start = F.add_months(end, -12)
    days = spark.range(1).select(F.explode(F.sequence(start, end)).alias("date_key"))
    return days.select(*calendar_columns(F.col("date_key"), start))
