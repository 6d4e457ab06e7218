"""Hand cases for search, paging, statistics, the calendar and page caps."""

import datetime as dt

from listingscope.functions.calendar import calendar_dimension
from listingscope.functions.cleaning import iso_instant
from listingscope.operators import stats as ST
from listingscope.sources import feed

LISTING = "id string, title string, km int, year int, main_province string, fuel_type string, price double, offer_type string"


def listings(spark):
    return spark.createDataFrame([
        ("1", "Seat Ibiza TDI", 90000, 2015, "Madrid", "Diesel", 8500.0, "Used"),
        ("2", "CITROËN C3", 0, 2018, "Álava", "Petrol", 15000.0, "Used"),
        ("3", "Kia cee'd", 100000, 2012, "Madrid", None, 7000.0, "New"),
        ("4", "Seat Leon", 100001, 2019, None, "Diesel", None, "Used"),
        ("5", None, 10, 2020, "Madrid", "diesel", 100.0, "Used"),
    ], LISTING)


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_trend_line(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 9.0), (5.0, None)], "price double, km double")
    r = ST.ols_fit(df, "price", "km").collect()[0]
    assert r["n"] == 4 and abs(r["slope"] - 2.2) < 1e-9 and abs(r["intercept"] + 0.5) < 1e-9
    assert abs(r["r2"] - 0.930769) < 1e-6
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "price double, km double")
    assert ST.ols_fit(flat, "price", "km").collect()[0]["slope"] is None


def test_box_summaries(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "price double")
    mid = ST.box_summary(df, "price", None, "midpoint").collect()[0]
    assert (mid["q1"], mid["median"], mid["q3"]) == (2.5, 4.5, 6.5)
    assert (mid["lower_whisker"], mid["upper_whisker"], mid["outliers"]) == (1.0, 7.0, [100.0])
    lin = ST.box_summary(df, "price", None, "linear").collect()[0]
    assert (lin["q1"], lin["median"], lin["q3"]) == (2.75, 4.5, 6.25)


def test_calendar_cases(spark):
    assert calendar_dimension(spark, dt.date(2022, 7, 5)).count() == 366
    cal = calendar_dimension(spark, dt.date(2024, 3, 1))
    assert cal.count() == 367
    cal = calendar_dimension(spark, dt.date(2022, 7, 5))
    rows = {r["date_key"]: r for r in cal.collect()}
    r = rows[dt.date(2021, 7, 8)]
    assert (r["week_key"], r["day_of_week"], r["iso_day_of_week"], r["month_key"], r["quarter_key"],
            r["day_of_quarter"], r["ordinal_weekday_of_month"]) == (202127, 4, 4, "202107", 20213, 8, 1)
    r = rows[dt.date(2022, 1, 2)]
    assert (r["week_key"], r["day_of_week"], r["iso_day_of_week"], r["day_name"]) == (202152, 0, 7, "Sunday")
    r = rows[dt.date(2022, 3, 31)]
    assert (r["week_key"], r["day_of_quarter"], r["ordinal_weekday_of_month"], r["month_name"]) == (202213, 90, 5, "March")


def test_iso_instants_apply_offsets(spark):
    df = spark.createDataFrame([("2024-03-09T22:12:54.522845+01:00",), ("2024-03-09T21:12:54.522845Z",),
                                ("2024-03-09T21:12:54",), ("not a date",), (None,), ("2024-13-01T00:00:00Z",)], "s string")
    got = [r[0] for r in df.select(iso_instant("s")).collect()]
    want = dt.datetime(2024, 3, 9, 21, 12, 54, 522845)
    assert got[0] == want and got[1] == want and got[2] == dt.datetime(2024, 3, 9, 21, 12, 54)
    assert got[3:] == [None, None, None]


def test_page_cap_keeps_whole_pages(spark):
    item = {f.name: None for f in feed.item_schema().fields}
    pages = []
    for page, n in ((1, 100), (2, 100), (3, 30)):
        items = [tuple({**item, "id": f"{page}-{i}"}[f.name] for f in feed.item_schema().fields) for i in range(n)]
        pages.append((1, "cars", dt.datetime(2024, 1, 1), page, 3, dt.datetime(2024, 1, 1), items))
    df = spark.createDataFrame(pages, feed.page_schema())
    counts = {n: feed.flatten_items(feed.cap_pages(df, n)).count() for n in (-1, 0, 100, 101, 150, 1000)}
    assert counts == {-1: 230, 0: 100, 100: 100, 101: 200, 150: 200, 1000: 230}
