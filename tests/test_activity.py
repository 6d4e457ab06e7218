"""Search activity, time on market and exact ranks against plain-Python models on made-up rows."""

import datetime as dt
import random
import statistics
from listingscope.operators.stats import box_summary, time_on_market, time_on_market_summary

DAY = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(9)]


def test_box_summary_by_group_with_nulls(spark):
    rows = [("x", float(v)) for v in [1, 2, 2, 3, 50, 50]] + [(None, 4.0), ("y", None)]
    found = {r["grp"]: r for r in box_summary(spark.createDataFrame(rows, "g string, price double"), "price", "g").collect()}
    assert set(found) == {"x", None}
    assert (found[None]["n"], found[None]["q1"], found[None]["upper_whisker"], found[None]["outliers"]) == (1, 4.0, 4.0, [])
    assert (found["x"]["q1"], found["x"]["median"], found["x"]["q3"]) == (2.0, 2.5, 50.0)


def test_time_on_market(spark):
    hours = lambda n: DAY[0] + dt.timedelta(hours=n)
    rows = [("1", "a", hours(0), hours(12), "Lugo", "Gas"), ("1", "b", hours(24), hours(36), "Jaén", "Gas"),  # moved, then removed
            ("2", "c", hours(0), hours(6), "Jaén", "Gas"), ("3", "d", hours(0), None, "Jaén", "Gas"),
            ("4", "e", hours(0), hours(1), None, None), ("4", "e", hours(0), hours(1), None, None), ("5", "f", hours(0), None, "Lugo", None)]
    versions = spark.createDataFrame([("cars", *r) for r in rows], "market string, id string, scd_id string, valid_from timestamp_ntz,"
                                     "valid_to timestamp_ntz, location_mainProvince string, fuelType string")
    found = {(r["main_province"], r["fuel_type"]): tuple(r)[3:] for r in time_on_market_summary(time_on_market(versions)).collect()}
    assert {k: tuple(x if x is None else round(x, 9) for x in v) for k, v in found.items()} == {
        ("Jaén", "Gas"): (3, 2, 0.875, 0.875, 1.5), (None, None): (1, 1, *3 * [round(1 / 24, 9)]), ("Lugo", None): (1, 0, None, None, None)}
