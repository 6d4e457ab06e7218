"""Comparable prices, the price index and viewed prices against plain Python over made-up and stored rows."""

import datetime as dt
import math
import random
from statistics import median

import pytest

from listingscope.operators import comparables
from listingscope.operators import prices as PR
from listingscope.plans import prices as price_jobs
from listingscope.plans.history import shared_history
from listingscope.plans.listings import comparable_prices, current_by_market
from listingscope.markets import CARS, MOTORCYCLES


def model(rows) -> dict:
    """rows: (market, id, title, year, price)."""
    words = {r[:2]: {w for w in (r[2] or "").lower().split(" ") if w} for r in rows}
    usable = [r for r in rows if words[r[:2]] and r[3] is not None and r[4] is not None and not math.isnan(r[4])]
    found = {}
    for r in rows:
        a = words[r[:2]]
        near = [o[4] for o in usable if r in usable and o[0] == r[0] and o[1] != r[1] and abs(o[3] - r[3]) <= 1
                and 2 * len(a & words[o[:2]]) >= len(a | words[o[:2]])]
        middle = median(near) if near else None
        found[r[:2]] = (len(near), middle, r[4] / middle if middle else None)
    return found


def compared(df) -> dict:
    return {(r["market"], r["id"]): (r["comparables"], r["median_price"], r["price_ratio"]) for r in df.collect()}


@pytest.mark.parametrize("part", [2000, 3])
def test_comparable_prices(spark, monkeypatch, part):
    monkeypatch.setattr(comparables, "PART_KINDS", part)
    rolls = random.Random(4)
    names = ["Seat", "seat", "Ibiza", "León", "1.6", "TDI", "tdi", "100cv", "5p", "É", ""]
    rows = [(rolls.choice(["cars", "motorcycles"]), str(i), " ".join(rolls.choice(names) for _ in range(rolls.randrange(6))),
             rolls.choice([None, 2009, 2010, 2011, 2015]), rolls.choice([None, math.nan, 0.0, 0.0, 900.0, 1000.0, 1000.0, 2500.5]))
            for i in range(300)] + [("cars", "x", None, 2010, 1.0)]
    rows += [("cars", f"same{i}", "Seat Ibiza", 2010, 100.0 * (i % 7)) for i in range(60)]
    df = spark.createDataFrame(rows, "market string, id string, title string, year int, price double").repartition(3)
    assert compared(comparables.comparable_prices(df)) == model([tuple(r) for r in rows])
    assert comparables.comparable_prices(df.limit(0)).count() == 0


def test_comparable_prices_of_stored_listings(spark, odd_dir):
    rows = [(m, r["id"], r["title"], r["year"], r["price"]) for m, df in current_by_market(spark, odd_dir).items()
            for r in df.select("id", "title", "year", "price").collect()]
    assert compared(comparable_prices(spark, odd_dir)) == model(rows)


DAY = dt.date(2024, 3, 1)


def test_price_index(spark):
    day = lambda n: DAY + dt.timedelta(n)
    rows = [("cars", day(0), "a", 100.0), ("cars", day(1), "a", 110.0), ("cars", day(1), "b", 50.0), ("cars", day(2), "b", 45.0),
            ("cars", day(2), "a", None), ("cars", day(4), "a", 10.0), ("cars", day(5), "a", 20.0), ("cars", day(5), "a", 20.0),
            ("cars", day(5), "c", math.nan), ("cars", day(6), "c", 0.0), ("motorcycles", day(3), "a", 7.0)]
    schema = "market string, date_key date, id string, price double"
    found = {(r["market"], r["date_key"]): (r["matched"], round(r["change"], 9), round(r["price_index"], 6))
             for r in PR.price_index(spark.createDataFrame(rows, schema)).collect()}
    assert found == {("cars", day(0)): (0, 1, 100), ("cars", day(1)): (1, 1.1, 110), ("cars", day(2)): (1, 0.9, 99),
                     **{("cars", day(n)): (0, 1, 99) for n in (3, 4, 5, 6)}, ("motorcycles", day(3)): (0, 1, 100)}
    dearer = spark.createDataFrame([(*r[:3], None if r[3] is None else r[3] * 7) for r in rows], schema)
    assert found == {(r["market"], r["date_key"]): (r["matched"], round(r["change"], 9), round(r["price_index"], 6))
                     for r in PR.price_index(dearer).collect()}
    assert PR.price_index(spark.createDataFrame([], schema)).count() == 0


def test_viewed_price_changes(spark, odd_dir):
    versions = {m.name: shared_history(spark, odd_dir, m).collect() for m in (CARS, MOTORCYCLES)}
    expected = {}
    for q in spark.read.parquet(f"{odd_dir}/detail_requests.parquet").collect():
        own = [v for v in versions[q["market"]] if v["id"] == q["listing_id"]]
        latest = lambda vs: max(vs, key=lambda v: (v["valid_from"], v["scd_id"]), default=None)
        then = latest([v for v in own if v["valid_from"] <= q["requested_at"] and (v["valid_to"] is None or v["valid_to"] > q["requested_at"])])
        now = latest([v for v in own if v["valid_to"] is None])
        before, after = (None if v is None else v["price_amount"] for v in (then, now))
        expected[q["request_id"]] = (q["listing_id"], then and then["scd_id"], before, now is not None, after,
                                     None if None in (before, after) else after - before)
    found = {r["request_id"]: tuple(r)[1:] for r in price_jobs.viewed_price_changes(spark, odd_dir).collect()}
    assert found == expected and any(v[5] for v in found.values())


def test_all_days_of_a_listing_are_dealt_to_one_part(spark):
    days = spark.createDataFrame([("cars", dt.date(2024, 1, 1), "a", 5.0)], "market string, date_key date, id string, price double")
    plan = PR.price_index(days)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "id#" in line]
    assert dealt and not any("date_key#" in line for line in dealt)
