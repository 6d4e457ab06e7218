"""Feed drift, price drivers and restated prices against plain-Python models on made-up rows."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from listingscope.markets import MOTORCYCLES
from listingscope.operators.price_drivers import price_drivers
from listingscope.operators.restatements import restated_prices, unsure_nights

START = dt.datetime(2024, 3, 1)
LISTING = "market string, km int, year int, fuel_type string, main_province string, price double"


def test_price_drivers_finds_the_effects_that_made_the_prices(spark):
    rolls = random.Random(5)
    fuels, provinces = {"Gas": 0.1, "Diesel": -0.2, None: 0.4}, {"Lugo": 0.3, "Jaén": 0.0, None: -0.1}
    rows = []
    for _ in range(400):
        km, year, fuel, province = rolls.randrange(200000), rolls.randrange(1990, 2024), rolls.choice([*fuels]), rolls.choice([*provinces])
        price = math.exp(9 - 0.05 * km / 10000 + 0.08 * (year - 2000) + fuels[fuel] + provinces[province])
        rows.append(("cars", km, year, fuel, province, price))
    odd = [("cars", 1, None, "Gas", "Lugo", 5.0)] + [("cars", 1, 2000, "Gas", "x", p) for p in (None, 0.0, -1.0, math.nan, math.inf)]
    found = {(r["attribute"], r["value"]): (r["listings"], r["price_factor"])
             for r in price_drivers(spark.createDataFrame(rows + odd, LISTING)).collect()}
    assert found.pop(("km", None)) == (400, pytest.approx(math.exp(-0.05)))
    assert found.pop(("year", None)) == (400, pytest.approx(math.exp(0.08)))
    for attribute, effects, at in (("fuel_type", fuels, 3), ("main_province", provinces, 4)):
        mean = sum(effects[r[at]] for r in rows) / 400
        for value, effect in effects.items():
            assert found.pop((attribute, value)) == (sum(r[at] == value for r in rows), pytest.approx(math.exp(effect - mean)))
    assert not found


def test_price_drivers_takes_the_smallest_of_equal_fits(spark):
    # every fuel type is sold in one province only, and mileage follows the year
    rows = [("cars", 10000 * (y - 2000), y, f, f + "land", math.exp(8 + 0.2 * (y - 2000) + 0.6 * (f == "a"))) for f in "ab" for y in (2001, 2004, 2009)]
    found = {(r["attribute"], r["value"]): math.log(r["price_factor"]) for r in price_drivers(spark.createDataFrame(rows, LISTING)).collect()}
    assert found == pytest.approx({("km", None): 0.1, ("year", None): 0.1, ("fuel_type", "a"): 0.15, ("fuel_type", "b"): -0.15,
                                   ("main_province", "aland"): 0.15, ("main_province", "bland"): -0.15})
    alone = price_drivers(spark.createDataFrame([("cars", 5, 2000, None, None, 7.0)], LISTING)).collect()
    assert np.allclose([r["price_factor"] for r in alone], 1) and len(alone) == 4
    assert price_drivers(spark.createDataFrame([], LISTING)).count() == 0


def test_restated_prices(spark):
    rolls = random.Random(11)
    hours = lambda n: START + dt.timedelta(hours=n)
    crawls = [(i, hours(24 * i), hours(24 * i + rolls.choice([1, 1, 30, 60]))) for i in range(9)]
    crawls[0] = (0, hours(1), hours(70))  # nothing is known on the first nights
    assert unsure_nights([(1, hours(0), hours(24)), (2, hours(30), hours(48))]) == []
    assert unsure_nights([(1, hours(0), hours(49))]) == [hours(24), hours(48)]

    ids = [str(i) for i in range(30)]
    stored = [(i, f"{i}-{r}", -r, rolls.choice([None, float(r)])) for i in ids for r in range(rolls.choice([0, 1, 1, 2, 4]))]
    log = {(c, i): rolls.choice([None, 1.0, 2.0]) for c, *_ in crawls for i in ids if rolls.random() < (0.9 if int(i) % 2 else 0.4)}

    def shown(applied):
        """Replay with a stack of open versions per listing."""
        opened = {i: [v[3] for v in sorted((v for v in stored if v[0] == i), key=lambda v: v[2])] for i in ids}
        for c in applied:
            for i in ids:
                if (c, i) in log:
                    opened[i][-1:] = [log[c, i]]
                else:
                    opened[i][-1:] = []
        return {i: versions[-1] for i, versions in opened.items() if versions}

    expected = set()
    for day in range(1, 14):
        night = hours(24 * day)
        then = shown([c for c, t, f in crawls if t < night and f <= night])
        final = shown([c for c, t, _ in crawls if t < night])
        expected |= {(night, i, i in then, then.get(i), i in final, final.get(i)) for i in ids
                     if (i in then, then.get(i)) != (i in final, final.get(i))}

    rest = [c for c in MOTORCYCLES.tracked_columns if c not in ("id", "price_amount")]
    typed = lambda rows, columns: spark.createDataFrame(rows, columns).selectExpr(
        "*", *[f"cast(null as {MOTORCYCLES.raw_types[c].simpleString()}) as {c}" for c in rest])
    seen = typed([(c, i, p, page, 0) for (c, i), p in log.items() for page in (1, 1)], "crawl_id long, id string, price_amount double, page int, position int")
    snapshot = typed([(i, s, START + dt.timedelta(days=r - 9), None, p) for i, s, r, p in stored],
                     "id string, scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, price_amount double")
    found = [tuple(r) for r in restated_prices(seen, snapshot, crawls, MOTORCYCLES).collect()]
    assert set(found) == expected and len(found) == len(expected) > 20
    assert restated_prices(seen, snapshot, [(1, hours(0), hours(2))], MOTORCYCLES).count() == 0
