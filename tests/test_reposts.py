"""Reposted vehicles against a plain-Python comparison of all pairs, on made-up listings."""

import datetime as dt
import random

from listingscope.operators.reposts import reposted_vehicles

SCHEMA = ("market string, id string, scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
          "title string, year int, km int, price_amount double")


def test_mutual_choices_form_vehicles(spark):
    rolls = random.Random(2)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    rows, spans = [], {}
    for i in range(260):
        market, start, km = rolls.choice(["cars", "cars", "motorcycles"]), rolls.randrange(40), rolls.choice([None, 5, 6, 7, 9, 20, 30, 31])
        title, year = rolls.choice(["Red Fox", "fox  red red", "FOX red", "owl", " ", None]), rolls.choice([2001, 2001, 2001, None])
        turn = start + rolls.randrange(3)
        end = rolls.choice([turn, turn + 1, turn + 4, None])
        rows += [(market, str(i), f"{i}a", day(start), day(turn), "old title", 1990, 1, float(i)),
                 (market, str(i), f"{i}b", day(turn), None if end is None else day(end), title, year, km, -1.0)]
        words = frozenset((title or "").lower().split())
        spans[market, str(i)] = (start, end, (market, year, words) if words and year else None, km or 0)

    def follows(b, a):
        (start_b, _, kind_b, km_b), (start_a, end_a, kind_a, km_a) = spans[b], spans[a]
        return kind_a and kind_a == kind_b and end_a is not None and km_b >= km_a and start_b > start_a and start_b >= end_a

    following = {a: min((b for b in spans if follows(b, a)), key=lambda b: (spans[b][0], b[1]), default=None) for a in spans}
    preceding = {b: min((a for a in spans if follows(b, a)), key=lambda a: (-spans[a][1], a[1]), default=None) for b in spans}
    expected = {}
    for listing in spans:
        head, number = listing, 1
        while preceding[head] and following[preceding[head]] == head:
            head, number = preceding[head], number + 1
        first = 0 if head is None else float(head[1])
        expected[listing] = (head[1], number, day(spans[head][0]), first)
    found = reposted_vehicles(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["market"], r["id"]): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
    assert max(number for _, number, *_ in expected.values()) > 3
    assert reposted_vehicles(spark.createDataFrame([], SCHEMA)).count() == 0
