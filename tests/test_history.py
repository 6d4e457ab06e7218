"""Version history: one-pass rebuild against step-by-step application, daily
prices, change statuses and the manifest stream, on small hand-built logs."""

import datetime as dt
import functools
import os
import random
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingscope.markets import CARS, LOG_COLUMNS, RAW_TYPES
from listingscope.operators import history as H
from listingscope.operators import prices as PR
from listingscope.operators.listings import task_parts, unchanged_runs
from listingscope.plans import history as plans
from listingscope.plans.history import number_crawls, same_versions
from listingscope.streaming.history_stream import keep_history_current
from tests.helpers import spark_rows

LOG_SCHEMA = T.StructType([T.StructField(c, t) for c, t in LOG_COLUMNS]
                          + [T.StructField(c, RAW_TYPES[c]) for c in CARS.log_columns])
D = dt.datetime


def crawl_id(ts: D) -> int:
    return int(ts.strftime("%Y%m%d%H%M")) * 10 + 1


def sighting(ts, lid, price, created, page=1, position=0, published="2022-06-01T00:00:00Z"):
    row = {c: None for c in LOG_SCHEMA.names}
    row.update(crawl_id=crawl_id(ts), crawl_ts=ts, page=page, position=position, fetched_at=ts,
               id=str(lid), price_amount=price, creationDate=created, publishedDate=published,
               title=f"listing {lid}", url=f"/item-{lid}")
    return row


def make_log(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in LOG_SCHEMA.names) for r in rows], LOG_SCHEMA)


def empty_snapshot(spark):
    return spark.createDataFrame([], CARS.snapshot_schema())


CRAWLS = [D(2022, 7, 1), D(2022, 7, 2), D(2022, 7, 2, 18), D(2022, 7, 4), D(2022, 7, 5)]
# id: (creation date, price per crawl; "-" = absent)
HAND = {
    1: ("2022-06-20T00:00:00Z", [100, 100, 100, 100, 100]),
    2: ("2022-06-25T00:00:00Z", [200, 190, 180, 180, 180]),
    3: ("2022-06-28T00:00:00Z", [300, "-", "-", 300, 300]),
    4: ("2022-07-02T00:00:00Z", ["-", 400, "-", "-", "-"]),
    5: ("2022-07-05T00:00:00Z", ["-", "-", "-", "-", 500]),
    6: ("2022-06-30T00:00:00Z", [600, 600, 600, None, 600]),
}


def hand_log(spark):
    rows = []
    for lid, (created, prices) in HAND.items():
        for ts, p in zip(CRAWLS, prices):
            if p != "-":
                rows.append(sighting(ts, lid, None if p is None else float(p), created))
                # the same listing again on the next page: pagination repeat
                rows.append(sighting(ts, lid, None if p is None else float(p), created, page=2, position=5))
    return make_log(spark, rows)


def crawl_list(spark, crawls):
    return spark.createDataFrame([(crawl_id(t), t) for t in crawls], "crawl_id bigint, crawl_ts timestamp_ntz")


def stepwise(spark, snapshot, log, crawls):
    snap = snapshot
    for t in sorted(crawls):
        tracked = H.tracked_per_crawl(log.where(F.col("crawl_id") == crawl_id(t)), CARS).drop("crawl_id")
        snap = H.apply_crawl(snap, tracked, t, CARS).checkpoint()
    return snap


def one_pass(spark, snapshot, log, crawls):
    numbered = number_crawls(crawl_list(spark, crawls))
    return H.backfill(snapshot, H.tracked_per_crawl(log, CARS), numbered, CARS)


def test_hand_case_versions_and_daily_prices(spark):
    log = hand_log(spark)
    snap = one_pass(spark, empty_snapshot(spark), log, CRAWLS)
    assert snap.count() == 11
    assert snap.where(F.col("valid_to").isNull()).count() == 5
    assert same_versions(snap, stepwise(spark, empty_snapshot(spark), log, CRAWLS), CARS)
    hist = H.clean_history(snap, CARS)
    assert PR.last_version_of_day(hist).count() == 10
    daily = PR.daily_prices(hist, dt.date(2022, 7, 6))
    assert daily.count() == 19
    assert daily.where(F.col("price").isNull()).count() == 1
    assert daily.where((F.col("id") == "4")).count() == 0
    got = {(r["id"], r["date_key"].day): r["price"] for r in daily.collect()}
    assert got[("2", 1)] == 200.0 and got[("2", 2)] == 180.0 and got[("1", 3)] == 100.0
    assert ("3", 2) not in got and ("3", 3) not in got and got[("3", 4)] == 300.0
    assert got[("6", 4)] is None and got[("5", 5)] == 500.0 and ("1", 6) not in got


def test_applying_a_crawl_twice_changes_nothing(spark):
    log = hand_log(spark)
    once = one_pass(spark, empty_snapshot(spark), log, CRAWLS)
    tracked = H.tracked_per_crawl(log.where(F.col("crawl_id") == crawl_id(CRAWLS[-1])), CARS).drop("crawl_id")
    # the same values again, later: nothing differs, so nothing opens or closes
    again = H.apply_crawl(once, tracked, D(2022, 7, 6), CARS)
    assert same_versions(once, again, CARS)


def stored_row(lid, price, start, end, created="2022-05-01T00:00:00Z"):
    row = {c: None for c in CARS.snapshot_columns}
    row.update(id=str(lid), price_amount=price, creationDate=created, publishedDate="2022-06-01T00:00:00Z",
               title=f"listing {lid}", url=f"/item-{lid}", updated_at=start, valid_from=start, valid_to=end)
    row["scd_id"] = f"{lid}-{start:%m%d}"
    return row


def random_case(spark, seed, n_ids=25, n_crawls=7):
    rng = random.Random(seed)
    crawls = [D(2022, 7, 1) + dt.timedelta(hours=12 * i) for i in range(n_crawls)]
    rows, stored = [], []
    for lid in range(n_ids):
        created = f"2022-06-{rng.randint(1, 28):02d}T00:00:00Z"
        k = rng.random()
        if k < 0.3:
            stored.append(stored_row(lid, 100.0, D(2022, 6, 1), None, created))
        elif k < 0.45:
            # a wrongly reopened history: two open versions, and one closed
            stored.append(stored_row(lid, 100.0, D(2022, 6, 1), None, created))
            stored.append(stored_row(lid, 110.0, D(2022, 6, 10), None, created))
            stored.append(stored_row(lid, 90.0, D(2022, 5, 10), D(2022, 5, 20), created))
        for ts in crawls:
            if rng.random() < 0.65:
                price = rng.choice([100.0, 110.0, 120.0, None])
                rows.append(sighting(ts, lid, price, created, page=rng.randint(1, 3), position=rng.randint(0, 99)))
    snap = spark.createDataFrame([tuple(r[c] for c in CARS.snapshot_columns) for r in stored], CARS.snapshot_schema())
    return snap, make_log(spark, rows), crawls


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_one_pass_equals_stepwise_with_duplicate_open_versions(spark, seed):
    snap, log, crawls = random_case(spark, seed)
    assert same_versions(one_pass(spark, snap, log, crawls), stepwise(spark, snap, log, crawls), CARS)


def test_change_log_matches_stepwise_statuses(spark):
    snap, log, crawls = random_case(spark, 7)
    numbered = number_crawls(crawl_list(spark, crawls))
    changes = H.change_log(snap, H.tracked_per_crawl(log, CARS), numbered, CARS)
    got = {(r["k"], r["id"], r["status"]) for r in changes.collect()}
    want, current = set(), snap
    for k, t in enumerate(sorted(crawls), start=1):
        tracked = H.tracked_per_crawl(log.where(F.col("crawl_id") == crawl_id(t)), CARS).drop("crawl_id")
        want |= {(k, r["id"], r["status"]) for r in H.classify(current, tracked, CARS).collect()}
        current = H.apply_crawl(current, tracked, t, CARS).checkpoint()
    assert got == want


def write_case(spark, folder, snap, log, crawls):
    log.write.parquet(os.path.join(folder, "car_sightings.parquet"))
    snap.write.parquet(os.path.join(folder, "car_snapshot.parquet"))
    man = spark.createDataFrame([(crawl_id(t), "cars", t, t + dt.timedelta(minutes=30)) for t in crawls],
                                "crawl_id bigint, market string, crawl_ts timestamp_ntz, finished_at timestamp_ntz")
    man.write.parquet(os.path.join(folder, "crawl_manifests.parquet"))
    return man


def test_manifest_stream_with_late_and_repeated_manifests_equals_rebuild(spark):
    snap, log, crawls = random_case(spark, 11)
    folder = tempfile.mkdtemp(prefix="history-stream-")
    man = write_case(spark, folder, snap, log, crawls)
    arrivals = os.path.join(folder, "arrivals")
    rows = sorted(man.collect(), key=lambda r: r["crawl_ts"])
    # arrival order: the third crawl's manifest comes last, and one is delivered twice
    order = rows[:2] + rows[3:] + [rows[2], rows[0]]
    os.makedirs(arrivals)
    for i, r in enumerate(order):
        staged = os.path.join(folder, f"staged{i:03d}")
        spark.createDataFrame([r], man.schema).coalesce(1).write.parquet(staged)
        part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        shutil.copy(os.path.join(staged, part), os.path.join(arrivals, f"m{i:03d}.parquet"))
        time.sleep(0.05)
    got = keep_history_current(spark, folder, CARS, store_root=os.path.join(folder, "store"),
                               manifests_path=arrivals, files_per_batch=1)
    want = one_pass(spark, snap.dropDuplicates(["scd_id"]), log, crawls)
    assert same_versions(got, want, CARS)


def test_an_unchanged_listing_is_one_run(spark):
    rows = [("a", k, p) for k, p in ((1, 5.0), (2, 5.0), (3, 6.0), (5, 6.0), (6, 6.0))] + [("b", 4, None), ("b", 5, None)]
    runs = unchanged_runs(spark.createDataFrame(rows, "id string, k int, price double"), ["id", "price"]).collect()
    found = sorted((r["id"], r["k"], r["k_end"], r["absences"], r["before"] and r["before"]["price"], r["price"]) for r in runs)
    assert found == [("a", 1, 2, 0, None, 5.0), ("a", 3, 3, 0, 5.0, 6.0), ("a", 5, 6, 1, None, 6.0), ("b", 4, 5, 3, None, None)]


def test_sightings_are_dealt_out_before_they_are_sorted(spark):
    plan = H.tracked_per_crawl(hand_log(spark), CARS)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan.rsplit("Exchange", 1)[1]


def test_a_replay_of_known_size_counts_nothing_first(spark):
    snapshot, log, crawls = random_case(spark, 1)
    tracked, numbered = H.tracked_per_crawl(log, CARS), number_crawls(crawl_list(spark, crawls))
    spark.sparkContext.setJobGroup("sized-replay", "no job is expected")
    H.backfill(snapshot, tracked, numbered, CARS, parts=7)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("sized-replay")


def test_runs_and_stored_versions_meet_in_the_parts_they_were_dealt_into(spark):
    snapshot, log, crawls = random_case(spark, 1)
    replayed = H.replay(snapshot, H.tracked_per_crawl(log, CARS), number_crawls(crawl_list(spark, crawls)), CARS, parts=7)
    assert replayed.rdd.getNumPartitions() == 7


def test_parts_of_a_rebuild_grow_with_the_log(spark, tmp_path, monkeypatch):
    snapshot, log, crawls = random_case(spark, 1, n_ids=80)
    write_case(spark, str(tmp_path), snapshot, log, crawls)
    monkeypatch.setattr(plans, "task_parts", functools.partial(task_parts, part_rows=1))
    numbered = number_crawls(crawl_list(spark, crawls))
    parts = plans.replayed(spark, str(tmp_path), CARS, snapshot, numbered, result=lambda *given: given[-1])
    assert parts == log.count() + 1 > 201


def test_a_large_crawl_is_written_by_several_tasks(spark, tmp_path):
    _, log, crawls = random_case(spark, 1, n_ids=60, n_crawls=2)
    tracked = H.tracked_per_crawl(log, CARS)
    plans.write_by_crawl(tracked, str(tmp_path / "landed"), crawls=2, parts=8)
    for t in crawls:
        files = os.listdir(tmp_path / "landed" / f"crawl_id={crawl_id(t)}")
        assert len([f for f in files if f.endswith(".parquet")]) > 1
    written = spark.read.parquet(str(tmp_path / "landed")).select(*tracked.columns)
    assert spark_rows(written) == spark_rows(tracked) != []
