"""The nightly update of both markets' lasting histories.

A run at midnight applies the crawls whose manifest arrived since the run before.
Runs that were missed are caught up together: as long as each run's crawls are later
than all before, the history after every one of them can be read off the history after
the last, so a group of such runs is one pass and one commit.  A crawl that arrives late
changes what followed it; its run rebuilds the history from the stored snapshot.

Each commit holds the history and the report of its runs, so a stopped update leaves the
last complete one in place and the next call goes on from there.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.markets import CARS, MOTORCYCLES, MarketSpec
from listingscope.operators import history as H
from listingscope.operators.restatements import restated_prices
from listingscope.plans.history import lasting_store, number_crawls, replayed, snapshot_max_time
from listingscope.sources.store import SnapshotStore
from listingscope.sources.tables import manifests, sightings, stored_snapshot

REPORT_SCHEMA = ("market string, run_at timestamp_ntz, new_crawls bigint, late_crawls bigint, "
                 "versions bigint, open_versions bigint")
Run = tuple[datetime, list[tuple[int, datetime]]]


def next_midnight(t: datetime) -> datetime:
    day = t.replace(hour=0, minute=0, second=0, microsecond=0)
    return day if day == t else day + timedelta(days=1)


def runs_by_night(spark: SparkSession, data_dir: str, market: MarketSpec) -> list[Run]:
    """Every midnight that learns of crawls with landed rows, with those crawls (a few hundred a year)."""
    landed = sightings(spark, data_dir, market).select("crawl_id").distinct()
    runs: dict[datetime, list[tuple[int, datetime]]] = {}
    for r in manifests(spark, data_dir, market.name).join(landed, "crawl_id", "left_semi").collect():
        runs.setdefault(next_midnight(r["finished_at"]), []).append((r["crawl_id"], r["crawl_ts"]))
    return sorted(runs.items())


def _sizes_at(history: DataFrame, times: list[datetime]) -> list[tuple[int, int]]:
    """How many versions, and open ones, the history had at each time; closings and openings are counted by time."""
    first = F.lit(times[0]).cast("timestamp_ntz")
    count = lambda c: {r["t"]: r["n"] for r in history.where(F.col(c).isNotNull())
                       .groupBy(F.greatest(c, first).alias("t")).agg(F.count(F.lit(1)).alias("n")).collect()}
    opened, closed = count("valid_from"), count("valid_to")
    upto = lambda counts, t: sum(n for at, n in counts.items() if at <= t)
    return [(upto(opened, t), upto(opened, t) - upto(closed, t)) for t in times]


def catch_up(spark: SparkSession, data_dir: str, market: MarketSpec, store: SnapshotStore, until: datetime | None = None) -> list:
    """Run every midnight up to ``until`` that the store lacks; returns the report of all runs so far."""
    commit = store.last_commit()
    report = commit["notes"]["runs"] if commit else []
    known = {int(c): datetime.fromisoformat(t) for c, t in commit["notes"]["known"]} if commit else {}
    last = max((datetime.fromisoformat(r[0]) for r in report), default=None)
    pending = [run for run in runs_by_night(spark, data_dir, market)
               if (last is None or run[0] > last) and (until is None or run[0] <= until)]
    if not pending:
        return report
    base = stored_snapshot(spark, data_dir, market)
    start = snapshot_max_time(base) or datetime.min
    while pending:
        group: list[Run] = []
        latest = max(known.values(), default=datetime.min)
        while pending and (not group or min(t for _, t in pending[0][1]) > latest):
            group.append(pending.pop(0))
            latest = max([latest, *(t for _, t in group[-1][1])])
        new = [crawl for _, crawls in group for crawl in crawls]
        applied = [(c, t) for c, t in new if t > start]
        late = bool(store.applied()) and any(t < max(t for _, t in store.applied()) for _, t in applied)
        rebuild = store.last_commit() is None or late
        listed = [*store.applied(), *applied] if rebuild else applied
        history = base if rebuild else store.open_versions()
        if listed:
            numbered = number_crawls(spark.createDataFrame(listed, "crawl_id bigint, crawl_ts timestamp_ntz"))
            history = replayed(spark, data_dir, market, history, numbered)
        history = history.checkpoint()

        before, times, counts = dict(known), [], []
        for _, crawls in group:
            counts.append((len(crawls), sum(t < max(before.values(), default=t) for _, t in crawls)))
            before |= dict(crawls)
            times.append(max([start, *before.values()]))
        # closed versions of earlier batches are not in an update's rows, but never change either
        whole = history if rebuild else history.unionByName(store.closed_versions())
        report = report + [[run_at.isoformat(), *n, *sizes] for (run_at, _), n, sizes in zip(group, counts, _sizes_at(whole, times))]
        known = before
        notes = {"runs": report, "known": [[c, t.isoformat()] for c, t in known.items()]}
        (store.publish_full if rebuild else store.publish_step)(history, applied, notes)
    return report


def nightly_history_runs(spark: SparkSession, data_dir: str, until: datetime | None = None, root: str | None = None) -> DataFrame:
    """Bring both markets' histories up to date, night by night, and report what each run applied.

    Returns a row for each market and run that learnt of a crawl: new_crawls,
    late_crawls (older than one known before), and the versions and open
    versions after it.  Calling it again changes nothing until new crawls finish.
    """
    rows = []
    for m in (CARS, MOTORCYCLES):
        for run_at, *numbers in catch_up(spark, data_dir, m, lasting_store(spark, data_dir, m, "nightly", root), until):
            rows.append((m.name, datetime.fromisoformat(run_at), *numbers))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices shown after a nightly run that later proved wrong because a crawl arrived late."""
    parts = []
    for m in (CARS, MOTORCYCLES):
        log, base = sightings(spark, data_dir, m), stored_snapshot(spark, data_dir, m)
        start = snapshot_max_time(base) or datetime.min
        finished = manifests(spark, data_dir, m.name).join(log.select("crawl_id").distinct(), "crawl_id", "left_semi")
        crawls = [(r["crawl_id"], r["crawl_ts"], r["finished_at"]) for r in finished.collect() if r["crawl_ts"] > start]
        parts.append(restated_prices(log, base, crawls, m).select(F.lit(m.name).alias("market"), "*"))
    return parts[0].unionByName(parts[1])
