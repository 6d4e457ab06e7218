"""History jobs: snapshot updates, rebuilds, change classification.

A crawl is *finished* when the manifest table has a row for it; deletions are
only inferred from finished crawls, and only finished crawls that landed rows
in the log are applied.  A crawl whose time is not later than every time in
the history is skipped, so applying a crawl twice changes nothing.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingscope.markets import CARS, MOTORCYCLES, MarketSpec, market_spec
from listingscope.operators import history as H
from listingscope.operators.listings import task_parts, tracked_values
from listingscope.session import checkpoint_root, work_dir
from listingscope.sources.store import HadoopFiles, NotPublished, SnapshotStore
from listingscope.sources.tables import (crawl_rows, manifests, rows_of_crawls, sightings, stored_snapshot,
                                         table_path)


def finished_crawls(spark: SparkSession, data_dir: str, market: MarketSpec) -> DataFrame:
    """Crawls with a manifest row and rows in the market's log: (crawl_id, crawl_ts)."""
    landed = sightings(spark, data_dir, market).select("crawl_id").distinct()
    return (manifests(spark, data_dir, market.name).select("crawl_id", "crawl_ts")
            .join(landed, "crawl_id", "left_semi"))


def snapshot_max_time(snapshot: DataFrame):
    """The latest valid_from or valid_to of a snapshot (one scalar)."""
    return snapshot.agg(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("m")).first()["m"]


def number_crawls(crawls: DataFrame, after=None) -> DataFrame:
    """Crawls later than ``after``, numbered k = 1..K by time.

    The crawl list has one row per crawl (two a day), so it is resolved once
    and kept as a local relation: every later join against it is a cheap
    broadcast, and the log is not rescanned for each use.
    """
    c = crawls if after is None else crawls.where(F.col("crawl_ts") > F.lit(after).cast("timestamp_ntz"))
    rows = sorted(((r["crawl_id"], r["crawl_ts"]) for r in c.select("crawl_id", "crawl_ts").collect()),
                  key=lambda x: (x[1], x[0]))
    spark = crawls.sparkSession
    return spark.createDataFrame([(cid, ts, k) for k, (cid, ts) in enumerate(rows, start=1)],
                                 "crawl_id bigint, crawl_ts timestamp_ntz, k int")


def observations(spark: SparkSession, data_dir: str, market: MarketSpec, crawls: DataFrame) -> DataFrame:
    """Tracked values per (crawl, id) for the given crawls only."""
    ids = [r["crawl_id"] for r in crawls.select("crawl_id").collect()]
    log = rows_of_crawls(sightings(spark, data_dir, market), ids)
    return H.tracked_per_crawl(log, market)


def replay_parts(spark: SparkSession, data_dir: str, market: MarketSpec, crawls: DataFrame) -> int:
    """Into how many parts to deal the tracked values of the given crawls.

    They come from the parts in which the log was reduced, which are small, so
    their number may grow with the log and a task need not.
    """
    ids = [r["crawl_id"] for r in crawls.select("crawl_id").collect()]
    return task_parts(rows_of_crawls(sightings(spark, data_dir, market), ids), most=None)


def replayed(spark: SparkSession, data_dir: str, market: MarketSpec, snapshot: DataFrame, crawls: DataFrame,
             result=H.backfill) -> DataFrame:
    """Numbered crawls of the log applied to a snapshot: the new snapshot, or with ``H.change_log`` every status."""
    parts = replay_parts(spark, data_dir, market, crawls)
    return result(snapshot, observations(spark, data_dir, market, crawls), crawls, market, parts)


def backfilled(spark: SparkSession, data_dir: str, market: MarketSpec, before=None) -> DataFrame:
    """The stored snapshot with every later finished crawl applied, lazily.

    ``before`` limits the crawls to those with ``crawl_ts`` earlier than it.
    """
    snap = stored_snapshot(spark, data_dir, market)
    crawls = finished_crawls(spark, data_dir, market)
    if before is not None:
        crawls = crawls.where(F.col("crawl_ts") < F.lit(before).cast("timestamp_ntz"))
    numbered = number_crawls(crawls, snapshot_max_time(snap))
    return replayed(spark, data_dir, market, snap, numbered)


def published_backfill(spark: SparkSession, data_dir: str, market: MarketSpec,
                       store_root: str | None = None) -> DataFrame:
    """Rebuild the history in one pass, write it to a new store and read it back.

    Reading the published files cuts the lineage, so every later job (daily
    prices, checks) starts from storage instead of re-running the rebuild.
    """
    root = store_root or work_dir(spark, f"{market.name}-history")
    store = SnapshotStore(spark, root, market.snapshot_schema())
    snap = stored_snapshot(spark, data_dir, market)
    crawls = finished_crawls(spark, data_dir, market)
    numbered = number_crawls(crawls, snapshot_max_time(snap))
    applied = [(r["crawl_id"], r["crawl_ts"]) for r in numbered.select("crawl_id", "crawl_ts").collect()]
    store.publish_full(replayed(spark, data_dir, market, snap, numbered), applied)
    return store.snapshot()


def apply_finished(spark: SparkSession, data_dir: str, market: MarketSpec, store: SnapshotStore,
                   finished: list[tuple[int, datetime]]) -> None:
    """Apply the finished crawls that a store lacks, all in one pass.

    Crawls later than everything applied only touch the open versions.  A
    crawl older than one applied before changes what followed it, so the
    history is then rebuilt from the stored snapshot.  Crawls without landed
    rows wait until they have some.
    """
    done = dict(store.applied())
    fresh = {c: t for c, t in finished if c not in done}
    if store.last_commit() is not None and not fresh:
        return
    base = stored_snapshot(spark, data_dir, market)
    base_max = snapshot_max_time(base)
    fresh = {c: t for c, t in fresh.items() if base_max is None or t > base_max}
    landed = {r["crawl_id"] for r in rows_of_crawls(sightings(spark, data_dir, market), fresh)
              .select("crawl_id").distinct().collect()} if fresh else set()
    todo = [(c, t) for c, t in fresh.items() if c in landed]
    first = store.last_commit() is None
    if not todo:
        if first:
            store.publish_full(base, [])
        return
    rebuild = first or bool(done) and min(t for _, t in todo) < max(done.values())
    crawls = [*done.items(), *todo] if rebuild else todo
    numbered = number_crawls(spark.createDataFrame(crawls, "crawl_id bigint, crawl_ts timestamp_ntz"))
    history = replayed(spark, data_dir, market, base if rebuild else store.open_versions(), numbered)
    (store.publish_full if rebuild else store.publish_step)(history, todo)


def lasting_store(spark: SparkSession, data_dir: str, market: MarketSpec, purpose: str,
                  root: str | None = None) -> SnapshotStore:
    """The store of a market's history for one purpose, found again by the stored snapshot it starts from."""
    table = table_path(data_dir, market.snapshot_table)
    origin = hashlib.sha256(HadoopFiles(spark, table).fingerprint(table).encode()).hexdigest()[:16]
    root = root or f"{checkpoint_root(spark)}/listingscope/{purpose}"
    return SnapshotStore(spark, f"{root}/{market.name}-{origin}", market.snapshot_schema())


def shared_history(spark: SparkSession, data_dir: str, market: MarketSpec) -> DataFrame:
    """The market's history with every finished crawl, kept in one store for all jobs.

    The store lies in the checkpoint folder and belongs to the stored snapshot
    it started from.  Each call applies only crawls that are still missing; a
    crawl once applied is final, so a log whose old crawls were edited needs a
    new checkpoint folder.
    """
    store = lasting_store(spark, data_dir, market, "history")
    finished = manifests(spark, data_dir, market.name).select("crawl_id", "crawl_ts").collect()
    try:
        apply_finished(spark, data_dir, market, store, [(r["crawl_id"], r["crawl_ts"]) for r in finished])
    except NotPublished:  # another job was first
        if store.last_commit() is None:
            raise
    return store.snapshot()


def car_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car history rebuilt from the stored snapshot and the whole crawl log."""
    return published_backfill(spark, data_dir, CARS)


def motorcycle_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorcycle history rebuilt from the stored snapshot and the whole crawl log."""
    return published_backfill(spark, data_dir, MOTORCYCLES)


def latest_finished_crawl(spark: SparkSession, data_dir: str, market: MarketSpec):
    row = finished_crawls(spark, data_dir, market).orderBy(F.col("crawl_ts").desc()).first()
    return None if row is None else (row["crawl_id"], row["crawl_ts"])


def crawl_time(spark: SparkSession, data_dir: str, market: MarketSpec, crawl_id: int):
    """The manifest time of a finished crawl, or None when it has no manifest."""
    row = manifests(spark, data_dir, market.name).where(F.col("crawl_id") == crawl_id).first()
    return None if row is None else row["crawl_ts"]


def snapshot_update(spark: SparkSession, data_dir: str, market: MarketSpec | str,
                    crawl_id: int | None = None, store_root: str | None = None) -> DataFrame:
    """Apply one finished crawl to the stored history and publish the result.

    Without a manifest row, or when the crawl is not later than the history,
    the stored history is published unchanged.  The published copy records the
    applied crawl, so applying it again is a no-op.
    """
    m = market_spec(market)
    snap = stored_snapshot(spark, data_dir, m)
    if crawl_id is None:
        latest = latest_finished_crawl(spark, data_dir, m)
        crawl_id = None if latest is None else latest[0]
    t = None if crawl_id is None else crawl_time(spark, data_dir, m, crawl_id)
    store = SnapshotStore(spark, store_root or work_dir(spark, f"{m.name}-snapshot"), m.snapshot_schema())
    if store.last_commit() is None:
        store.publish_full(snap, [])
    applied_ids = {i for i, _ in store.applied()}
    latest_time = store.max_time()
    if t is None or crawl_id in applied_ids or (latest_time is not None and t <= latest_time):
        return store.snapshot()
    landed = crawl_rows(sightings(spark, data_dir, m), crawl_id)
    if landed.isEmpty():  # nothing landed yet: no reason to take every listing for removed
        return store.snapshot()
    tracked = tracked_values(landed, m)
    store.publish_step(H.apply_crawl(store.open_versions(), tracked, t, m), [(crawl_id, t)])
    return store.snapshot()


def car_snapshot_update(spark: SparkSession, data_dir: str, crawl_id: int | None = None) -> DataFrame:
    """Apply one finished car crawl (default: the latest) to the stored car history."""
    return snapshot_update(spark, data_dir, CARS, crawl_id)


def motorcycle_snapshot_update(spark: SparkSession, data_dir: str, crawl_id: int | None = None) -> DataFrame:
    """Apply one finished motorcycle crawl (default: the latest) to the stored history."""
    return snapshot_update(spark, data_dir, MOTORCYCLES, crawl_id)


def initial_snapshot(spark: SparkSession, data_dir: str, crawl_id: int | None = None) -> DataFrame:
    """Start a car history from one crawl (default: the latest) when none exists."""
    log = sightings(spark, data_dir, CARS)
    crawl = crawl_rows(log, crawl_id)
    t = crawl.agg(F.max("crawl_ts").alias("t")).first()["t"]
    return H.initial_snapshot(tracked_values(crawl, CARS), t, CARS)


def crawl_changes(spark: SparkSession, data_dir: str, crawl_id: int | None = None) -> DataFrame:
    """Status of each car listing of one finished crawl against the history before it."""
    if crawl_id is None:
        latest = latest_finished_crawl(spark, data_dir, CARS)
        if latest is None:
            return spark.createDataFrame([], "id string, status string")
        crawl_id, t = latest
    else:
        t = crawl_time(spark, data_dir, CARS, crawl_id)
        if t is None:
            return spark.createDataFrame([], "id string, status string")
    landed = crawl_rows(sightings(spark, data_dir, CARS), crawl_id)
    if landed.isEmpty():
        return spark.createDataFrame([], "id string, status string")
    before = backfilled(spark, data_dir, CARS, before=t)
    tracked = tracked_values(landed, CARS)
    return H.classify(before, tracked, CARS).select("id", "status")


def crawl_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applied car crawl: status counts and the history size after it.

    Statuses come from the one-pass change log; history sizes follow from
    them (each new or changed listing adds a version; new listings open one
    and deletions close one).
    """
    m = CARS
    snap = stored_snapshot(spark, data_dir, m)
    numbered = number_crawls(finished_crawls(spark, data_dir, m), snapshot_max_time(snap))
    log = replayed(spark, data_dir, m, snap, numbered, H.change_log)
    counts = log.groupBy("k").agg(
        F.count_if(F.col("status") == "new").alias("new_ids"),
        F.count_if(F.col("status") == "changed").alias("changed"),
        F.count_if(F.col("status") == "unchanged").alias("unchanged"),
        F.count_if(F.col("status") == "deleted").alias("deleted"))
    base = snap.agg(F.count(F.lit(1)).alias("v0"), F.count_if(F.col("valid_to").isNull()).alias("o0")).first()
    running = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (numbered.join(counts, "k", "left").na.fill(0, ["new_ids", "changed", "unchanged", "deleted"])
           .withColumn("versions_after", F.lit(base["v0"]) + F.sum(F.col("new_ids") + F.col("changed")).over(running))
           .withColumn("open_after", F.lit(base["o0"]) + F.sum(F.col("new_ids") - F.col("deleted")).over(running)))
    return out.select("crawl_id", "crawl_ts",
                      *[F.col(c).cast("bigint").alias(c) for c in
                        ("new_ids", "changed", "unchanged", "deleted", "versions_after", "open_after")])


def car_history(spark: SparkSession, data_dir: str, host: str | None = None) -> DataFrame:
    """Cleaned car history of the stored snapshot, repeated rows kept."""
    from listingscope.sources.tables import read_table
    return H.clean_history(read_table(spark, data_dir, CARS.snapshot_table), CARS, host)


def motorcycle_history(spark: SparkSession, data_dir: str, host: str | None = None) -> DataFrame:
    """Cleaned motorcycle history of the stored snapshot, repeated rows kept."""
    from listingscope.sources.tables import read_table
    return H.clean_history(read_table(spark, data_dir, MOTORCYCLES.snapshot_table), MOTORCYCLES, host)


def same_versions(a: DataFrame, b: DataFrame, market: MarketSpec) -> bool:
    """True when two snapshots hold the same versions (NULL equal to NULL)."""
    cols = market.snapshot_columns
    left = a.select(F.col("scd_id").alias("_k"), F.struct(*cols).alias("_a"))
    right = b.select(F.col("scd_id").alias("_k"), F.struct(*cols).alias("_b"))
    diff = left.join(right, "_k", "full_outer").where(~F.col("_a").eqNullSafe(F.col("_b")))
    counts = [x.groupBy("_k").count().where("count > 1").limit(1).count() for x in (left, right)]
    return diff.limit(1).count() == 0 and counts == [0, 0]


def write_by_crawl(tracked: DataFrame, folder: str, crawls: int, parts: int) -> None:
    """Write tracked values into a folder per crawl; tasks share a crawl that is large."""
    shares = parts // max(crawls, 1) + 1
    tracked.repartition(parts, "crawl_id", F.pmod(F.hash("id"), F.lit(shares))) \
        .write.partitionBy("crawl_id").parquet(folder)


def stepwise_history_replay(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply finished car crawls one at a time, publishing every intermediate snapshot.

    Resumable: a store that already holds steps continues with the next
    unapplied crawl.  Returns one row per step with the history size, and
    whether the final snapshot equals the one-pass rebuild.
    """
    m = CARS
    store = SnapshotStore(spark, store_root or work_dir(spark, "car-replay"), m.snapshot_schema())
    if store.last_commit() is None:
        store.publish_full(stored_snapshot(spark, data_dir, m), [])
    done = {i for i, _ in store.applied()}
    numbered = number_crawls(finished_crawls(spark, data_dir, m), store.max_time())
    todo = [r for r in numbered.orderBy("k").collect() if r["crawl_id"] not in done]
    # the log is read once; each step then opens the folder of its crawl
    landed = work_dir(spark, "car-replay-crawls")
    write_by_crawl(observations(spark, data_dir, m, numbered), landed, numbered.count(),
                   replay_parts(spark, data_dir, m, numbered))
    steps = []
    for row in todo:
        tracked = spark.read.schema(m.tracked_schema()).parquet(f"{landed}/crawl_id={row['crawl_id']}")
        new = H.apply_crawl(store.open_versions(), tracked, row["crawl_ts"], m)
        commit = store.publish_step(new, [(row["crawl_id"], row["crawl_ts"])])
        steps.append((commit["batch"], row["crawl_id"], row["crawl_ts"]))
    final = store.snapshot()
    agree = same_versions(final, backfilled(spark, data_dir, m).checkpoint(), m)
    sizes = final.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("valid_to").isNull()).alias("o")).first()
    schema = "step int, crawl_id bigint, crawl_ts timestamp_ntz"
    out = spark.createDataFrame(steps, schema) if steps else spark.createDataFrame([], schema)
    return out.select("step", "crawl_id", "crawl_ts",
                      F.lit(sizes["n"]).cast("bigint").alias("final_versions"),
                      F.lit(sizes["o"]).cast("bigint").alias("final_open"),
                      F.lit(agree).alias("matches_one_pass"))
