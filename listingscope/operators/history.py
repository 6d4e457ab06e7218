"""Type-2 version history of listings.

A snapshot holds one row per version: the tracked raw columns, ``scd_id``
(MD5 of ``id|valid_from``), ``updated_at``, ``valid_from`` and ``valid_to``
(NULL while open).  Applying a finished crawl at time ``t``:

====================  ===============  =======================================
open version?         in the crawl?    result
====================  ===============  =======================================
no                    yes              open a version at ``t``
yes, values equal     yes              nothing (NULL equals only NULL)
yes, values differ    yes              close it at ``t`` and open a new one
yes                   no               close it at ``t``
====================  ===============  =======================================

The compared open version is the one with the greatest ``valid_from``; a
stored history may wrongly hold more than one open version per id, and the
others stay open until a later absence closes them one by one.

Two formulations are provided and tested against each other:

* ``apply_crawl`` -- one step, a full outer join of the open versions with
  the crawl's tracked values;
* ``backfill`` -- any number of crawls in one pass (gaps and islands over one
  row per listing and crawl), used for rebuilds and catch-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingscope.functions.cleaning import clean_columns
from listingscope.markets import MarketSpec
from listingscope.operators.listings import latest_per_crawl, task_parts, unchanged_runs

SCD_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def scd_id(id_col: Column, ts: Column) -> Column:
    """Version key: lower-case hex MD5 of ``id|valid_from``."""
    return F.md5(F.concat(id_col, F.lit("|"), F.date_format(ts, SCD_TS_FORMAT)))


def _values(prefix: str, cols) -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in cols])


def initial_snapshot(tracked: DataFrame, t, market: MarketSpec) -> DataFrame:
    """Start a history from one crawl: one open version per id at ``t``."""
    ts = F.lit(t).cast("timestamp_ntz") if not isinstance(t, Column) else t
    cols = list(market.tracked_columns)
    return tracked.select(
        scd_id(F.col("id"), ts).alias("scd_id"), *cols,
        ts.alias("updated_at"), ts.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def rank_open_versions(snapshot: DataFrame) -> DataFrame:
    """Open versions with ``_r`` = 1 for the compared (latest) one per id."""
    w = Window.partitionBy("id").orderBy(F.col("valid_from").desc(), F.col("scd_id").desc())
    return snapshot.where(F.col("valid_to").isNull()).withColumn("_r", F.row_number().over(w))


def _compare(snapshot: DataFrame, tracked: DataFrame, market: MarketSpec) -> DataFrame:
    """Full outer join of every open version with one crawl's tracked values.

    Only the compared open version (``_r`` = 1) can match a crawl row; other
    open versions come out unmatched and stay as they are.
    """
    cols = list(market.tracked_columns)
    w = Window.partitionBy("id").orderBy(F.col("valid_from").desc(), F.col("scd_id").desc())
    opened = snapshot.where(F.col("valid_to").isNull()).select(
        F.col("id").alias("_oid"), F.row_number().over(w).alias("_r"),
        *[F.col(c).alias(f"o_{c}") for c in market.snapshot_columns])
    crawl = tracked.select(F.col("id").alias("_cid"), *[F.col(c).alias(f"c_{c}") for c in cols])
    j = opened.join(crawl, (F.col("_oid") == F.col("_cid")) & (F.col("_r") == 1), "full_outer")
    same = _values("o_", cols).eqNullSafe(_values("c_", cols))
    status = (F.when(F.col("_oid").isNull(), "new")
               .when(F.col("_r") > 1, "other")
               .when(F.col("_cid").isNull(), "deleted")
               .when(same, "unchanged")
               .otherwise("changed"))
    return j.select("*", F.coalesce("_oid", "_cid").alias("id"), status.alias("status"))


def classify(snapshot: DataFrame, tracked: DataFrame, market: MarketSpec) -> DataFrame:
    """Status of each id of a crawl or with an open version: new, changed,
    unchanged or deleted, judged against its compared open version."""
    return _compare(snapshot, tracked, market).where(F.col("status") != "other")


def apply_crawl(snapshot: DataFrame, tracked: DataFrame, t, market: MarketSpec) -> DataFrame:
    """Apply one finished crawl at time ``t`` to a snapshot (one step).

    Closed versions pass through untouched; only open versions meet the
    crawl, so a caller may pass just the open versions.  The caller
    guarantees ``t`` is later than every time in the snapshot.
    """
    ts = F.lit(t).cast("timestamp_ntz") if not isinstance(t, Column) else t
    cols = list(market.tracked_columns)
    meta = market.snapshot_columns
    closed = snapshot.where(F.col("valid_to").isNotNull()).select(*meta)
    c = _compare(snapshot, tracked, market)
    close_now = F.col("status").isin("changed", "deleted")
    kept = F.struct(*[F.col(f"o_{m}").alias(m) for m in meta if m != "valid_to"],
                    F.when(close_now, ts).otherwise(F.col("o_valid_to")).alias("valid_to"))
    opened = F.struct(scd_id(F.col("id"), ts).alias("scd_id"), *[F.col(f"c_{x}").alias(x) for x in cols],
                      ts.alias("updated_at"), ts.alias("valid_from"),
                      F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    both = F.array(F.when(F.col("_oid").isNotNull(), kept),
                   F.when(F.col("status").isin("new", "changed"), opened))
    rows = c.select(F.explode(F.filter(both, lambda x: x.isNotNull())).alias("_v")).select("_v.*")
    return closed.unionByName(rows.select(*meta))


def tracked_per_crawl(log: DataFrame, market: MarketSpec) -> DataFrame:
    """Tracked values of every listing in every crawl of a log: one row per (crawl, id)."""
    cols = list(market.tracked_columns)
    needed = sorted(set(cols) | {"crawl_id", "publishedDate", "page", "position"})
    return latest_per_crawl(log.select(*needed)).select("crawl_id", *cols)


def replay(snapshot: DataFrame, observations: DataFrame, crawls: DataFrame, market: MarketSpec,
           parts: int | None = None) -> DataFrame:
    """Replay numbered crawls over a snapshot in one pass: one row per listing.

    ``snapshot``: stored versions, one row per ``scd_id``.
    ``observations``: ``crawl_id`` plus tracked columns, one row per (crawl, id).
    ``crawls``: ``crawl_id``, ``crawl_ts``, ``k`` (1..K in time order), all later
    than every time in the snapshot; small (one row per crawl).
    ``parts``: into how many parts the listings are dealt.  A caller that knows the
    size of the log gives it; otherwise the observations are counted, which reduces
    the whole log once more.

    Returns ``id`` with two arrays.  ``runs`` holds the runs of crawls with
    unchanged values in time order: ``k``, ``k_end``, ``absences`` (crawls without
    the listing before ``k``), ``returns`` (not in the crawl just before), the
    values ``v`` and the ``status`` at ``k``.  ``stored`` holds the stored open
    versions as ``version``, the compared one (``r`` = 1) first.  Only runs are
    grouped, so a listing that never changes costs one row however many crawls
    have it.
    """
    cols = list(market.tracked_columns)
    seen = observations.join(F.broadcast(crawls.select("crawl_id", "k")), "crawl_id").select("k", *cols)
    run = F.struct("k", "k_end", "absences", F.col("before").isNull().alias("returns"), F.struct(*cols).alias("v"))
    # Both sides are dealt alike, so they meet where they are: merging the parts again
    # would give a task ever more runs as the log grows.
    parts = parts or task_parts(observations, most=None)
    runs = unchanged_runs(seen.repartition(parts, "id"), cols) \
        .groupBy("id").agg(F.array_sort(F.collect_list(run)).alias("runs"))
    version = F.struct(F.col("_r").alias("r"), F.struct(*market.snapshot_columns).alias("version"))
    stored = rank_open_versions(snapshot.repartition(parts, "id")).groupBy("id").agg(F.array_sort(F.collect_list(version)).alias("stored"))

    # After a gap the compared version is the stored one revealed by the
    # absences so far (r = absences + 1), if the stored history has it.
    def status(x: Column) -> Column:
        old = F.get("stored", x["absences"])["version"]
        same = F.struct(*[old[c].alias(c) for c in cols]).eqNullSafe(x["v"])
        return F.when(~x["returns"], "changed").when(old.isNull(), "new").when(same, "unchanged").otherwise("changed")

    return runs.join(stored, "id", "full_outer").withColumn("runs", F.transform("runs", lambda x: x.withField("status", status(x))))


def _seen_before(absences: Column) -> Column:
    """In how many crawls a listing was seen before it was absent so many times."""
    return F.aggregate(F.filter(F.coalesce("runs", F.array()), lambda x: x["absences"] < absences), F.lit(0),
                       lambda n, x: n + x["k_end"] - x["k"] + 1)


def backfill(snapshot: DataFrame, observations: DataFrame, crawls: DataFrame, market: MarketSpec,
             parts: int | None = None) -> DataFrame:
    """The snapshot obtained by applying every numbered crawl in turn, in one pass."""
    meta = market.snapshot_columns
    types = {f.name: f.dataType for f in market.snapshot_schema().fields}
    tracked = set(market.tracked_columns)

    def opened(x: Column) -> Column:
        values = [(x["v"][c] if c in tracked else F.lit(None).cast(types[c])).alias(c) for c in meta]
        return F.struct(x["k"].alias("k"), (x["k_end"] + 1).alias("closed_k"), F.struct(*values).alias("version"))

    def kept(s: Column) -> Column:
        # A stored version lives on in the run that continues it; else the
        # first crawl that is compared with it and lacks its values closes it.
        goes_on = F.filter("runs", lambda x: x["returns"] & (x["absences"] == s["r"] - 1) & (x["status"] == "unchanged"))
        closed = F.coalesce(F.get(goes_on, F.lit(0))["k_end"] + 1, s["r"] + _seen_before(s["r"] - 1))
        return F.struct(F.lit(None).cast("int").alias("k"), F.when(s["version"]["scd_id"].isNotNull(), closed).alias("closed_k"),
                        s["version"].alias("version"))

    none = F.array()
    versions = F.concat(F.transform(F.filter(F.coalesce("runs", none), lambda x: x["status"] != "unchanged"), opened),
                        F.transform(F.coalesce("stored", none), kept))
    time_of = lambda k, t: F.broadcast(crawls.select(F.col("k").alias(k), F.col("crawl_ts").alias(t)))
    rows = replay(snapshot, observations, crawls, market, parts).select(F.inline(versions)) \
        .join(time_of("k", "_from"), "k", "left").join(time_of("closed_k", "_to"), "closed_k", "left")
    is_new = F.col("k").isNotNull()
    now = {"scd_id": F.when(is_new, scd_id(F.col("version.id"), F.col("_from"))).otherwise(F.col("version.scd_id")),
           "updated_at": F.coalesce("_from", "version.updated_at"), "valid_from": F.coalesce("_from", "version.valid_from"),
           "valid_to": F.col("_to")}
    closed = snapshot.where(F.col("valid_to").isNotNull()).select(*meta)
    return closed.unionByName(rows.select(*[now.get(c, F.col(f"version.{c}")).alias(c) for c in meta]))


def change_log(snapshot: DataFrame, observations: DataFrame, crawls: DataFrame, market: MarketSpec,
               parts: int | None = None) -> DataFrame:
    """Status of every id at every numbered crawl: (k, id, status)."""
    event = lambda k, status: F.struct(k.alias("k"), status.alias("status"))
    none = F.array()
    runs, stored = F.coalesce("runs", none), F.coalesce("stored", none)
    seen = F.flatten(F.transform(runs, lambda x: F.transform(
        F.sequence(x["k"], x["k_end"]), lambda k: event(k, F.when(k == x["k"], x["status"]).otherwise("unchanged")))))
    # An absence closes a version right after a presence, or a stored one that earlier absences revealed.
    left = F.filter(F.transform(runs, lambda x, i: F.when(F.coalesce(F.get("runs", i + 1)["returns"], F.lit(True)), x["k_end"] + 1)),
                    lambda k: k.isNotNull())
    gone = F.array_distinct(F.concat(left, F.transform(stored, lambda s: s["r"] + _seen_before(s["r"]))))
    events = F.concat(seen, F.transform(gone, lambda k: event(k, F.lit("deleted"))))
    # Only absences at a crawl that exists (k <= K) close anything.
    return replay(snapshot, observations, crawls, market, parts).select("id", F.inline(events)) \
        .join(F.broadcast(crawls.select("k")), "k", "left_semi").select("k", "id", "status")


def clean_history(snapshot: DataFrame, market: MarketSpec, host: str | None = None,
                  distant_future: str = "2040-01-01 00:00:00") -> DataFrame:
    """Cleaned history: version number, current flag and a closed interval."""
    w = Window.partitionBy("id").orderBy("valid_from")
    extra_clean = [c for c in market.history_extra]
    base = snapshot.select(
        "scd_id", *clean_columns(market, ["id", "creation_date", "title", "url", "km", "year", "cubic_capacity",
                                          "main_province", "fuel_type", "is_financed", "is_certified",
                                          "is_professional", "published_date", "price"] + extra_clean, host),
        "updated_at",
        F.col("valid_to").isNull().alias("is_current_version"),
        F.row_number().over(w).cast("int").alias("version"),
        "valid_from",
        F.coalesce(F.col("valid_to"), F.lit(distant_future).cast("timestamp_ntz")).alias("valid_to"))
    return base.select(*market.history_columns)


def repair(snapshot: DataFrame) -> DataFrame:
    """A stored history without copies and without overlapping versions, plus ``was_repaired``.

    Of rows with equal ``scd_id`` one stays.  A version that is open, or ends
    later than the next version of its listing starts, ends there instead.
    """
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from", "scd_id"))
    ends = F.when(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_next")), F.coalesce("_next", "valid_to")) \
        .otherwise(F.col("valid_to"))
    rows = snapshot.dropDuplicates(["scd_id"]).withColumn("_next", following).withColumn("_end", ends)
    return rows.withColumn("was_repaired", ~F.col("_end").eqNullSafe(F.col("valid_to"))) \
        .withColumn("valid_to", F.col("_end")).select(*snapshot.columns, "was_repaired")


def check_repaired(history: DataFrame) -> None:
    """Raise if a version occurs twice or a listing has two open versions."""
    twice = history.groupBy("scd_id").count().where("count > 1")
    reopened = history.where("valid_to is null").groupBy("id").count().where("count > 1")
    for found, what in ((twice, "scd_id"), (reopened, "open version of an id")):
        if not found.isEmpty():
            raise ValueError(f"repaired history repeats a {what}")
