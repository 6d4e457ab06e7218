"""Nightly history runs against one-pass rebuilds of the crawls known at each run."""

from listingscope.markets import CARS, MOTORCYCLES
from listingscope.operators import history as H
from listingscope.plans import nightly
from listingscope.plans.history import lasting_store, number_crawls, observations, same_versions, snapshot_max_time
from listingscope.sources.tables import stored_snapshot


def rebuilt(spark, data_dir, market, runs):
    base = stored_snapshot(spark, data_dir, market)
    start = snapshot_max_time(base)
    crawls = [(c, t) for _, known in runs for c, t in known if t > start]
    numbered = number_crawls(spark.createDataFrame(crawls, "crawl_id bigint, crawl_ts timestamp_ntz"))
    return H.backfill(base, observations(spark, data_dir, market, numbered), numbered, market)


def test_runs_continue_one_history(spark, small_dir, tmp_path):
    once = nightly.nightly_history_runs(spark, small_dir, root=str(tmp_path / "once")).collect()
    late = [i for i, r in enumerate(once) if r["late_crawls"]]
    assert late and all(r["new_crawls"] for r in once) and len({(r["market"], r["run_at"]) for r in once}) == len(once)

    stopped = str(tmp_path / "stopped")  # stop right before a late crawl
    stops = [once[late[0] - 1]["run_at"]]
    for until in stops:
        part = nightly.nightly_history_runs(spark, small_dir, until, stopped).collect()
        assert part == [r for r in once if r["run_at"] <= until]
    assert nightly.nightly_history_runs(spark, small_dir, root=stopped).collect() == once
    store = lasting_store(spark, small_dir, CARS, "nightly", stopped)
    commits = store.last_commit()
    assert nightly.nightly_history_runs(spark, small_dir, root=stopped).collect() == once and store.last_commit() == commits

    for market in (CARS, MOTORCYCLES):
        runs = nightly.runs_by_night(spark, small_dir, market)
        mine = [r for r in once if r["market"] == market.name]
        assert len(mine) == len(runs)
        spots = {0, len(runs) - 1} | {j + d for j, r in enumerate(mine) if r["late_crawls"] for d in (-1, 0)}
        for at in sorted(spots)[-3:-1]:
            versions = rebuilt(spark, small_dir, market, runs[:at + 1])
            assert (versions.count(), versions.where("valid_to is null").count()) == (mine[at]["versions"], mine[at]["open_versions"])
        assert same_versions(lasting_store(spark, small_dir, market, "nightly", stopped).snapshot(),
                             rebuilt(spark, small_dir, market, runs), market)
