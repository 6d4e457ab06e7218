"""Streaming jobs fed batch by batch, out of order and restarted, end where one batch would."""

from pyspark.sql import functions as F

from tests.helpers import spark_rows
from listingscope.plans.history import snapshot_update
from listingscope.sources import feed
from listingscope.sources.tables import read_table
from listingscope.streaming.feed_stream import land_feed_stream, streaming_feed_ingest


def test_a_crawl_without_landed_rows_closes_nothing(spark, small_dir, tmp_path):
    """The manifest made up here names a crawl that never landed."""
    for name in ("car_snapshot", "car_sightings"):
        read_table(spark, small_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.sql("select 1L crawl_id, 'cars' market, timestamp_ntz'2030-01-01' crawl_ts, timestamp_ntz'2030-01-01' finished_at") \
        .write.parquet(f"{tmp_path}/crawl_manifests.parquet")
    after = snapshot_update(spark, str(tmp_path), "cars", 1)
    before = read_table(spark, small_dir, "car_snapshot").dropDuplicates(["scd_id"])
    assert after.where("valid_to is null").count() == before.where("valid_to is null").count() > 0


def _page(crawl, page, minute, ids):
    """A result page made up for the test; only its listing ids matter."""
    items = ", ".join(f"named_struct('id', '{i}')" for i in ids)
    return f"""select {crawl}L crawl_id, 'cars' market, timestamp_ntz'2024-01-01' crawl_ts, {page} page, 9 total_pages,
        timestamp_ntz'2024-01-01 00:{minute:02}:00' fetched_at, array({items}) items"""


def test_page_landing_keeps_each_pages_latest_read(spark, tmp_path):
    schema = feed.page_schema()

    def land(*pages):
        for sql in pages:
            raw = spark.sql(sql).select(F.to_json(F.struct("*")).alias("j"))
            raw.select(F.from_json("j", schema).alias("p")).select("p.*").coalesce(1) \
                .write.mode("append").parquet(f"{tmp_path}/pages")
        found = land_feed_stream(spark, f"{tmp_path}/pages", f"{tmp_path}/landed")
        assert spark_rows(found) == spark_rows(feed.flattened_feed(feed.read_pages(spark, f"{tmp_path}/pages")))
        return sorted((r["page"], r["position"], r["id"]) for r in found.collect())

    assert land(_page(1, 1, 5, ["a", "b"]), _page(1, 2, 5, ["c"])) == [(1, 0, "a"), (1, 1, "b"), (2, 0, "c")]
    assert land(_page(1, 1, 7, [])) == [(2, 0, "c")]  # read again, now without items
    assert land(_page(1, 1, 6, ["x"])) == [(2, 0, "c")]  # an older read that arrives late
    assert land(_page(1, 2, 8, ["d"]), _page(2, 1, 8, ["e"])) == [(1, 0, "e"), (2, 0, "d")]


def test_landing_the_same_pages_again_changes_nothing(spark, small_dir, tmp_path):
    once = spark_rows(streaming_feed_ingest(spark, small_dir, f"{tmp_path}/out", f"{tmp_path}/first"))
    assert once == spark_rows(streaming_feed_ingest(spark, small_dir, f"{tmp_path}/out", f"{tmp_path}/second"))
    assert once
