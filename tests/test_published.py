"""Lasting relations, the repair of stored histories, and a refresh with one market missing."""

import os

from pyspark.sql import functions as F

from listingscope.operators import history as H
from listingscope.plans import prices, refresh
from listingscope.plans.listings import current_cars
from listingscope.plans.published import published_tables, repaired_history
from listingscope.sources.relations import Relations

from tests.helpers import spark_rows


def test_published_tables(spark, small_dir, tmp_path):
    root = str(tmp_path)
    first = {r["relation"]: r["rows"] for r in published_tables(spark, small_dir, root).collect()}
    later = spark.newSession()
    relations = Relations(later, root)
    assert relations.attach() == sorted(first) and len(first) == 7
    assert {name: later.sql(f"select count(*) n from {name}").first()["n"] for name in first} == first
    assert spark_rows(relations.read("current_cars")) == spark_rows(current_cars(spark, small_dir))
    assert first["daily_car_prices"] == prices.daily_car_prices(spark, small_dir).count() > 0
    assert {r["relation"]: r["rows"] for r in published_tables(spark, small_dir, root).collect()} == first
    assert [load["rows"] for load in relations.loads("car_history")] == [first["car_history"]] * 2


def test_relation_stays_until_its_rows_are_complete(spark, tmp_path):
    relations = Relations(spark, str(tmp_path))
    assert relations.publish("numbers", spark.range(3)) == 3
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    try:
        relations.publish("numbers", broken)
    except Exception:
        pass
    assert relations.read("numbers").count() == 3
    assert relations.publish("numbers", spark.range(0)) == 0 and relations.read("numbers").count() == 0


def test_repaired_history(spark, odd_dir, tmp_path):
    found = repaired_history(spark, odd_dir, str(tmp_path)).collect()
    for market, table in (("cars", "car_snapshot"), ("motorcycles", "moto_snapshot")):
        stored = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        versions, expected = {r["scd_id"]: r for r in stored.collect()}, {}
        for row in versions.values():
            later = [(v["valid_from"], v["scd_id"]) for v in versions.values()
                     if v["id"] == row["id"] and (v["valid_from"], v["scd_id"]) > (row["valid_from"], row["scd_id"])]
            end = row["valid_to"]
            if later and (end is None or end > min(later)[0]):
                end = min(later)[0]
            expected[row["scd_id"]] = (row["id"], row["valid_from"], end, end != row["valid_to"])
        assert {r["scd_id"]: tuple(r)[2:] for r in found if r["market"] == market} == expected
        whole = Relations(spark, str(tmp_path)).read(f"repaired_{market}_history")
        assert whole.columns == stored.columns and whole.count() == len(expected)
        assert H.repair(whole).where("was_repaired").isEmpty()
    assert any(r["was_repaired"] for r in found)


def test_refresh_with_one_market_missing(spark, small_dir, tmp_path):
    for name in os.listdir(small_dir):
        if name != "feed_pages.parquet":
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    pages = spark.read.parquet(f"{small_dir}/feed_pages.parquet")
    pages.where("market = 'cars'").write.parquet(str(tmp_path / "feed_pages.parquet"))
    report = refresh.refresh_datasets(spark, str(tmp_path), out=str(tmp_path / "out"))
    assert report.count() == 16
    assert spark.read.parquet(str(tmp_path / "out/current/motorcycles")).count() == 0
