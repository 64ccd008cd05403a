"""Jobs that keep a table or take parameters, and the plans of scaling and of the shortfall report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playrank import jobs
from playrank.__main__ import main
from playrank.operators import factors, scaling
from playrank.sources.tables import Tables
from tests.test_properties import _plan


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_catalog_tie_on_time_goes_to_the_greater_fetch(spark, tmp_path, order):
    # Store pages made up for the test.
    at, table = dt.datetime(2024, 1, 1), str(tmp_path / "table")
    for fetch in order:
        body = f'{{"7":{{"success":true,"data":{{"type":"game","name":"name {fetch}","steam_appid":7,"store_appid":7,"header_image":"x"}}}}}}'
        tables = tmp_path / f"tables_{fetch}"
        spark.createDataFrame([(fetch, 7, at, body)], "fetch_id long, app_id int, fetched_at timestamp, body string").write.parquet(str(tables / "app_details.parquet"))
        found = jobs.catalog_refresh(spark, str(tables), table).collect()
    assert [(r.app_id, r.name) for r in found] == [(7, "name 2")]


def test_library_refresh_keeps_what_the_table_holds(spark, tiny, tmp_path):
    first = jobs.library_refresh(spark, tiny, str(tmp_path / "table"))
    again = jobs.library_refresh(spark, tiny, str(tmp_path / "table"))
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_feed_from_a_saved_model_with_its_own_limits(spark, tiny, tmp_path):
    t = Tables(spark, tiny)
    model, table, out = (str(tmp_path / name) for name in ("model", "table", "out"))
    factors.FactorModel(t.player_factors, t.app_factors, rank=30).save(model)
    options = ["--model-path", model, "--table-path", table, "--display", "3", "--link-prefix", "https://shop.example/"]
    assert main(["recommendation_feed", tiny, "--out", out, *options]) == 0
    personal = spark.read.parquet(out).where("section = 'personal'")
    usual = jobs.recommendation_feed(spark, tiny).where("section = 'personal' and position <= 3")
    same = ["player_id", "position", "app_id"]
    assert sorted(personal.select(same).collect()) == sorted(usual.select(same).collect())
    assert personal.where(~F.col("link").startswith("https://shop.example/")).isEmpty()
    with pytest.raises(SystemExit):
        main(["item_stats", tiny, "--display", "3"])


def test_scaling_does_not_shuffle_the_interactions(spark):
    rows = spark.range(200_000).select(F.col("id").cast("int").alias("player_idx"), (F.col("id") % 50).cast("int").alias("app_id"),
                                       F.col("id").alias("playtime_forever"), (F.col("id") % 4 > 0).alias("is_train"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    try:
        for scaled in (scaling.zscore_train(rows), scaling.zscore_holdout(rows), scaling.item_stats_window(rows)):
            plan = _plan(scaled)
            assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_shortfall_report_scores_once(spark, tiny):
    assert "MapInPandas" not in _plan(jobs.feed_shortfall_report(spark, tiny))
