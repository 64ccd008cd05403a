"""Laws of the recommendation feed, whichever model serves it."""

import pytest
from pyspark.sql import functions as F

from playrank import jobs
from playrank.operators import catalog as cat
from playrank.operators import prepare
from playrank.sources.tables import Tables


@pytest.mark.parametrize("job", ["recommendation_feed", "model_feed", "cold_player_feed"])
def test_feed_laws(spark, odd, job):
    feed = getattr(jobs, job)(spark, odd).persist()
    t = Tables(spark, odd)
    owned = cat.owned_pairs(cat.library_refresh(t.library_payloads), prepare.library_from_table(t.owned_games))
    listed = cat.catalog_refresh(t.app_details)[0].where("available").select("app_id")
    personal = feed.where(F.col("section") == "personal")
    assert personal.join(owned, ["player_id", "app_id"], "left_semi").count() == 0
    assert personal.join(listed, "app_id", "left_anti").count() == 0
    per = feed.groupBy("player_id", "section").agg(
        F.count(F.lit(1)).alias("n"), F.max("position").alias("top"), F.countDistinct("position").alias("d")
    )
    assert per.where((F.col("n") > 10) | (F.col("top") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0
    requesters = prepare.request_ids(t.recommend_requests).where("status = 'ok'").select("player_id", "player_idx").distinct()
    if job == "cold_player_feed":
        known = t.player_factors.select(F.col("player_idx").cast("int").alias("player_idx"))
        requesters = requesters.join(known, "player_idx", "left_anti")
    requesters = requesters.select("player_id")
    trending_players = feed.where(F.col("section") == "trending").select("player_id").distinct()
    assert trending_players.join(requesters, "player_id", "left_anti").count() == 0
    assert requesters.join(trending_players, "player_id", "left_anti").count() == 0
