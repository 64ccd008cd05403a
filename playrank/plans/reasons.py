"""The 'because you played' line of every personal pick."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions import dot, is_zero_vector
from playrank.operators import catalog as cat
from playrank.operators import scaling, serving
from playrank.plans.feed import FeedInputs, FeedParams, personal_stages, requesting_players
from playrank.session import work_folder
from playrank.sources.stored import rewritten


def most_similar_liked(picks: DataFrame, liked: DataFrame, app_factors: DataFrame) -> DataFrame:
    """``player_idx, position, reason_app_id, similarity``: for each pick, the player's liked game that is most similar to it.

    ``picks`` has ``player_idx, position, app_id``, a few rows per player, and ``liked`` ``player_idx, app_id``. Similarity is the
    cosine of the games' vectors, rounded to six decimals; ties go to the smaller app id. Picks
    without a liked game of similarity above 0 have no row.
    """
    length = F.sqrt(dot(F.col("features"), F.col("features")))
    unit = app_factors.where(~is_zero_vector(F.col("features"))).select(
        "app_id", F.transform("features", lambda x: x.cast("double") / length).alias("unit"))
    of_picks = picks.join(unit, "app_id").select("player_idx", "position", F.col("app_id").alias("pick"), F.col("unit").alias("pick_unit"))
    pairs = liked.join(unit, "app_id").join(of_picks, "player_idx").where(F.col("app_id") != F.col("pick"))
    similar = pairs.select("player_idx", "position", "app_id", F.round(dot(F.col("unit"), F.col("pick_unit")), 6).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("app_id")).alias("smaller"))).alias("best")
    return similar.where("similarity > 0").groupBy("player_idx", "position").agg(best).select(
        "player_idx", "position", (-F.col("best.smaller")).alias("reason_app_id"), "best.similarity")


def pick_reasons(inp: FeedInputs, interactions: DataFrame, p: FeedParams | None = None) -> DataFrame:
    """A row for each personal row of the feed: ``player_id, position, app_id, reason_app_id, similarity, reason_name``.

    A player's liked games are those they played more than its players do on average. A delisted game can be
    a reason; its name is NULL. Picks without a reason keep their row.
    """
    p = p or FeedParams()
    catalog, _ = cat.catalog_refresh(inp.app_details)
    players = requesting_players(inp.requests)
    shown = serving.display_cut(personal_stages(players, inp, catalog, p)["enriched"], cat.item_cards(catalog, p.link_prefix), p.display)
    picks = shown.join(players, "player_id").select("player_id", "player_idx", "position", "app_id")
    picks = rewritten(picks, work_folder(picks.sparkSession, "explained_picks"))
    liked = scaling.zscore_train(interactions).where("rating > 0").join(picks, "player_idx", "left_semi").select("player_idx", "app_id")
    names = catalog.select(F.col("app_id").alias("reason_app_id"), F.col("name").alias("reason_name"))
    found = most_similar_liked(picks, liked, inp.app_factors)
    return picks.join(found, ["player_idx", "position"], "left").join(names, "reason_app_id", "left").select(
        "player_id", "position", "app_id", "reason_app_id", "similarity", "reason_name")
