"""Serving cuts: from a player's top-N to the page's personal section.

The cuts run in a fixed order, and the order changes the answer: top 100 by
score, drop owned games, keep the first 20 (a shortlist with room for
delisted games), drop games the store no longer lists, keep the first 10.
Nothing is backfilled, so a list can end short or empty.

Per-player windows here never hold more than the top-N limit of rows, so no
player can overload a task.

Lists of top games are far longer than Spark expects from the size of the factor
tables. Their joins ask for a merge join, as Spark could otherwise send whole lists through the driver.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playrank.functions import restore_player_id
from playrank.operators.factors import similar_apps

TOP_N = 100
SHORTLIST = 20
DISPLAY = 10
GRID_COLUMNS = 5


def exclude_owned(top_n: DataFrame, owned: DataFrame, shortlist: int = SHORTLIST) -> DataFrame:
    """Remove owned apps from each player's top-N, keep order, keep the first ``shortlist``.

    Output: ``player_idx, player_id, position, rank, app_id, score``; position
    renumbers the remaining rows from 1.
    """
    with_id = top_n.withColumn("player_id", restore_player_id(F.col("player_idx")))
    # Joined by player alone, so that the lists are dealt to tasks once, for the join and for the numbering.
    libraries = owned.groupBy("player_id").agg(F.collect_set("app_id").alias("_owned")).withColumnRenamed("player_id", "_player").hint("merge")
    kept = with_id.join(libraries, (F.col("player_id") == F.col("_player")) & F.array_contains("_owned", F.col("app_id")), "left_anti")
    w = Window.partitionBy("player_id").orderBy("rank")
    return (
        kept.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= F.lit(shortlist))
        .select("player_idx", "player_id", "position", "rank", "app_id", "score")
    )


def catalog_enrich(shortlist: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach catalog data to shortlist rows of listed apps; the shortlist position is kept, gaps remain."""
    listed = catalog.where(F.col("available")).select("app_id", "name", "image_url", "store_id")
    return shortlist.join(listed.hint("merge"), "app_id", "inner").select(
        "player_idx", "player_id", "position", "app_id", "score", "name", "image_url", "store_id"
    )


def display_cut(enriched: DataFrame, cards: DataFrame, display: int = DISPLAY) -> DataFrame:
    """The first ``display`` enriched rows per player, renumbered and laid out in rows of five."""
    w = Window.partitionBy("player_id").orderBy("position")
    cut = (
        enriched.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= F.lit(display))
        .join(cards.select("app_id", "link").hint("merge"), "app_id", "left")
    )
    return cut.select(
        "player_id",
        "position",
        "app_id",
        "score",
        "name",
        "image_url",
        "link",
        (F.floor((F.col("position") - 1) / GRID_COLUMNS) + 1).cast("int").alias("grid_row"),
        (F.pmod(F.col("position") - 1, F.lit(GRID_COLUMNS)) + 1).cast("int").alias("grid_col"),
    )


def similar_games(app_factors: DataFrame, cards: DataFrame, n: int = DISPLAY) -> DataFrame:
    """The ``n`` most similar other listed games for each listed game, with their cards, for a "more like this" row.

    Output: ``app_id, rank, similar_app_id, similarity, name, image_url, link``.
    """
    found = similar_apps(app_factors.join(cards.select("app_id"), "app_id", "left_semi"), n)
    card = cards.select(F.col("app_id").alias("similar_app_id"), "name", "image_url", "link")
    return found.join(card, "similar_app_id").select("app_id", "rank", "similar_app_id", "similarity", "name", "image_url", "link")
