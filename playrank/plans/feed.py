"""The recommendation feed: the serving page as one batch plan.

For every valid requesting player the feed holds a personal section (up to
ten unowned, listed games by score, with cards) and the trending section
(the global two-week chart, the same for everyone). Scores are computed only
for requesting players, libraries are read only for them, and the trending
rows (at most n, a report limit) are attached as a literal array instead of
a join, so nothing in the plan grows as players × apps.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playrank.functions import restore_player_id
from playrank.operators import catalog as cat
from playrank.operators import factors, prepare, serving, trending
from playrank.session import work_folder
from playrank.sources.stored import read_stored, replace_partitions

FEED_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("section", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("link", T.StringType()),
])
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


@dataclass
class FeedInputs:
    """Everything the feed reads.

    ``owned_games`` is the raw snapshot table: every pair in it counts as
    owned, unplayed games included, beside the current library parsed from
    ``library_payloads``.
    """

    requests: DataFrame
    player_factors: DataFrame
    app_factors: DataFrame
    library_payloads: DataFrame
    app_details: DataFrame
    play_sessions: DataFrame
    owned_games: DataFrame


@dataclass
class FeedParams:
    """The feed's parameters: trending time and window, the three cuts, and the store link prefix.

    ``as_of`` defaults to the greatest session start.
    """

    as_of: dt.datetime | None = None
    top_n: int = serving.TOP_N
    shortlist: int = serving.SHORTLIST
    display: int = serving.DISPLAY
    trending_n: int = trending.TRENDING_N
    trending_days: int = trending.TRENDING_DAYS
    link_prefix: str = cat.DEFAULT_LINK_PREFIX


def requesting_players(requests: DataFrame) -> DataFrame:
    """Distinct players with a valid request: ``player_id, player_idx``."""
    parsed = prepare.request_ids(requests)
    return parsed.where(F.col("status") == "ok").select("player_id", "player_idx").distinct()


def owned_by(players: DataFrame, inp: FeedInputs) -> DataFrame:
    """Owned (player_id, app_id) of the given players: current library and every snapshot pair."""
    who = players.select("player_id")
    library = cat.library_refresh(inp.library_payloads.join(who, "player_id", "left_semi"))
    snapshots = inp.owned_games.join(who, "player_id", "left_semi").select("player_id", "app_id")
    return cat.owned_pairs(library, snapshots)


def personal_stages(players: DataFrame, inp: FeedInputs, catalog: DataFrame, p: FeedParams,
                    owned: DataFrame | None = None, matrix: factors.AppMatrix | None = None, store_top: bool = False) -> dict:
    """Top-N, shortlist and enriched rows of the given players (``player_id, player_idx``).

    ``store_top`` writes the top-N first, for callers that read more than one stage.
    """
    pf = inp.player_factors.join(
        players.select(F.col("player_idx").cast("bigint").alias("player_idx")), "player_idx", "left_semi"
    )
    top = factors.top_n_per_user(pf, inp.app_factors, p.top_n, matrix=matrix)
    if store_top:
        path = work_folder(top.sparkSession, "top_n")
        top.write.parquet(path)
        top = top.sparkSession.read.parquet(path)
    if owned is None:
        owned = owned_by(players, inp)
    shortlist = serving.exclude_owned(top, owned, p.shortlist)
    enriched = serving.catalog_enrich(shortlist, catalog)
    return {"top": top, "owned": owned, "shortlist": shortlist, "enriched": enriched}


def trending_rows(inp: FeedInputs, cards: DataFrame, p: FeedParams) -> DataFrame:
    return trending.trending_items(inp.play_sessions, cards, p.as_of, p.trending_days, p.trending_n)


def _as_literal_rows(rows: list) -> F.Column:
    structs = [
        F.struct(
            F.lit(r["position"]).cast("int").alias("position"),
            F.lit(r["app_id"]).cast("int").alias("app_id"),
            F.lit(r["total_minutes"]).cast("double").alias("score"),
            F.lit(r["name"]).cast("string").alias("name"),
            F.lit(r["image_url"]).cast("string").alias("image_url"),
            F.lit(r["link"]).cast("string").alias("link"),
        )
        for r in rows
    ]
    return F.array(*structs)


def feed_for_players(players: DataFrame, inp: FeedInputs, p: FeedParams, catalog: DataFrame | None = None,
                     trending_list: list | None = None, owned: DataFrame | None = None,
                     matrix: factors.AppMatrix | None = None) -> DataFrame:
    """Feed rows of the given players (``player_id, player_idx``)."""
    if catalog is None:
        catalog, _ = cat.catalog_refresh(inp.app_details)
    cards = cat.item_cards(catalog, p.link_prefix)
    if trending_list is None:
        trending_list = trending_rows(inp, cards, p).collect()
    stages = personal_stages(players, inp, catalog, p, owned, matrix)
    personal = serving.display_cut(stages["enriched"], cards, p.display).select(
        "player_id",
        F.lit("personal").alias("section"),
        "position",
        "app_id",
        F.col("score").cast("double").alias("score"),
        "name",
        "image_url",
        "link",
    )
    if trending_list:
        trend = players.select("player_id", F.inline(_as_literal_rows(trending_list))).select(
            "player_id", F.lit("trending").alias("section"), "position", "app_id", "score", "name", "image_url", "link"
        )
        return personal.unionByName(trend)
    return personal


def recommendation_feed(inp: FeedInputs, p: FeedParams | None = None) -> DataFrame:
    """Personal and trending sections for every valid requesting player."""
    p = p or FeedParams()
    return feed_for_players(requesting_players(inp.requests), inp, p)


def feed_shortfall_report(inp: FeedInputs, p: FeedParams | None = None) -> DataFrame:
    """Why each requesting player's personal list is full, short, empty or missing.

    Columns: ``player_id, status, personal_rows, owned_in_top,
    unavailable_in_shortlist``. status is 'no_model' for players without a
    factor row or with an all-zero vector, else 'full' (10 rows), 'short'
    (1 to 9) or 'empty'.
    """
    p = p or FeedParams()
    players = requesting_players(inp.requests)
    catalog, _ = cat.catalog_refresh(inp.app_details)
    stages = personal_stages(players, inp, catalog, p, store_top=True)
    top_counts = stages["top"].groupBy("player_idx").agg(F.count(F.lit(1)).alias("n_top"))
    short_counts = stages["shortlist"].groupBy("player_idx").agg(F.count(F.lit(1)).alias("n_short"))
    enriched_counts = stages["enriched"].groupBy("player_idx").agg(F.count(F.lit(1)).alias("n_enriched"))
    owned_removed = (
        stages["top"].withColumn("player_id", restore_player_id(F.col("player_idx")))
        .join(stages["owned"], ["player_id", "app_id"], "left_semi")
        .groupBy("player_idx").agg(F.count(F.lit(1)).alias("n_owned"))
    )
    joined = (
        players.join(top_counts, "player_idx", "left")
        .join(short_counts, "player_idx", "left")
        .join(enriched_counts, "player_idx", "left")
        .join(owned_removed, "player_idx", "left")
    )
    has_model = F.col("n_top").isNotNull()
    personal = F.least(F.coalesce(F.col("n_enriched"), F.lit(0)), F.lit(p.display))
    status = (
        F.when(~has_model, "no_model")
        .when(personal >= p.display, "full")
        .when(personal > 0, "short")
        .otherwise("empty")
    )
    zero = F.lit(0)
    return joined.select(
        "player_id",
        status.alias("status"),
        F.when(has_model, personal).otherwise(zero).cast("int").alias("personal_rows"),
        F.when(has_model, F.coalesce(F.col("n_owned"), zero)).otherwise(zero).cast("int").alias("owned_in_top"),
        F.when(has_model, F.coalesce(F.col("n_short"), zero) - F.coalesce(F.col("n_enriched"), zero))
        .otherwise(zero).cast("int").alias("unavailable_in_shortlist"),
    )


# ---------------------------------------------------------------------------
# Resumable, batched writing


def player_batch(player_id: F.Column, n_batches: int) -> F.Column:
    """Stable batch number of a player."""
    return F.pmod(F.xxhash64(player_id), F.lit(n_batches)).cast("int")


RUN_SCHEMA = T.StructType([
    T.StructField("n_batches", T.IntegerType()),
    T.StructField("trending", T.ArrayType(T.StructType([
        T.StructField("position", T.IntegerType()),
        T.StructField("app_id", T.IntegerType()),
        T.StructField("total_minutes", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("link", T.StringType()),
    ]))),
])


def write_feed_in_batches(inp: FeedInputs, out_root: str, p: FeedParams | None = None, n_batches: int = 8,
                          max_batches: int | None = None) -> int:
    """Write the feed batch by batch of players; return the number of batches written in this run.

    ``<out_root>/feed`` has a partition for each batch, and ``<out_root>/done`` a row for each finished one. A restart
    skips those and writes the others anew, so a stop at any point leaves no player half written and no row twice.
    ``max_batches`` bounds the batches of one run. The first run stores the trending list and the number of
    batches, which later runs keep, so all players see the same list whatever arrives in between. Ownership of all
    requesting players is laid out by batch once per run, so the raw library tables are scanned once, not once per batch.
    """
    p = p or FeedParams()
    spark = inp.requests.sparkSession
    catalog, _ = cat.catalog_refresh(inp.app_details)
    catalog = catalog.persist()
    run = read_stored(spark, f"{out_root}/run", RUN_SCHEMA).first()
    if run is None:
        names = [f.name for f in RUN_SCHEMA["trending"].dataType.elementType.fields]
        trend = [tuple(r) for r in trending_rows(inp, cat.item_cards(catalog, p.link_prefix), p).select(*names).collect()]
        spark.createDataFrame([(n_batches, trend)], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_root}/run")
        run = read_stored(spark, f"{out_root}/run", RUN_SCHEMA).first()
    done = {r.batch for r in read_stored(spark, f"{out_root}/done", "batch int").collect()}
    todo = [b for b in range(run.n_batches) if b not in done][:max_batches]
    if todo:
        batch = player_batch(F.col("player_id"), run.n_batches)
        players = requesting_players(inp.requests).withColumn("batch", batch).where(F.col("batch").isin(todo))
        owned_path = work_folder(spark, "owned_by_batch")
        owned_by(players, inp).distinct().withColumn("batch", batch).write.partitionBy("batch").parquet(owned_path)
        owned = read_stored(spark, owned_path, "player_id long, app_id int, batch int")
        matrix = factors.AppMatrix(inp.app_factors)
        for b in todo:
            mine = lambda rows: rows.where(F.col("batch") == b).drop("batch")
            rows = feed_for_players(mine(players), inp, p, catalog, run.trending, mine(owned), matrix)
            replace_partitions(rows.withColumn("batch", F.lit(b)), f"{out_root}/feed", "batch")
            spark.createDataFrame([(b,)], "batch int").coalesce(1).write.mode("append").parquet(f"{out_root}/done")
    catalog.unpersist()
    return len(todo)


def read_batched_feed(spark, out_root: str) -> DataFrame:
    """The feed written by :func:`write_feed_in_batches`: every finished batch, each once."""
    done = read_stored(spark, f"{out_root}/done", "batch int").distinct()
    rows = read_stored(spark, f"{out_root}/feed", T.StructType([*FEED_SCHEMA.fields, T.StructField("batch", T.IntegerType())]))
    return rows.join(done, "batch", "left_semi").select(*FEED_COLUMNS)
