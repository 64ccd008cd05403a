"""Which stored responses the next serving run needs anew, so that each is fetched once and only if it must be."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.operators import catalog as cat
from playrank.operators import trending
from playrank.plans.feed import FeedInputs, FeedParams, personal_stages, requesting_players
from playrank.session import work_folder
from playrank.sources.payloads import store_entry_for_requested_app
from playrank.sources.stored import rewritten


def refetch_worklist(inp: FeedInputs, as_of: dt.datetime | None = None, max_age_days: int = 7, p: FeedParams | None = None) -> DataFrame:
    """``kind, id, needed_by, last_fetched_at`` of each needed response that is missing or older than ``max_age_days`` days at ``as_of``.

    Every requesting player needs their own library (kind 'library', id the player), the store page (kind 'page', id the game)
    of each game on their shortlist, and those of the first trending games. ``needed_by`` counts players. Only usable fetches count as
    fetched: not failed or broken ones, but an empty library or a delisted game. ``as_of`` is the greatest session start by default.
    """
    p = p or FeedParams()
    work = work_folder(inp.requests.sparkSession, "worklist")
    as_of = as_of or trending.latest_start(inp.play_sessions)
    players = rewritten(requesting_players(inp.requests), f"{work}/players")
    catalog, _ = cat.catalog_refresh(inp.app_details)
    shortlist = personal_stages(players, inp, catalog, p)["shortlist"].select("player_id", "app_id")

    libraries = players.select(F.lit("library").alias("kind"), F.col("player_id").alias("id"), F.lit(1).cast("long").alias("needed_by"))
    pages = rewritten(shortlist, f"{work}/shortlist")
    if as_of is not None:
        chart = trending.top_by_minutes(trending.window_minutes(inp.play_sessions, as_of, p.trending_days), p.trending_n).select("app_id")
    else:
        chart = pages.select("app_id").limit(0)
    # Every player needs the trending games, so these are counted without a row for each player.
    chart = chart.join(players.agg(F.count("*").alias("needed_by")), F.lit(True)).where("needed_by > 0")
    own = pages.join(chart, "app_id", "left_anti").groupBy("app_id").agg(F.count("*").alias("needed_by"))
    pages = own.unionByName(chart).select(F.lit("page").alias("kind"), F.col("app_id").cast("long").alias("id"), "needed_by")

    fetched = lambda rows, kind, key: rows.groupBy(F.lit(kind).alias("kind"), F.col(key).cast("long").alias("id")).agg(F.max("fetched_at").alias("last_fetched_at"))
    mine = inp.library_payloads.join(players, "player_id", "left_semi")
    last = fetched(cat.usable_responses(mine), "library", "player_id").unionByName(
        fetched(store_entry_for_requested_app(inp.app_details).where("valid"), "page", "app_id"))
    needed = libraries.unionByName(pages).join(last, ["kind", "id"], "left")
    old = F.col("last_fetched_at") < F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(max_age_days)} DAYS")
    return needed.where(F.col("last_fetched_at").isNull() | old).select("kind", "id", "needed_by", "last_fetched_at")
