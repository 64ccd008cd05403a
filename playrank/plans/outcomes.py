"""Whether players went on to play what their page showed them.

Every past request gets its page back, built only from what was known at its
time: the library and the store pages as last fetched, and the chart of that day. The
pages are then held against the sessions that followed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playrank.functions import restore_player_id, utc_day
from playrank.operators import catalog as cat
from playrank.operators import factors, prepare, serving, trending
from playrank.operators.as_of import latest_before, valid_at, validity
from playrank.plans.feed import FeedInputs
from playrank.session import work_folder
from playrank.sources.payloads import chart_keys, store_entry_for_requested_app
from playrank.sources.stored import rewritten

#: Days after a request in which playing a shown game counts.
OUTCOME_DAYS = 14


def _best_games(requests: DataFrame, inp: FeedInputs, top_n: int) -> DataFrame:
    """``player_id, best``: each requesting player's top games with the time from which a snapshot shows them as owned."""
    wanted = requests.select(F.col("player_idx").cast("long").alias("player_idx")).distinct()
    top = factors.top_n_per_user(inp.player_factors.join(wanted, "player_idx", "left_semi"), inp.app_factors, top_n)
    top = top.select(restore_player_id(F.col("player_idx")).alias("player_id"), "app_id", "rank")
    since = inp.owned_games.join(top.select("player_id").distinct(), "player_id", "left_semi").groupBy("player_id", "app_id").agg(
        F.min("fetched_at").alias("owned_since"))
    return top.join(since, ["player_id", "app_id"], "left").groupBy("player_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "app_id", "owned_since"))).alias("best"))


def _personal(requests: DataFrame, inp: FeedInputs, top_n: int, shortlist: int, work: str) -> DataFrame:
    """``request_id, place, app_id``: each request's shortlist, with what was owned by then left out."""
    best = rewritten(_best_games(requests, inp, top_n), f"{work}/best")
    asked = requests.join(best.select("player_id"), "player_id", "left_semi")
    # The usable response that was the newest at each request, by its fetch id alone; libraries are long.
    responses = cat.usable_responses(inp.library_payloads.join(best.select("player_id"), "player_id", "left_semi"))
    responses = rewritten(responses, f"{work}/responses")
    asked = rewritten(latest_before(asked, responses, "player_id", "requested_at", "fetched_at", "fetch_id"), f"{work}/asked")
    used = asked.select("player_id", "fetch_id").where("fetch_id is not null").distinct()
    held = responses.join(used, ["player_id", "fetch_id"]).join(best, "player_id").select(
        "fetch_id", F.array_intersect("app_ids", F.col("best.app_id")).alias("held"))
    rows = asked.join(best, "player_id").join(held, "fetch_id", "left")
    unowned = F.filter("best", lambda g: ~(
        F.coalesce(g["owned_since"] <= F.col("requested_at"), F.lit(False)) | F.coalesce(F.array_contains("held", g["app_id"]), F.lit(False))))
    places = F.posexplode(F.slice(F.transform(unowned, lambda g: g["app_id"]), 1, shortlist))
    return rows.select("request_id", places.alias("place", "app_id"))


def _charts(requests: DataFrame, chart_snapshots: DataFrame, n: int) -> DataFrame:
    """``request_id, place, app_id``: the first entries of the chart that was the latest at each request."""
    charts = chart_keys(chart_snapshots).where(F.size("keys") > 0).select(
        "snapshot_id", "fetched_at", F.transform(F.slice("keys", 1, n), lambda k: k.try_cast("int")).alias("apps"))
    # Charts are few and don't grow with players. Each is listed under the days on which it was the latest.
    charts = validity(charts.withColumn("all", F.lit(1)), ["all"], "fetched_at", "snapshot_id")
    last = requests.agg(F.max("requested_at").alias("last"))
    end = F.greatest("fetched_at", F.coalesce("valid_until", "last"))
    by_day = charts.join(last, F.lit(True)).select("apps", F.col("fetched_at").alias("since"), "valid_until", F.explode(
        F.sequence(utc_day(F.col("fetched_at")), utc_day(end))).alias("day"))
    rows = requests.withColumn("day", utc_day(F.col("requested_at"))).join(by_day, "day")
    return rows.where(valid_at(F.col("requested_at"), F.col("since"), F.col("valid_until"))).select(
        "request_id", F.posexplode("apps").alias("place", "app_id"))


def shown_games(inp: FeedInputs, chart_snapshots: DataFrame, top_n: int = serving.TOP_N, shortlist: int = serving.SHORTLIST,
                display: int = serving.DISPLAY, chart_n: int = trending.TRENDING_N) -> DataFrame:
    """The page of every valid request as it was: ``request_id, player_id, requested_at, section, position, app_id``."""
    work = work_folder(inp.requests.sparkSession, "past_pages")
    parsed = prepare.request_ids(inp.requests).where("status = 'ok'").join(inp.requests.select("request_id", "requested_at"), "request_id")
    requests = rewritten(parsed.select("request_id", "player_id", "player_idx", "requested_at"), f"{work}/requests")
    personal = _personal(requests, inp, top_n, shortlist, work).withColumn("section", F.lit("personal"))
    charts = _charts(requests, chart_snapshots, chart_n).withColumn("section", F.lit("trending"))
    places = personal.unionByName(charts).join(requests.drop("player_idx"), "request_id")
    pages = store_entry_for_requested_app(inp.app_details).where("valid").select(
        "app_id", "fetched_at", "fetch_id", F.col("entry.success").alias("listed"))
    pages = validity(pages, ["app_id"], "fetched_at", "fetch_id")
    listed = places.join(pages, "app_id").where("listed").where(valid_at(F.col("requested_at"), F.col("fetched_at"), F.col("valid_until")))
    order = Window.partitionBy("request_id", "section").orderBy("place")
    return listed.withColumn("position", F.row_number().over(order)).where(F.col("position") <= display).select(
        "request_id", "player_id", "requested_at", "section", "position", "app_id")


def pick_outcomes(inp: FeedInputs, chart_snapshots: DataFrame, days: int = OUTCOME_DAYS, **cuts) -> DataFrame:
    """``section, position, shown, played, rate``: pages that had a game there, and those whose game was played within ``days`` days.

    Every request counts, also of a player who asks again; sessions delivered twice, and minutes, do not matter. ``cuts`` as in
    :func:`shown_games`.
    """
    shown = rewritten(shown_games(inp, chart_snapshots, **cuts), work_folder(inp.requests.sparkSession, "shown_games"))
    starts = inp.play_sessions.select("player_id", "app_id", "started_at")
    after = (F.col("s.started_at") > F.col("p.requested_at")) & (F.col("s.started_at") <= F.col("p.requested_at") + F.expr(f"INTERVAL {int(days)} DAYS"))
    same = (F.col("s.player_id") == F.col("p.player_id")) & (F.col("s.app_id") == F.col("p.app_id"))
    played = shown.alias("p").join(starts.alias("s"), same & after, "left_semi")
    count = lambda rows, name: rows.groupBy("section", "position").agg(F.count("*").alias(name))
    both = count(shown, "shown").join(count(played, "played"), ["section", "position"], "left")
    played = F.coalesce("played", F.lit(0).cast("long"))
    return both.select("section", "position", "shown", played.alias("played"), (played / F.col("shown")).alias("rate"))
