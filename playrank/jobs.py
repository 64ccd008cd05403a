"""Jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the raw tables as ``<name>.parquet``
(see :mod:`playrank.sources.tables`). Jobs that write tables (quarantines,
models, snapshot tables, feeds) write them into a fresh folder under the
session's ``spark.checkpoint.dir``. Each job returns its result DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.operators import catalog as cat
from playrank.operators import factors, history, prepare, scaling, serving, sketches, splits, trending
from playrank.operators.metrics import rmse_report
from playrank.plans import audience, backtest, extract, feed, feed_table, outcomes, promotion, ranking, reasons, training, upsert, worklist
from playrank.session import work_folder
from playrank.sources import payloads
from playrank.sources.stored import read_stored, replace_partitions, rewritten
from playrank.sources.tables import Tables


def _interactions(spark: SparkSession, tables_dir: str, reused: bool = True) -> DataFrame:
    """The interaction table of ``tables_dir``.

    A job that reads it in more than one branch (statistics and rows, both
    sides of a split) gets it checkpointed to the shared checkpoint folder:
    otherwise each branch would repeat the deduplicating shuffle of every
    snapshot, because the branches' filters are pushed below it and make the
    two shuffles differ.
    """
    interactions, _ = prepare.load_interactions(Tables(spark, tables_dir).owned_games)
    return interactions.checkpoint() if reused else interactions


def _holdout(spark, tables_dir):
    return splits.holdout_split(_interactions(spark, tables_dir))


def _scaled_holdout(spark, tables_dir):
    return scaling.zscore_holdout(_holdout(spark, tables_dir))


def _catalog(spark, tables_dir):
    catalog, _ = cat.catalog_refresh(Tables(spark, tables_dir).app_details)
    return catalog


def _feed_inputs(spark, tables_dir) -> feed.FeedInputs:
    t = Tables(spark, tables_dir)
    return feed.FeedInputs(
        requests=t.recommend_requests,
        player_factors=t.player_factors,
        app_factors=t.app_factors,
        library_payloads=t.library_payloads,
        app_details=t.app_details,
        play_sessions=t.play_sessions,
        owned_games=t.owned_games,
    )


def _serve_model(inp: feed.FeedInputs, model: factors.FactorModel) -> None:
    """Let the feed score with a saved model's factors."""
    inp.player_factors = model.player_factors.select(F.col("player_idx").cast("bigint").alias("player_idx"), "features")
    inp.app_factors = model.app_factors


# -- preparation -------------------------------------------------------------

def dedupe_owned_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current snapshot row per player and game."""
    return prepare.dedupe_owned_games(Tables(spark, tables_dir).owned_games)


def load_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the interaction table; out-of-range ids land in its quarantine partition.

    One pass over the snapshots writes both, partitioned by status; the
    interaction table is the 'ok' partition.
    """
    rows = prepare.interactions_with_status(Tables(spark, tables_dir).owned_games)
    path = work_folder(spark, "interactions")
    rows.write.partitionBy("status").parquet(path)
    return read_stored(spark, path, rows.schema).where(F.col("status") == "ok").select(*prepare.INTERACTION_COLUMNS)


def validate_owned_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split snapshots into clean and quarantined tables; return counts per reason.

    The raw table is grouped into distinct rows once and written; the clean
    and quarantine tables and the counts are derived from that written table.
    """
    root = work_folder(spark, "validated_owned_games")
    classified = rewritten(prepare.validation_reason(Tables(spark, tables_dir).owned_games), f"{root}/classified")
    clean, quarantined, counts = prepare.split_validated(classified)
    clean.write.parquet(f"{root}/clean")
    quarantined.write.parquet(f"{root}/quarantine")
    return counts


def rebase_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct player id with its 32-bit model id (NULL when it does not fit) and the id restored from it."""
    return prepare.rebase_ids(Tables(spark, tables_dir).owned_games)


def request_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed player ids parsed strictly into 64-bit ids and model ids, with status ok, invalid or out_of_range."""
    return prepare.request_ids(Tables(spark, tables_dir).recommend_requests)


def library_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owned (player, game) pairs from snapshots before any threshold, so unplayed games count as owned."""
    return prepare.library_from_table(Tables(spark, tables_dir).owned_games)


def app_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners, engaged players and their lifetime minutes per game, over current snapshots."""
    return prepare.app_popularity(prepare.dedupe_owned_games(Tables(spark, tables_dir).owned_games))


# -- splits and scaling ------------------------------------------------------

def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 75/25 holdout of interactions by a seeded hash of player and game."""
    return splits.holdout_split(_interactions(spark, tables_dir, reused=False))


def sharded_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three disjoint shards of the holdout's training side, each split 75/25 by its own seeded hash."""
    holdout = splits.holdout_split(_interactions(spark, tables_dir, reused=False))
    return splits.sharded_folds(holdout.where("is_train").drop("is_train"))


def item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-game row count, mean and sample standard deviation of lifetime minutes: the scaler's fitted state."""
    return scaling.item_stats(_interactions(spark, tables_dir, reused=False))


def item_stats_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every interaction with its game's mean and sample standard deviation, for one-pass scaling."""
    return scaling.item_stats_window(_interactions(spark, tables_dir))


def zscore_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores of lifetime minutes within each game over all interactions; undefined ones dropped."""
    return scaling.zscore_train(_interactions(spark, tables_dir))


def zscore_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leak-free z-scores: statistics from the holdout's training side, applied to both sides."""
    return _scaled_holdout(spark, tables_dir)


def zscore_edge_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows kept or dropped by the scaler, per side and reason, so undefined z-scores are visible."""
    return scaling.zscore_edge_cases(_holdout(spark, tables_dir))


def fold_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three shards scaled at once, each with statistics from its own training rows."""
    _, scaled = training.scaled_folds(_interactions(spark, tables_dir))
    return scaled


def implicit_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preference and confidence that implicit ALS reads from each signed training z-score."""
    return scaling.implicit_preferences(_scaled_holdout(spark, tables_dir).where("is_train"))


def cold_start_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout test rows a model trained on the training side cannot score, by reason."""
    return scaling.cold_start_report(_scaled_holdout(spark, tables_dir))


def scored_dropped_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard: training rows, validation rows, those the scaler keeps and those a model can score."""
    folds, scaled = training.scaled_folds(_interactions(spark, tables_dir))
    return training.scored_dropped_counts(folds, scaled)


def cv_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation harness with an always-zero predictor: per-shard RMSE and their unweighted mean."""
    _, scaled = training.scaled_folds(_interactions(spark, tables_dir))
    return training.cv_baseline(scaled)


# -- models --------------------------------------------------------------------

def als_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit rank-30 implicit ALS on the holdout's scaled training ratings; both factor tables."""
    train = _scaled_holdout(spark, tables_dir).where("is_train")
    return training.als_factors(training.fit_als(train), train)


def final_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final run: scale, fit rank-30 implicit ALS on the training side, report test and zero RMSE, save the model."""
    path = work_folder(spark, "model")
    return training.final_model_training(_interactions(spark, tables_dir, reused=False), path)


def sharded_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-30 implicit ALS fitted and validated on each of the three shards."""
    _, scaled = training.scaled_folds(_interactions(spark, tables_dir))
    return training.sharded_validation(scaled.checkpoint())


def rank_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rank of the grid on every shard; writes the per-(rank, shard) results table and picks the best rank."""
    _, scaled = training.scaled_folds(_interactions(spark, tables_dir))
    return training.rank_search(scaled, work_folder(spark, "rank_search_results"))


def kfold_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True 3-fold validation of the scaler and ALS together, the scaler refitted on each fold's complement."""
    return training.kfold_cross_validation(_interactions(spark, tables_dir, reused=False))


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out (player, game) pairs scored with the stored factor model; pairs it cannot score are dropped."""
    t = Tables(spark, tables_dir)
    test = _scaled_holdout(spark, tables_dir).where(~F.col("is_train")).select("player_idx", "app_id", "rating")
    return factors.score_pairs(test, t.player_factors, t.app_factors).select(
        "player_idx", "app_id", "rating", "prediction"
    )


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the stored model on held-out z-scores, beside the RMSE of always predicting 0."""
    return rmse_report(score_pairs(spark, tables_dir))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the stored factors with item statistics under one path, load them back and score interactions."""
    t = Tables(spark, tables_dir)
    interactions = _interactions(spark, tables_dir)
    model = factors.FactorModel(t.player_factors, t.app_factors, scaling.item_stats(interactions), rank=30)
    path = work_folder(spark, "model_roundtrip")
    model.save(path)
    loaded = factors.FactorModel.load(spark, path)
    pairs = interactions.select("player_idx", "app_id")
    return loaded.score(pairs).select("player_idx", "app_id", F.col("prediction").alias("score"))


def top_n_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best 100 games per player by factor score over the whole catalog, owned games included."""
    t = Tables(spark, tables_dir)
    return factors.top_n_per_user(t.player_factors, t.app_factors, serving.TOP_N)


def approx_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best games per player from an approximate search: faster than the exact ranking, with exact scores."""
    t = Tables(spark, tables_dir)
    return factors.approx_top_n(t.player_factors, t.app_factors, 10)


def zero_vector_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose stored vector is all zero: they can only get the trending section."""
    return factors.zero_vector_users(Tables(spark, tables_dir).player_factors)


def als_user_half_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's vector solved exactly against the stored game vectors: one implicit-ALS half step."""
    t = Tables(spark, tables_dir)
    ratings = scaling.zscore_train(_interactions(spark, tables_dir))
    return factors.als_user_half_step(ratings, t.app_factors)


# -- serving -----------------------------------------------------------------

def _owned(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return cat.owned_pairs(cat.library_refresh(t.library_payloads), t.owned_games.select("player_id", "app_id"))


def exclude_owned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's top 100 without owned games, cut to a 20-game shortlist in order."""
    return serving.exclude_owned(top_n_per_user(spark, tables_dir), _owned(spark, tables_dir))


def catalog_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortlists with catalog data, games the store no longer lists dropped, positions kept."""
    return serving.catalog_enrich(exclude_owned(spark, tables_dir), _catalog(spark, tables_dir))


def display_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page's personal section: first ten listed unowned games per player, renumbered, in a 2 x 5 grid."""
    return serving.display_cut(catalog_enrich(spark, tables_dir), cat.item_cards(_catalog(spark, tables_dir)))


def item_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, banner and store link of every listed game; the link uses the store's own id."""
    return cat.item_cards(_catalog(spark, tables_dir))


def catalog_refresh(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the catalog table from stored store pages; quarantine broken bodies.

    ``table_path`` names the table to refresh; without it, the run starts a new
    one. Each refresh adds a partition with its own rows, so it costs what its new pages
    cost; reading takes the latest fetch per app.
    """
    fresh, quarantine = cat.catalog_refresh(Tables(spark, tables_dir).app_details)
    root = (table_path or work_folder(spark, "catalog")).rstrip("/")
    refresh = F.lit(uuid.uuid4().hex)
    replace_partitions(quarantine.withColumn("refresh", refresh), f"{root}/quarantine", "refresh")
    replace_partitions(fresh.withColumn("refresh", refresh), f"{root}/catalog", "refresh")
    return cat.latest_catalog_rows(read_stored(spark, f"{root}/catalog", cat.CATALOG_SCHEMA)).select(*cat.CATALOG_COLUMNS)


def library_refresh(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the library table from stored owned-games responses; return the current libraries.

    ``table_path`` names the table to refresh; without it, the run starts a new one. Each refresh adds a
    partition with its newest usable response per player; reading takes the newest of all, and a newer
    response replaces the player's whole library.
    """
    from playrank.streaming.libraries import HEADS_SCHEMA

    path = f"{(table_path or work_folder(spark, 'library')).rstrip('/')}/library"
    fresh = cat.newest_usable(Tables(spark, tables_dir).library_payloads)
    replace_partitions(fresh.withColumn("refresh", F.lit(uuid.uuid4().hex)), path, "refresh")
    return cat.library_rows(cat.newest_of(read_stored(spark, path, HEADS_SCHEMA)))


def library_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored owned-games response flattened to (fetch, game) rows; bad fetches counted in a table."""
    rows, bad = payloads.library_from_json(Tables(spark, tables_dir).library_payloads)
    bad.write.parquet(f"{work_folder(spark, 'library_from_json')}/bad_fetches")
    return rows


def catalog_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored store-page response flattened to catalog rows with availability."""
    return payloads.catalog_from_json(Tables(spark, tables_dir).app_details)


def chart_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked game ids of the latest non-empty stored chart; key order is the ranking."""
    return payloads.chart_from_json(Tables(spark, tables_dir).chart_snapshots)


def trending_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-week trending chart up to the latest session start, cut to ten before unlisted games drop."""
    t = Tables(spark, tables_dir)
    return trending.trending_items(t.play_sessions, cat.item_cards(_catalog(spark, tables_dir)))


def trending_from_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trending section from the latest stored chart, unlisted games dropped, with cards."""
    t = Tables(spark, tables_dir)
    chart = payloads.chart_from_json(t.chart_snapshots, 10)
    return trending.trending_from_chart(chart, cat.item_cards(_catalog(spark, tables_dir)))


def heavy_hitter_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games holding at least 1% of the two-week play minutes."""
    return trending.heavy_hitter_apps(Tables(spark, tables_dir).play_sessions)


def recommendation_feed(spark: SparkSession, tables_dir: str, table_path: str | None = None, model_path: str | None = None,
                        as_of: dt.datetime | None = None, top_n: int = serving.TOP_N, shortlist: int = serving.SHORTLIST,
                        display: int = serving.DISPLAY, link_prefix: str = cat.DEFAULT_LINK_PREFIX) -> DataFrame:
    """Compute the feed and write it to the feed table; return the written rows.

    ``table_path`` names the feed table, which then holds this feed for ``as_of`` (without
    it, the run starts a new table). ``model_path`` serves a saved model instead of the
    stored factor tables. ``as_of`` ends the trending window (by default at the latest
    session start); ``top_n``, ``shortlist`` and ``display`` are the cuts of the
    personal section, and ``link_prefix`` begins every store link.
    """
    inp = _feed_inputs(spark, tables_dir)
    if model_path:
        _serve_model(inp, factors.FactorModel.load(spark, model_path))
    as_of = as_of or trending.latest_start(inp.play_sessions)
    params = feed.FeedParams(as_of=as_of, top_n=top_n, shortlist=shortlist, display=display, link_prefix=link_prefix)
    rows = feed.recommendation_feed(inp, params)
    path = table_path or work_folder(spark, "feed")
    feed_table.write_feed(rows, path, as_of)
    return feed_table.read_feed(spark, path, as_of)


def _saved_model(spark: SparkSession, tables_dir: str, model_path: str | None) -> factors.FactorModel:
    """The model saved at ``model_path``; without it, the stored factor tables, saved as a model and loaded back."""
    if not model_path:
        t = Tables(spark, tables_dir)
        model_path = work_folder(spark, "saved_model")
        factors.FactorModel(t.player_factors, t.app_factors).save(model_path)
    return factors.FactorModel.load(spark, model_path)


def feed_changes(spark: SparkSession, tables_dir: str, table_path: str | None = None, model_path: str | None = None,
                 as_of: dt.datetime | None = None, previous: dt.datetime | None = None) -> DataFrame:
    """Bring the feed table up to ``as_of`` with a saved model, and return only what changed.

    Nothing is trained. A feed is built from what was known at its time. ``table_path`` names the feed table; a new or empty
    one first gets the feed of ``previous`` (by default a day before ``as_of``, which is the latest session start by default).
    """
    inp = _feed_inputs(spark, tables_dir)
    _serve_model(inp, _saved_model(spark, tables_dir, model_path))
    return feed_table.update_feed(inp, table_path or work_folder(spark, "feed_table"), as_of, previous)


def pick_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often players went on to play the games their page showed, by section and position."""
    return outcomes.pick_outcomes(_feed_inputs(spark, tables_dir), Tables(spark, tables_dir).chart_snapshots)


def ranking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out liked games found in each player's top ten, by the saved model and by popularity."""
    t = Tables(spark, tables_dir)
    return ranking.ranking_report(_interactions(spark, tables_dir), t.player_factors, t.app_factors)


def similar_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten games most similar to each listed game in the saved model, with their cards."""
    cards = cat.item_cards(_catalog(spark, tables_dir))
    return serving.similar_games(Tables(spark, tables_dir).app_factors, cards)


def model_promotion(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Retrain, compare with the saved model on the same test rows, and replace that only by a better one."""
    path = model_path or work_folder(spark, "promoted_model")
    if not model_path:
        t = Tables(spark, tables_dir)
        factors.FactorModel(t.player_factors, t.app_factors).save(path)
    return promotion.promote_if_better(_interactions(spark, tables_dir), path)


def refetch_worklist(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, max_age_days: int = 7) -> DataFrame:
    """Library and store-page responses that the next serving run needs and that are missing or old."""
    return worklist.refetch_worklist(_feed_inputs(spark, tables_dir), as_of, max_age_days)


def library_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each player owned each game, from all stored owned-games responses."""
    return history.library_history(Tables(spark, tables_dir).library_payloads)


def pick_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every personal pick of the feed, the liked game that is most similar to it."""
    return reasons.pick_reasons(_feed_inputs(spark, tables_dir), _interactions(spark, tables_dir))


def new_game_audience(spark: SparkSession, tables_dir: str, top_n: int = serving.TOP_N) -> DataFrame:
    """The players who would like each game most that the stored model lacks, without training."""
    t = Tables(spark, tables_dir)
    ratings = scaling.zscore_train(_interactions(spark, tables_dir))
    cards = cat.item_cards(_catalog(spark, tables_dir))
    return audience.new_game_audience(ratings, t.player_factors, t.app_factors, cards, _owned(spark, tables_dir), top_n)


def time_backtest(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Games that players started after past dates, found in the lists of models trained at those dates."""
    return backtest.time_backtest(Tables(spark, tables_dir).play_sessions, as_of)


def rank_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results table of the rank search: rows trained on, rows scored and RMSE per rank and shard."""
    _, scaled = training.scaled_folds(_interactions(spark, tables_dir))
    return training.rank_results(scaled, work_folder(spark, "rank_search_results"))


def feed_shortfall_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each requesting player's personal list is full, short, empty or missing."""
    return feed.feed_shortfall_report(_feed_inputs(spark, tables_dir))


def feed_restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed in batches, stop after two batches, restart to completion, return the feed."""
    inp = _feed_inputs(spark, tables_dir)
    root = work_folder(spark, "batched_feed")
    feed.write_feed_in_batches(inp, root, n_batches=8, max_batches=2)
    feed.write_feed_in_batches(inp, root, n_batches=8)
    return feed.read_batched_feed(spark, root)


# -- sketches ------------------------------------------------------------------

def approx_players_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct owners per game from theta sketches."""
    return sketches.approx_players_per_app(Tables(spark, tables_dir).owned_games)


def approx_daily_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per game and UTC day from theta sketches."""
    return sketches.approx_daily_active_players(Tables(spark, tables_dir).play_sessions)


def approx_playtime_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: row count and approximate median and 90th percentile of lifetime minutes."""
    return sketches.approx_playtime_quantiles(_interactions(spark, tables_dir, reused=False))


# -- extracts and upserts ----------------------------------------------------------

def extract_engaged_playtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engaged snapshot rows landed as tab-separated text with a header and read back under a schema."""
    out = f"{work_folder(spark, 'extract')}/engaged_playtime"
    return extract.extract_engaged_playtime(spark, Tables(spark, tables_dir).owned_games, out)


def tsv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions written as tab-separated text and read back under their schema, unchanged."""
    out = f"{work_folder(spark, 'tsv')}/interactions"
    return extract.tsv_roundtrip(spark, _interactions(spark, tables_dir, reused=False), out)


def interactions_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the table from snapshots before a cutoff, merge the rest in, return the merged table."""
    owned = Tables(spark, tables_dir).owned_games
    cutoff = upsert.midpoint_fetch_time(owned)
    root = work_folder(spark, "interactions_upsert")
    return upsert.interactions_upsert_run(spark, owned, cutoff, root)


def model_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save, load and serve: the feed from the model this run trains.

    The final model is fitted on the holdout's training side and saved with
    its scaler statistics; the feed is then served from the loaded model's
    factors instead of the stored factor tables. Players the model lacks, or
    whose vector is all zero, get only the trending section.
    """
    path = work_folder(spark, "served_model")
    training.final_model_training(_interactions(spark, tables_dir, reused=False), path)
    inp = _feed_inputs(spark, tables_dir)
    _serve_model(inp, factors.FactorModel.load(spark, path))
    return feed.recommendation_feed(inp)


def cold_player_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed for requesting players the stored model lacks, from vectors folded in on the spot.

    Each such player's vector is solved exactly against the stored game
    vectors from their own z-scored play (one implicit-ALS half step), and
    the usual cuts then serve their personal section beside trending.
    Players with no engaged game, or no game the model knows, get only
    trending.
    """
    inp = _feed_inputs(spark, tables_dir)
    known = inp.player_factors.select(F.col("player_idx").cast("int").alias("player_idx"))
    missing = feed.requesting_players(inp.requests).join(known, "player_idx", "left_anti")
    ratings = scaling.zscore_train(_interactions(spark, tables_dir)).join(
        missing.select("player_idx"), "player_idx", "left_semi"
    )
    folded = factors.als_user_half_step(ratings, inp.app_factors)
    inp.player_factors = folded.select(
        F.col("player_idx").cast("bigint").alias("player_idx"), F.col("features").cast("array<float>").alias("features")
    )
    return feed.feed_for_players(missing, inp, feed.FeedParams())
