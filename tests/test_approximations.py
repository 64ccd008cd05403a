"""Jobs whose answers may be approximate, checked against exact computations on the same tables."""

from pyspark.sql import functions as F

from playrank import jobs
from playrank.functions import utc_day
from playrank.operators import factors, prepare
from playrank.sources.tables import Tables


def _within(estimate, exact):
    return estimate == exact if exact <= 100 else abs(estimate - exact) <= 0.05 * exact


def test_players_per_app(spark, odd):
    est = {r.app_id: r.owners_estimate for r in jobs.approx_players_per_app(spark, odd).collect()}
    exact = Tables(spark, odd).owned_games.groupBy("app_id").agg(F.countDistinct("player_id").alias("n")).collect()
    assert len(est) == len(exact)
    assert all(_within(est[r.app_id], r.n) for r in exact)


def test_daily_active_players(spark, odd):
    est = {(r.app_id, r.day): r.players_estimate for r in jobs.approx_daily_active_players(spark, odd).collect()}
    sessions = Tables(spark, odd).play_sessions
    exact = sessions.groupBy("app_id", utc_day(F.col("started_at")).alias("day")).agg(
        F.countDistinct("player_id").alias("n")
    ).collect()
    assert len(est) == len(exact)
    assert all(_within(est[(r.app_id, r.day)], r.n) for r in exact)


def test_playtime_quantiles_rank_error(spark, odd):
    interactions, _ = prepare.load_interactions(Tables(spark, odd).owned_games)
    values = {}
    for r in interactions.select("app_id", "playtime_forever").collect():
        values.setdefault(r.app_id, []).append(r.playtime_forever)
    rows = jobs.approx_playtime_quantiles(spark, odd).collect()
    assert len(rows) == len(values)
    for r in rows:
        vs = values[r.app_id]
        assert r.n == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vs
            below = sum(x < v for x in vs) / len(vs)
            at_most = sum(x <= v for x in vs) / len(vs)
            assert below <= q + 0.01 and at_most >= q - 0.01


def test_approx_top_n_recall(spark, odd):
    t = Tables(spark, odd)
    got = jobs.approx_top_n(spark, odd)
    exact = factors.top_n_per_user(t.player_factors, t.app_factors, 10)
    tenth = exact.where("rank = 10").select("player_idx", F.col("score").alias("tenth"))
    hits = got.join(tenth, "player_idx").where(F.col("score") >= F.col("tenth")).count()
    assert hits / got.count() >= 0.9
    per_player = got.groupBy("player_idx").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("app_id").alias("d"))
    n_apps = t.app_factors.count()
    assert per_player.where((F.col("n") != min(10, n_apps)) | (F.col("d") != F.col("n"))).count() == 0
    assert per_player.count() == factors.nonzero_players(t.player_factors).count()


def test_rank_search_writes_results_and_marks_one_best(spark, tiny):
    out = jobs.rank_search(spark, tiny).collect()
    assert sorted(r.rank for r in out) == [8, 10, 12, 16, 30, 40, 50]
    assert sum(r.best for r in out) == 1
    best = next(r for r in out if r.best)
    assert best.mean_rmse == min(r.mean_rmse for r in out if r.mean_rmse is not None)
    assert all(r.folds_scored == 3 for r in out)


def test_every_scorable_row_is_scored(spark, tiny):
    expected = {r.fold: (r.train_rows, r.val_scored) for r in jobs.scored_dropped_counts(spark, tiny).collect()}
    assert {r.fold: (r.n_train, r.n_scored) for r in jobs.sharded_validation(spark, tiny).collect()} == expected


def test_factors_of_every_player_and_app(spark, tiny):
    found = jobs.als_factors(spark, tiny)
    train = jobs.zscore_holdout(spark, tiny).where("is_train")
    sides = {r.side: r["count"] for r in found.groupBy("side").count().collect()}
    assert sides["app"] == train.select("app_id").distinct().count()
    assert sides["player"] == train.select(train.columns[0]).distinct().count()
    assert found.where(F.size("features") != 30).isEmpty()


def test_kfold_validates_on_every_fold(spark, tiny):
    rows = jobs.kfold_cross_validation(spark, tiny).collect()
    assert [r.fold for r in sorted(rows)] == [0, 1, 2] and all(r.n_scored > 0 and r.rmse is not None for r in rows)
