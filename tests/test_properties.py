"""Properties of splits, scaling, factor scoring and persistence, checked against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playrank.operators import factors, prepare, scaling, splits
from playrank.sources.stored import read_stored, replace_partitions
from playrank.sources.tables import Tables


@pytest.fixture(scope="module")
def interactions(spark, tiny):
    df, _ = prepare.load_interactions(Tables(spark, tiny).owned_games)
    return df.persist()


def test_holdout_is_disjoint_complete_and_layout_free(spark, interactions):
    a = splits.holdout_split(interactions)
    b = splits.holdout_split(interactions.repartition(7).orderBy(F.rand(3)))
    left = {(r.player_idx, r.app_id): r.is_train for r in a.collect()}
    right = {(r.player_idx, r.app_id): r.is_train for r in b.collect()}
    assert left == right
    assert len(left) == interactions.count()
    share = sum(left.values()) / len(left)
    assert 0.65 < share < 0.85


def test_folds_partition_the_training_side(spark, interactions):
    train = splits.holdout_split(interactions).where("is_train").drop("is_train")
    folds = splits.sharded_folds(train)
    assert folds.count() == train.count()
    assert {r.fold for r in folds.select("fold").distinct().collect()} <= {0, 1, 2}


def test_training_zscores_are_standardised(spark, interactions):
    scaled = scaling.zscore_holdout(splits.holdout_split(interactions)).where("is_train")
    per_app = scaled.groupBy("app_id").agg(F.avg("rating").alias("m"), F.stddev_samp("rating").alias("s")).collect()
    assert per_app
    for r in per_app:
        assert abs(r.m) < 1e-9 and abs(r.s - 1.0) < 1e-9


def test_test_rows_never_change_training_ratings(spark, interactions):
    split = splits.holdout_split(interactions)
    base = {(r.player_idx, r.app_id): r.rating for r in scaling.zscore_holdout(split).where("is_train").collect()}
    shifted = split.withColumn(
        "playtime_forever", F.when(F.col("is_train"), F.col("playtime_forever")).otherwise(F.col("playtime_forever") * 7 + 3)
    )
    again = {(r.player_idx, r.app_id): r.rating for r in scaling.zscore_holdout(shifted).where("is_train").collect()}
    assert base == again


def test_zscores_ignore_scale_of_minutes(spark, interactions):
    a = {(r.player_idx, r.app_id): r.rating for r in scaling.zscore_train(interactions).collect()}
    scaled = interactions.withColumn("playtime_forever", F.col("playtime_forever") * 3)
    b = {(r.player_idx, r.app_id): r.rating for r in scaling.zscore_train(scaled).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)


def _brute_top_n(players, apps, n):
    out = {}
    for pid, pv in players.items():
        if not any(pv):
            continue
        scored = sorted(((np.float32(np.dot(np.float64(pv), np.float64(av))), aid) for aid, av in apps.items()),
                        key=lambda t: (-t[0], t[1]))
        out[pid] = [(aid, float(s)) for s, aid in scored[:n]]
    return out


def test_top_n_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(7)
    # Coarse values make many equal scores, so the tie order is exercised.
    apps = {int(a): [float(x) for x in rng.integers(-2, 3, 4) / 4] for a in rng.choice(1000, 60, replace=False)}
    players = {p: [float(x) for x in rng.integers(-2, 3, 4) / 4] for p in range(40)}
    players[40] = [0.0, -0.0, 0.0, 0.0]
    pf = spark.createDataFrame(list(players.items()), "player_idx bigint, features array<float>")
    af = spark.createDataFrame(list(apps.items()), "app_id int, features array<float>")
    for chunk in (1000, 7):
        got = {}
        for r in factors.top_n_per_user(pf, af, 10, max_apps_per_chunk=chunk).orderBy("player_idx", "rank").collect():
            got.setdefault(r.player_idx, []).append((r.app_id, r.score))
        assert got == _brute_top_n(players, apps, 10)


def test_half_step_solves_the_normal_equations(spark):
    rng = np.random.default_rng(11)
    apps = {a: (rng.integers(-8, 9, 5) / 16).tolist() for a in range(30)}
    ratings = [(u, a, float(z)) for u in range(12) for a in rng.choice(30, 6, replace=False).tolist()
               for z in [rng.normal()]]
    ratings += [(12, 0, -1.0), (12, 1, -0.5)]  # a player with no positive rating
    rdf = spark.createDataFrame(ratings, "player_idx int, app_id int, rating double")
    af = spark.createDataFrame(list(apps.items()), "app_id int, features array<float>")
    got = {r.player_idx: np.array(r.features) for r in factors.als_user_half_step(rdf, af).collect()}
    y_all = np.array([np.float32(v) for v in apps.values()], dtype=np.float64)
    yty = y_all.T @ y_all
    for u in range(13):
        rows = [(a, z) for p, a, z in ratings if p == u]
        y = np.array([np.float32(apps[a]) for a, _ in rows], dtype=np.float64)
        z = np.array([z for _, z in rows])
        pos = z > 0
        if not pos.any():
            want = np.zeros(5)
        else:
            a = yty + sum(abs(zi) * np.outer(yi, yi) for zi, yi in zip(z, y)) + 0.1 * pos.sum() * np.eye(5)
            b = sum((1 + abs(zi)) * yi for zi, yi, p in zip(z, y, pos) if p)
            want = np.linalg.solve(a, b)
        assert np.allclose(got[u], want, rtol=1e-6, atol=1e-9)


def test_model_roundtrip_scores_identically(spark, tiny, tmp_path):
    t = Tables(spark, tiny)
    interactions, _ = prepare.load_interactions(t.owned_games)
    model = factors.FactorModel(t.player_factors, t.app_factors, scaling.item_stats(interactions), rank=30)
    path = str(tmp_path / "model")
    model.save(path)
    model.save(path)
    loaded = factors.FactorModel.load(spark, path)
    pairs = interactions.select("player_idx", "app_id")
    before = {(r.player_idx, r.app_id): r.prediction for r in model.score(pairs).collect()}
    after = {(r.player_idx, r.app_id): r.prediction for r in loaded.score(pairs).collect()}
    assert before == after and before
    assert sorted(loaded.stats.collect()) == sorted(scaling.item_stats(interactions).collect())


def test_a_repeated_write_replaces_its_own_partition_only(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "id long, part string"
    assert read_stored(spark, path, schema).count() == 0
    rows = lambda n, part: spark.range(n).withColumn("part", F.lit(part))
    replace_partitions(rows(3, "a"), path, "part")
    replace_partitions(rows(4, "b"), path, "part")
    replace_partitions(rows(5, "a"), path, "part")
    replace_partitions(rows(0, "b"), path, "part")
    assert {r.part: r["count"] for r in read_stored(spark, path, schema).groupBy("part").count().collect()} == {"a": 5, "b": 4}
    replace_partitions(read_stored(spark, path, schema).where("id > 1"), path, "part")  # derived from the table itself
    assert read_stored(spark, path, schema).count() == 3 + 2


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_relational_plans_stay_in_the_jvm(spark, tiny):
    t = Tables(spark, tiny)
    interactions, _ = prepare.load_interactions(t.owned_games)
    stats = scaling.item_stats(interactions)
    plan = _plan(stats)
    assert "Window" not in plan and "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters" in _plan(prepare.engaged(t.owned_games).select("player_id"))
    scaled = scaling.zscore_holdout(splits.holdout_split(interactions))
    assert "Python" not in _plan(scaled) and "BatchEval" not in _plan(scaled)


def test_dedupe_is_idempotent_and_ignores_copies(spark, tiny):
    owned = Tables(spark, tiny).owned_games
    once = prepare.dedupe_owned_games(owned)
    twice = prepare.dedupe_owned_games(once)
    copies = prepare.dedupe_owned_games(owned.unionByName(owned))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(copies.collect())


def test_random_holdout_option_covers_every_row(spark, interactions):
    split = splits.holdout_split(interactions, method="random")
    assert split.count() == interactions.count()
    assert split.select("player_idx", "app_id").distinct().count() == interactions.count()


def test_pluggable_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    from playrank.plans.training import evaluate

    df = spark.createDataFrame([(1.0, 0.5), (-1.0, 0.0), (3.0, 1.0)], "rating double, prediction double")
    n, mae = evaluate(df, RegressionEvaluator(labelCol="rating", predictionCol="prediction", metricName="mae"))
    assert n == 3 and mae == pytest.approx((0.5 + 1.0 + 2.0) / 3)
    assert evaluate(df)[1] == pytest.approx((1.75) ** 0.5)


def test_libraries_and_lists_are_not_sent_through_the_driver(spark, tiny):
    from playrank import jobs

    assert "BroadcastExchange" not in _plan(jobs.exclude_owned(spark, tiny))


@pytest.mark.parametrize("job", ["catalog_enrich", "display_cut"])
def test_shortlists_are_not_sent_through_the_driver(spark, tiny, job):
    from playrank import jobs

    assert "BuildLeft" not in _plan(getattr(jobs, job)(spark, tiny))
