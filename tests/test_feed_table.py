"""The stored feed, past pages and what is fetched next: laws and small cases made up for the tests."""

import dataclasses
import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playrank import jobs
from playrank.operators import factors, scaling, splits
from playrank.operators.as_of import latest_before
from playrank.operators.kernels import best_products
from playrank.plans import feed, feed_table, outcomes, promotion, training, worklist
from playrank.plans.feed import FEED_SCHEMA, FeedInputs
from playrank.functions import PLAYER_ID_OFFSET
from playrank.sources.tables import (
    APP_DETAILS, APP_FACTORS, CHART_SNAPSHOTS, LIBRARY_PAYLOADS, OWNED_GAMES, PLAY_SESSIONS, PLAYER_FACTORS, RECOMMEND_REQUESTS, Tables,
)

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2026, 10, 1, 12)


@pytest.fixture(scope="module")
def inputs(spark, tiny):
    return jobs._feed_inputs(spark, tiny)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_changes_turn_the_old_feed_into_the_new_one(spark, inputs, tmp_path):
    path = str(tmp_path / "feed")
    as_of = dt.datetime(2026, 11, 20)
    changes = feed_table.update_feed(inputs, path, as_of, as_of - 5 * DAY)
    old, new = feed_table.read_feed(spark, path, as_of - 5 * DAY), feed_table.read_feed(spark, path, as_of)
    assert same(new, feed.recommendation_feed(feed_table.known_by(inputs, as_of), feed.FeedParams(as_of=as_of)))
    assert same(feed_table.apply_changes(old, changes), new) and not changes.isEmpty()
    assert feed_table.update_feed(inputs, path, as_of).isEmpty() and same(feed_table.read_feed(spark, path, as_of), new)
    later = feed_table.update_feed(inputs, path, as_of + DAY)
    assert same(feed_table.apply_changes(new, later), feed_table.latest_feed(spark, path, as_of + DAY))
    assert feed_table.update_feed(inputs, str(tmp_path / "other"), as_of, as_of).isEmpty()


def test_difference_is_null_safe(spark):
    row = lambda position, app, name: (1, "personal", position, app, 1.0, name, None, None)
    old = spark.createDataFrame([row(1, 10, None), row(2, 20, "a"), row(3, 30, "x"), row(4, 40, None)], FEED_SCHEMA)
    new = spark.createDataFrame([row(1, 10, None), row(2, 20, None), row(4, 41, None), row(5, 50, None)], FEED_SCHEMA)
    found = {r.position: (r.change, r.app_id, r.name) for r in feed_table.feed_difference(old, new).collect()}
    assert found == {2: ("changed", 20, None), 3: ("removed", None, None), 4: ("changed", 41, None), 5: ("added", 50, None)}


def test_restarted_batches_keep_the_first_list(spark, inputs, tmp_path):
    root = str(tmp_path / "batches")
    assert feed.write_feed_in_batches(inputs, root, n_batches=3, max_batches=1) == 1
    # A later session would change the trending list, and another number of batches would mix players up.
    late = spark.createDataFrame([(-1, 1, 2718280, dt.datetime(2027, 1, 1), 10**6, dt.datetime(2027, 1, 1))], PLAY_SESSIONS)
    more = dataclasses.replace(inputs, play_sessions=inputs.play_sessions.unionByName(late))
    assert feed.write_feed_in_batches(more, root, n_batches=5) == 2
    assert feed.write_feed_in_batches(more, root) == 0
    assert same(feed.read_batched_feed(spark, root), feed.recommendation_feed(inputs))


def small(spark):
    """Two games and one player, who owns a game and finds another one delisted at times."""
    page = lambda i, app, at, ok: (i, app, at, f'{{"{app}":{{"success":{str(ok).lower()},"data":{{"store_appid":{app},"name":"g{app}"}}}}}}')
    rows = lambda data, schema: spark.createDataFrame(data, schema)
    player = PLAYER_ID_OFFSET + 5
    return FeedInputs(
        requests=rows([(1, T0, str(player)), (2, T0 + 2 * DAY, str(player)), (3, T0 + 2 * DAY, str(player)), (4, T0, "nobody")], RECOMMEND_REQUESTS),
        player_factors=rows([(5, [1.0])], PLAYER_FACTORS), app_factors=rows([(10, [3.0]), (20, [2.0]), (30, [1.0])], APP_FACTORS),
        library_payloads=rows([(1, player, T0, '{"response":{"games":[{"appid":10}]}}'), (2, player, T0 + DAY, '{"response":{}}'),
                               (3, player, T0 + DAY, None)], LIBRARY_PAYLOADS),
        app_details=rows([page(1, 10, T0 - DAY, True), page(2, 20, T0 - DAY, True), page(3, 30, T0 - DAY, True), page(4, 20, T0 + DAY, False),
                          (5, 20, T0 + 2 * DAY, "{broken")], APP_DETAILS),
        play_sessions=rows([(1, player, 20, T0, 5, T0), (2, player, 20, T0 + 14 * DAY, None, T0 + 15 * DAY), (2, player, 20, T0 + 14 * DAY, None, T0 + 15 * DAY),
                            (3, player, 10, T0 + 2 * DAY + dt.timedelta(seconds=1), 1, T0 + 3 * DAY)], PLAY_SESSIONS),
        owned_games=rows([(player, 30, 0, None, T0 + DAY)], OWNED_GAMES))


def test_pages_show_what_was_known_at_the_request(spark):
    inp = small(spark)
    charts = spark.createDataFrame([(1, T0, '{"10":{},"20":{}}'), (2, T0 + 2 * DAY, '{"20":{},"30":{}}'), (3, T0 + 2 * DAY, '{"5":{}} x')], CHART_SNAPSHOTS)
    shown = outcomes.shown_games(inp, charts).orderBy("request_id", "section", "position")
    assert [(r.request_id, r.section, r.app_id) for r in shown.collect()] == [
        (1, "personal", 20), (1, "personal", 30), (1, "trending", 10), (1, "trending", 20),
        (2, "personal", 10), (2, "trending", 30), (3, "personal", 10), (3, "trending", 30)]
    report = {(r.section, r.position): (r.shown, r.played, r.rate) for r in outcomes.pick_outcomes(inp, charts).collect()}
    # The session at the time of the first request is not after it; the one 14 days later still counts.
    assert report == {("personal", 1): (3, 3, 1.0), ("personal", 2): (1, 0, 0.0), ("trending", 1): (3, 1, 1 / 3), ("trending", 2): (1, 1, 1.0)}


def test_latest_before_across_slices(spark):
    rng = random.Random(1)
    at = lambda h: T0 + dt.timedelta(hours=h)
    left = [(i, rng.randint(1, 3), at(rng.randint(0, 200))) for i in range(200)]
    right = [(rng.randint(1, 2), at(rng.randint(0, 200)), i) for i in range(60)]
    rows = spark.createDataFrame(left, "id int, k int, asked timestamp")
    found = latest_before(rows, spark.createDataFrame(right, "k int, seen timestamp, v int"), "k", "asked", "seen", "v", slice_hours=7).collect()
    plain = lambda k, t: max(((s, v) for k2, s, v in right if k2 == k and s <= t), default=(None, None))[1]
    assert sorted((r.id, r.v if r.v is not None else -1) for r in found) == [(i, plain(k, t) if plain(k, t) is not None else -1) for i, k, t in left]


def test_only_missing_and_old_responses_are_fetched_again(spark):
    inp = small(spark)
    player = PLAYER_ID_OFFSET + 5
    found = lambda days, **a: {(r.kind, r.id): (r.needed_by, r.last_fetched_at) for r in worklist.refetch_worklist(inp, T0 + days * DAY, **a).collect()}
    # The broken page of game 20 does not count, its delisting does; an empty library counts too.
    assert found(8) == {("page", 10): (1, T0 - DAY)}
    assert found(9) == {("page", 10): (1, T0 - DAY), ("page", 20): (1, T0 + DAY), ("library", player): (1, T0 + DAY)}
    assert found(8, max_age_days=30) == {}


def test_model_is_replaced_only_by_a_better_one(spark, tiny, tmp_path):
    t = Tables(spark, tiny)
    interactions = jobs._interactions(spark, tiny)
    worse = str(tmp_path / "worse")
    bad = t.player_factors.withColumn("features", F.transform("features", lambda x: x * 50))
    factors.FactorModel(bad, t.app_factors).save(worse)
    report = promotion.promote_if_better(interactions, worse).first()
    assert report.promoted and report.new_rmse < report.saved_rmse
    promoted = factors.FactorModel.load(spark, worse)
    scaled = scaling.zscore_holdout(splits.holdout_split(interactions)).checkpoint()
    assert promoted.stats.count() > 0 and promoted.player_factors.count() == scaled.where("is_train").select("player_idx").distinct().count()

    # A model that knows the test rows can't be beaten.
    best = str(tmp_path / "best")
    training.fit_model(scaled, s=training.AlsSettings(alpha=40.0)).save(best)
    files = sorted(f.name for f in (tmp_path / "best").rglob("*"))
    report = promotion.promote_if_better(interactions, best, training.AlsSettings(rank=1, max_iter=1, reg_param=1000.0)).first()
    assert not report.promoted and report.new_rmse >= report.saved_rmse and report.n_scored > 0
    assert sorted(f.name for f in (tmp_path / "best").rglob("*")) == files
    strangers = str(tmp_path / "strangers")
    factors.FactorModel(t.player_factors.limit(0), t.app_factors).save(strangers)
    assert promotion.promote_if_better(interactions, strangers).first() == (0, None, None, None, False)


def test_approximate_top_n_recall(spark, tiny):
    rng = np.random.default_rng(5)
    vectors = lambda n: [(int(i), v.tolist()) for i, v in enumerate(rng.normal(size=(n, 12)))]
    players = spark.createDataFrame(vectors(300), PLAYER_FACTORS)
    apps = spark.createDataFrame(vectors(5_000), APP_FACTORS)
    exact = {(r.player_idx, r.rank): r.score for r in factors.top_n_per_user(players, apps, 10).collect()}
    found = factors.approx_top_n(players, apps).collect()
    assert len(found) == len({(r.player_idx, r.app_id) for r in found}) == 3_000
    assert sum(r.score >= exact[r.player_idx, 10] for r in found) / len(found) >= 0.95


def test_tiles_and_exclusions_do_not_change_the_best(spark):
    rng = np.random.default_rng(6)
    a, b = rng.integers(-3, 4, (40, 3)) / 4, rng.integers(-3, 4, (200, 3)) / 4  # many ties
    gone = [np.sort(rng.choice(200, rng.integers(0, 199), replace=False)) for _ in a]
    for exclude in (None, gone):
        for tile in (7, 64, 1000):
            columns, scores = best_products(a, b, 12, exclude, tile=tile)
            for r, row in enumerate(a):
                left = [i for i in range(200) if exclude is None or i not in gone[r]]
                want = sorted(left, key=lambda i: (-np.float32(row @ b[i]), i))[:12]
                assert columns[r][scores[r] > -np.inf].tolist() == want


def test_few_products_are_finished_and_compared():
    rng = np.random.default_rng(8)
    a, b = rng.normal(size=(20, 12)), rng.normal(size=(20_000, 12))
    finished = []

    def finish(scores):
        finished.append(scores.size)
        return scores.astype(np.float32)

    columns, scores = best_products(a, b, 10, finish=finish)
    exact = (a @ b.T).astype(np.float32)
    assert columns.tolist() == np.argsort(-exact, axis=1, kind="stable")[:, :10].tolist()
    assert scores == pytest.approx(np.take_along_axis(exact, columns, axis=1))
    assert sum(finished) < exact.size / 100
