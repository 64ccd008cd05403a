"""Hand-computed cases of the scaler, ids, metrics, serving cuts, payloads and trending."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from playrank.functions import PLAYER_ID_OFFSET
from playrank.operators import catalog as cat
from playrank.operators import prepare, scaling, serving
from playrank.sources import payloads

T0 = dt.datetime(2026, 6, 1)


def _snapshots(spark, rows):
    return spark.createDataFrame(
        [(PLAYER_ID_OFFSET + u, i, a, None, T0) for u, i, a in rows],
        "player_id bigint, app_id int, playtime_forever int, playtime_2weeks int, fetched_at timestamp",
    )


def test_threshold_and_leak_free_scaler(spark):
    train_rows = [(0, 10, 10), (1, 10, 20), (2, 10, 30), (0, 20, 100), (1, 30, 7), (2, 30, 7),
                  (0, 40, 5), (1, 40, 15), (2, 40, 4), (0, 50, None)]
    test_rows = [(3, 10, 50), (3, 20, 8), (3, 30, 9), (3, 99, 12)]
    interactions, _ = prepare.load_interactions(_snapshots(spark, train_rows + test_rows))
    # Player 3 holds exactly the test rows.
    split = interactions.select("player_idx", "app_id", "playtime_forever", (F.col("player_idx") != 3).alias("is_train"))
    got = {(r.player_idx, r.app_id): r.rating for r in scaling.zscore_holdout(split).collect()}
    want = {(0, 10): -1.0, (1, 10): 0.0, (2, 10): 1.0, (0, 40): -math.sqrt(0.5), (1, 40): math.sqrt(0.5), (3, 10): 3.0}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_edge_case_reasons(spark):
    rows = [(0, 1, 10), (1, 1, 20), (0, 2, 5), (0, 3, 7), (1, 3, 7), (2, 4, 9)]
    split = spark.createDataFrame(
        [(u, i, a, u < 2) for u, i, a in rows], "player_idx int, app_id int, playtime_forever int, is_train boolean"
    )
    got = {(r.side, r.reason): r.rows for r in scaling.zscore_edge_cases(split).collect()}
    assert got == {("train", "kept"): 2, ("train", "single_row_app"): 1, ("train", "constant_app"): 2,
                   ("test", "unseen_app"): 1}


def test_id_rebasing(spark):
    ids = [PLAYER_ID_OFFSET, PLAYER_ID_OFFSET - 1, 76561200107749376, 76561200107749377]
    df = spark.createDataFrame([(i, 1, 10, None, T0) for i in ids], "player_id bigint, app_id int, playtime_forever int, playtime_2weeks int, fetched_at timestamp")
    got = {r.player_id: (r.player_idx, r.restored) for r in prepare.rebase_ids(df).collect()}
    assert got[PLAYER_ID_OFFSET] == (0, PLAYER_ID_OFFSET)
    assert got[PLAYER_ID_OFFSET - 1] == (-1, PLAYER_ID_OFFSET - 1)
    assert got[76561200107749376] == (2147483647, 76561200107749376)
    assert got[76561200107749377] == (None, None)
    interactions, quarantine = prepare.load_interactions(df)
    assert interactions.count() == 3
    assert [r.reason for r in quarantine.collect()] == ["idx_out_of_range"]


def test_request_parsing(spark):
    # Typed ids made up for the test, including malformed ones.
    refs = [(1, "76561197960265729"), (2, "  76561197960265730\t\n"), (3, None), (4, ""), (5, "+76561197960265729"),
            (6, "7656119796026 5729"), (7, "７６５"), (8, "99999999999999999999"), (9, "76561200107749377"), (10, "abc"),
            (11, "76561197960265729\u0085"), (12, "\u2028 76561197960265729")]
    df = spark.createDataFrame([(i, T0, r) for i, r in refs], "request_id bigint, requested_at timestamp, player_ref string")
    got = {r.request_id: (r.player_id, r.player_idx, r.status) for r in prepare.request_ids(df).collect()}
    assert got[1] == (PLAYER_ID_OFFSET, 0, "ok")
    assert got[2] == (PLAYER_ID_OFFSET + 1, 1, "ok")
    for bad in (3, 4, 5, 6, 7, 8, 10, 11, 12):
        assert got[bad] == (None, None, "invalid")
    assert got[9] == (76561200107749377, None, "out_of_range")


def _ranked(spark, n_items=120, player_idx=0):
    return spark.createDataFrame(
        [(player_idx, i, i, float(200 - i)) for i in range(1, n_items + 1)][:100],
        "player_idx int, rank int, app_id int, score float",
    )


def _catalog(spark, unavailable=()):
    rows = [(i, i not in unavailable, i, f"game {i}", None, T0) for i in range(1, 121)]
    return spark.createDataFrame(rows, "app_id int, available boolean, store_id int, name string, image_url string, fetched_at timestamp")


def _personal(spark, owned=(), unavailable=()):
    top = _ranked(spark)
    owned_df = spark.createDataFrame([(PLAYER_ID_OFFSET, i) for i in owned], "player_id bigint, app_id int")
    catalog = _catalog(spark, unavailable)
    shortlist = serving.exclude_owned(top, owned_df)
    enriched = serving.catalog_enrich(shortlist, catalog)
    cut = serving.display_cut(enriched, cat.item_cards(catalog))
    return [r.app_id for r in cut.orderBy("position").collect()], cut


@pytest.mark.parametrize("owned,unavailable,expected", [
    ((), (), list(range(1, 11))),
    ((1, 3), (2, 5), [4, 6, 7, 8, 9, 10, 11, 12, 13, 14]),
    (tuple(range(1, 98)), (), [98, 99, 100]),
    ((), tuple(range(1, 16)), [16, 17, 18, 19, 20]),
    (tuple(range(1, 101)), (), []),
])
def test_serving_cuts(spark, owned, unavailable, expected):
    got, cut = _personal(spark, owned, unavailable)
    assert got == expected
    rows = cut.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(expected) + 1))
    assert all(r.grid_row == (r.position - 1) // 5 + 1 and r.grid_col == (r.position - 1) % 5 + 1 for r in rows)


def test_shortlist_keeps_top_rank(spark):
    owned = spark.createDataFrame([(PLAYER_ID_OFFSET, 1), (PLAYER_ID_OFFSET, 3)], "player_id bigint, app_id int")
    rows = serving.exclude_owned(_ranked(spark), owned).orderBy("position").collect()
    assert [r.rank for r in rows] == [2] + list(range(4, 23))[:19]
    assert len(rows) == 20


def test_payloads(spark):
    # Response bodies made up for the test.
    lib = spark.createDataFrame(
        [(1, 7, T0, '{"response":{"games":[{"appid":10},{"appid":40},{"appid":10,"playtime_forever":3},{"appid":null}]}}'),
         (2, 7, T0, '{"response":{}}'), (3, 7, T0, None), (4, 7, T0, '{"response":{"games":[{"appid":1')],
        "fetch_id bigint, player_id bigint, fetched_at timestamp, body string",
    )
    rows, bad = payloads.library_from_json(lib)
    assert sorted((r.fetch_id, r.app_id, r.playtime_forever) for r in rows.collect()) == [(1, 10, 3), (1, 40, None)]
    assert bad.first().bad_fetches == 2
    store = spark.createDataFrame(
        [(1, 1, T0, '{"1":{"success":false}}'), (2, 2, T0, '{"2":{"success":true,"data":{"store_appid":3,"name":"n","x":1}}}')],
        "fetch_id bigint, app_id int, fetched_at timestamp, body string",
    )
    got = {r.app_id: (r.available, r.store_id, r.name, r.image_url) for r in payloads.catalog_from_json(store).collect()}
    assert got == {1: (False, None, None, None), 2: (True, 3, "n", None)}
    chart = spark.createDataFrame([(1, T0, '{"570":{},"10":{},"730":{}}'), (2, T0 + dt.timedelta(days=1), "{}")],
                                  "snapshot_id bigint, fetched_at timestamp, body string")
    assert [(r.position, r.app_id) for r in payloads.chart_from_json(chart).orderBy("position").collect()] == [
        (1, 570), (2, 10), (3, 730)]


def test_library_refresh_latest_usable_wins(spark):
    rows = [(1, 7, T0, '{"response":{"games":[{"appid":1},{"appid":2}]}}'),
            (2, 7, T0 + dt.timedelta(days=1), '{"response":{"games":[{"appid":3}]}}'),
            (3, 7, T0 + dt.timedelta(days=2), '{"response":{"gam'),
            (4, 8, T0, '{"response":{"games":[{"appid":5}]}}'),
            (5, 8, T0 + dt.timedelta(days=1), '{"response":{}}')]
    df = spark.createDataFrame(rows, "fetch_id bigint, player_id bigint, fetched_at timestamp, body string")
    got = sorted((r.player_id, r.app_id, r.fetch_id) for r in cat.library_refresh(df).collect())
    assert got == [(7, 3, 2)]


def test_json_with_text_after_its_end_is_broken(spark):
    from playrank.functions import is_json_object

    # Bodies made up for the test.
    bodies = {'{"2":{"success":true}}': True, ' {"a":[1,{"b":"}"}]} ': True, '{}': True, '{"2":{"success":true}} junk': False,
              '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, '{"a":1}}': False, '{"a":1}]': False, '{"a":': False, '[1]': False, '': False, None: False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.ok for r in rows.select("body", is_json_object(rows.body).alias("ok")).collect()} == bodies
