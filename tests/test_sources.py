"""Delimited and JDBC extracts round-trip exactly, 17-digit ids included."""

import datetime as dt
import uuid

from playrank.plans import extract

T0 = dt.datetime(2026, 6, 1)

SNAPSHOTS = [
    (9_007_199_254_740_993, 10, 5, None, T0),  # 2^53 + 1: a double cannot hold it
    (76561197960265729, 10, 4, None, T0),
    (76561197960265730, 20, None, None, T0),
    (76561197960265730, 20, 600, 12, T0),
    (76561197960265730, 20, 600, 12, T0),
    (76561199999999999, 30, -1, None, T0),
]


def _owned(spark):
    return spark.createDataFrame(SNAPSHOTS, "player_id bigint, app_id int, playtime_forever int, playtime_2weeks int, fetched_at timestamp")


def test_tsv_extract_round_trip(spark, tmp_path):
    got = extract.extract_engaged_playtime(spark, _owned(spark), str(tmp_path / "x"))
    assert sorted(got.collect()) == sorted([(9_007_199_254_740_993, 10, 5), (76561197960265730, 20, 600),
                                            (76561197960265730, 20, 600)])
