"""Ownership over time, new games, back-tests and loads from a database: brute force on small cases made up for the tests."""

import datetime as dt
import random
import uuid

import numpy as np
from pyspark.sql import functions as F
from playrank.operators import catalog as cat
from playrank.operators.history import library_history
from playrank.plans.training import AlsSettings
from playrank.sources.tables import LIBRARY_PAYLOADS

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2026, 10, 1, 12)


def test_history_gives_the_library_of_any_time(spark):
    rng = random.Random(3)
    body = lambda: rng.choice([None, "{broken", '{"response":{}}', *['{"response":{"games":[%s]}}' % ",".join(
        '{"appid":%s}' % a for a in rng.choices([1, 2, 3, "null"], k=3))] * 4])
    rows = [(i, rng.randint(1, 2), T0 + dt.timedelta(hours=rng.randint(0, 60)), body()) for i in range(80)]
    payloads = spark.createDataFrame(rows, LIBRARY_PAYLOADS)
    history = library_history(payloads, slice_hours=7).collect()
    assert len(history) > 20
    for hours in (-1, 0, 13, 30, 47, 100):
        t = T0 + dt.timedelta(hours=hours)
        then = {(r.player_id, r.app_id) for r in cat.library_refresh(payloads.where(F.col("fetched_at") <= F.lit(t))).collect()}
        held = [(r.player_id, r.app_id) for r in history if r.owned_from <= t and (r.owned_to is None or r.owned_to > t)]
        assert sorted(then) == sorted(held)
    assert library_history(payloads.limit(0)).isEmpty()
