"""Implicit ALS on z-scores ranks held-out in-group games above the rest on planted clusters."""

import numpy as np
from pyspark.sql import functions as F

from playrank.operators import scaling
from playrank.plans.training import AlsSettings, fit_als


def test_planted_clusters(spark):
    rng = np.random.default_rng(5)
    rows, held = [], []
    for u in range(200):
        group = u % 4
        members = [i for i in range(100) if i % 4 == group]
        liked = rng.choice(members, 16, replace=False)
        for i in liked[:15]:
            rows.append((u, int(i), int(rng.integers(200, 401))))
        held.append((u, int(liked[15]), True))
        others = rng.choice([i for i in range(100) if i % 4 != group], 11, replace=False)
        for i in others[:10]:
            rows.append((u, int(i), int(rng.integers(5, 21))))
        held.append((u, int(others[10]), False))
    df = spark.createDataFrame(rows, "player_idx int, app_id int, playtime_forever int")
    ratings = scaling.apply_zscore(df, scaling.item_stats(df))
    model = fit_als(ratings, AlsSettings(rank=8, user_blocks=2, item_blocks=2))
    pairs = spark.createDataFrame(held, "player_idx int, app_id int, in_group boolean")
    scores = model.transform(pairs).groupBy("in_group").agg(F.avg("prediction").alias("s")).collect()
    s = {r.in_group: r.s for r in scores}
    assert s[True] - s[False] > 0.3
