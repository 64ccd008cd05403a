"""Reference SQL (DuckDB dialect) for the operators of this package.

Each constant states in plain SQL what one job returns, over the raw tables
registered as views under their names. Tests run them in DuckDB and compare
with the Spark jobs. The CTE constants are shared building blocks.
"""

# Model id offset and 32-bit range, as in playrank.functions.ids.
OFFSET = "76561197960265729"

LATEST_SNAPSHOTS_CTE = """
latest AS (
  SELECT player_id, app_id, playtime_forever, playtime_2weeks, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, app_id ORDER BY fetched_at DESC) AS rn
    FROM owned_games) WHERE rn = 1
)"""

INTERACTIONS_CTE = LATEST_SNAPSHOTS_CTE + f""",
interactions AS (
  SELECT player_id, CAST(CAST(player_id AS HUGEINT) - {OFFSET} AS INTEGER) AS player_idx, app_id, playtime_forever
  FROM latest
  WHERE playtime_forever >= 5
    AND CAST(player_id AS HUGEINT) - {OFFSET} BETWEEN -2147483648 AND 2147483647
)"""


def _h(salt: str) -> str:
    return f"('0x' || substr(md5(concat_ws('|', '{salt}', '42', player_idx, app_id)), 1, 8))::BIGINT"


HOLDOUT_CTE = INTERACTIONS_CTE + f""",
holdout AS (
  SELECT player_idx, app_id, playtime_forever, {_h('holdout')} < 3221225472 AS is_train FROM interactions
)"""

SCALED_HOLDOUT_CTE = HOLDOUT_CTE + """,
train_stats AS (
  SELECT app_id, count(*) AS n, avg(playtime_forever::DOUBLE) AS mean, stddev_samp(playtime_forever::DOUBLE) AS stddev
  FROM holdout WHERE is_train GROUP BY app_id
),
scaled AS (
  SELECT h.player_idx, h.app_id, h.is_train, h.playtime_forever,
         (h.playtime_forever - s.mean) / s.stddev AS rating
  FROM holdout h JOIN train_stats s USING (app_id)
  WHERE s.stddev IS NOT NULL AND s.stddev <> 0
)"""

FOLDS_CTE = HOLDOUT_CTE + f""",
folds AS (
  SELECT player_idx, app_id, playtime_forever,
         CAST({_h('fold')} % 3 AS INTEGER) AS fold,
         {_h('inner')} < 3221225472 AS is_train
  FROM holdout WHERE is_train
),
fold_stats AS (
  SELECT fold, app_id, avg(playtime_forever::DOUBLE) AS mean, stddev_samp(playtime_forever::DOUBLE) AS stddev
  FROM folds WHERE is_train GROUP BY fold, app_id
),
fold_scaled AS (
  SELECT f.fold, f.player_idx, f.app_id, f.is_train, (f.playtime_forever - s.mean) / s.stddev AS rating
  FROM folds f JOIN fold_stats s USING (fold, app_id)
  WHERE s.stddev IS NOT NULL AND s.stddev <> 0
),
val_scored AS (
  SELECT v.* FROM fold_scaled v
  WHERE NOT v.is_train
    AND EXISTS (SELECT 1 FROM fold_scaled t WHERE t.is_train AND t.fold = v.fold AND t.player_idx = v.player_idx)
    AND EXISTS (SELECT 1 FROM fold_scaled t WHERE t.is_train AND t.fold = v.fold AND t.app_id = v.app_id)
)"""

DEDUPE_OWNED_GAMES = f"WITH {LATEST_SNAPSHOTS_CTE} SELECT * FROM latest"

LOAD_INTERACTIONS = f"WITH {INTERACTIONS_CTE} SELECT * FROM interactions"

VALIDATE_OWNED_GAMES = f"""
WITH grouped AS (
  SELECT player_id, app_id, playtime_forever, playtime_2weeks, fetched_at, count(*) AS copies
  FROM owned_games GROUP BY ALL
),
classified AS (
  SELECT copies, CASE
    WHEN CAST(player_id AS HUGEINT) - {OFFSET} NOT BETWEEN -2147483648 AND 2147483647 THEN 'idx_out_of_range'
    WHEN playtime_forever IS NULL THEN 'null_playtime'
    WHEN playtime_forever < 0 THEN 'negative_playtime' END AS reason
  FROM grouped
)
SELECT reason, sum(rows)::BIGINT AS rows FROM (
  SELECT reason, copies AS rows FROM classified WHERE reason IS NOT NULL
  UNION ALL SELECT 'clean', 1 FROM classified WHERE reason IS NULL
  UNION ALL SELECT 'repeat', copies - 1 FROM classified WHERE reason IS NULL AND copies > 1
) GROUP BY reason
"""

REBASE_IDS = f"""
SELECT player_id,
  CASE WHEN CAST(player_id AS HUGEINT) - {OFFSET} BETWEEN -2147483648 AND 2147483647
       THEN CAST(CAST(player_id AS HUGEINT) - {OFFSET} AS INTEGER) END AS player_idx,
  CASE WHEN CAST(player_id AS HUGEINT) - {OFFSET} BETWEEN -2147483648 AND 2147483647
       THEN player_id END AS restored
FROM (SELECT DISTINCT player_id FROM owned_games)
"""

REQUEST_IDS = f"""
WITH t AS (
  SELECT request_id, trim(player_ref, chr(32) || chr(9) || chr(13) || chr(10)) AS s FROM recommend_requests
),
p AS (
  SELECT request_id, CASE WHEN regexp_full_match(s, '[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS player_id FROM t
)
SELECT request_id, player_id,
  CASE WHEN CAST(player_id AS HUGEINT) - {OFFSET} BETWEEN -2147483648 AND 2147483647
       THEN CAST(CAST(player_id AS HUGEINT) - {OFFSET} AS INTEGER) END AS player_idx,
  CASE WHEN player_id IS NULL THEN 'invalid'
       WHEN CAST(player_id AS HUGEINT) - {OFFSET} NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
       ELSE 'ok' END AS status
FROM p
"""

LIBRARY_FROM_TABLE = "SELECT DISTINCT player_id, app_id FROM owned_games"

APP_POPULARITY = f"""
WITH {LATEST_SNAPSHOTS_CTE}
SELECT app_id, count(*)::BIGINT AS owners,
  count(*) FILTER (WHERE playtime_forever >= 5)::BIGINT AS engaged,
  coalesce(sum(playtime_forever) FILTER (WHERE playtime_forever >= 5), 0)::BIGINT AS total_minutes
FROM latest GROUP BY app_id
"""

HOLDOUT_SPLIT = f"WITH {HOLDOUT_CTE} SELECT * FROM holdout"

SHARDED_FOLDS = f"WITH {FOLDS_CTE} SELECT player_idx, app_id, playtime_forever, fold, is_train FROM folds"

ITEM_STATS = f"""
WITH {INTERACTIONS_CTE}
SELECT app_id, count(*)::BIGINT AS n, avg(playtime_forever::DOUBLE) AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(playtime_forever::DOUBLE) END AS stddev
FROM interactions GROUP BY app_id
"""

ITEM_STATS_WINDOW = f"""
WITH {INTERACTIONS_CTE}
SELECT player_idx, app_id, playtime_forever,
  avg(playtime_forever::DOUBLE) OVER (PARTITION BY app_id) AS mean,
  CASE WHEN count(*) OVER (PARTITION BY app_id) > 1
       THEN stddev_samp(playtime_forever::DOUBLE) OVER (PARTITION BY app_id) END AS stddev
FROM interactions
"""

ZSCORE_TRAIN = f"""
WITH {INTERACTIONS_CTE},
stats AS (
  SELECT app_id, avg(playtime_forever::DOUBLE) AS mean, stddev_samp(playtime_forever::DOUBLE) AS stddev
  FROM interactions GROUP BY app_id
)
SELECT i.player_idx, i.app_id, i.playtime_forever, (i.playtime_forever - s.mean) / s.stddev AS rating
FROM interactions i JOIN stats s USING (app_id)
WHERE s.stddev IS NOT NULL AND s.stddev <> 0
"""

ZSCORE_HOLDOUT = f"WITH {SCALED_HOLDOUT_CTE} SELECT * FROM scaled"

ZSCORE_EDGE_CASES = f"""
WITH {SCALED_HOLDOUT_CTE}
SELECT CASE WHEN h.is_train THEN 'train' ELSE 'test' END AS side,
  CASE WHEN s.n IS NULL THEN 'unseen_app' WHEN s.n = 1 THEN 'single_row_app'
       WHEN s.stddev = 0 THEN 'constant_app' ELSE 'kept' END AS reason,
  count(*)::BIGINT AS rows
FROM holdout h LEFT JOIN train_stats s USING (app_id)
GROUP BY ALL
"""

FOLD_SCALING = f"WITH {FOLDS_CTE} SELECT * FROM fold_scaled"

IMPLICIT_PREFERENCES = f"""
WITH {SCALED_HOLDOUT_CTE}
SELECT player_idx, app_id, rating, CASE WHEN rating > 0 THEN 1 ELSE 0 END AS preference,
       1.0 + abs(rating) AS confidence
FROM scaled WHERE is_train
"""

COLD_START_REPORT = f"""
WITH {SCALED_HOLDOUT_CTE},
tp AS (SELECT DISTINCT player_idx FROM scaled WHERE is_train),
ta AS (SELECT DISTINCT app_id FROM scaled WHERE is_train)
SELECT CASE
  WHEN tp.player_idx IS NOT NULL AND ta.app_id IS NOT NULL THEN 'scorable'
  WHEN tp.player_idx IS NULL AND ta.app_id IS NULL THEN 'unseen_both'
  WHEN tp.player_idx IS NULL THEN 'unseen_player' ELSE 'unseen_app' END AS status,
  count(*)::BIGINT AS rows
FROM scaled t LEFT JOIN tp USING (player_idx) LEFT JOIN ta USING (app_id)
WHERE NOT t.is_train GROUP BY ALL
"""

SCORED_DROPPED_COUNTS = f"""
WITH {FOLDS_CTE}
SELECT f.fold,
  (SELECT count(*) FROM fold_scaled s WHERE s.fold = f.fold AND s.is_train)::BIGINT AS train_rows,
  (SELECT count(*) FROM folds s WHERE s.fold = f.fold AND NOT s.is_train)::BIGINT AS val_rows,
  (SELECT count(*) FROM fold_scaled s WHERE s.fold = f.fold AND NOT s.is_train)::BIGINT AS val_scaled,
  (SELECT count(*) FROM val_scored s WHERE s.fold = f.fold)::BIGINT AS val_scored
FROM (SELECT unnest([0, 1, 2])::INTEGER AS fold) f
"""

CV_BASELINE = f"""
WITH {FOLDS_CTE},
per_fold AS (
  SELECT f.fold, count(v.rating)::BIGINT AS n_scored, sqrt(avg(v.rating * v.rating)) AS rmse
  FROM (SELECT unnest([0, 1, 2])::INTEGER AS fold) f LEFT JOIN val_scored v USING (fold)
  GROUP BY f.fold
)
SELECT fold, n_scored, rmse, avg(rmse) OVER () AS mean_rmse FROM per_fold
"""
