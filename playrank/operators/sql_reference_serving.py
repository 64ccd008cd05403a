"""Reference SQL (DuckDB dialect) for factor scoring, serving cuts and trending."""

from playrank.operators.sql_reference import OFFSET, SCALED_HOLDOUT_CTE, INTERACTIONS_CTE
from playrank.sources.sql_reference import CATALOG_CTE, CHART_CTE, LIBRARY_REFRESH_CTE

DOT = "list_dot_product(CAST(p.features AS DOUBLE[]), CAST(a.features AS DOUBLE[]))"

SCORE_PAIRS = f"""
WITH {SCALED_HOLDOUT_CTE}
SELECT s.player_idx, s.app_id, s.rating, CAST({DOT} AS FLOAT) AS prediction
FROM scaled s JOIN player_factors p ON p.player_idx = s.player_idx JOIN app_factors a ON a.app_id = s.app_id
WHERE NOT s.is_train
"""

RMSE = f"""
WITH {SCALED_HOLDOUT_CTE},
sp AS (
  SELECT s.rating, CAST({DOT} AS FLOAT) AS prediction
  FROM scaled s JOIN player_factors p ON p.player_idx = s.player_idx JOIN app_factors a ON a.app_id = s.app_id
  WHERE NOT s.is_train
)
SELECT count(*)::BIGINT AS n, sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse,
       sqrt(avg(rating * rating)) AS zero_rmse
FROM sp
"""

MODEL_ROUNDTRIP = f"""
WITH {INTERACTIONS_CTE}
SELECT i.player_idx, i.app_id, CAST({DOT} AS FLOAT) AS score
FROM interactions i JOIN player_factors p ON p.player_idx = i.player_idx JOIN app_factors a ON a.app_id = i.app_id
"""

ZERO_VECTOR_USERS = f"""
SELECT CAST(player_idx AS INTEGER) AS player_idx, player_idx + {OFFSET} AS player_id
FROM player_factors WHERE list_bool_and(list_transform(features, lambda x: x = 0))
"""

TOP_N_CTE = f"""
top_n AS (
  SELECT player_idx, CAST(rank AS INTEGER) AS rank, app_id, score FROM (
    SELECT CAST(p.player_idx AS INTEGER) AS player_idx, a.app_id, CAST({DOT} AS FLOAT) AS score,
      row_number() OVER (PARTITION BY p.player_idx ORDER BY CAST({DOT} AS FLOAT) DESC, a.app_id) AS rank
    FROM player_factors p CROSS JOIN app_factors a
    WHERE NOT list_bool_and(list_transform(p.features, lambda x: x = 0))
  ) WHERE rank <= 100
)"""

TOP_N_PER_USER = f"WITH {TOP_N_CTE} SELECT * FROM top_n"

OWNED_CTE = LIBRARY_REFRESH_CTE + """,
owned AS (
  SELECT player_id, app_id FROM library UNION SELECT player_id, app_id FROM owned_games
)"""

SHORTLIST_CTE = TOP_N_CTE + "," + OWNED_CTE + f""",
shortlist AS (
  SELECT player_idx, player_id, CAST(position AS INTEGER) AS position, rank, app_id, score FROM (
    SELECT t.*, t.player_idx + {OFFSET} AS player_id,
      row_number() OVER (PARTITION BY t.player_idx ORDER BY t.rank) AS position
    FROM top_n t
    WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.player_id = t.player_idx + {OFFSET} AND o.app_id = t.app_id)
  ) WHERE position <= 20
)"""

EXCLUDE_OWNED = f"WITH {SHORTLIST_CTE} SELECT * FROM shortlist"

ENRICHED_CTE = SHORTLIST_CTE + "," + CATALOG_CTE + """,
enriched AS (
  SELECT s.player_idx, s.player_id, s.position, s.app_id, s.score, c.name, c.image_url, c.store_id
  FROM shortlist s JOIN catalog c USING (app_id) WHERE c.available
),
display AS (
  SELECT e.player_id, CAST(e.position AS INTEGER) AS position, e.app_id, e.score, e.name, e.image_url, k.link,
    CAST((e.position - 1) // 5 + 1 AS INTEGER) AS grid_row, CAST((e.position - 1) % 5 + 1 AS INTEGER) AS grid_col
  FROM (SELECT player_id, app_id, score, name, image_url,
          row_number() OVER (PARTITION BY player_id ORDER BY position) AS position FROM enriched) e
  LEFT JOIN cards k USING (app_id)
  WHERE e.position <= 10
)"""

CATALOG_ENRICH = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

DISPLAY_CUT = f"WITH {ENRICHED_CTE} SELECT * FROM display"

TRENDING_ONLY_CTE = """
as_of AS (SELECT max(started_at) AS t FROM play_sessions),
window_sessions AS (
  SELECT DISTINCT session_id, app_id, minutes FROM play_sessions, as_of
  WHERE started_at > as_of.t - INTERVAL 14 DAY AND started_at <= as_of.t
),
ranked AS (
  SELECT * FROM (
    SELECT app_id, sum(coalesce(minutes, 0))::BIGINT AS total_minutes,
      CAST(row_number() OVER (ORDER BY sum(coalesce(minutes, 0)) DESC, app_id) AS INTEGER) AS rank
    FROM window_sessions GROUP BY app_id) WHERE rank <= 10
),
trending AS (
  SELECT CAST(row_number() OVER (ORDER BY r.rank) AS INTEGER) AS position, r.rank, r.app_id, r.total_minutes,
    c.name, c.image_url, c.link
  FROM ranked r JOIN cards c USING (app_id)
)"""

TRENDING_CTE = CATALOG_CTE + "," + TRENDING_ONLY_CTE

TRENDING_ITEMS = f"WITH {TRENDING_CTE} SELECT * FROM trending"

TRENDING_FROM_CHART = f"""
WITH {CATALOG_CTE}, {CHART_CTE}
SELECT CAST(row_number() OVER (ORDER BY ch.position) AS INTEGER) AS position, ch.position AS rank, ch.app_id,
  c.name, c.image_url, c.link
FROM chart ch JOIN cards c USING (app_id)
"""
