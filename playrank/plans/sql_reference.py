"""Reference SQL (DuckDB dialect) for the feed, extracts and upserts."""

from playrank.operators.sql_reference import OFFSET, LOAD_INTERACTIONS
from playrank.operators.sql_reference import REQUEST_IDS
from playrank.operators.sql_reference_serving import ENRICHED_CTE, TRENDING_ONLY_CTE

FEED_CTE = ENRICHED_CTE + "," + TRENDING_ONLY_CTE + f""",
requests_parsed AS ({REQUEST_IDS}),
players AS (SELECT DISTINCT player_id FROM requests_parsed WHERE status = 'ok'),
feed AS (
  SELECT d.player_id, 'personal' AS section, d.position, d.app_id, CAST(d.score AS DOUBLE) AS score,
    d.name, d.image_url, d.link
  FROM display d JOIN players USING (player_id)
  UNION ALL
  SELECT p.player_id, 'trending', t.position, t.app_id, CAST(t.total_minutes AS DOUBLE), t.name, t.image_url, t.link
  FROM players p CROSS JOIN trending t
)"""

RECOMMENDATION_FEED = f"WITH {FEED_CTE} SELECT * FROM feed"

FEED_SHORTFALL_REPORT = f"""
WITH {FEED_CTE},
modelled AS (
  SELECT player_idx + {OFFSET} AS player_id FROM player_factors
  WHERE NOT list_bool_and(list_transform(features, lambda x: x = 0))
),
counts AS (
  SELECT p.player_id, m.player_id IS NOT NULL AS has_model,
    (SELECT count(*) FROM display d WHERE d.player_id = p.player_id) AS personal_rows,
    (SELECT count(*) FROM top_n t JOIN owned o ON o.player_id = t.player_idx + {OFFSET} AND o.app_id = t.app_id
      WHERE t.player_idx + {OFFSET} = p.player_id) AS owned_in_top,
    (SELECT count(*) FROM shortlist s WHERE s.player_id = p.player_id)
      - (SELECT count(*) FROM enriched e WHERE e.player_id = p.player_id) AS unavailable_in_shortlist
  FROM players p LEFT JOIN modelled m USING (player_id)
)
SELECT player_id,
  CASE WHEN NOT has_model THEN 'no_model' WHEN personal_rows >= 10 THEN 'full'
       WHEN personal_rows > 0 THEN 'short' ELSE 'empty' END AS status,
  CAST(CASE WHEN has_model THEN personal_rows ELSE 0 END AS INTEGER) AS personal_rows,
  CAST(CASE WHEN has_model THEN owned_in_top ELSE 0 END AS INTEGER) AS owned_in_top,
  CAST(CASE WHEN has_model THEN unavailable_in_shortlist ELSE 0 END AS INTEGER) AS unavailable_in_shortlist
FROM counts
"""

ENGAGED_EXTRACT = "SELECT player_id, app_id, playtime_forever FROM owned_games WHERE playtime_forever >= 5"

# A full rebuild and an incremental merge give the same interaction table.
INTERACTIONS_AFTER_MERGE = LOAD_INTERACTIONS

REQUEST_STREAM_FEED = f"""
WITH {FEED_CTE}
SELECT r.request_id, f.* FROM requests_parsed r JOIN feed f USING (player_id) WHERE r.status = 'ok'
"""
