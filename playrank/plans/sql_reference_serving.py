"""Reference SQL (DuckDB dialect) for judging past pages and models, and for keeping the feed and its sources current."""

import re

from playrank.operators.sql_reference import OFFSET, REQUEST_IDS, SCALED_HOLDOUT_CTE, ZSCORE_TRAIN
from playrank.operators.sql_reference_serving import SHORTLIST_CTE, TOP_N_CTE, TRENDING_ONLY_CTE
from playrank.plans.sql_reference import FEED_CTE
from playrank.sources.sql_reference import CATALOG_CTE, LIBRARY_GAMES_CTE

PICK_OUTCOMES = f"""
WITH {TOP_N_CTE}, {LIBRARY_GAMES_CTE}, {CATALOG_CTE},
asked AS (
  SELECT p.request_id, p.player_id, r.requested_at
  FROM ({REQUEST_IDS}) p JOIN recommend_requests r USING (request_id) WHERE p.status = 'ok'
),
responses AS (SELECT player_id, fetched_at, max(fetch_id) AS fetch_id FROM lib WHERE usable GROUP BY ALL),
library_then AS (
  SELECT a.request_id, g.app_id FROM asked a ASOF JOIN responses r ON a.player_id = r.player_id AND a.requested_at >= r.fetched_at
  JOIN lib_games g ON g.fetch_id = r.fetch_id
),
personal AS (
  SELECT a.*, t.app_id, row_number() OVER (PARTITION BY a.request_id ORDER BY t.rank) AS place
  FROM asked a JOIN top_n t ON t.player_idx + {OFFSET} = a.player_id
  WHERE NOT EXISTS (FROM owned_games o WHERE o.player_id = a.player_id AND o.app_id = t.app_id AND o.fetched_at <= a.requested_at)
    AND NOT EXISTS (FROM library_then l WHERE l.request_id = a.request_id AND l.app_id = t.app_id)
),
charts AS (
  SELECT fetched_at, arg_max(json_keys(body), snapshot_id) AS keys FROM chart_snapshots
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 GROUP BY fetched_at
),
trending AS (
  SELECT a.*, unnest(keys[:10]) AS key, unnest(range(1, least(len(keys), 10) + 1)) AS place
  FROM asked a ASOF JOIN charts c ON a.requested_at >= c.fetched_at
),
places AS (
  SELECT 'personal' AS section, * FROM personal WHERE place <= 20
  UNION ALL SELECT 'trending', request_id, player_id, requested_at, TRY_CAST(key AS INTEGER), place FROM trending
),
pages AS (SELECT app_id, fetched_at, arg_max(ok, fetch_id) AS listed FROM valid_entries GROUP BY ALL),
shown AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY request_id, section ORDER BY place) AS position
    FROM places s ASOF JOIN pages p ON s.app_id = p.app_id AND s.requested_at >= p.fetched_at WHERE p.listed
  ) WHERE position <= 10
),
judged AS (
  SELECT section, position, EXISTS (
    FROM play_sessions s WHERE s.player_id = shown.player_id AND s.app_id = shown.app_id
      AND s.started_at > shown.requested_at AND s.started_at <= shown.requested_at + INTERVAL 14 DAY) AS played
  FROM shown
)
SELECT section, CAST(position AS INTEGER) AS position, count(*) AS shown, count(*) FILTER (played) AS played,
  count(*) FILTER (played) / count(*) AS rate
FROM judged GROUP BY section, position
"""

RANKING_REPORT = f"""
WITH {SCALED_HOLDOUT_CTE},
players AS (SELECT * FROM player_factors WHERE NOT list_bool_and(list_transform(features, lambda x: x = 0))),
liked AS (SELECT player_idx, app_id FROM scaled SEMI JOIN players USING (player_idx) WHERE NOT is_train AND rating > 0),
judged AS (SELECT player_idx, count(*) AS n FROM liked GROUP BY player_idx),
sizes AS (SELECT app_id, count(*) AS n FROM holdout WHERE is_train GROUP BY app_id),
scores AS (
  SELECT j.player_idx, a.app_id, CAST(list_dot_product(CAST(p.features AS DOUBLE[]), CAST(a.features AS DOUBLE[])) AS FLOAT) AS factors,
    coalesce(s.n, 0) AS popular
  FROM judged j JOIN players p USING (player_idx) CROSS JOIN app_factors a LEFT JOIN sizes s ON s.app_id = a.app_id
  WHERE NOT EXISTS (FROM holdout h WHERE h.is_train AND h.player_idx = j.player_idx AND h.app_id = a.app_id)
),
lists AS (
  SELECT 'factors' AS recommender, player_idx, app_id, row_number() OVER (PARTITION BY player_idx ORDER BY factors DESC, app_id) AS rank FROM scores
  UNION ALL
  SELECT 'popular', player_idx, app_id, row_number() OVER (PARTITION BY player_idx ORDER BY popular DESC, app_id) FROM scores
),
hits AS (
  SELECT recommender, player_idx, count(*) AS hits, sum(1 / log2(1 + rank)) AS dcg
  FROM lists SEMI JOIN liked USING (player_idx, app_id) WHERE rank <= 10 GROUP BY ALL
),
per_player AS (
  SELECT r.recommender, j.n, coalesce(h.hits, 0) AS hits, coalesce(h.dcg, 0)
    / list_sum(list_transform(range(1, least(10, j.n) + 1), lambda i: 1 / log2(1 + i))) AS ndcg
  FROM judged j CROSS JOIN (VALUES ('factors'), ('popular')) r(recommender)
  LEFT JOIN hits h ON h.player_idx = j.player_idx AND h.recommender = r.recommender
)
SELECT r.recommender, count(p.n) AS players, avg(CASE WHEN hits > 0 THEN 1.0 WHEN hits = 0 THEN 0 END) AS hit_rate, avg(hits / 10) AS precision,
  avg(hits / n) AS recall, avg(ndcg) AS ndcg,
  (SELECT count(DISTINCT app_id) FROM lists l WHERE l.recommender = r.recommender AND rank <= 10) AS apps_shown
FROM (VALUES ('factors'), ('popular')) r(recommender) LEFT JOIN per_player p USING (recommender) GROUP BY r.recommender
"""

SIMILAR_GAMES = f"""
WITH {CATALOG_CTE},
games AS (
  SELECT a.app_id, CAST(a.features AS DOUBLE[]) AS v, c.name, c.image_url, c.link FROM app_factors a JOIN cards c USING (app_id)
  WHERE NOT list_bool_and(list_transform(a.features, lambda x: x = 0))
),
pairs AS (
  SELECT a.app_id, b.app_id AS similar_app_id, round(list_cosine_similarity(a.v, b.v), 6) AS similarity, b.name, b.image_url, b.link
  FROM games a JOIN games b ON a.app_id != b.app_id
)
SELECT app_id, CAST(rank AS INTEGER) AS rank, similar_app_id, similarity, name, image_url, link FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY similarity DESC, similar_app_id) AS rank FROM pairs) WHERE rank <= 10
"""

_LAST_START = "(SELECT max(started_at) FROM play_sessions)"

REFETCH_WORKLIST = f"""
WITH {SHORTLIST_CTE}, {CATALOG_CTE}, {TRENDING_ONLY_CTE},
players AS (SELECT DISTINCT player_id FROM ({REQUEST_IDS}) WHERE status = 'ok'),
needed AS (
  SELECT 'library' AS kind, player_id AS id, player_id FROM players
  UNION SELECT 'page', app_id, player_id FROM shortlist SEMI JOIN players USING (player_id)
  UNION SELECT 'page', app_id, player_id FROM ranked CROSS JOIN players
),
fetched AS (
  SELECT 'library' AS kind, player_id AS id, max(fetched_at) AS last_fetched_at FROM lib WHERE usable GROUP BY player_id
  UNION ALL SELECT 'page', app_id, max(fetched_at) FROM valid_entries GROUP BY app_id
)
SELECT kind, id, count(*) AS needed_by, any_value(last_fetched_at) AS last_fetched_at
FROM needed LEFT JOIN fetched USING (kind, id)
WHERE last_fetched_at IS NULL OR last_fetched_at < {_LAST_START} - INTERVAL 7 DAY
GROUP BY kind, id
"""

_KNOWN_BY = {"recommend_requests": "requested_at", "library_payloads": "fetched_at", "app_details": "fetched_at", "owned_games": "fetched_at",
             "play_sessions": "received_at"}


def _feed_at(time: str) -> str:
    """The feed of a time from the rows known by then."""
    feed = FEED_CTE.replace("SELECT max(started_at) AS t FROM play_sessions", f"SELECT {time} AS t")
    known = [f"known_{table} AS (SELECT * FROM {table} WHERE {column} <= {time})" for table, column in _KNOWN_BY.items()]
    return f"WITH {', '.join(known)}, {re.sub('|'.join(_KNOWN_BY), lambda m: f'known_{m[0]}', feed)} SELECT * FROM feed"


FEED_CHANGES = f"""
WITH moment AS (SELECT max(started_at) AS now FROM play_sessions),
old AS ({_feed_at("(SELECT now - INTERVAL 1 DAY FROM moment)")}),
new AS ({_feed_at("(SELECT now FROM moment)")})
SELECT player_id, section, position,
  CASE WHEN o.app_id IS NULL THEN 'added' WHEN n.app_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  n.app_id, n.score, n.name, n.image_url, n.link
FROM old o FULL JOIN new n USING (player_id, section, position)
WHERE (o.app_id, o.score, o.name, o.image_url, o.link) IS DISTINCT FROM (n.app_id, n.score, n.name, n.image_url, n.link)
"""

LIBRARY_HISTORY = f"""
WITH {LIBRARY_GAMES_CTE},
counted AS (
  SELECT *, row_number() OVER w AS number, lead(fetched_at) OVER w AS next_at FROM (
    SELECT player_id, fetched_at, max(fetch_id) AS fetch_id FROM lib WHERE usable GROUP BY ALL)
  WINDOW w AS (PARTITION BY player_id ORDER BY fetched_at)
),
held AS (SELECT DISTINCT c.player_id, g.app_id, c.fetched_at, c.next_at, c.number FROM counted c JOIN lib_games g USING (fetch_id)),
runs AS (SELECT *, number - row_number() OVER (PARTITION BY player_id, app_id ORDER BY number) AS run FROM held)
SELECT player_id, app_id, min(fetched_at) AS owned_from, arg_max({{'t': next_at}}, number).t AS owned_to FROM runs GROUP BY player_id, app_id, run
"""

PICK_REASONS = f"""
WITH {FEED_CTE},
picks AS (SELECT player_id, position, app_id FROM feed WHERE section = 'personal'),
games AS (
  SELECT app_id, CAST(features AS DOUBLE[]) AS v FROM app_factors WHERE NOT list_bool_and(list_transform(features, lambda x: x = 0))
),
pairs AS (
  SELECT p.player_id, p.position, z.app_id AS reason_app_id, round(list_cosine_similarity(a.v, b.v), 6) AS similarity
  FROM picks p JOIN ({ZSCORE_TRAIN}) z ON z.player_idx + {OFFSET} = p.player_id AND z.rating > 0
  JOIN games a ON a.app_id = p.app_id JOIN games b ON b.app_id = z.app_id
),
best AS (
  SELECT * FROM pairs WHERE similarity > 0
  QUALIFY row_number() OVER (PARTITION BY player_id, position ORDER BY similarity DESC, reason_app_id) = 1
)
SELECT p.player_id, p.position, p.app_id, b.reason_app_id, b.similarity, c.name AS reason_name
FROM picks p LEFT JOIN best b USING (player_id, position) LEFT JOIN catalog c ON c.app_id = b.reason_app_id
"""
