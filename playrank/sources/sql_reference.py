"""Reference SQL (DuckDB dialect) for the JSON payload parsers.

A body counts as parsed when it is valid JSON whose top level is an object.
"""

PARSED_BODY = "coalesce(try(json_type(body)) = 'OBJECT', false)"

LIBRARY_GAMES_CTE = f"""
lib_ok AS MATERIALIZED (
  SELECT fetch_id, player_id, fetched_at, body FROM library_payloads WHERE coalesce({PARSED_BODY}, false)
),
lib AS (
  SELECT fetch_id, player_id, fetched_at, true AS parsed,
    coalesce(json_type(json_extract(body, '$.response')) = 'OBJECT', false) AS usable,
    json_transform(json_extract(body, '$.response.games'), '[{{"appid":"INTEGER","playtime_forever":"INTEGER"}}]') AS games
  FROM lib_ok
),
lib_games AS (
  SELECT fetch_id, player_id, fetched_at, usable, g.appid AS app_id, g.playtime_forever
  FROM (SELECT *, unnest(games) AS g FROM lib WHERE parsed)
  WHERE g.appid IS NOT NULL
)"""

LIBRARY_FROM_JSON = f"""
WITH {LIBRARY_GAMES_CTE}
SELECT fetch_id, player_id, fetched_at, app_id, max(playtime_forever) AS playtime_forever
FROM lib_games GROUP BY fetch_id, player_id, fetched_at, app_id
"""

LIBRARY_REFRESH_CTE = LIBRARY_GAMES_CTE + """,
winners AS (
  SELECT player_id, fetch_id FROM (
    SELECT player_id, fetch_id,
      row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM lib WHERE usable) WHERE rn = 1
),
library AS (
  SELECT DISTINCT g.player_id, g.app_id, g.fetch_id FROM lib_games g JOIN winners w USING (player_id, fetch_id)
)"""

LIBRARY_REFRESH = f"WITH {LIBRARY_REFRESH_CTE} SELECT * FROM library"

CATALOG_FROM_JSON = f"""
WITH objs AS (
  SELECT fetch_id, body FROM app_details WHERE {PARSED_BODY}
),
entries AS (
  SELECT fetch_id, k AS key, json_extract(body, '$."' || k || '"') AS entry
  FROM (SELECT fetch_id, body, unnest(json_keys(body)) AS k FROM objs)
)
SELECT fetch_id, TRY_CAST(key AS INTEGER) AS app_id,
  coalesce(json_extract(entry, '$.success') = 'true'::JSON, false) AS available,
  TRY_CAST(json_extract(entry, '$.data.store_appid') AS INTEGER) AS store_id,
  json_extract_string(entry, '$.data.name') AS name,
  json_extract_string(entry, '$.data.header_image') AS image_url
FROM entries
"""

CATALOG_CTE = f"""
store_entries AS (
  SELECT fetch_id, app_id, fetched_at,
    json_extract(body, '$."' || CAST(app_id AS VARCHAR) || '"') AS entry
  FROM app_details WHERE {PARSED_BODY}
),
valid_entries AS (
  SELECT *, json_extract(entry, '$.success') = 'true'::JSON AS ok FROM store_entries
  WHERE json_type(json_extract(entry, '$.success')) = 'BOOLEAN'
),
catalog AS (
  SELECT app_id, ok AS available,
    CASE WHEN ok THEN TRY_CAST(json_extract(entry, '$.data.store_appid') AS INTEGER) END AS store_id,
    CASE WHEN ok THEN json_extract_string(entry, '$.data.name') END AS name,
    CASE WHEN ok THEN json_extract_string(entry, '$.data.header_image') END AS image_url,
    fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM valid_entries) WHERE rn = 1
),
cards AS (
  SELECT app_id, name, image_url,
    CASE WHEN store_id IS NOT NULL THEN 'https://store.example.invalid/app/' || CAST(store_id AS VARCHAR) END AS link
  FROM catalog WHERE available
)"""

CATALOG_REFRESH = f"WITH {CATALOG_CTE} SELECT * FROM catalog"

ITEM_CARDS = f"WITH {CATALOG_CTE} SELECT * FROM cards"

CHART_CTE = """
chart_pick AS (
  SELECT snapshot_id, json_keys(body) AS keys FROM chart_snapshots
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0
  ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1
),
chart AS (
  SELECT CAST(i AS INTEGER) AS position, TRY_CAST(keys[i] AS INTEGER) AS app_id, snapshot_id
  FROM (SELECT snapshot_id, keys, unnest(range(1, len(keys) + 1)) AS i FROM chart_pick)
  WHERE i <= 10
)"""

CHART_FROM_JSON = f"WITH {CHART_CTE} SELECT * FROM chart"
