"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs.

A stream's final table depends only on the rows that arrived, so each is
stated over the whole session table.
"""

UNIQUE_SESSIONS = "SELECT DISTINCT * FROM play_sessions"

DELAY_US = "(epoch_us(received_at) - epoch_us(started_at) - coalesce(minutes, 0)::BIGINT * 60000000)"
LATE = f"{DELAY_US} > 2 * 86400 * 1000000::BIGINT"

LATE_SESSIONS = f"""
SELECT DISTINCT session_id, player_id, app_id, started_at, received_at,
  CAST(floor({DELAY_US} / 1000000.0) AS BIGINT) AS delay_seconds
FROM play_sessions WHERE {LATE}
"""

DAILY_APP_MINUTES = f"""
SELECT app_id, CAST(timezone('UTC', started_at) AS DATE) AS day, count(*)::BIGINT AS sessions,
  sum(coalesce(minutes, 0))::BIGINT AS minutes
FROM (SELECT DISTINCT * FROM play_sessions) WHERE NOT ({LATE})
GROUP BY ALL
"""

PLAYTIME_TOTALS = """
SELECT player_id, app_id, count(*)::BIGINT AS sessions, sum(coalesce(minutes, 0))::BIGINT AS minutes,
  max(started_at) AS last_started_at
FROM (SELECT DISTINCT * FROM play_sessions) GROUP BY player_id, app_id
"""
