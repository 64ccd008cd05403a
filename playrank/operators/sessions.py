"""Play-session rules shared by batch and streaming jobs.

Sessions are delivered by a stream: some twice (identical rows), some late.
The delay of a session is ``received_at - (started_at + minutes)`` with NULL
minutes as 0; a session is late when its delay exceeds the allowed lateness.
Devices whose clock was reset report sessions on 1 January 1970, so they are
late under any practical lateness.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions import utc_day

DEFAULT_LATENESS_SECONDS = 2 * 24 * 3600

AUDIT_COLUMNS = ["session_id", "player_id", "app_id", "started_at", "received_at", "delay_seconds"]


def delay_micros(df: DataFrame) -> F.Column:
    minutes = F.coalesce(F.col("minutes"), F.lit(0)).cast("bigint")
    return F.unix_micros("received_at") - F.unix_micros("started_at") - minutes * F.lit(60_000_000)


def with_delay(df: DataFrame) -> DataFrame:
    """Add ``delay_seconds``: the delay in whole seconds, rounded down."""
    return df.withColumn("delay_seconds", F.floor(delay_micros(df) / F.lit(1_000_000)).cast("bigint"))


def is_late(df: DataFrame, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> F.Column:
    return delay_micros(df) > F.lit(int(lateness_seconds) * 1_000_000)


def late_sessions(sessions: DataFrame, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """One row per distinct late session: ``session_id, player_id, app_id, started_at, received_at, delay_seconds``."""
    late = sessions.where(is_late(sessions, lateness_seconds)).dropDuplicates(["session_id"])
    return with_delay(late).select(*AUDIT_COLUMNS)


def daily_app_minutes(sessions: DataFrame) -> DataFrame:
    """Sessions and minutes per (app_id, UTC day of start) over already unique sessions."""
    return sessions.groupBy("app_id", utc_day(F.col("started_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.coalesce(F.col("minutes"), F.lit(0)).cast("bigint")).alias("minutes"),
    )


def playtime_totals(sessions: DataFrame) -> DataFrame:
    """Per (player_id, app_id) over already unique sessions: sessions, minutes, last_started_at."""
    return sessions.groupBy("player_id", "app_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.coalesce(F.col("minutes"), F.lit(0)).cast("bigint")).alias("minutes"),
        F.max("started_at").alias("last_started_at"),
    )
