"""Streaming jobs over play sessions.

Redelivered sessions repeat the whole row, at any distance and in any order.
Every job keeps the sessions it has landed in a table partitioned by day of
arrival. As copies share their ``received_at``, a micro-batch is compared with
the stored sessions of its own days only, so no session is lost or counted
twice however late it comes. Lateness of the event itself (``started_at``) is
a separate rule: late sessions are audited, and no job drops an event
because its start time is old.

Every table a job writes has a partition for each micro-batch, which a repeated
micro-batch replaces. Totals are summed over the batches when they are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playrank.functions import utc_day
from playrank.operators import sessions as ops
from playrank.operators import trending
from playrank.sources.stored import read_stored, replace_partitions
from playrank.sources.tables import PLAY_SESSIONS
from playrank.streaming.runner import run_available

AUDIT_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("delay_seconds", T.LongType()),
])

DAILY_SCHEMA = T.StructType([
    T.StructField("app_id", T.IntegerType()),
    T.StructField("day", T.DateType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("minutes", T.LongType()),
])

TOTALS_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("minutes", T.LongType()),
    T.StructField("last_started_at", T.TimestampType()),
])


class LandedSessions:
    """The sessions a stream has delivered, each once, by day of arrival and micro-batch."""

    SCHEMA = T.StructType([*PLAY_SESSIONS.fields, T.StructField("landed_day", T.DateType()), T.StructField("batch", T.LongType())])

    def __init__(self, spark, path: str):
        self.spark, self.path = spark, path

    def _days(self, days: list[dt.date]) -> DataFrame:
        """The sessions that arrived on ``days``; the folders of other days are not opened."""
        found = self.spark.createDataFrame([], self.SCHEMA)
        for day in days:
            rows = read_stored(self.spark, f"{self.path}/landed_day={day}", T.StructType([f for f in self.SCHEMA.fields if f.name != "landed_day"]))
            found = found.unionByName(rows.withColumn("landed_day", F.lit(day)))
        return found

    def land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the sessions of a micro-batch that no earlier one held, and return them; repeating it stores the same."""
        rows = batch.dropDuplicates(["session_id"]).withColumn("landed_day", utc_day(F.col("received_at")))
        days = [r["landed_day"] for r in rows.select("landed_day").distinct().collect()]
        known = self._days(days).where(F.col("batch") < batch_id).select("session_id")
        fresh = rows.join(known, "session_id", "left_anti").withColumn("batch", F.lit(batch_id).cast("long"))
        replace_partitions(fresh, self.path, "landed_day", "batch")
        return self._days(days).where(F.col("batch") == batch_id).select(*PLAY_SESSIONS.fieldNames())

    def read(self) -> DataFrame:
        return read_stored(self.spark, self.path, self.SCHEMA).select(*PLAY_SESSIONS.fieldNames())


def _run(stream: DataFrame, checkpoint: str, landed_path: str, write) -> None:
    """Land every micro-batch and give ``write`` its new sessions and its number."""
    landed = LandedSessions(stream.sparkSession, landed_path)
    run_available(stream.writeStream.foreachBatch(lambda batch, i: write(landed.land(batch, i), i)), checkpoint)


def _put(rows: DataFrame, path: str, batch_id: int) -> None:
    replace_partitions(rows.withColumn("batch", F.lit(batch_id).cast("long")), path, "batch")


def session_dedupe_stream(stream: DataFrame, sink_dir: str, checkpoint: str) -> DataFrame:
    """Land the session stream into a table holding each session exactly once, also across restarts."""
    _run(stream, checkpoint, sink_dir, lambda rows, i: None)
    return LandedSessions(stream.sparkSession, sink_dir).read()


def _audit(rows: DataFrame, audit_path: str, batch_id: int, lateness_seconds: int) -> None:
    late = rows.where(ops.is_late(rows, lateness_seconds))
    _put(ops.with_delay(late).select(*ops.AUDIT_COLUMNS), audit_path, batch_id)


def late_session_audit_stream(stream: DataFrame, root: str, checkpoint: str,
                              lateness_seconds: int = ops.DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Write late sessions to the audit (quarantine) table ``<root>/late`` as they arrive; return the table."""
    _run(stream, checkpoint, f"{root}/landed", lambda rows, i: _audit(rows, f"{root}/late", i, lateness_seconds))
    return read_stored(stream.sparkSession, f"{root}/late", AUDIT_SCHEMA)


def daily_app_minutes_stream(stream: DataFrame, root: str, audit_path: str, checkpoint: str,
                             lateness_seconds: int = ops.DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Daily sessions and minutes per game from the stream; late sessions go to the audit table.

    Each micro-batch writes the sessions and minutes of its new, on-time sessions per game and day
    to ``<root>/daily``; the result is their sum and does not depend on the batching.
    """
    def write(rows: DataFrame, batch_id: int) -> None:
        _audit(rows, audit_path, batch_id, lateness_seconds)
        _put(ops.daily_app_minutes(rows.where(~ops.is_late(rows, lateness_seconds))), f"{root}/daily", batch_id)

    _run(stream, checkpoint, f"{root}/landed", write)
    parts = read_stored(stream.sparkSession, f"{root}/daily", DAILY_SCHEMA)
    return parts.groupBy("app_id", "day").agg(F.sum("sessions").alias("sessions"), F.sum("minutes").alias("minutes"))


def playtime_totals_stream(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Per player and game totals of session minutes, kept batch by batch in ``<root>/totals``; no event dropped.

    A batch costs what its sessions cost, whatever the size of the table.
    """
    _run(stream, checkpoint, f"{root}/landed", lambda rows, i: _put(ops.playtime_totals(rows), f"{root}/totals", i))
    parts = read_stored(stream.sparkSession, f"{root}/totals", TOTALS_SCHEMA)
    return parts.groupBy("player_id", "app_id").agg(
        F.sum("sessions").alias("sessions"), F.sum("minutes").alias("minutes"), F.max("last_started_at").alias("last_started_at"))


STARTS_SCHEMA = "session_id long, app_id int, started_at timestamp, minutes int, day date"
CLOCK_SCHEMA = "as_of timestamp, batch long"
CHART_SCHEMA = "position int, rank int, app_id int, total_minutes long, name string, image_url string, link string, batch long"


def trending_stream(stream: DataFrame, cards: DataFrame, root: str, checkpoint: str,
                    days: int = trending.TRENDING_DAYS, n: int = trending.TRENDING_N) -> DataFrame:
    """Keep the two-week chart current as sessions arrive; return the latest chart.

    New sessions are written to ``<root>/sessions`` by UTC day of start. After each micro-batch the chart
    is computed for ``as_of`` = the greatest start seen so far, reading only the days
    the window touches, and written to ``<root>/chart``. Old starts are never dropped, only filtered by the window.
    """
    spark = stream.sparkSession

    def write(rows: DataFrame, batch_id: int) -> None:
        starts = rows.select("session_id", "app_id", "started_at", "minutes", utc_day(F.col("started_at")).alias("day"), F.lit(batch_id).cast("long").alias("batch"))
        replace_partitions(starts, f"{root}/sessions", "day", "batch")
        clock = read_stored(spark, f"{root}/as_of", CLOCK_SCHEMA).where(F.col("batch") < batch_id).select("as_of")
        as_of = clock.unionByName(rows.select(F.col("started_at").alias("as_of"))).agg(F.max("as_of")).first()[0]
        if as_of is None:
            return
        # The time is kept apart from the chart, which can be empty.
        _put(spark.createDataFrame([(as_of,)], "as_of timestamp"), f"{root}/as_of", batch_id)
        first_day = (as_of - dt.timedelta(days=days + 1)).date()
        recent = read_stored(spark, f"{root}/sessions", STARTS_SCHEMA).where(F.col("day") >= F.lit(first_day))
        _put(trending.trending_items(recent, cards, as_of, days, n).coalesce(1), f"{root}/chart", batch_id)

    _run(stream, checkpoint, f"{root}/landed", write)
    last = read_stored(spark, f"{root}/as_of", CLOCK_SCHEMA).agg(F.max("batch")).first()[0]
    return read_stored(spark, f"{root}/chart", CHART_SCHEMA).where(F.col("batch") == F.lit(last)).drop("batch")
