"""The stored feed: one partition for each time it was built for, and the changes between two of them.

A daily run builds the feed of its time with a saved model, compares it with the
latest stored one and adds it to the table. Whoever serves the pages can take the whole
feed or apply only the changes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playrank.operators import trending
from playrank.plans.feed import FEED_COLUMNS, FEED_SCHEMA, FeedInputs, FeedParams, recommendation_feed
from playrank.session import work_folder
from playrank.sources.stored import read_stored, replace_partitions, rewritten

KEYS = ["player_id", "section", "position"]
STORED_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("as_of", T.StringType())])


def _label(as_of: dt.datetime | None) -> str:
    """The partition of a feed; labels sort like times. Without any session, a feed has no time."""
    return as_of.isoformat(sep=" ", timespec="microseconds") if as_of else "none"


def write_feed(rows: DataFrame, path: str, as_of: dt.datetime | None) -> None:
    """Store ``rows`` as the feed of ``as_of``, in place of an earlier one of that time."""
    replace_partitions(rows.withColumn("as_of", F.lit(_label(as_of))), path, "as_of")


def read_feed(spark: SparkSession, path: str, as_of: dt.datetime | None) -> DataFrame:
    """The stored feed of ``as_of``."""
    stored = read_stored(spark, path, STORED_SCHEMA)
    return stored.where(F.col("as_of") == _label(as_of)).select(*FEED_COLUMNS)


def latest_feed(spark: SparkSession, path: str, until: dt.datetime) -> DataFrame | None:
    """The latest stored feed of a time up to ``until``, or None."""
    stored = read_stored(spark, path, STORED_SCHEMA)
    last = stored.where(F.col("as_of") <= _label(until)).agg(F.max("as_of")).first()[0]
    return None if last is None else stored.where(F.col("as_of") == last).select(*FEED_COLUMNS)


def known_by(inp: FeedInputs, at: dt.datetime) -> FeedInputs:
    """The inputs as they were at a time: requests made, responses fetched and sessions received by then."""
    by = lambda rows, column: rows.where(F.col(column) <= F.lit(at))
    return replace(inp, requests=by(inp.requests, "requested_at"), library_payloads=by(inp.library_payloads, "fetched_at"),
                   app_details=by(inp.app_details, "fetched_at"), owned_games=by(inp.owned_games, "fetched_at"),
                   play_sessions=by(inp.play_sessions, "received_at"))


def feed_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that turn the feed ``old`` into ``new``: the key, ``change`` and the new values.

    ``change`` is 'added', 'removed' (values are NULL) or 'changed'; NULL equals NULL. Equal rows give none.
    """
    values = [c for c in FEED_COLUMNS if c not in KEYS]
    side = lambda rows, name: rows.select(*KEYS, F.struct(*values).alias(name))
    both = side(old, "old").join(side(new, "new"), KEYS, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*KEYS, change.alias("change"), *[F.col(f"new.{c}").alias(c) for c in values])


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The feed that ``changes`` make of ``old``."""
    kept = old.join(changes.select(*KEYS), KEYS, "left_anti")
    return kept.select(*FEED_COLUMNS).unionByName(changes.where("change != 'removed'").select(*FEED_COLUMNS))


def update_feed(inp: FeedInputs, path: str, as_of: dt.datetime | None = None, previous: dt.datetime | None = None,
                p: FeedParams | None = None) -> DataFrame:
    """Add the feed of ``as_of`` to the table at ``path`` and return its difference from the latest feed stored before.

    ``as_of`` is the greatest session start by default. A table without a feed up to then first gets that of ``previous``,
    a day earlier by default. Feeds see only what was known at their time. Running again for the same ``as_of``
    leaves the table as it is and returns no changes; a run that stopped before can be repeated.
    """
    spark = inp.requests.sparkSession
    p = p or FeedParams()
    as_of = as_of or trending.latest_start(inp.play_sessions)
    if as_of is None:  # nothing was ever played
        return feed_difference(*[spark.createDataFrame([], FEED_SCHEMA)] * 2)
    feed_of = lambda at: recommendation_feed(known_by(inp, at), replace(p, as_of=at))
    old = latest_feed(spark, path, as_of)
    if old is None:
        previous = previous or as_of - dt.timedelta(days=1)
        write_feed(feed_of(previous), path, previous)
        old = read_feed(spark, path, previous)
    work = work_folder(spark, "feed_update")
    new = rewritten(feed_of(as_of), f"{work}/feed")
    changes = rewritten(feed_difference(old, new), f"{work}/changes")
    if not changes.isEmpty() or read_feed(spark, path, as_of).isEmpty():
        write_feed(new, path, as_of)
    return changes
