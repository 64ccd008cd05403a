"""Preparation of library snapshots into the model's interaction table.

Library snapshots (``owned_games``) may hold a player's library read several
times, exact repeats of rows, unplayed and install-noise rows, and players
whose ids do not fit the model's 32-bit id space. These operators reduce them
to one current row per player and game, apply the engagement threshold, map
ids into the model's range and report what was set aside.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions import player_idx_or_null, restore_player_id, parse_player_ref

# Lifetime minutes below this are installation noise, not play.
MIN_ENGAGED_MINUTES = 5

SNAPSHOT_COLUMNS = ["player_id", "app_id", "playtime_forever", "playtime_2weeks", "fetched_at"]
INTERACTION_COLUMNS = ["player_id", "player_idx", "app_id", "playtime_forever"]


def dedupe_owned_games(owned_games: DataFrame) -> DataFrame:
    """One row per (player_id, app_id): the snapshot with the greatest fetched_at.

    Rows tied on fetched_at are identical, so ``max_by`` per column is exact.
    The aggregate is partial before the shuffle, so a pair read many times or
    copied many times is reduced map-side. A later 0 or NULL replaces an
    earlier larger value: the latest read is the truth.
    """
    return (
        owned_games.groupBy("player_id", "app_id")
        .agg(
            F.max_by("playtime_forever", "fetched_at").alias("playtime_forever"),
            F.max_by("playtime_2weeks", "fetched_at").alias("playtime_2weeks"),
            F.max("fetched_at").alias("fetched_at"),
        )
        .select(*SNAPSHOT_COLUMNS)
    )


def engaged(df: DataFrame, min_minutes: int = MIN_ENGAGED_MINUTES, col: str = "playtime_forever") -> DataFrame:
    """Rows with at least ``min_minutes`` lifetime minutes (inclusive); NULL fails."""
    return df.where(F.col(col) >= F.lit(min_minutes))


def split_by_id_range(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``player_idx``; return (rows whose id fits 32 bits, rows that do not, with a reason)."""
    with_idx = df.withColumn("player_idx", player_idx_or_null(F.col("player_id")))
    inside = with_idx.where(F.col("player_idx").isNotNull())
    outside = with_idx.where(F.col("player_idx").isNull()).withColumn("reason", F.lit("idx_out_of_range"))
    return inside, outside


def interactions_with_status(owned_games: DataFrame, min_minutes: int = MIN_ENGAGED_MINUTES) -> DataFrame:
    """Engaged current rows with ``player_idx`` and ``status``: 'ok' or the quarantine reason.

    Writing this once, partitioned by ``status``, lands the interaction
    table and its quarantine in a single pass over the snapshots.
    """
    current = engaged(dedupe_owned_games(owned_games), min_minutes)
    idx = player_idx_or_null(F.col("player_id"))
    status = F.when(idx.isNull(), F.lit("idx_out_of_range")).otherwise(F.lit("ok"))
    return current.select(
        "player_id", idx.alias("player_idx"), "app_id", "playtime_forever", "fetched_at", status.alias("status")
    )


def load_interactions(owned_games: DataFrame, min_minutes: int = MIN_ENGAGED_MINUTES) -> tuple[DataFrame, DataFrame]:
    """The model's interaction table and its quarantine.

    Latest snapshot per player and game, then the inclusive engagement
    threshold, then 32-bit model ids. Returns ``(interactions, quarantine)``:
    interactions have ``player_id, player_idx, app_id, playtime_forever``;
    the quarantine holds engaged rows whose id the model cannot hold, with a
    reason.
    """
    current = engaged(dedupe_owned_games(owned_games), min_minutes)
    inside, outside = split_by_id_range(current)
    interactions = inside.select(*INTERACTION_COLUMNS)
    quarantine = outside.select("player_id", "app_id", "playtime_forever", "fetched_at", "reason")
    return interactions, quarantine


def library_from_table(owned_games: DataFrame) -> DataFrame:
    """Every (player_id, app_id) ever seen in snapshots, before any threshold.

    Owned but unplayed games count as owned, and so do players outside the
    model's id range.
    """
    return owned_games.select("player_id", "app_id").distinct()


def rebase_ids(owned_games: DataFrame) -> DataFrame:
    """Distinct player ids with their 32-bit model id (NULL when out of range) and the id restored from it."""
    players = owned_games.select("player_id").distinct()
    idx = player_idx_or_null(F.col("player_id"))
    return players.select(
        "player_id",
        idx.alias("player_idx"),
        restore_player_id(idx).alias("restored"),
    )


def request_ids(requests: DataFrame) -> DataFrame:
    """Parse typed player ids: ``request_id, player_id, player_idx, status``.

    status is 'invalid' for NULL, empty or malformed text, 'out_of_range' for
    a valid id whose model id does not fit 32 bits, else 'ok'. Invalid
    requests are kept with their status.
    """
    pid = parse_player_ref(F.col("player_ref"))
    idx = player_idx_or_null(pid)
    status = F.when(pid.isNull(), "invalid").when(idx.isNull(), "out_of_range").otherwise("ok")
    return requests.select("request_id", pid.alias("player_id"), idx.alias("player_idx"), status.alias("status"))


def validation_reason(df: DataFrame) -> DataFrame:
    """Classify snapshot rows; adds ``copies`` (identical rows) and ``reason`` per distinct row.

    The first applicable reason wins: idx_out_of_range, null_playtime,
    negative_playtime; otherwise one copy is 'clean' and the other n-1
    copies of an identical row are 'repeat'. Identical rows are grouped with
    a partial aggregate, so a row copied millions of times never reaches one
    task as millions of rows.
    """
    distinct = df.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    idx = player_idx_or_null(F.col("player_id"))
    reason = (
        F.when(idx.isNull(), "idx_out_of_range")
        .when(F.col("playtime_forever").isNull(), "null_playtime")
        .when(F.col("playtime_forever") < 0, "negative_playtime")
    )
    return distinct.withColumn("reason", reason)


def validate_owned_games(owned_games: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split snapshots into clean rows and quarantined rows; count rows per reason.

    Returns ``(clean, quarantined, counts)``. ``clean`` holds one copy of each
    clean row; ``quarantined`` holds each distinct quarantined row with its
    reason and how many input rows it stands for (``rows``); ``counts`` has
    one row per reason with ``rows`` adding up to the input row count.
    """
    return split_validated(validation_reason(owned_games))


def split_validated(classified: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean rows, quarantined rows and counts from :func:`validation_reason` output."""
    failed = classified.where(F.col("reason").isNotNull())
    passed = classified.where(F.col("reason").isNull())
    clean = passed.select(*SNAPSHOT_COLUMNS)
    repeats = passed.where(F.col("copies") > 1).select(
        *SNAPSHOT_COLUMNS, F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("rows")
    )
    quarantined = failed.select(*SNAPSHOT_COLUMNS, "reason", F.col("copies").alias("rows")).unionByName(repeats)
    per_row = classified.select(
        F.coalesce(F.col("reason"), F.lit("clean")).alias("reason"),
        F.when(F.col("reason").isNull(), F.lit(1)).otherwise(F.col("copies")).alias("rows"),
        F.when(F.col("reason").isNull() & (F.col("copies") > 1), F.col("copies") - 1).alias("repeats"),
    )
    counts = (
        per_row.select("reason", "rows")
        .unionByName(per_row.where(F.col("repeats").isNotNull()).select(F.lit("repeat").alias("reason"), F.col("repeats").alias("rows")))
        .groupBy("reason")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )
    return clean, quarantined, counts


def app_popularity(current_snapshots: DataFrame, min_minutes: int = MIN_ENGAGED_MINUTES) -> DataFrame:
    """Per game: owners, engaged players and their total lifetime minutes.

    Input is one current row per player and game (:func:`dedupe_owned_games`).
    NULL minutes count as neither engaged nor minutes.
    """
    is_engaged = F.col("playtime_forever") >= F.lit(min_minutes)
    return current_snapshots.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("owners"),
        F.count(F.when(is_engaged, 1)).alias("engaged"),
        F.coalesce(F.sum(F.when(is_engaged, F.col("playtime_forever").cast("bigint"))), F.lit(0)).cast("bigint").alias("total_minutes"),
    )
