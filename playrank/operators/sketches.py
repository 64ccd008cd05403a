"""Approximate aggregates from mergeable sketches.

Distinct counts use theta sketches: each task builds a sketch per group and
sketches merge in the shuffle, so a popular game costs one sketch, not its
rows. Below its nominal size a theta sketch keeps every hash and the count is
exact; above it the relative standard error is about 1/sqrt(nominal size),
under 1% at the size used here. Quantiles use Spark's mergeable quantile
summary with a rank error of 1/accuracy.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions import utc_day

# log2 of the theta sketch's nominal entries: 16384 entries, exact up to that
# many distinct values per group, about 0.8% relative standard error above.
THETA_LG_NOMINAL = 14
# Rank error of quantile summaries is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str) -> F.Column:
    sketch = F.theta_sketch_agg(F.col(col), F.lit(THETA_LG_NOMINAL))
    return F.theta_sketch_estimate(sketch).cast("double")


def approx_players_per_app(owned_games: DataFrame) -> DataFrame:
    """Estimated distinct owners per game over all snapshots: ``app_id, owners_estimate``."""
    return owned_games.groupBy("app_id").agg(approx_distinct("player_id").alias("owners_estimate"))


def approx_daily_active_players(sessions: DataFrame) -> DataFrame:
    """Estimated distinct players per game and UTC day of session start.

    Redelivered sessions repeat the same player, so they need no
    deduplication for a distinct-player count.
    """
    return sessions.groupBy("app_id", utc_day(F.col("started_at")).alias("day")).agg(
        approx_distinct("player_id").alias("players_estimate")
    )


def approx_playtime_quantiles(interactions: DataFrame) -> DataFrame:
    """Per game: exact row count and approximate median and 90th percentile of lifetime minutes."""
    q = F.percentile_approx(F.col("playtime_forever"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        interactions.groupBy("app_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("app_id", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )
