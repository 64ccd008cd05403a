"""Per-game standardisation of lifetime minutes (the scaler).

Lifetime minutes differ by orders of magnitude between games, so each game's
minutes are turned into z-scores with that game's mean and sample standard
deviation. The statistics are the scaler's fitted state: they are computed on
training rows only and then applied to any split, so held-out rows never
leak into them.

A z-score is undefined for a game with one training row (no deviation), a
game whose training minutes are all equal (deviation 0) and a game absent
from training. Such rows are dropped, never raised.

Statistics are a grouped aggregate, partial before the shuffle, so a game
that holds a large share of all rows costs no more than any other. The
statistics have one row per game, a table bounded by the catalog. They are
written before they are joined back, so that the planner knows their size: it
broadcasts them when they are small, without shuffling the interactions, and
otherwise splits skewed partitions at run time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.session import work_folder

STATS_COLUMNS = ["n", "mean", "stddev"]


def item_stats(df: DataFrame, group_cols: tuple[str, ...] = ("app_id",), value_col: str = "playtime_forever") -> DataFrame:
    """Per group: ``n``, ``mean`` and sample ``stddev`` (NULL for n = 1, 0 for constant values)."""
    v = F.col(value_col).cast("double")
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
    )


def stored_stats(stats: DataFrame) -> DataFrame:
    """Statistics written to the shared work folder and read back, with a size that the planner knows."""
    path = work_folder(stats.sparkSession, "item_stats")
    stats.write.parquet(path)
    return stats.sparkSession.read.parquet(path)


def usable_stats(stats: DataFrame) -> DataFrame:
    """Statistics under which a z-score is defined: stddev neither NULL nor 0."""
    return stats.where(F.col("stddev").isNotNull() & (F.col("stddev") != F.lit(0.0)))


def attach_stats(df: DataFrame, stats: DataFrame, group_cols: tuple[str, ...] = ("app_id",)) -> DataFrame:
    """Left-join per-group statistics onto every row (NULL where the group has none)."""
    return df.join(stats.select(*group_cols, "mean", "stddev"), list(group_cols), "left")


def apply_zscore(
    df: DataFrame,
    stats: DataFrame,
    group_cols: tuple[str, ...] = ("app_id",),
    value_col: str = "playtime_forever",
    output_col: str = "rating",
) -> DataFrame:
    """Add ``rating = (value - mean) / stddev``; drop rows whose z-score is undefined."""
    good = usable_stats(stats).select(*group_cols, "mean", "stddev")
    joined = df.join(good, list(group_cols), "inner")
    rating = (F.col(value_col).cast("double") - F.col("mean")) / F.col("stddev")
    return joined.withColumn(output_col, rating).drop("mean", "stddev")


def item_stats_window(interactions: DataFrame) -> DataFrame:
    """Every interaction row with its game's mean and sample standard deviation.

    The result is what a window over each game would give, built as an
    aggregate joined back: a window would send every row of a popular game
    through one task.
    """
    stats = stored_stats(item_stats(interactions))
    return attach_stats(interactions.select("player_idx", "app_id", "playtime_forever"), stats).select(
        "player_idx", "app_id", "playtime_forever", "mean", "stddev"
    )


def zscore_train(interactions: DataFrame) -> DataFrame:
    """Z-scores over all interactions with statistics from the same rows."""
    stats = stored_stats(item_stats(interactions))
    return apply_zscore(interactions.select("player_idx", "app_id", "playtime_forever"), stats).select(
        "player_idx", "app_id", "playtime_forever", "rating"
    )


def zscore_holdout(split: DataFrame) -> DataFrame:
    """Leak-free scaling: statistics from ``is_train`` rows, applied to both sides."""
    stats = stored_stats(item_stats(split.where("is_train")))
    return apply_zscore(split, stats).select("player_idx", "app_id", "is_train", "playtime_forever", "rating")


def fold_scaling(folds: DataFrame) -> DataFrame:
    """Scale every fold at once: statistics per (fold, app_id) from the fold's training rows."""
    stats = stored_stats(item_stats(folds.where("is_train"), group_cols=("fold", "app_id")))
    return apply_zscore(folds, stats, group_cols=("fold", "app_id")).select(
        "fold", "player_idx", "app_id", "is_train", "rating"
    )


def zscore_edge_cases(split: DataFrame) -> DataFrame:
    """Count holdout rows kept and dropped by the scaler, per side and reason.

    Reasons: 'unseen_app' (no training row), 'single_row_app', 'constant_app'
    (two or more training rows, all equal) and 'kept'.
    """
    stats = stored_stats(item_stats(split.where("is_train")))
    joined = split.join(stats.select("app_id", "n", "stddev"), "app_id", "left")
    reason = (
        F.when(F.col("n").isNull(), "unseen_app")
        .when(F.col("n") == 1, "single_row_app")
        .when(F.col("stddev") == 0, "constant_app")
        .otherwise("kept")
    )
    side = F.when(F.col("is_train"), "train").otherwise("test")
    return joined.groupBy(side.alias("side"), reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def implicit_preferences(ratings: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Preference (1 when rating > 0, else 0) and confidence 1 + alpha * |rating|.

    This is how implicit-feedback ALS reads a signed rating: below-average
    play becomes confident evidence of dislike.
    """
    return ratings.select(
        "player_idx",
        "app_id",
        "rating",
        F.when(F.col("rating") > 0, 1).otherwise(0).alias("preference"),
        (F.lit(1.0) + F.lit(alpha) * F.abs(F.col("rating"))).alias("confidence"),
    )


def cold_start_report(scaled: DataFrame) -> DataFrame:
    """Count test rows a model trained on the training rows cannot score, by reason."""
    train = scaled.where("is_train")
    players = train.select("player_idx").distinct().withColumn("seen_player", F.lit(True))
    apps = train.select("app_id").distinct().withColumn("seen_app", F.lit(True))
    test = (
        scaled.where(~F.col("is_train"))
        .join(players, "player_idx", "left")
        .join(apps, "app_id", "left")
    )
    p = F.col("seen_player").isNotNull()
    a = F.col("seen_app").isNotNull()
    status = (
        F.when(p & a, "scorable")
        .when(~p & ~a, "unseen_both")
        .when(~p, "unseen_player")
        .otherwise("unseen_app")
    )
    return test.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))
