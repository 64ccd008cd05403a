"""Training and validation of implicit ALS on per-game z-scores.

Ratings are signed z-scores, which implicit ALS reads as preference
(rating > 0) with confidence 1 + alpha * |rating|. Validation follows the
sharded layout: three disjoint shards of the training side, each
split 75/25, scaled per shard with its own training rows, all shards scaled
in one pass and cached while every rank is fitted on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playrank.operators import scaling, splits
from playrank.operators.factors import FactorModel
from playrank.operators.scaler import ItemScaler
from playrank.operators.metrics import rmse_report
from playrank.sources.stored import read_stored, replace_partitions

RANK_GRID = [8, 10, 12, 16, 30, 40, 50]


@dataclass
class AlsSettings:
    rank: int = 30
    max_iter: int = 10
    reg_param: float = 0.1
    alpha: float = 1.0
    seed: int = 42
    #: Blocks that players and apps are dealt in, and so tasks that work at once; None: by the number of ratings.
    user_blocks: int | None = None
    item_blocks: int | None = None


#: Ratings in a block of players, and the fewest and the most such blocks.
RATINGS_PER_PLAYER_BLOCK, PLAYER_BLOCKS = 5_000_000, (10, 500)
#: Ratings in a block of apps. A player's vector is sent to every block that holds one of their apps, in each iteration, so blocks are few and large.
RATINGS_PER_APP_BLOCK = 30_000_000
#: Numbers of app blocks. Apps are dealt by the remainder of their id, and most ids are multiples of ten: primes deal them evenly.
APP_BLOCKS = (3, 7, 13, 29, 61, 127, 251, 499)


#: Models that are fitted at the same time. A fit alone leaves cores idle: few tasks solve for the apps, and each step waits for its slowest task.
FITS_AT_ONCE = 4


def side_by_side(spark: SparkSession, work: Callable, cases: Iterable[tuple]) -> list:
    """``work(*case)`` for every case, ``FITS_AT_ONCE`` at a time; results in the order of ``cases``."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda case: work(*case)), list(cases), chunksize=1)


def make_als(s: AlsSettings, n_ratings: int) -> ALS:
    fewest, most = PLAYER_BLOCKS
    player_blocks = min(most, max(fewest, n_ratings // RATINGS_PER_PLAYER_BLOCK))
    app_blocks = next((n for n in APP_BLOCKS if n * RATINGS_PER_APP_BLOCK >= n_ratings), APP_BLOCKS[-1])
    return ALS(
        rank=s.rank,
        maxIter=s.max_iter,
        regParam=s.reg_param,
        alpha=s.alpha,
        seed=s.seed,
        implicitPrefs=True,
        nonnegative=False,
        coldStartStrategy="drop",
        userCol="player_idx",
        itemCol="app_id",
        ratingCol="rating",
        numUserBlocks=s.user_blocks or player_blocks,
        numItemBlocks=s.item_blocks or app_blocks,
    )


def rows_to_fit(ratings: DataFrame) -> DataFrame:
    """The ``player_idx, app_id, rating`` rows that ALS is fitted on, stored for any number of fits.

    A player or app without a rating above 0 has the zero vector as its exact solution, but its
    equations lack regularisation and can be singular. Such rows are left out of the fit;
    :func:`predict` and :func:`als_factors` give their players and apps the zero vector.
    """
    ratings = ratings.select("player_idx", "app_id", "rating")
    liked = ratings.where("rating > 0")
    for side in ("player_idx", "app_id"):
        ratings = ratings.join(liked.select(side).distinct(), side, "left_semi")
    return ratings.checkpoint()


def fit_als(ratings: DataFrame, s: AlsSettings | None = None, stored: bool = False):
    """Fit implicit ALS on ``player_idx, app_id, rating``; ``stored`` says that they come from :func:`rows_to_fit`."""
    rows = ratings if stored else rows_to_fit(ratings)
    return make_als(s or AlsSettings(), rows.count()).fit(rows)


def predict(model, train: DataFrame, rows: DataFrame) -> DataFrame:
    """Predictions for ``rows`` whose player and app both occur in ``train``; a zero vector predicts 0."""
    return _scores(model, scorable(rows.select("player_idx", "app_id", "rating"), train))


def _scores(model, known: DataFrame) -> DataFrame:
    scored = model.copy().setColdStartStrategy("nan").transform(known)
    return scored.withColumn("prediction", F.nanvl("prediction", F.lit(0.0).cast("float")))


def als_factors(model, train: DataFrame) -> DataFrame:
    """Both factor tables of a model fitted on ``train`` in one: ``side, id, features``."""
    zero = F.array_repeat(F.lit(0.0).cast("float"), model.rank)

    def side(name: str, factors: DataFrame, column: str) -> DataFrame:
        ids = train.select(F.col(column).cast("int").alias("id")).distinct()
        return ids.join(factors, "id", "left").select(F.lit(name).alias("side"), "id", F.coalesce("features", zero).alias("features"))

    return side("player", model.userFactors, "player_idx").unionByName(side("app", model.itemFactors, "app_id"))


def fit_model(train: DataFrame, stats: DataFrame | None = None, s: AlsSettings | None = None) -> FactorModel:
    """ALS fitted on scaled ``train`` rows, with a vector for each of their players and apps, and the scaler's ``stats``."""
    model = fit_als(train, s)
    both = als_factors(model, train).checkpoint()
    side = lambda name, column: both.where(F.col("side") == name).select(F.col("id").alias(column), "features")
    return FactorModel(side("player", "player_idx"), side("app", "app_id"), stats, model.rank, model)


def scorable(rows: DataFrame, train: DataFrame, keys=("player_idx", "app_id")) -> DataFrame:
    """Rows whose player and app both occur among ``train`` rows (those a model trained there can score)."""
    out = rows
    for k in keys:
        out = out.join(train.select(k).distinct(), k, "left_semi")
    return out


def final_model_training(interactions: DataFrame, model_path: str, s: AlsSettings | None = None) -> DataFrame:
    """Holdout, leak-free scaling, ALS on the training side, test RMSE beside zero RMSE, save.

    Returns one row: ``n_train, n_scored, test_rmse, zero_rmse``. The model is
    saved under ``model_path`` with the scaler's statistics.
    """
    s = s or AlsSettings()
    # The split feeds the statistics and the scaled rows, which feed the fit,
    # the scoring and the save: each is written once, cutting the lineage
    # back to the raw scan.
    split = splits.holdout_split(interactions).checkpoint()
    stats = scaling.stored_stats(scaling.item_stats(split.where("is_train")))
    scaled = scaling.apply_zscore(split, stats).checkpoint()
    train = scaled.where("is_train")
    fit_model(train, stats, s).save(model_path)
    spark = interactions.sparkSession
    # The report is that of the model as it loads back.
    report = rmse_report(FactorModel.load(spark, model_path).score(scaled.where(~F.col("is_train")))).first()
    n_train = train.count()
    return spark.createDataFrame(
        [(n_train, report["n"], report["rmse"], report["zero_rmse"])],
        "n_train bigint, n_scored bigint, test_rmse double, zero_rmse double",
    )


def scaled_folds(interactions: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """The sharded layout of the holdout's training side and all shards scaled: ``(folds, scaled)``.

    ``materialize`` checkpoints the layout first, for callers that fit many
    models on it.
    """
    split = splits.holdout_split(interactions)
    folds = splits.sharded_folds(split.where("is_train").drop("is_train"))
    if materialize:
        folds = folds.checkpoint()
    return folds, scaling.fold_scaling(folds)


def scored_dropped_counts(folds: DataFrame, scaled: DataFrame) -> DataFrame:
    """Per fold: training rows, validation rows, validation rows kept by the scaler, and scorable ones."""
    train = scaled.where("is_train")
    val = scaled.where(~F.col("is_train"))
    seen_players = train.select("fold", "player_idx").distinct()
    seen_apps = train.select("fold", "app_id").distinct()
    val_scored = val.join(seen_players, ["fold", "player_idx"], "left_semi").join(seen_apps, ["fold", "app_id"], "left_semi")
    count = lambda df, name: df.groupBy("fold").agg(F.count(F.lit(1)).alias(name))
    base = folds.sparkSession.range(splits.N_SHARDS).select(F.col("id").cast("int").alias("fold"))
    out = (
        base.join(count(train, "train_rows"), "fold", "left")
        .join(count(folds.where(~F.col("is_train")), "val_rows"), "fold", "left")
        .join(count(val, "val_scaled"), "fold", "left")
        .join(count(val_scored, "val_scored"), "fold", "left")
    )
    return out.select("fold", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ["train_rows", "val_rows", "val_scaled", "val_scored"]])


def cv_baseline(scaled: DataFrame) -> DataFrame:
    """The validation harness with a predictor that always says 0.

    Per fold: ``n_scored`` (scorable validation rows), ``rmse`` (NULL when
    none) and ``mean_rmse``, the unweighted mean of the non-NULL fold RMSEs.
    """
    train = scaled.where("is_train")
    val = scaled.where(~F.col("is_train"))
    seen_players = train.select("fold", "player_idx").distinct()
    seen_apps = train.select("fold", "app_id").distinct()
    scored = val.join(seen_players, ["fold", "player_idx"], "left_semi").join(seen_apps, ["fold", "app_id"], "left_semi")
    per_fold = scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(F.col("rating") * F.col("rating"))).alias("rmse")
    )
    base = scaled.sparkSession.range(splits.N_SHARDS).select(F.col("id").cast("int").alias("fold"))
    rows = base.join(per_fold, "fold", "left").select(
        "fold", F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"), "rmse"
    )
    # Three rows, one per fold: the mean is a window over all of them.
    return rows.withColumn("mean_rmse", F.avg("rmse").over(Window.partitionBy())).select(
        "fold", "n_scored", "rmse", "mean_rmse"
    )


def evaluate(predictions: DataFrame, evaluator=None) -> tuple[int, float | None]:
    """Scored rows and their metric: RMSE by default, or any Spark ML evaluator's metric.

    The metric is NULL when no row could be scored.
    """
    if evaluator is None:
        report = rmse_report(predictions).first()
        return report["n"], report["rmse"]
    scored = predictions.persist()
    n = scored.count()
    metric = evaluator.evaluate(scored) if n else None
    scored.unpersist()
    return n, metric


def _fold_fit_score(scaled: DataFrame, fold: int, s: AlsSettings, evaluator=None) -> tuple[int, int, float | None]:
    train = scaled.where((F.col("fold") == fold) & F.col("is_train"))
    val = scaled.where((F.col("fold") == fold) & ~F.col("is_train"))
    n_train = train.count()
    if n_train == 0:
        return 0, 0, None
    n_scored, metric = evaluate(predict(fit_als(train, s), train, val), evaluator)
    return n_train, n_scored, metric


def sharded_validation(scaled: DataFrame, s: AlsSettings | None = None, evaluator=None) -> DataFrame:
    """Fit one ALS setting on each shard and report ``fold, n_train, n_scored, rmse``.

    ``evaluator`` (a Spark ML evaluator on ``rating`` and ``prediction``)
    replaces RMSE as the reported metric when given.
    """
    s = s or AlsSettings()
    rows = side_by_side(scaled.sparkSession, lambda f: (f, *_fold_fit_score(scaled, f, s, evaluator)), [(f,) for f in range(splits.N_SHARDS)])
    return scaled.sparkSession.createDataFrame(rows, "fold int, n_train bigint, n_scored bigint, rmse double")


RESULTS_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_scored", T.LongType()),
    T.StructField("rmse", T.DoubleType()),
])


def rank_results(scaled: DataFrame, results_path: str, ranks=None, s: AlsSettings | None = None,
                 evaluator=None, search: str = "ranks") -> DataFrame:
    """Fit every rank on every shard; write and return ``rank, fold, n_train, n_scored, rmse``, a row for each pair.

    The table at ``results_path`` has a partition for each ``search``; this run replaces its own. ``rmse`` is
    NULL only where nothing can be scored. The holdout's test side is never read: ``scaled`` holds
    the training side only. ``evaluator`` replaces RMSE as the metric when given (lower is better).
    """
    s = s or AlsSettings()
    ranks = list(ranks or RANK_GRID)
    spark = scaled.sparkSession
    # Every (rank, fold) fit reads the scaled folds: write them once.
    scaled = scaled.checkpoint()
    results, fits = [], []
    for f in range(splits.N_SHARDS):
        train = scaled.where((F.col("fold") == f) & F.col("is_train")).select("player_idx", "app_id", "rating")
        val = scaled.where((F.col("fold") == f) & ~F.col("is_train")).select("player_idx", "app_id", "rating")
        n_train = train.count()
        if n_train == 0:
            results.extend((r, f, 0, 0, None) for r in ranks)
            continue
        rows = rows_to_fit(train)
        known = scorable(val, train).checkpoint()
        fits.extend((r, f, n_train, rows, known) for r in ranks)

    def fit(r, f, n_train, rows, known):
        n_scored, metric = evaluate(_scores(fit_als(rows, replace(s, rank=r), stored=True), known), evaluator)
        return r, f, n_train, n_scored, metric if n_scored else None

    # The longest fits begin first, so that none is left to run alone at the end.
    results += side_by_side(spark, fit, sorted(fits, key=lambda case: -case[0]))
    table = spark.createDataFrame(results, RESULTS_SCHEMA).withColumn("search", F.lit(search))
    replace_partitions(table.coalesce(1), results_path, "search")
    stored = read_stored(spark, results_path, T.StructType([*RESULTS_SCHEMA.fields, T.StructField("search", T.StringType())]))
    return stored.where(F.col("search") == search).drop("search")


def rank_search(scaled: DataFrame, results_path: str, **options) -> DataFrame:
    """:func:`rank_results` summarised per rank: ``rank, mean_rmse, folds_scored, best``.

    ``mean_rmse`` is the unweighted mean over folds with a scored row (NULL if none); ``best``
    marks the lowest mean, ties to the smaller rank.
    """
    return summarise_ranks(rank_results(scaled, results_path, **options))


def summarise_ranks(results: DataFrame) -> DataFrame:
    per_rank = results.groupBy("rank").agg(
        F.avg("rmse").alias("mean_rmse"),
        F.count("rmse").cast("int").alias("folds_scored"),
    )
    best = per_rank.where(F.col("mean_rmse").isNotNull()).orderBy("mean_rmse", "rank").limit(1).select(
        "rank", F.lit(True).alias("best")
    )
    return per_rank.join(best, "rank", "left").select(
        "rank", "mean_rmse", "folds_scored", F.coalesce(F.col("best"), F.lit(False)).alias("best")
    )


def kfold_cross_validation(interactions: DataFrame, k: int = 3, s: AlsSettings | None = None) -> DataFrame:
    """True k-fold validation of scaler and ALS together on the holdout's training side.

    For fold f the item scaler and then ALS are fitted on the other folds, so the scaler's statistics come from them only, and fold f
    rows with defined ratings whose player and app have factors are scored.
    Output: ``fold, n_train, n_scored, rmse, mean_rmse``.
    """
    s = s or AlsSettings()
    split = splits.holdout_split(interactions)
    data = splits.kfold_assignment(split.where("is_train").drop("is_train"), k).checkpoint()
    spark = interactions.sparkSession

    def validate(f: int) -> tuple:
        rest = data.where(F.col("fold") != f)
        scaler = ItemScaler().fit(rest)
        # The fit and the scoring read the scaled rows many times.
        train = scaler.transform(rest).select("player_idx", "app_id", "rating").checkpoint()
        report = rmse_report(predict(fit_als(train, s), train, scaler.transform(data.where(F.col("fold") == f)))).first()
        return f, train.count(), report["n"], report["rmse"]

    rows = side_by_side(spark, validate, [(f,) for f in range(k)])
    valid = [r[3] for r in rows if r[3] is not None]
    mean = sum(valid) / len(valid) if valid else None
    return spark.createDataFrame(
        [(*r, mean) for r in rows], "fold int, n_train bigint, n_scored bigint, rmse double, mean_rmse double"
    )
