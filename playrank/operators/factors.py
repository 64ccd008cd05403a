"""Factor models: scoring pairs, top-N per player and model persistence.

A factor model is two tables of ``features`` vectors, one per player model
id and one per app. Scores are dot products.

Top-N over every app is computed per block of players against the app
matrix, which is bounded by the catalog rather than by the player data. The
app matrix is broadcast once per chunk of at most ``max_apps_per_chunk`` apps;
a larger catalog is processed chunk by chunk and the per-chunk winners are
merged, so the result stays exact and no broadcast grows beyond the chunk
bound. Pairs are never materialised as rows: each task multiplies a block of
player vectors with the chunk matrix and keeps only the best n per player.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playrank.functions import dot, is_zero_vector, PLAYER_ID_OFFSET
from playrank.operators import kernels

TOP_N_SCHEMA = T.StructType([
    T.StructField("player_idx", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("score", T.FloatType()),
])
SIMILAR_SCORES = T.StructType([*TOP_N_SCHEMA.fields[:3], T.StructField("score", T.DoubleType())])

# Apps broadcast to every task at once; 500k apps of rank 30 are about 60 MB.
DEFAULT_MAX_APPS_PER_CHUNK = 500_000
# Players scored per matrix product inside a task.
PLAYER_BLOCK = 256


def player_vectors(player_factors: DataFrame) -> DataFrame:
    """Players with their model id as int."""
    return player_factors.select(F.col("player_idx").cast("int").alias("player_idx"), "features")


def nonzero_players(player_factors: DataFrame) -> DataFrame:
    """Players whose vector is not all zero: the only ones a score can rank."""
    return player_vectors(player_factors).where(~is_zero_vector(F.col("features")))


def zero_vector_users(player_factors: DataFrame) -> DataFrame:
    """Players whose vector is all zero: ``player_idx, player_id``; they only get trending."""
    zero = player_vectors(player_factors).where(is_zero_vector(F.col("features")))
    return zero.select("player_idx", (F.col("player_idx").cast("bigint") + F.lit(PLAYER_ID_OFFSET)).alias("player_id"))


def score_pairs(pairs: DataFrame, player_factors: DataFrame, app_factors: DataFrame) -> DataFrame:
    """Add ``prediction`` (float dot product); pairs without both vectors are dropped."""
    p = player_vectors(player_factors).withColumnRenamed("features", "_pf")
    a = app_factors.select("app_id", F.col("features").alias("_af"))
    return (
        pairs.join(p, "player_idx", "inner")
        .join(a, "app_id", "inner")
        .withColumn("prediction", dot(F.col("_pf"), F.col("_af")).cast("float"))
        .drop("_pf", "_af")
    )


class AppMatrix:
    """App vectors gathered into broadcast chunks of at most ``max_apps_per_chunk`` apps.

    The app table is bounded by the catalog, not by the player data; each
    chunk is sorted by app id so that column order is app-id order. Build it
    once and reuse it for every batch of players scored in a run.
    """

    def __init__(self, app_factors: DataFrame, max_apps_per_chunk: int = DEFAULT_MAX_APPS_PER_CHUNK):
        spark = app_factors.sparkSession
        apps = app_factors.select("app_id", "features")
        n_apps = apps.count()
        n_chunks = max(1, math.ceil(n_apps / max_apps_per_chunk))
        chunk = F.pmod(F.xxhash64("app_id"), F.lit(n_chunks))
        self.chunks = []
        for c in range(n_chunks):
            part = apps if n_chunks == 1 else apps.where(chunk == c)
            pdf = part.toPandas().sort_values("app_id")
            ids = pdf["app_id"].to_numpy(dtype=np.int64)
            mat = np.stack(pdf["features"].to_numpy()).astype(np.float64) if len(pdf) else np.zeros((0, 0))
            self.chunks.append(spark.sparkContext.broadcast((ids, mat)))


def _chunk_top_n(players: DataFrame, shared, block, schema) -> DataFrame:
    """``block`` applied to blocks of players.

    Players of a table with enough files stay where the scan has put them. A small table would be
    one or few tasks, however much there is to score, so its rows are spread first.
    """
    parts = max(int(players.sparkSession.conf.get("spark.sql.shuffle.partitions")), players.sparkSession.sparkContext.defaultParallelism)
    if len(players.inputFiles()) < parts:
        players = players.repartition(parts)

    def score(batches):
        app_ids, app_mat = shared.value
        for pdf in batches:
            for start in range(0, len(pdf), PLAYER_BLOCK):
                part = pdf.iloc[start:start + PLAYER_BLOCK]
                vecs = np.stack(part["features"].to_numpy()).astype(np.float64)
                more = {"exclude": part["exclude"].to_list()} if "exclude" in part else {}
                out = block(part["player_idx"].to_numpy(), vecs, app_ids, app_mat, **more)
                if out is not None:
                    yield out

    return players.mapInPandas(score, schema)


def _top_n(players: DataFrame, matrix: AppMatrix, n: int, block, schema: T.StructType = TOP_N_SCHEMA) -> DataFrame:
    parts = [_chunk_top_n(players, shared, block, schema) for shared in matrix.chunks]
    if len(parts) == 1:
        return parts[0]
    partials = parts[0]
    for part in parts[1:]:
        partials = partials.unionByName(part)
    w = Window.partitionBy("player_idx").orderBy(F.desc("score"), F.asc("app_id"))
    return (
        partials.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("player_idx", "rank", "app_id", "score")
    )


def top_n_per_user(player_factors: DataFrame, app_factors: DataFrame, n: int = 100,
                   max_apps_per_chunk: int = DEFAULT_MAX_APPS_PER_CHUNK, matrix: AppMatrix | None = None,
                   exclude: DataFrame | None = None) -> DataFrame:
    """Best ``n`` apps per player by dot product: ``player_idx, rank, app_id, score``.

    Every app in ``app_factors`` is a candidate, except those that ``exclude`` lists for the player
    (``player_idx`` and ``exclude``, an array of app ids). Players
    with an all-zero vector get no rows (all their scores tie at 0). Ties are
    broken by app id ascending. ``matrix`` reuses an :class:`AppMatrix` built
    earlier from the same ``app_factors``.
    """
    players = nonzero_players(player_factors)
    if exclude is not None:
        nothing = F.array().cast("array<int>")
        players = players.join(exclude, "player_idx", "left").withColumn("exclude", F.coalesce("exclude", nothing))
    top_n_block = kernels.top_n_block
    return _top_n(players, matrix or AppMatrix(app_factors, max_apps_per_chunk), n, lambda *a, **more: top_n_block(*a, n, **more))


#: Groups that the approximate top-N deals apps to. Of n wanted apps, about n * (n - 1) / (2 * groups) share a group with a better one.
APPROX_GROUPS = 256


def approx_top_n(player_factors: DataFrame, app_factors: DataFrame, n: int = 10, groups: int = APPROX_GROUPS) -> DataFrame:
    """Nearly the ``n`` best apps per player, in less time than :func:`top_n_per_user` takes.

    Apps are dealt to groups and only each group's best can be chosen, which leaves a maximum to take where the
    exact ranking has to select from the whole catalog. With the defaults about 98 % of the returned apps are
    among the true best. Scores are exact, and every player with a vector that is not all zero gets ``n`` apps.
    """
    approx_top_n_block = kernels.approx_top_n_block
    return _top_n(nonzero_players(player_factors), AppMatrix(app_factors), n, lambda *a: approx_top_n_block(*a, n, groups))


def similar_apps(app_factors: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` other apps with the most similar vectors for each app: ``app_id, rank, similar_app_id, similarity``.

    Similarity is the cosine, rounded to six decimals; ties go to the smaller app id. Apps with an all-zero vector take no part.
    """
    length = F.sqrt(dot(F.col("features"), F.col("features")))
    unit = app_factors.where(~is_zero_vector(F.col("features"))).select(
        F.col("app_id").cast("int").alias("player_idx"), "app_id", F.transform("features", lambda x: x.cast("double") / length).alias("features"))
    best_products, ranked = kernels.best_products, kernels.ranked

    def block(ids, vecs, app_ids, app_mat):
        own = [np.flatnonzero(app_ids == i) for i in ids]
        return ranked(ids, *best_products(vecs, app_mat, n, own, lambda s: np.round(s, 6)), app_ids)

    found = _top_n(unit.drop("app_id"), AppMatrix(unit), n, block, SIMILAR_SCORES)
    return found.select(F.col("player_idx").alias("app_id"), "rank", F.col("app_id").alias("similar_app_id"), F.col("score").alias("similarity"))


# ---------------------------------------------------------------------------
# Persistence


_MODEL_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("saved_at", T.TimestampType()),
])


class FactorModel:
    """Player and app factor tables plus the scaler's per-app statistics.

    ``save`` writes all three under one path as a new version and records it
    in an append-only log; ``load`` reads the latest version. Saving again
    replaces what ``load`` returns without deleting earlier versions. With
    ``als_model``, a fitted ``ALSModel``, saving also writes it in Spark ML's own format.
    """

    def __init__(self, player_factors: DataFrame, app_factors: DataFrame, stats: DataFrame | None = None,
                 rank: int | None = None, als_model=None):
        self.player_factors = player_factors.select(F.col("player_idx").cast("int").alias("player_idx"), "features")
        self.app_factors = app_factors.select(F.col("app_id").cast("int").alias("app_id"), "features")
        self.stats = stats
        self.rank = rank
        self.als_model = als_model

    def save(self, path: str) -> str:
        spark = self.player_factors.sparkSession
        log_path = f"{path.rstrip('/')}/_versions"
        try:
            seq = spark.read.schema(_MODEL_LOG).parquet(log_path).agg(F.max("seq")).first()[0]
            seq = 0 if seq is None else seq + 1
        except AnalysisException:  # first save: no log yet
            seq = 0
        folder = f"{path.rstrip('/')}/v{seq:08d}-{uuid.uuid4().hex[:12]}"
        self.player_factors.write.mode("errorifexists").parquet(f"{folder}/player_factors")
        self.app_factors.write.mode("errorifexists").parquet(f"{folder}/app_factors")
        if self.stats is not None:
            self.stats.write.mode("errorifexists").parquet(f"{folder}/item_stats")
        if self.als_model is not None:
            self.als_model.write().save(f"{folder}/als")
            # Players and apps that the fit left out, with their zero vectors.
            for name, vectors, fitted in (("userFactors", self.player_factors.withColumnRenamed("player_idx", "id"), self.als_model.userFactors),
                                          ("itemFactors", self.app_factors.withColumnRenamed("app_id", "id"), self.als_model.itemFactors)):
                vectors.join(fitted.select("id"), "id", "left_anti").write.mode("append").parquet(f"{folder}/als/{name}")
        row = (seq, folder, self.rank, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        spark.createDataFrame([row], _MODEL_LOG).coalesce(1).write.mode("append").parquet(log_path)
        return folder

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        log = spark.read.schema(_MODEL_LOG).parquet(f"{path.rstrip('/')}/_versions")
        latest = log.orderBy(F.desc("seq")).first()
        folder = latest["folder"]
        players = spark.read.parquet(f"{folder}/player_factors")
        apps = spark.read.parquet(f"{folder}/app_factors")
        try:
            stats = spark.read.parquet(f"{folder}/item_stats")
        except AnalysisException:  # saved without scaler statistics
            stats = None
        return cls(players, apps, stats, latest["rank"])

    @staticmethod
    def load_als(spark: SparkSession, path: str):
        """The latest saved version's ``ALSModel`` (present when the model came from a fit)."""
        from pyspark.ml.recommendation import ALSModel

        log = spark.read.schema(_MODEL_LOG).parquet(f"{path.rstrip('/')}/_versions")
        return ALSModel.load(f"{log.orderBy(F.desc('seq')).first()['folder']}/als")

    def score(self, pairs: DataFrame) -> DataFrame:
        return score_pairs(pairs, self.player_factors, self.app_factors)

    def recommend(self, n: int = 100, players: DataFrame | None = None) -> DataFrame:
        pf = self.player_factors
        if players is not None:
            pf = pf.join(players.select("player_idx").distinct(), "player_idx", "left_semi")
        return top_n_per_user(pf, self.app_factors, n)


# ---------------------------------------------------------------------------
# One implicit-ALS half step


HALF_STEP_SCHEMA = T.StructType([
    T.StructField("player_idx", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])


def gram_matrix(app_factors: DataFrame) -> np.ndarray:
    """Y'Y over every app vector, summed per task and then across tasks.

    Only rank x rank partial sums leave the tasks; the result is rank^2 values.
    """
    parts = app_factors.select("features").mapInPandas(kernels.partial_gram, "gram array<double>")
    summed = parts.select(F.posexplode("gram").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).collect()
    if not summed:
        return np.zeros((0, 0))
    size = int(round(math.sqrt(len(summed))))
    out = np.zeros(size * size)
    for r in summed:
        out[r["i"]] = r["v"]
    return out.reshape(size, size)


def als_user_half_step(ratings: DataFrame, app_factors: DataFrame, alpha: float = 1.0,
                       reg_param: float = 0.1) -> DataFrame:
    """Solve each player's vector exactly against fixed app vectors Y.

    For each player with ratings z on apps in Y, x solves
    (Y'Y + sum alpha*|z|*y*y' + reg_param*p*I) x = sum_{z>0} (1 + alpha*|z|)*y,
    where p counts ratings above 0; a player with p = 0 gets the zero vector.
    This is the player half of an implicit-ALS iteration, and it folds in
    players a stored model lacks. Each player's group holds at most one row
    per app, so it is bounded by the catalog.
    """
    spark = ratings.sparkSession
    yty = gram_matrix(app_factors)
    shared = spark.sparkContext.broadcast(yty)
    rated = ratings.select("player_idx", "app_id", "rating").join(
        app_factors.select("app_id", "features"), "app_id", "inner"
    )

    solve_batches = kernels.solve_sorted_batches

    def solve(batches):
        return solve_batches(batches, shared.value, alpha, reg_param)

    # Rows of one player meet in one partition, sorted, so each batch solves
    # many players at once; a player's rows are bounded by the catalog.
    grouped = rated.repartition("player_idx").sortWithinPartitions("player_idx")
    return grouped.mapInPandas(solve, HALF_STEP_SCHEMA)
