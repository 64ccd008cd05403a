"""Exact nearest vectors by inner product, with a search over two trees at once.

Queries and candidates are dealt out in blocks of bounded size, and every pair
of blocks is one group. In a group both sides get a cover tree: a node has a
centre and a radius around all vectors below it, and its children halve the
radius. Two nodes are followed together, and dropped as soon as their radii
show that no candidate below one can enter the results of any query below the other.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors of one side in a group.
BLOCK = 8192
#: Vectors below which a node isn't split.
LEAF = 48
#: Children that a node has at most; a vector that none covers at half the radius goes to the nearest.
CHILDREN = 32
#: A node stays whole if its children would have more than this share of its radius.
SHRINK = 0.9


class Node:
    """A node of a cover tree: ``rows`` lie within ``radius`` of ``centre``."""

    __slots__ = ("centre", "norm", "radius", "rows", "children", "worst")

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, centre: int):
        self.centre = vectors[centre]
        self.norm = math.sqrt(self.centre @ self.centre)
        away = np.sqrt(((vectors[rows] - self.centre) ** 2).sum(axis=1))
        self.radius, self.rows, self.children, self.worst = float(away.max()), rows, [], -math.inf
        if len(rows) <= LEAF or self.radius == 0:
            return
        # The centre covers what it can at half the radius; then the farthest vector that is left becomes a centre.
        nearest, owner, centres = away, np.zeros(len(rows), int), [centre]
        while nearest.max() > self.radius / 2 and len(centres) < CHILDREN:
            new = int(nearest.argmax())
            away = np.sqrt(((vectors[rows] - vectors[rows[new]]) ** 2).sum(axis=1))
            closer = away < nearest
            owner[closer], nearest = len(centres), np.minimum(nearest, away)
            centres.append(int(rows[new]))
        if nearest.max() < self.radius * SHRINK:  # else these vectors lie too evenly for any cover to part them
            self.children = [Node(vectors, rows[owner == k], c) for k, c in enumerate(centres)]


def _merge(best, best_ids, rows, score, ids):
    """Put the scores of more candidates (ids ascending) into the results of ``rows``."""
    k = best.shape[1]
    score = np.concatenate([best[rows], score], axis=1)
    least = np.partition(score, -k, axis=1)[:, -k]
    at, column = np.nonzero((score >= least[:, None]) & (score > -np.inf))
    value = score[at, column]
    name = np.where(column < k, best_ids[rows[at], np.minimum(column, k - 1)], ids[np.maximum(column - k, 0)])
    order = np.lexsort((name, -value, at))
    at, value, name = at[order], value[order], name[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    first = place < k
    best[rows[at[first]], place[first]], best_ids[rows[at[first]], place[first]] = value[first], name[first]


def dual_search(query_ids, queries, ids, vectors, k: int):
    """Ids and scores of the ``k`` best vectors for each query, its own id left out; equal scores go to the smaller id.

    ``ids`` ascend. Free places hold score -inf.
    """
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    if not len(queries) or not len(vectors):
        return best_ids, best
    stack = [(math.inf, Node(queries, np.arange(len(queries)), 0), Node(vectors, np.arange(len(vectors)), 0))]
    while stack:
        bound, q, c = stack.pop()
        q.worst = best[q.rows, -1].min()
        if bound < q.worst:
            continue
        if not q.children and not c.children:
            for s in range(0, len(c.rows), BLOCK):
                rows = np.sort(c.rows[s:s + BLOCK])
                score = queries[q.rows] @ vectors[rows].T
                score[query_ids[q.rows][:, None] == ids[rows][None, :]] = -np.inf
                _merge(best, best_ids, q.rows, score, ids[rows])
            continue
        split_query = q.children and (not c.children or q.radius * c.norm > c.radius * q.norm)
        pairs = [(x, c) for x in q.children] if split_query else [(q, x) for x in c.children]
        # No inner product of vectors within the radii is above this; a little more allows for rounding.
        pairs = [(float(x.centre @ y.centre) + x.norm * y.radius + y.norm * x.radius + x.radius * y.radius + 1e-6, x, y) for x, y in pairs]
        stack.extend(sorted(pairs, key=lambda p: p[0]))
    return best_ids, best


def top_products(vectors: DataFrame, is_query, k: int = 5, vector: str = "vector", key: str = "id", block: int = BLOCK) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` (a condition) selects.

    Columns ``query_id, rank`` (from 1)``, id, score``. A query's own id is no candidate; ties go to the
    smaller id; with fewer candidates there are fewer rows. Vectors take part if they have
    no null, NaN or infinite component; only vectors of equal length are compared. Ids are integers, and rows that share one
    are candidates of their own.
    """
    usable = F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("query")).where(usable & F.col("id").isNotNull())
    total = rows.agg(F.count("*"), F.count_if("query")).first()
    sides = [1 + (n or 0) // block for n in total]
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    candidates = rows.select("id", "vector", size, part(sides[0]).alias("c"), every(sides[1]).alias("q"))
    queries = rows.where("query").select("id", "vector", size, part(sides[1]).alias("q"), every(sides[0]).alias("c"))

    def search(left, right):
        def matrix(table):
            ids = table.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            return ids[order], table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]

        if not len(left) or not len(right):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        (query_ids, q), (ids, c) = matrix(left), matrix(right)
        found, score = dual_search(query_ids, q, ids, c, k)
        there = np.isfinite(score)
        return pa.table({"query_id": np.repeat(query_ids, k)[there.ravel()], "id": found[there], "score": score[there]})

    groups = ("size", "q", "c")
    found = queries.groupBy(*groups).cogroup(candidates.groupBy(*groups)).applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five embeddings with the highest integer inner product for every fiftieth one, against all others."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").where(usable).select("vec_id", steps.alias("steps"))
    found = top_products(rows, F.col("vec_id") % 50 == 0, 5, "steps", "vec_id")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
