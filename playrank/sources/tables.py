"""Explicit schemas and readers for the recommender's raw tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a folder.
Reading with an explicit schema avoids an inference pass and pins the types:
player ids stay 64-bit, app ids and minutes 32-bit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OWNED_GAMES = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("playtime_forever", T.IntegerType()),
    T.StructField("playtime_2weeks", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PLAY_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("minutes", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

LIBRARY_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

APP_DETAILS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CHART_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

RECOMMEND_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("player_ref", T.StringType()),
])

PLAYER_FACTORS = T.StructType([
    T.StructField("player_idx", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

APP_FACTORS = T.StructType([
    T.StructField("app_id", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "owned_games": OWNED_GAMES,
    "play_sessions": PLAY_SESSIONS,
    "library_payloads": LIBRARY_PAYLOADS,
    "app_details": APP_DETAILS,
    "chart_snapshots": CHART_SNAPSHOTS,
    "recommend_requests": RECOMMEND_REQUESTS,
    "player_factors": PLAYER_FACTORS,
    "app_factors": APP_FACTORS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` under its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the raw tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
