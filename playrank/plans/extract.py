"""Extracts to delimited text and back.

The engaged-playtime extract keeps snapshot rows with at least 5 lifetime
minutes, lands them as tab-separated text with a header line and reads them
back under an explicit schema, so 17-digit player ids never pass through
type inference or floating point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playrank.operators.prepare import MIN_ENGAGED_MINUTES, engaged

ENGAGED_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("playtime_forever", T.IntegerType()),
])

INTERACTIONS_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("player_idx", T.IntegerType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("playtime_forever", T.IntegerType()),
])


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a folder of tab-separated text with one header line per file; fails if ``path`` exists."""
    df.write.mode("errorifexists").option("sep", "\t").option("header", True).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated text with a header under an explicit schema (no inference)."""
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def engaged_extract(owned_games: DataFrame, min_minutes: int = MIN_ENGAGED_MINUTES) -> DataFrame:
    """Snapshot rows with at least ``min_minutes``; repeats stay repeated, nothing is ordered."""
    return engaged(owned_games, min_minutes).select("player_id", "app_id", "playtime_forever")


def extract_engaged_playtime(spark: SparkSession, owned_games: DataFrame, out_path: str) -> DataFrame:
    """Land the engaged extract as tab-separated text at ``out_path``; return it read back."""
    write_tsv(engaged_extract(owned_games), out_path)
    return read_tsv(spark, out_path, ENGAGED_SCHEMA)


def tsv_roundtrip(spark: SparkSession, interactions: DataFrame, out_path: str) -> DataFrame:
    """Write interactions as tab-separated text and read them back under their schema."""
    write_tsv(interactions.select(*[f.name for f in INTERACTIONS_SCHEMA.fields]), out_path)
    return read_tsv(spark, out_path, INTERACTIONS_SCHEMA)
