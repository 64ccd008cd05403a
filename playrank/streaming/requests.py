"""Answering recommendation requests that arrive as a stream.

The other inputs are static for a run: the catalog, cards, trending list and
``as_of`` are computed once when the job starts, and so are every player's
owned games and factor vector, written once partitioned by a hash bucket of
the player. Each micro-batch parses its requests, keeps the malformed and
out-of-range ones in a rejects table, and reads only the buckets of its own
players, so its work follows the number of requests, not the size of the
player tables. Rows are tagged with each request id, and a repeated
micro-batch replaces its own partition of the answers.
"""

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playrank.operators import catalog as cat
from playrank.operators import prepare, trending
from playrank.plans import feed
from playrank.functions import restore_player_id
from playrank.operators.factors import AppMatrix
from playrank.sources.stored import read_stored, replace_partitions
from playrank.session import work_folder
from playrank.streaming.runner import run_available

RESPONSE_SCHEMA = T.StructType([T.StructField("request_id", T.LongType())] + list(feed.FEED_SCHEMA.fields))

REJECT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("player_ref", T.StringType()),
    T.StructField("status", T.StringType()),
])


def request_stream_feed(stream: DataFrame, inp: feed.FeedInputs, root: str, checkpoint: str,
                        p: feed.FeedParams | None = None, n_buckets: int = 64) -> DataFrame:
    """Answer each valid request with its player's feed; return all answers so far."""
    spark = stream.sparkSession
    p = p or feed.FeedParams()
    if p.as_of is None:
        p = feed.FeedParams(**{**p.__dict__, "as_of": trending.latest_start(inp.play_sessions)})
    catalog, _ = cat.catalog_refresh(inp.app_details)
    catalog = catalog.persist()
    cards = cat.item_cards(catalog, p.link_prefix)
    trending_list = feed.trending_rows(inp, cards, p).collect()
    bucket = lambda c: F.pmod(F.xxhash64(c), F.lit(n_buckets)).cast("int")
    # What does not change during the run is laid out by player once.
    run = work_folder(spark, "request_inputs")
    all_owned = cat.owned_pairs(
        cat.library_refresh(inp.library_payloads), inp.owned_games.select("player_id", "app_id")
    ).distinct()
    all_owned.withColumn("bucket", bucket(F.col("player_id"))).write.partitionBy("bucket").parquet(f"{run}/owned")
    vectors = inp.player_factors.withColumn("player_id", restore_player_id(F.col("player_idx")))
    vectors.withColumn("bucket", bucket(F.col("player_id"))).write.partitionBy("bucket").parquet(f"{run}/player_factors")
    matrix = AppMatrix(inp.app_factors)

    def write(batch: DataFrame, batch_id: int) -> None:
        put = lambda rows, name: replace_partitions(rows.withColumn("batch", F.lit(batch_id).cast("long")), f"{root}/{name}", "batch")
        parsed = prepare.request_ids(batch).join(
            batch.select("request_id", "requested_at", "player_ref"), "request_id"
        ).persist()
        put(parsed.where(F.col("status") != "ok").select(*REJECT_SCHEMA.fieldNames()), "rejects")
        ok = parsed.where(F.col("status") == "ok").select("request_id", "player_id", "player_idx")
        players = ok.select("player_id", "player_idx").distinct()
        wanted = [r[0] for r in players.select(bucket(F.col("player_id"))).distinct().collect()]

        def of_players(name: str, schema: str) -> DataFrame:
            rows = read_stored(spark, f"{run}/{name}", f"{schema}, bucket int").where(F.col("bucket").isin(wanted)).drop("bucket")
            return rows.join(players.select("player_id"), "player_id", "left_semi")

        batch_inp = dataclasses.replace(inp, player_factors=of_players("player_factors", "player_id long, player_idx long, features array<float>"))
        rows = feed.feed_for_players(players, batch_inp, p, catalog, trending_list, of_players("owned", "player_id long, app_id int"), matrix)
        put(ok.select("request_id", "player_id").join(rows, "player_id").select(*RESPONSE_SCHEMA.fieldNames()), "answers")
        parsed.unpersist()

    run_available(stream.writeStream.foreachBatch(write), checkpoint)
    catalog.unpersist()
    return read_stored(spark, f"{root}/answers", RESPONSE_SCHEMA)
