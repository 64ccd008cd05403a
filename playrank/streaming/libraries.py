"""Streaming upsert of players' current libraries from owned-games responses.

Each micro-batch writes, per player, its newest usable response to its own
partition; a player's library is the newest response across batches, so a newer
response replaces the whole library and games missing from it are gone. NULL
or broken bodies change nothing. The final library equals the batch refresh over
all responses.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.operators import catalog as cat
from playrank.sources.stored import read_stored, replace_partitions
from playrank.streaming.runner import run_available

HEADS_SCHEMA = "player_id long, fetched_at timestamp, fetch_id long, app_ids array<int>"


def library_stream_upsert(stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Apply the response stream to the stored libraries; return the library rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(cat.newest_usable(batch).withColumn("batch", F.lit(batch_id)), table_path, "batch")

    run_available(stream.writeStream.foreachBatch(write), checkpoint)
    return cat.library_rows(cat.newest_of(read_stored(stream.sparkSession, table_path, HEADS_SCHEMA)))
