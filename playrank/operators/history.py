"""When each player owned each game, from the stored library responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playrank.operators.as_of import latest_before
from playrank.operators.catalog import usable_responses
from playrank.session import work_folder
from playrank.sources.stored import rewritten


def library_history(payloads: DataFrame, slice_hours: int = 30 * 24) -> DataFrame:
    """Times of ownership: ``player_id, app_id, owned_from, owned_to``.

    A usable response is the player's whole library until their next one; of several at one time the greatest fetch id
    counts. ``owned_from`` is the first response of an unbroken run that lists the game, ``owned_to`` the first one
    after it that does not (NULL: still owned). Unusable responses neither start nor end a run.

    Each response is compared with the one before it, and only games that came or went are followed further, so the
    work after that grows with changes, not with the size of libraries. Time is cut into slices of
    ``slice_hours``, so a player fetched very many times does not meet in one task.
    """
    newest = F.max_by("app_ids", "fetch_id").alias("app_ids")
    counted = usable_responses(payloads).groupBy("player_id", "fetched_at").agg(newest)
    counted = rewritten(counted, work_folder(payloads.sparkSession, "library_history"))
    earlier = counted.select("player_id", F.col("fetched_at").alias("seen"), F.col("app_ids").alias("before"))
    just_before = F.col("fetched_at") - F.expr("INTERVAL 0.000001 SECOND")
    pairs = latest_before(counted.withColumn("until", just_before), earlier, "player_id", "until", "seen", "before", slice_hours)
    before = F.coalesce("before", F.array().cast("array<int>"))
    changes = F.concat(
        F.transform(F.array_except("app_ids", before), lambda a: F.struct(a.alias("app_id"), F.lit(True).alias("came"))),
        F.transform(F.array_except(before, "app_ids"), lambda a: F.struct(a.alias("app_id"), F.lit(False).alias("came"))))
    events = pairs.select("player_id", "fetched_at", F.inline(changes))
    # A game comes and goes by turns, so the change after its coming is its going.
    following = F.lead("fetched_at").over(Window.partitionBy("player_id", "app_id").orderBy("fetched_at"))
    return events.withColumn("owned_to", following).where("came").select(
        "player_id", "app_id", F.col("fetched_at").alias("owned_from"), "owned_to")
