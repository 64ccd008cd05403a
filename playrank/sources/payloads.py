"""Parsers for stored JSON responses: owned-games lists, store pages and charts.

Responses arrive as a table with a ``body`` string column. Bodies can be NULL,
truncated, private (``{"response":{}}``) or carry repeated and NULL entries.
A body counts as parsed only when the whole text is a JSON object
(``json_object_keys`` is not NULL); ``from_json`` alone would return partial
results for a truncated body.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playrank.functions import is_json_object

LIBRARY_BODY = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("games", T.ArrayType(T.StructType([
            T.StructField("appid", T.IntegerType()),
            T.StructField("playtime_forever", T.IntegerType()),
        ]))),
    ])),
])

STORE_ENTRY = T.StructType([
    T.StructField("success", T.BooleanType()),
    T.StructField("data", T.StructType([
        T.StructField("store_appid", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("header_image", T.StringType()),
    ])),
])

STORE_BODY = T.MapType(T.StringType(), STORE_ENTRY)


def library_games(payloads: DataFrame) -> DataFrame:
    """Add ``parsed`` (body is a JSON object), ``usable`` (its response is an object) and ``games``."""
    response_is_object = F.json_object_keys(F.get_json_object("body", "$.response")).isNotNull()
    parsed = is_json_object(F.col("body"))
    return payloads.withColumns({
        "parsed": parsed,
        "usable": parsed & F.coalesce(response_is_object, F.lit(False)),
        "games": F.from_json("body", LIBRARY_BODY)["response"]["games"],
    })


def library_from_json(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten every stored owned-games response into player-game rows.

    Returns ``(rows, bad_fetches)``. ``rows`` has one row per fetch and
    distinct non-NULL appid: ``fetch_id, player_id, fetched_at, app_id,
    playtime_forever`` (the largest when an appid repeats). Responses without
    games give no rows and no error. ``bad_fetches`` counts NULL or
    unparseable bodies in one row (``bad_fetches``).
    """
    parsed = library_games(payloads)
    game = F.explode("games").alias("game")
    rows = (
        parsed.where("parsed")
        .select("fetch_id", "player_id", "fetched_at", game)
        .where(F.col("game.appid").isNotNull())
        .groupBy("fetch_id", "player_id", "fetched_at", F.col("game.appid").alias("app_id"))
        .agg(F.max("game.playtime_forever").alias("playtime_forever"))
    )
    bad = parsed.agg(F.count(F.when(~F.col("parsed"), 1)).alias("bad_fetches"))
    return rows, bad


def catalog_from_json(app_details: DataFrame) -> DataFrame:
    """One row per fetch and top-level key of each store-page body that parses.

    ``app_id`` is the key read as an integer (not the requested id),
    ``available`` is true only when success is true, and store id, name and
    image come from ``data``. Absent fields are NULL; extra fields are ignored.
    """
    entries = (
        app_details.where(is_json_object(F.col("body")))
        .select("fetch_id", F.explode(F.from_json("body", STORE_BODY)).alias("key", "entry"))
    )
    return entries.select(
        "fetch_id",
        F.col("key").try_cast("int").alias("app_id"),
        F.coalesce(F.col("entry.success") == F.lit(True), F.lit(False)).alias("available"),
        F.col("entry.data.store_appid").alias("store_id"),
        F.col("entry.data.name").alias("name"),
        F.col("entry.data.header_image").alias("image_url"),
    )


def store_entry_for_requested_app(app_details: DataFrame) -> DataFrame:
    """Each fetch with the entry keyed by its own ``app_id`` and whether the fetch is valid.

    A fetch is valid when its body is a JSON object holding the requested app
    id as decimal text, whose value has a boolean ``success``.
    """
    entry = F.element_at(F.from_json("body", STORE_BODY), F.col("app_id").cast("string"))
    return app_details.withColumn("entry", F.when(is_json_object(F.col("body")), entry)).withColumn(
        "valid", F.coalesce(F.col("entry.success").isNotNull(), F.lit(False))
    )


def chart_keys(chart_snapshots: DataFrame) -> DataFrame:
    """Snapshots with ``keys``: the body's top-level keys in text order (NULL when not an object)."""
    return chart_snapshots.withColumn("keys", F.when(is_json_object(F.col("body")), F.json_object_keys("body")))


def chart_from_json(chart_snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Ranked app ids of the latest non-empty stored chart: ``position, app_id, snapshot_id``.

    The chart's ranking is the key order of its JSON object; values are not
    read. The latest snapshot (greatest fetched_at, then snapshot_id) whose
    body is a non-empty object is chosen; positions above ``n`` are cut.
    Chart tables hold one small row per fetch, so choosing the latest is a
    global aggregate of one struct.
    """
    keyed = chart_keys(chart_snapshots).where(F.size("keys") > 0)
    latest = keyed.agg(F.max_by(F.struct("snapshot_id", "keys"), F.struct("fetched_at", "snapshot_id")).alias("w"))
    return (
        latest.where(F.col("w").isNotNull())
        .select("w.snapshot_id", F.posexplode("w.keys").alias("pos", "key"))
        .select(
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("key").try_cast("int").alias("app_id"),
            "snapshot_id",
        )
        .where(F.col("position") <= F.lit(n))
    )
