"""Current catalog and current libraries from stored responses.

Both keep the latest usable response per key. Choosing it is a grouped
``max_by`` over an ordering struct, which is reduced before the shuffle, so a
player or app fetched very many times does not land in one task as many rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playrank.functions import is_json_object
from playrank.sources.payloads import library_games, store_entry_for_requested_app

# Store links are this prefix followed by the store's own app id.
DEFAULT_LINK_PREFIX = "https://store.example.invalid/app/"

CATALOG_COLUMNS = ["app_id", "available", "store_id", "name", "image_url", "fetched_at"]

CATALOG_SCHEMA = T.StructType([
    T.StructField("app_id", T.IntegerType()),
    T.StructField("available", T.BooleanType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("fetch_id", T.LongType()),
])


def catalog_refresh(app_details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One current catalog row per app, with the fetch it comes from; returns ``(catalog, quarantine)``.

    For each app the valid fetch with the greatest fetched_at (then fetch_id)
    wins. ``available`` is the winner's success flag; store id, name and
    image are NULL when the app is unavailable. Names are kept exactly as
    stored. The quarantine holds fetches with NULL or unparseable bodies.
    """
    checked = store_entry_for_requested_app(app_details)
    order = F.struct("fetched_at", "fetch_id")
    winners = (
        checked.where("valid")
        .groupBy("app_id")
        .agg(F.max_by(F.struct("entry", "fetched_at", "fetch_id"), order).alias("w"))
    )
    available = F.col("w.entry.success")
    catalog = winners.select(
        "app_id",
        available.alias("available"),
        F.when(available, F.col("w.entry.data.store_appid")).alias("store_id"),
        F.when(available, F.col("w.entry.data.name")).alias("name"),
        F.when(available, F.col("w.entry.data.header_image")).alias("image_url"),
        "w.fetched_at",
        "w.fetch_id",
    )
    quarantine = checked.where(~is_json_object(F.col("body"))).select(
        "fetch_id", "app_id", "fetched_at", "body", F.lit("unparseable_body").alias("reason")
    )
    return catalog, quarantine


def latest_catalog_rows(rows: DataFrame) -> DataFrame:
    """Merge rule of the catalog table: per app the row with the greatest fetched_at, then fetch_id."""
    names = CATALOG_SCHEMA.fieldNames()
    return (
        rows.groupBy("app_id")
        .agg(F.max_by(F.struct(*[c for c in names if c != "app_id"]), F.struct("fetched_at", "fetch_id")).alias("w"))
        .select("app_id", "w.*")
        .select(*names)
    )


def listed_apps(catalog: DataFrame) -> DataFrame:
    """Catalog rows of apps the store currently lists."""
    return catalog.where(F.col("available"))


def item_cards(catalog: DataFrame, link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """Display card of every listed app: ``app_id, name, image_url, link``.

    The link uses the store's own id, which can differ from the app id.
    """
    link = F.when(F.col("store_id").isNotNull(), F.concat(F.lit(link_prefix), F.col("store_id").cast("string")))
    return listed_apps(catalog).select("app_id", "name", "image_url", link.alias("link"))


def usable_responses(payloads: DataFrame) -> DataFrame:
    """Usable responses with their distinct app ids: ``player_id, fetched_at, fetch_id, app_ids``.

    A response is usable when its body parses and its ``response`` is an object. A private profile has no games.
    """
    games = library_games(payloads).where("usable")
    app_ids = F.array_distinct(
        F.filter(F.transform(F.coalesce(F.col("games"), F.array()), lambda g: g["appid"]), lambda a: a.isNotNull())
    )
    return games.select("player_id", "fetched_at", "fetch_id", app_ids.alias("app_ids"))


def newest_usable(payloads: DataFrame) -> DataFrame:
    """Per player, the newest usable response: the greatest fetched_at, then fetch_id, wins, also without games."""
    return newest_of(usable_responses(payloads))


def newest_of(heads: DataFrame) -> DataFrame:
    """Keep the newest row per player among ``player_id, fetched_at, fetch_id, app_ids`` rows."""
    order = F.struct("fetched_at", "fetch_id")
    return (
        heads.groupBy("player_id")
        .agg(F.max_by(F.struct("fetched_at", "fetch_id", "app_ids"), order).alias("w"))
        .select("player_id", "w.fetched_at", "w.fetch_id", "w.app_ids")
    )


def library_rows(heads: DataFrame) -> DataFrame:
    """Library rows ``player_id, app_id, fetch_id`` from per-player newest responses."""
    return heads.select("player_id", F.explode("app_ids").alias("app_id"), "fetch_id")


def library_refresh(payloads: DataFrame) -> DataFrame:
    """Each player's current library: ``player_id, app_id, fetch_id``.

    The usable response (body parses and its ``response`` is an object) with
    the greatest fetched_at, then fetch_id, wins; NULL or broken bodies are
    skipped, so an earlier usable response can win. A winner without games
    (a private profile) means an empty library. Choosing the winner is a
    grouped ``max_by``, reduced per task before the shuffle, so a player
    fetched very many times does not reach one task as many rows.
    """
    return library_rows(newest_usable(payloads))


def owned_pairs(library: DataFrame, snapshot_library: DataFrame) -> DataFrame:
    """Owned (player_id, app_id): the current library together with every snapshot pair.

    A pair can appear twice; ownership is only ever used in semi and anti
    joins, where repeats change nothing, so no extra shuffle is spent on
    removing them.
    """
    return library.select("player_id", "app_id").unionByName(snapshot_library.select("player_id", "app_id"))
