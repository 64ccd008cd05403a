"""Reproducible splits by seeded hashes of the row key.

A row's side depends only on its own (player_idx, app_id), the salt and the
seed, never on partitioning, row order or other rows. No shuffle is needed:
each split is a projection.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions import seeded_hash, HALF_OPEN_75

DEFAULT_SEED = 42
N_SHARDS = 3


def holdout_split(interactions: DataFrame, seed: int = DEFAULT_SEED, salt: str = "holdout",
                  method: str = "hash") -> DataFrame:
    """75/25 holdout: ``player_idx, app_id, playtime_forever, is_train``.

    ``method="hash"`` (the default) decides each row by a seeded hash of its
    key. ``method="random"`` uses ``randomSplit``; its rows change when the
    input's partitioning changes, so it suits one-off runs only.
    """
    if method == "random":
        train, test = interactions.randomSplit([0.75, 0.25], seed=seed)
        cols = ["player_idx", "app_id", "playtime_forever"]
        return train.select(*cols, F.lit(True).alias("is_train")).unionByName(
            test.select(*cols, F.lit(False).alias("is_train"))
        )
    h = seeded_hash(salt, seed, "player_idx", "app_id")
    return interactions.select(
        "player_idx", "app_id", "playtime_forever", (h < F.lit(HALF_OPEN_75)).alias("is_train")
    )


def sharded_folds(
    train_side: DataFrame, n_shards: int = N_SHARDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split rows into ``n_shards`` disjoint shards and each shard 75/25.

    A model for shard f trains on rows with that fold and ``is_train`` and is
    validated on the shard's other rows, so each model sees about a quarter
    of its input. The shard and the inner split use different salts, so they
    are independent.
    """
    fold = F.pmod(seeded_hash("fold", seed, "player_idx", "app_id"), F.lit(n_shards)).cast("int")
    inner = seeded_hash("inner", seed, "player_idx", "app_id") < F.lit(HALF_OPEN_75)
    return train_side.select(
        "player_idx", "app_id", "playtime_forever", fold.alias("fold"), inner.alias("is_train")
    )


def kfold_assignment(train_side: DataFrame, k: int = N_SHARDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """True k-fold layout: adds ``fold`` in [0, k); fold f is validated once, trained on the rest."""
    fold = F.pmod(seeded_hash("kfold", seed, "player_idx", "app_id"), F.lit(k)).cast("int")
    return train_side.withColumn("fold", fold)
