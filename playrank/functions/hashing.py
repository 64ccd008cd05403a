"""Seeded, partitioning-independent row hashes used for splits and folds.

``randomSplit`` assigns different rows for the same seed when the input is
partitioned differently, so splits here hash the row key instead. The hash of
a row is the integer value of the first 8 hex digits of
``md5('<salt>|<seed>|<player_idx>|<app_id>')``, a number in [0, 2^32).
Each split level uses its own salt so that levels are independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0.75 * 2^32: rows hashing below it go to the 75% side.
HALF_OPEN_75 = 3221225472


def seeded_hash(salt: str, seed: int, *key_cols: Column | str) -> Column:
    text = F.concat_ws("|", F.lit(salt), F.lit(str(seed)), *[F.col(c) if isinstance(c, str) else c for c in key_cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
