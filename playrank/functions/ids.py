"""Player id arithmetic.

Player ids are 17-digit longs; ALS needs 32-bit ints, so the model id is the
player id minus the smallest id of the platform. All arithmetic stays in
64-bit integers: a 17-digit id does not survive a trip through a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest player id of the platform; the model id of a player is
# player_id - PLAYER_ID_OFFSET.
PLAYER_ID_OFFSET = 76561197960265729

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def player_idx_or_null(player_id: Column) -> Column:
    """32-bit model id of a player, or NULL when it does not fit an int."""
    diff = F.try_subtract(player_id.cast("bigint"), F.lit(PLAYER_ID_OFFSET))
    fits = diff.between(F.lit(INT32_MIN), F.lit(INT32_MAX))
    return F.when(fits, diff.cast("int"))


def restore_player_id(player_idx: Column) -> Column:
    """Inverse of :func:`player_idx_or_null`; NULL stays NULL."""
    return player_idx.cast("bigint") + F.lit(PLAYER_ID_OFFSET)


def parse_player_ref(ref: Column) -> Column:
    """Parse a typed player id into a long, or NULL when malformed.

    Leading and trailing ASCII white space (space, tab, CR, LF) is ignored.
    What remains must be one or more ASCII digits (no sign, no inner space,
    no full-width digits) whose value fits a signed 64-bit integer.
    """
    trimmed = F.regexp_replace(ref, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")
    digits_only = trimmed.rlike(r"\A[0-9]+\z")
    return F.when(digits_only, trimmed.try_cast("bigint"))
