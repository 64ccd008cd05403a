"""Column expressions shared by the operators."""

from playrank.functions.ids import (
    PLAYER_ID_OFFSET,
    INT32_MIN,
    INT32_MAX,
    player_idx_or_null,
    restore_player_id,
    parse_player_ref,
)
from playrank.functions.hashing import seeded_hash, HALF_OPEN_75
from playrank.functions.vectors import dot, is_zero_vector
from playrank.functions.times import utc_day
from playrank.functions.json import is_json_object

__all__ = [
    "PLAYER_ID_OFFSET",
    "INT32_MIN",
    "INT32_MAX",
    "player_idx_or_null",
    "restore_player_id",
    "parse_player_ref",
    "seeded_hash",
    "HALF_OPEN_75",
    "dot",
    "is_zero_vector",
    "utc_day",
    "is_json_object",
]
