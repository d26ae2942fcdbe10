"""Play counts and implicit-feedback confidence derived from listening events."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit

from playweave.functions.numbers import ColumnOrName, valid_duration

# An event without a count is one play, and one play of the typical duration has confidence 1.
DEFAULT_PLAY_COUNT = 1
TYPICAL_TRACK_SECONDS = 180.0


def normalize_play_count(play_count: ColumnOrName = "play_count") -> Column:
    """Fill null play counts with the default and clamp negative counts to zero."""
    return greatest(coalesce(play_count, lit(DEFAULT_PLAY_COUNT)), lit(0))


def listen_confidence(
    play_count: ColumnOrName = "play_count",
    listen_seconds: ColumnOrName = "total_listen_time",
) -> Column:
    """Weight the play count by listen time, using the typical duration if it is null or invalid."""
    duration = coalesce(valid_duration(listen_seconds), lit(TYPICAL_TRACK_SECONDS))
    return normalize_play_count(play_count) * duration / TYPICAL_TRACK_SECONDS
