"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join helper will broadcast after counting it.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark `small` for broadcast only when it proves to hold at most `max_rows` rows.

    The count reads at most `max_rows + 1` rows. Above the bound the frame is
    returned unchanged, so Spark plans a shuffle join (with adaptive skew
    splitting) instead. Pass a frozen or cheap-to-recompute frame: the count
    and the join each evaluate it.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
