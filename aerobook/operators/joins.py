"""Join helpers whose broadcast decisions rest on a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast explicitly. Fixed fleet
# tables (types, seat ranges) stay far below it; anything larger is left to
# the adaptive planner, which measures the side at run time and otherwise
# uses a shuffled join.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when ``df`` has at most ``limit`` rows.

    The check reads at most ``limit + 1`` rows, so it stays cheap on a large
    side. Above the limit the frame is returned unhinted and the planner
    picks a shuffled join.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


# Rows a single key may hold before its rows are joined apart from the rest.
HOT_KEY_ROWS = 1_000_000
# Most hot keys split out; the dimension rows of these keys are broadcast.
MAX_HOT_KEYS = 1_000


def hot_keys(big: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS, limit: int = MAX_HOT_KEYS) -> list:
    """Keys holding more than ``hot_rows`` rows of ``big``, most frequent first.

    The count combines map-side, so it shuffles one row per key and task.
    At most ``limit`` keys are returned, so the list the driver receives is
    bounded.
    """
    counts = big.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > hot_rows)
    return [r[0] for r in counts.orderBy(F.desc("count")).limit(limit).collect()]


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                            hot_rows: int = HOT_KEY_ROWS, limit: int = MAX_HOT_KEYS,
                            counted: DataFrame | None = None) -> DataFrame:
    """Join ``big`` to ``small`` (one row per key) on ``key``, joining hot keys apart.

    Rows of keys that hold more than ``hot_rows`` rows of ``big`` are joined
    against a broadcast of just those keys' rows of ``small`` (at most
    ``limit`` rows), so they are never shuffled into one task; all other rows
    take the ordinary join. ``how`` is ``inner`` or ``left``. ``counted`` is a
    plain table that ``big`` comes from: keys are counted there, so the work behind
    ``big`` is done once.
    """
    hot = hot_keys(big if counted is None else counted, key, hot_rows, limit)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.where(is_hot).join(F.broadcast(small.where(is_hot)), key, how)
    cold_part = big.where(~is_hot | F.col(key).isNull()).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
