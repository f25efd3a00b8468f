"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count we broadcast without asking Spark's own estimate.
BROADCAST_MAX_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` when it has at most ``max_rows`` rows,
    otherwise ``df`` unchanged so that the planner shuffles it.

    The count is an action, so call this only on lookup tables (word files,
    category lists, query tokens) whose size is not known in advance.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
