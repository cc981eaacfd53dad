"""Small planning helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast to the fact side.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; beyond the bound the plain
    DataFrame is returned and Spark falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def sum_or_zero(c) -> F.Column:
    """Sum that is 0, not null, for a group of nulls."""
    return F.coalesce(F.sum(c), F.lit(0.0))
