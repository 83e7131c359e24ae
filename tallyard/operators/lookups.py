"""Skew-tolerant joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Maximum row count for broadcasting a derived table.
MAX_FEW_ROWS = 50_000

_KEY = "_lookup_key"


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup_df` to `rows` with a null-safe join that lets Spark split skewed keys.

    Spark broadcasts `lookup_df` if its measured size is small. Otherwise adaptive query execution
    splits skewed partitions across tasks, but only if both sides come directly from a shuffle
    and no downstream step relies on the join's partitioning. Using a temporary join key
    guarantees both conditions.
    """
    join_key = F.struct(*keys)
    keyed_lookup_df = lookup_df.withColumn(_KEY, join_key).drop(*keys)
    return rows.withColumn(_KEY, join_key).join(keyed_lookup_df, _KEY, how).drop(_KEY)


def few_rows(df: DataFrame, limit: int) -> list[Row]:
    """Collect a small DataFrame, raising `ValueError` if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} values of {', '.join(df.columns)}.")
    return rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_FEW_ROWS` rows; otherwise return it unchanged.

    Spark estimates an aggregate of a large table to be large, and only learns its actual size
    after shuffling the other side of the join. Counting the rows first avoids that shuffle.
    """
    is_small = df.limit(MAX_FEW_ROWS + 1).count() <= MAX_FEW_ROWS
    return F.broadcast(df) if is_small else df
