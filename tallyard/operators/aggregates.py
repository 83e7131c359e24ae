"""Grouped sums, percentage shares and per-key deduplication.

All of these use map-side partial aggregation, so a skewed key reaches its reducer as one row per
input partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyard.functions.percentages import percent


def sum_by(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = ("measure_count",)
) -> DataFrame:
    """Sum the measures per key, keeping their column names. An all-null group sums to null."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in measures)
    )


def with_share(
    aggregated_df: DataFrame,
    within: Sequence[str],
    decimals: int | None = None,
    measure: str = "measure_count",
) -> DataFrame:
    """Add `share_pct`, each row's percentage of its group's total.

    Each window partition runs in one task, so pass pre-aggregated rows, such as one per category.
    """
    total_expr = f"sum({measure}) OVER (PARTITION BY {', '.join(within)})"
    return aggregated_df.withColumn("share_pct", percent(measure, total_expr, decimals))


def first_by(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the smallest `order` per key. `order` must be unique within each key."""
    value_columns = [name for name in df.columns if name not in keys]
    agg_exprs = (F.expr(f"min_by({name}, {order}) AS {name}") for name in value_columns)
    return group_by_hashed_keys(df, keys).agg(*agg_exprs).select(*keys, *value_columns)


def greatest_by(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of `value_columns` per key, with nulls sorting lowest."""
    max_struct = F.max(F.struct(*value_columns)).alias("greatest")
    return group_by_hashed_keys(df, keys).agg(max_struct).select(*keys, "greatest.*")


def group_by_hashed_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group rows for string, struct or array aggregates, where Spark uses sort-based aggregation.

    Prepending a hash of the keys, `key_hash`, lets the sort compare one number instead of many key
    columns. The groups are unchanged.
    """
    return df.groupBy(F.xxhash64(*keys).alias("key_hash"), *keys)
