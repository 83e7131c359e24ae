"""Deduplication and upsert detection for tables with one current row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.keys import place_bucket
from tallyard.operators.aggregates import greatest_by
from tallyard.operators.lookups import lookup_join

# Target rows per partition, sized so that a task can sort them in memory.
ROWS_PER_SLICE = 600_000

# Maximum number of keys to broadcast as 8-byte hashes.
MAX_BROADCAST_KEYS = 1_000_000


def compute_partition_count(
    batch_df: DataFrame, n_buckets: int, n_rows: int | None = None
) -> int:
    """Return the partition count for `deduplicate_by_location`, a positive multiple of `n_buckets`.

    Counts the batch unless `n_rows` is given.
    """
    n_rows = batch_df.count() if n_rows is None else n_rows
    return n_buckets * (n_rows // (n_buckets * ROWS_PER_SLICE) + 1)


def deduplicate_by_location(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str], n_partitions: int
) -> DataFrame:
    """Keep the highest-precedence row per key, with one task per partition of a location bucket.

    Each key must belong to one location. Nearly all keys in a batch are distinct, so map-side
    aggregation would not shrink the shuffle, and would sort and spill every row an extra time.
    """
    partitioned_df = rows.withColumn(
        "slice", place_bucket(n_partitions)
    ).repartitionById(n_partitions, "slice")
    return greatest_by(partitioned_df, [*keys, "slice"], precedence).drop("slice")


def find_upserts(
    incoming_df: DataFrame,
    current_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Return incoming rows that have a new key or higher `precedence` than the current row.

    Expects one incoming row per key. The added `held` column is a struct of the current row's
    `precedence` columns, or null for a new key.
    """
    if not current_df.isEmpty() and incoming_df.count() <= MAX_BROADCAST_KEYS:
        current_df = _join_on_key_hash(current_df, incoming_df, keys, "semi")
    current_versions_df = current_df.select(*keys, F.struct(*precedence).alias("held"))
    joined_df = lookup_join(incoming_df, current_versions_df, keys)
    return joined_df.filter(F.isnull("held") | (F.struct(*precedence) > F.col("held")))


def filter_unchanged_rows(
    current_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the current rows whose key is not in `changes_df`.

    For small change sets, full keys are compared only for rows matching a changed key's hash.
    """
    if changes_df.count() > MAX_BROADCAST_KEYS:
        return lookup_join(current_df, changes_df, keys, "anti")
    collisions_df = lookup_join(
        _join_on_key_hash(current_df, changes_df, keys, "semi"),
        changes_df,
        keys,
        "anti",
    )
    return _join_on_key_hash(current_df, changes_df, keys, "anti").unionByName(
        collisions_df
    )


def _join_on_key_hash(
    rows: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi or anti join against broadcast key hashes, filtering `rows` during the scan."""
    hashes_df = F.broadcast(small_df.select(F.xxhash64(*keys).alias("wanted_hash")))
    return rows.join(hashes_df, F.xxhash64(*keys) == F.col("wanted_hash"), how)
