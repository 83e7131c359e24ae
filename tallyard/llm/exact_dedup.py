"""Exact deduplication using salted aggregation, so no single task gets all duplicates of a text.

1. Each partition pre-aggregates its duplicates of a text into one row.
2. A few partitions share a salt, and their rows are merged by digest and salt.
3. The resulting candidates, one row per salt, are merged by digest.

Every step also groups by the full content, so the digest only affects partitioning and hash
collisions cannot cause false matches. The duplicates' ids are not shuffled in step 3; the retained
id is joined back to them afterwards.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.corpus import (
    ascii_lower,
    pack_row,
    unpack_row,
    sanitised_text,
    working_space,
)
from tallyard.storage.workspace import stage


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    partitions_per_salt: int = 8,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text) per row.

    Among rows with the same normalised text, the one with the largest id is retained; null ids rank
    last. Null text is treated as empty. Identical rows are all counted, and exactly one row per
    group is marked `kept`. Other columns are ignored, and empty input gives empty output.

    For any one text, a task holds the ids from at most `partitions_per_salt` input partitions.
    """
    normalised_df = docs.select(
        "doc_id",
        normalise(sanitised_text()).alias("content"),
        F.floor(F.spark_partition_id() / partitions_per_salt).alias("salt"),
    )
    with working_space(docs.sparkSession):
        salted_df = stage(
            _aggregate_salted_groups(normalised_df, digest), "salted-copies"
        )
        members_df = salted_df.select("salt_group", "members", "text_sha256")
        groups_df = stage(
            members_df.join(_merge_salted_groups(salted_df), "salt_group"),
            "copies",
            lasting=True,
        )
    return groups_df.select(
        "*", F.posexplode("members").alias("place", "member")
    ).select(
        F.col("member.doc_id").alias("doc_id"),
        "keep_id",
        "group_size",
        (F.col("holds_winner") & (F.col("place") == 0)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = ascii_lower
) -> DataFrame:
    """Return the rows retained by `find_exact_duplicates`, with all their original columns."""

    def build_row_key(sha256: Column) -> Column:
        return F.concat_ws(":", sha256, F.col("doc_id")).alias("row_key")

    retained_df = find_exact_duplicates(docs, normalise).filter("kept")
    packed_df = pack_row(
        docs, [], build_row_key(F.sha2(normalise(sanitised_text()), 256))
    )
    matched_df = packed_df.join(
        retained_df.select(build_row_key(F.col("text_sha256"))), "row_key", "semi"
    )
    return unpack_row(matched_df.dropDuplicates(["row_key"]))


def _aggregate_salted_groups(
    normalised_df: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Group duplicates per salt. Steps 1 and 2 are this aggregation's partial and final phases."""
    return (
        normalised_df.groupBy(
            digest(F.col("content")).alias("digest"), "salt", "content"
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("doc_id")), asc=False).alias("members")
        )
        .select(
            "*",
            F.monotonically_increasing_id().alias("salt_group"),
            F.col("members")[0]["doc_id"].alias("winner"),
            F.size("members").alias("copies"),
            F.sha2("content", 256).alias("text_sha256"),
        )
    )


def _merge_salted_groups(salted_df: DataFrame) -> DataFrame:
    """For each salted group, compute the retained id and group size across all salts (step 3)."""
    rank_window = Window.partitionBy("digest", "content").orderBy(
        F.desc("winner"), "salt_group"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return salted_df.select(
        "salt_group",
        F.max("winner").over(group_window).alias("keep_id"),
        F.sum("copies").over(group_window).alias("group_size"),
        (F.row_number().over(rank_window) == 1).alias("holds_winner"),
    )
