"""Top-N rankings and scalable consecutive row numbering."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.lookups import broadcast_if_small, lookup_join
from tallyard.storage.workspace import stage


def top_n(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, or overall, with `rank_no` as the first column.

    Each task emits only its local top `n` per group, so this scales to groups of any size.
    `order` should break all ties.
    """
    if not group_keys:
        df = df.orderBy(*order).limit(n)
    rank_no = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.select(rank_no.alias("rank_no"), "*").filter(F.col("rank_no") <= n)


@dataclass(frozen=True)
class TopNSpec:
    """A ranking of the top `length` rows by `score`, filtered by `among` (both SQL expressions)."""

    name: str
    length: int
    score: str
    among: str = "true"


def top_n_lists(
    df: DataFrame,
    specs: Sequence[TopNSpec],
    ties: Sequence[str],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute several top-N lists in one pass, labelled by `list_name`. Null scores are excluded."""
    stack_args = ", ".join(
        f"'{spec.name}', {spec.length:d}, double(IF({spec.among}, {spec.score}, NULL))"
        for spec in specs
    )
    candidates_df = df.selectExpr(
        "*", f"stack({len(specs)}, {stack_args}) AS (list_name, _length, _score)"
    ).filter("_score IS NOT NULL")
    max_length = max(spec.length for spec in specs)
    ranked_df = top_n(
        candidates_df, [*group_keys, "list_name"], [F.desc("_score"), *ties], max_length
    )
    return ranked_df.filter("rank_no <= _length").drop("_length", "_score")


def with_position(
    df: DataFrame, order: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based `position_no` and a `group_size` to groups of any size.

    A window would sort each group in a single task. Instead, the rows are range-partitioned,
    sorted and staged, which fixes the partition boundaries. A row's position is its index within
    its partition plus the sizes of the preceding partitions. `order` should break all ties.
    """
    sort_keys = [*group_keys, *order]
    range_keys = [*group_keys, "_range"]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    staged_df = stage(sorted_df.withColumns(id_columns), "positions")

    # These windows process only one row per group and range partition.
    group_window = Window.partitionBy(*group_keys)
    cumulative_count = F.sum("size").over(group_window.orderBy("last_place"))
    offsets_df = (
        staged_df.groupBy(*range_keys)
        .agg(F.expr("count(*) AS size"), F.expr("max(_place) AS last_place"))
        .select(
            *range_keys,
            (cumulative_count - F.col("last_place")).alias("_offset"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    return lookup_join(
        staged_df, broadcast_if_small(offsets_df), range_keys
    ).selectExpr(*df.columns, "_place + _offset AS position_no", "group_size")
