"""Weighted source mixing, with a curriculum that varies the mix over training time.

Each source has a target size and a schedule of relative weights over training time. The integral of
the schedule, scaled to the target, is the source's cumulative demand. Its documents are
concatenated in a fixed random order, once per epoch, and each is sampled when cumulative demand
reaches it. Sorting all samples by that time interleaves the sources according to their schedules.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyard.llm.corpus import WORD_PATTERN, pack_row, unpack_row, sanitised_text
from tallyard.storage.workspace import stage

DRAW_COLUMNS = ["epoch", "taken", "position"]


def with_word_sizes(docs: DataFrame) -> DataFrame:
    """Add `size`, the number of words delimited by ASCII whitespace (0 for a null text)."""
    return docs.withColumn(
        "size", F.regexp_count(sanitised_text(), F.lit(WORD_PATTERN)).cast("long")
    )


def source_sizes(sized_docs: DataFrame) -> DataFrame:
    """Return `n_docs` and `source_size` for each source, including the null source."""
    return sized_docs.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(_non_negative_size()).alias("source_size")
    )


def with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add `target` to the output of `source_sizes`, which must also have a `weight` column.

    A budget of `total_share` times the corpus size is allocated to sources by weight. Each target
    is capped at `max_epochs` times its source's size, and the excess is redistributed to the other
    sources in the same way. A source without a positive weight gets a target of 0.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    # Water-filling: sources reach their caps in this order. Assuming all preceding sources are
    # capped gives a lower bound on the target per unit of weight; the highest bound is exact.
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    global_window = Window.partitionBy()

    def get_remaining(total: Column, allocated: Column) -> Column:
        return F.sum(total).over(global_window) - F.coalesce(
            F.sum(allocated).over(preceding_window), F.lit(0.0)
        )

    budget = F.col("source_size") * float(total_share)
    lower_bound = F.when(
        weight > 0,
        F.try_divide(get_remaining(budget, cap), get_remaining(weight, weight)),
    )
    source_bounds = pack_row(
        sources,
        ["target"],
        weight.alias("weight"),
        cap.alias("ceiling"),
        lower_bound.alias("bound"),
    )
    target_per_weight = F.coalesce(F.max("bound").over(global_window), F.lit(0.0))
    return unpack_row(
        source_bounds,
        F.least("ceiling", target_per_weight * F.col("weight")).alias("target"),
    )


def build_curriculum(
    sized_docs: DataFrame, plan: DataFrame, seed: int = 0
) -> DataFrame:
    """Return one row per document sample, in training order, with `epoch`, `taken` and `position`.

    `sized_docs` must have doc_id, source and size. `plan` is the output of `with_targets` plus a
    `schedule`: two or more weights, evenly spaced from the start to the end of training and
    linearly interpolated. `position` is the sample's training time, from 0 to 1. `taken` is the
    document's size, except for a source's last sample, which is truncated at the target.

    The null source is treated like any other. Documents with a null or non-positive size, and
    sources missing from the plan, are never sampled. Duplicate rows and rows with null ids count
    as separate documents. Ties in position are broken by source, epoch and id. Empty input
    returns no rows.
    """
    plan = stage(plan.select(_plan_columns()), "mix-plan")
    rows = pack_row(
        sized_docs,
        DRAW_COLUMNS,
        _source_join_key(),
        _non_negative_size().alias("size"),
        F.col("doc_id"),
        F.xxhash64(F.lit(seed), "doc_id", _non_negative_size()).alias("lot"),
    )
    rows_with_offsets = _with_offsets(rows.filter("size > 0").join(plan, "source_key"))

    size, epoch = F.col("size"), F.col("epoch")
    n_epochs = F.ceil((F.col("demand") - F.col("offset")) / F.col("source_size")).cast(
        "int"
    )
    start = F.col("offset") + epoch * F.col("source_size")
    sampled_size = F.least(size, F.col("demand") - start)
    samples = (
        rows_with_offsets.filter(n_epochs > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .withColumns(
            {
                "taken": sampled_size,
                "position": _invert_schedule(
                    (start + sampled_size / 2) / F.col("demand")
                ),
            }
        )
    )
    sorted_samples = samples.orderBy("position", "source_key", "epoch", "doc_id")
    return unpack_row(sorted_samples, *DRAW_COLUMNS)


def with_sequence_numbers(df: DataFrame) -> DataFrame:
    """Add a 0-based `sequence_no` to rows read from the files of a sorted table.

    A written curriculum is ordered by file name, but a scan does not preserve that order.
    Restoring it shuffles only the row count of each file split.
    """
    file_name = F.input_file_name()
    file_split = F.struct(
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.spark_partition_id(),
    )
    row_id = F.monotonically_increasing_id()
    rows = pack_row(
        df, ["sequence_no"], file_split.alias("piece"), row_id.alias("place")
    )
    split_stats = rows.groupBy("piece").agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    id_offset = F.sum("size").over(Window.orderBy("piece")) - 1 - F.col("last")
    split_offsets = stage(
        split_stats.select(F.xxhash64("piece").alias("key"), id_offset.alias("shift")),
        "pieces",
    )
    rows_with_offsets = rows.withColumn("key", F.xxhash64("piece")).join(
        split_offsets, "key", "left"
    )
    return unpack_row(
        rows_with_offsets, (F.col("place") + F.col("shift")).alias("sequence_no")
    )


def _non_negative_size() -> Column:
    return F.greatest(F.col("size").cast("long"), F.lit(0))


def _source_join_key() -> Column:
    """Return a null-safe join key for `source`."""
    prefixed_source = F.concat(F.lit("="), F.col("source").cast("string"))
    return F.coalesce(prefixed_source, F.lit("")).alias("source_key")


def _plan_columns() -> list[Column]:
    """Return the per-source sampling columns. `areas` is the schedule's integral up to each knot."""
    weights = F.col("schedule").cast("array<double>")
    is_valid = (
        (F.size(weights) > 1)
        & F.forall(weights, lambda w: w >= 0)
        & (F.array_max(weights) > 0)
    )
    schedule = F.when(is_valid, weights).otherwise(
        F.raise_error(
            "A schedule needs two or more weights, none negative and one positive."
        )
    )
    cumulative_areas = F.aggregate(
        F.sequence(F.lit(1), F.size(schedule) - 1),
        F.array(F.lit(0.0)),
        lambda acc, k: F.array_append(
            acc, acc[k - 1] + (weights[k - 1] + weights[k]) / 2
        ),
    )
    return [
        _source_join_key(),
        F.col("source_size"),
        F.floor(F.col("target") + 0.5).alias("demand"),
        F.ceil(F.sqrt("n_docs")).alias("n_buckets"),
        schedule.alias("schedule"),
        cumulative_areas.alias("areas"),
    ]


def _with_offsets(rows: DataFrame) -> DataFrame:
    """Add `offset`, the cumulative size of all preceding documents in the same source.

    A source of n documents is hashed into sqrt(n) buckets. One prefix sum runs over the bucket
    totals and another within each bucket, so no window partition exceeds about sqrt(n) rows.
    """
    bucket_keys = ["source_key", "bucket"]
    rows = rows.withColumn("bucket", F.pmod("lot", "n_buckets"))

    def sum_preceding_sizes(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    bucket_sizes = rows.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    offset_in_source = sum_preceding_sizes(
        Window.partitionBy("source_key").orderBy("bucket")
    )
    bucket_offsets = stage(
        bucket_sizes.select(*bucket_keys, offset_in_source.alias("base")), "mix-buckets"
    )
    offset_in_bucket = sum_preceding_sizes(
        Window.partitionBy(*bucket_keys).orderBy("lot", "doc_id")
    )
    return rows.join(bucket_offsets, bucket_keys).withColumn(
        "offset", F.col("base") + offset_in_bucket
    )


def _invert_schedule(fraction: Column) -> Column:
    """Return the time at which a source's cumulative demand reaches `fraction` of its total.

    The schedule's integral is quadratic in time between adjacent knots, so this solves for its root.
    """
    schedule = F.col("schedule")
    cumulative_areas = F.col("areas")
    n_segments = F.size(schedule) - 1
    target_area = fraction * cumulative_areas[n_segments]
    segment = F.size(F.filter(cumulative_areas, lambda area: area < target_area)) - 1
    remaining_area = target_area - cumulative_areas[segment]
    start_weight = schedule[segment]
    discriminant = F.greatest(
        start_weight * start_weight
        + 2 * (schedule[segment + 1] - start_weight) * remaining_area,
        F.lit(0.0),
    )
    return (
        segment + 2 * remaining_area / (start_weight + F.sqrt(discriminant))
    ) / n_segments
