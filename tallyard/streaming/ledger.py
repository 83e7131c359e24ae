"""The current count of every offence cell, and the division totals derived from those counts.

Any published cell can be revised, so state is retained for all of them. The ledger stores each
cell's fingerprint and count, partitioned by year and location bucket. A batch reads only the
partitions containing its cells, rewrites those in which a count changes, and applies the deltas to
the stored totals.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.keys import FINGERPRINT, fingerprint, place_bucket
from tallyard.jobs.revisions import DEFAULT_BUCKETS
from tallyard.operators.aggregates import sum_by
from tallyard.operators.revisions import (
    deduplicate_by_location,
    compute_partition_count,
    find_upserts,
    filter_unchanged_rows,
)
from tallyard.sources.sheets import OFFENCE_CELLS
from tallyard.storage.parts import PartitionedTableSpec, PartitionedTables
from tallyard.storage.workspace import stage

_GROUP_KEY = ("year", "offence_division")
_SUM_COLUMNS = ("cells", "readable_cells", "count_sum")

# Ordering columns for deduplicating a cell's rows: the highest value wins and nulls rank lowest.
_PRECEDENCE_COLUMNS = ("published_at", "offence_count")

_CELLS, _TOTALS = "cell_ledger", "division_totals"
_TABLES = {
    _CELLS: PartitionedTableSpec(
        """year int, bucket int, offence_division string, key_high bigint, key_low bigint,
           published_at timestamp_ntz, offence_count bigint""",
        by=["year", "bucket"],
    ),
    _TOTALS: PartitionedTableSpec(
        """year int, offence_division string, cells bigint, readable_cells bigint,
           measure_count bigint""",
        by=["year"],
    ),
}


class CellLedger:
    """A folder-backed ledger. Cells and totals are committed together, so replays are idempotent."""

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int = DEFAULT_BUCKETS
    ):
        self._stored = PartitionedTables(spark, folder, _TABLES)
        self._n_buckets = self._stored.fixed_number("buckets", n_buckets)

    def record(self, batch_df: DataFrame) -> None:
        """Upsert a batch of raw published rows and update the division totals."""
        with self._stored.staged(
            _CELLS, self._newest_of_each_cell(batch_df)
        ) as staged_batch:
            current_df = self._stored.read_parts(_CELLS, of=staged_batch)
            # If all partitions are new, every row is an insert and the staged batch is stored as is.
            is_new = not staged_batch.held
            upserts_df = find_upserts(
                staged_batch.rows, current_df, FINGERPRINT, _PRECEDENCE_COLUMNS
            )
            upserts_df = upserts_df if is_new else stage(upserts_df, "changes")
            deltas_df = stage(_compute_deltas(upserts_df), "differences")
            if deltas_df.isEmpty():
                return
            totals_df = _apply_deltas(
                self._stored.read_parts(_TOTALS, of=deltas_df), deltas_df
            )
            cells = staged_batch if is_new else self._parts_with(upserts_df)
            self._stored.replace_parts({_CELLS: cells, _TOTALS: totals_df})

    def totals(self) -> DataFrame:
        """Return the number of `cells` and the sum of their current counts per year and division."""
        return self._stored.read(_TOTALS).select(*_GROUP_KEY, "cells", "measure_count")

    def _newest_of_each_cell(self, batch_df: DataFrame) -> DataFrame:
        cells_df = OFFENCE_CELLS.non_blank(batch_df).filter("year IS NOT NULL")
        keys = {
            **fingerprint(*OFFENCE_CELLS.key),
            "bucket": place_bucket(self._n_buckets),
        }
        keyed_df = cells_df.withColumns(keys)
        # Shuffle data compresses better when the high-cardinality columns are adjacent.
        high_cardinality_cols = [*FINGERPRINT, "offence_count"]
        keyed_df = keyed_df.select(
            *high_cardinality_cols, *keyed_df.drop(*high_cardinality_cols).columns
        )
        n_partitions = compute_partition_count(batch_df, self._n_buckets)
        return deduplicate_by_location(
            keyed_df, [*keys, *_GROUP_KEY], _PRECEDENCE_COLUMNS, n_partitions
        )

    def _parts_with(self, upserts_df: DataFrame) -> DataFrame:
        unchanged_df = filter_unchanged_rows(
            self._stored.read_parts(_CELLS, of=upserts_df), upserts_df, FINGERPRINT
        )
        return unchanged_df.unionByName(upserts_df.drop("held"))


def _compute_deltas(upserts_df: DataFrame) -> DataFrame:
    cell_deltas_df = upserts_df.selectExpr(
        *_GROUP_KEY,
        "int(held IS NULL) AS cells",
        "int(offence_count IS NOT NULL) - int(held.offence_count IS NOT NULL) AS readable_cells",
        "zeroifnull(offence_count) - zeroifnull(held.offence_count) AS count_sum",
    )
    return sum_by(cell_deltas_df, _GROUP_KEY, _SUM_COLUMNS)


def _apply_deltas(totals_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    previous_df = totals_df.selectExpr(
        *_GROUP_KEY, *_SUM_COLUMNS[:2], "zeroifnull(measure_count) AS count_sum"
    )
    return sum_by(
        previous_df.unionByName(deltas_df), _GROUP_KEY, _SUM_COLUMNS
    ).selectExpr(
        "* EXCEPT (count_sum)",
        "IF(readable_cells > 0, count_sum, NULL) AS measure_count",
    )
