"""Maintain the latest value of every offence cell by upserting published revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.keys import place_bucket
from tallyard.operators.revisions import (
    deduplicate_by_location,
    compute_partition_count,
    find_upserts,
    filter_unchanged_rows,
)
from tallyard.sources.sheets import OFFENCE_CELLS
from tallyard.sources.tables import PublishedTables
from tallyard.storage.parts import (
    PartitionedTableSpec,
    PartitionedTables,
    StagedPartitions,
)
from tallyard.storage.workspace import new_staging_path, short_lived_staging, stage

# Deduplication order for a cell's rows, by priority: the greatest is kept and nulls sort lowest.
PRECEDENCE_COLUMNS = ("published_at", "offence_count", "rate_per_100000")

# Partitions per year. Choose a count that makes each partition a few hundred megabytes.
DEFAULT_BUCKETS = 8

_TABLE = "current_cells"
_COLUMNS = (*OFFENCE_CELLS.key, "offence_count", "rate_per_100000", "published_at")
_TYPES = {**OFFENCE_CELLS.typed_schema, "rate_per_100000": "double", "bucket": "int"}
_SCHEMA = ", ".join(f"{name} {_TYPES[name]}" for name in (*_COLUMNS, "bucket"))
_MERGE_KEY = (*OFFENCE_CELLS.key, "bucket", "undated")


class CurrentCellsTable:
    """A table with one row per cell, into which published revisions are upserted.

    Merging takes a maximum, so it is idempotent and independent of load order and batching. The
    table is partitioned by year and location bucket, and a merge rewrites only the partitions in
    which a value changes. The bucket count is fixed when the directory is first used.
    """

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int = DEFAULT_BUCKETS
    ):
        self.spark = spark
        table_spec = PartitionedTableSpec(_SCHEMA, by=["year", "bucket"])
        self._stored = PartitionedTables(spark, folder, {_TABLE: table_spec})
        self._n_buckets = self._stored.fixed_number("buckets", n_buckets)

    def merge(self, raw_df: DataFrame, n_rows: int | None = None) -> None:
        """Upsert a batch of raw published rows. Rows with a null year go to a side output.

        If the batch touches only new partitions, it is written directly after deduplication.
        Passing `n_rows` saves a scan; the count only determines the number of tasks.
        """
        typed_df = OFFENCE_CELLS.non_blank(raw_df)
        batch_df = typed_df.withColumnRenamed(OFFENCE_CELLS.rate, "rate_per_100000")
        batch_df = _with_merge_key(
            batch_df.select(*_COLUMNS, place_bucket(self._n_buckets))
        )
        n_partitions = compute_partition_count(raw_df, self._n_buckets, n_rows)
        latest_df = deduplicate_by_location(
            batch_df, _MERGE_KEY, PRECEDENCE_COLUMNS, n_partitions
        ).drop("undated")
        with short_lived_staging(self.spark), self._stored.staged(
            _TABLE, latest_df
        ) as staged:
            if not staged.held:
                if staged.parts:
                    self._stored.replace_parts({_TABLE: staged})
                return
            incoming_df = _with_merge_key(staged.rows)
            existing_df = self._parts_of(staged)
            upserts_df = stage(
                find_upserts(
                    incoming_df, existing_df, _MERGE_KEY, PRECEDENCE_COLUMNS
                ).drop("held"),
                "changes",
            )
            if not upserts_df.isEmpty():
                unchanged_df = filter_unchanged_rows(
                    self._parts_of(upserts_df), upserts_df, _MERGE_KEY
                )
                self._stored.replace_parts(
                    {_TABLE: unchanged_df.unionByName(upserts_df).drop("undated")}
                )

    def read(self) -> DataFrame:
        """Return the current row for each cell."""
        return self._stored.read(_TABLE).filter("year IS NOT NULL").select(*_COLUMNS)

    def set_aside(self) -> DataFrame:
        """Return the side output: distinct rows that could not be merged due to a null year."""
        return self._stored.read(_TABLE).filter("year IS NULL").select(*_COLUMNS)

    def _parts_of(self, batch: DataFrame | StagedPartitions) -> DataFrame:
        return _with_merge_key(self._stored.read_parts(_TABLE, of=batch))


def _with_merge_key(df: DataFrame) -> DataFrame:
    """Add the `undated` key: null-year rows belong to no cell, so only exact duplicates merge."""
    return df.withColumn(
        "undated", F.when(F.isnull("year"), F.struct(*PRECEDENCE_COLUMNS))
    )


def offence_revision_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Upsert the publications in `folder` into the table at `output`, and return its current rows.

    The latest quarter is merged last, as a separate batch, to mirror an incremental load.
    """
    raw_df = PublishedTables(spark, folder).raw(OFFENCE_CELLS.name)
    latest_quarter = raw_df.selectExpr(
        "trunc(date(max(published_at)), 'quarter')"
    ).first()[0]
    is_latest = (F.col("published_at") >= F.lit(latest_quarter)).eqNullSafe(True)
    cells_table = CurrentCellsTable(
        spark, output or new_staging_path(spark, "revisions"), buckets
    )
    n_older, n_latest = raw_df.agg(
        F.count_if(~is_latest), F.count_if(is_latest)
    ).first()
    cells_table.merge(raw_df.filter(~is_latest), n_older)
    cells_table.merge(raw_df.filter(is_latest), n_latest)
    return cells_table.read()
