"""Partitioned Parquet tables where an update rewrites only the affected partitions.

Spark's dynamic partition overwrite is not atomic across partitions. New data is therefore first
written to a write-ahead journal next to the tables, and an interrupted overwrite is replayed the
next time they are opened. There is one version of each partition and one journal, so old data does
not accumulate. Concurrent writers are not supported.

Partitions that do not exist in a table yet need no overwrite. They are written only once, and
their folders are renamed from the journal into the table.
"""

import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.operators.lookups import few_rows
from tallyard.operators.reshape import typed_literal
from tallyard.session import with_setting
from tallyard.storage import folders
from tallyard.storage.formats import (
    create_empty_table,
    read_parquet_or_empty,
    write_parquet,
)

MAX_PARTITIONS = 1_000_000

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = "64"


class PartitionedTableSpec(NamedTuple):
    """A table's schema and partition columns."""

    schema: StructType | str
    by: Sequence[str]


class StagedPartitions(NamedTuple):
    """Rows staged in a journal folder. `parts` lists their partitions, e.g. 'year=2026/bucket=3'.

    `held` is the subset of those partitions that already exist in the target table.
    """

    rows: DataFrame
    folder: str
    parts: Sequence[str]
    held: Sequence[str]


class PartitionedTables:
    """A set of named partitioned tables that share a folder and a journal."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, PartitionedTableSpec],
    ):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self._journal = folders.join(folder, "journal", next(iter(tables)))
        self._unfinished = folders.join(self._journal, "unfinished")
        self._finish()

    def read(self, name: str) -> DataFrame:
        """Read a whole table, or return an empty DataFrame if it has not been written yet."""
        path = folders.join(self.folder, name)
        return read_parquet_or_empty(self.spark, path, self.tables[name].schema)

    def read_parts(self, name: str, of: DataFrame | StagedPartitions) -> DataFrame:
        """Read the table partitions that the rows in `of` belong to, pruning all others."""
        if isinstance(of, StagedPartitions):
            return self._read_folders(name, of.held)
        partition_key = F.to_json(F.struct(*self.tables[name].by)).alias("part")
        target_keys = [
            row.part
            for row in few_rows(of.select(partition_key).distinct(), MAX_PARTITIONS)
        ]
        return self.read(name).filter(
            F.array_contains(typed_literal(target_keys, "array<string>"), partition_key)
        )

    @contextmanager
    def staged(self, name: str, df: DataFrame) -> Iterator[StagedPartitions]:
        """Materialize `df` with the table's partitioning for the duration of a `with` block.

        Each task keeps one file open per partition instead of sorting, so its rows should span
        only a few partitions.
        """
        partition_columns = self.tables[name].by
        staging_path = folders.join(self._journal, f"staged-{uuid.uuid4().hex}")
        folders.create(self.spark, staging_path)
        folders.delete_on_exit(self.spark, staging_path)
        try:
            with with_setting(df.sparkSession, _OPEN_FILES_SETTING, _OPEN_FILES):
                staged_df = write_parquet(df, staging_path, partition_columns)
            table_path = folders.join(self.folder, name)
            partitions = _list_partitions(self.spark, staging_path, partition_columns)
            existing = [
                partition
                for partition in partitions
                if folders.exists(self.spark, folders.join(table_path, partition))
            ]
            yield StagedPartitions(staged_df, staging_path, partitions, existing)
        finally:
            folders.delete_temp_folder(self.spark, staging_path)

    def replace_parts(
        self, updates: Mapping[str, DataFrame | StagedPartitions]
    ) -> None:
        """Overwrite every partition that has rows in `updates`, in either all tables or none.

        Staged partitions are moved instead of copied, so they must not exist in the table yet.
        DataFrames are shuffled by the partition columns to avoid writing many small files.
        """
        entries, staging_paths = [], []
        for name, update in updates.items():
            if isinstance(update, StagedPartitions):
                if update.held:
                    raise FileExistsError(
                        folders.join(self.folder, name, update.held[0])
                    )
                entries.append(f"{name}:{posixpath.basename(update.folder)}")
                staging_paths.append(update.folder)
            else:
                write_parquet(update, folders.join(self._journal, name))
                entries.append(name)
        # Keep staging folders while the journal references them: crash recovery needs them.
        for staging_path in staging_paths:
            folders.keep(self.spark, staging_path)
        folders.write_text(self.spark, self._unfinished, " ".join(entries))
        self._finish()
        for staging_path in staging_paths:
            folders.delete_on_exit(self.spark, staging_path)

    def fixed_number(self, name: str, initial_value: int) -> int:
        """Return an immutable setting, such as the bucket count, persisting it on first use."""
        path = folders.join(self._journal, name)
        if not folders.read_text(self.spark, path):
            folders.write_text(self.spark, path, str(initial_value))
        return int(folders.read_text(self.spark, path))

    def _finish(self) -> None:
        entries = (folders.read_text(self.spark, self._unfinished) or "").split()
        for entry in entries:
            name, _, staging_name = entry.partition(":")
            if staging_name:
                self._move_in(name, folders.join(self._journal, staging_name))
            else:
                self._copy_in(name)
        if entries:
            folders.write_text(self.spark, self._unfinished, "")

    def _copy_in(self, name: str) -> None:
        schema, partition_columns = self.tables[name]
        df = self.spark.read.schema(schema).parquet(folders.join(self._journal, name))
        df = df.hint("rebalance", *partition_columns)
        writer = df.write.partitionBy(*partition_columns).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(folders.join(self.folder, name), mode="overwrite")

    def _move_in(self, name: str, staging_path: str) -> None:
        for partition in _list_partitions(
            self.spark, staging_path, self.tables[name].by
        ):
            target_path = folders.join(self.folder, name, partition)
            folders.create(self.spark, posixpath.dirname(target_path))
            folders.rename_if_absent(
                self.spark, folders.join(staging_path, partition), target_path
            )

    def _read_folders(self, name: str, partitions: Sequence[str]) -> DataFrame:
        table_path = folders.join(self.folder, name)
        schema = self.tables[name].schema
        if not partitions:
            return create_empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", table_path)
        return reader.parquet(
            *(folders.join(table_path, partition) for partition in partitions)
        )


def _list_partitions(spark: SparkSession, folder: str, by: Sequence[str]) -> list[str]:
    """List the partition paths under a folder, relative to it."""
    partitions = [""]
    for column in by:
        partitions = [
            folders.join(partition, f"{column}={value}")
            for partition in partitions
            for value in folders.list_partition_values(
                spark, folders.join(folder, partition), column
            )
        ]
    return partitions
