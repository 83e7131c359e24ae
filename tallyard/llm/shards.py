"""Shuffle large numbers of small records by packing them into arrays, one row per batch and shard."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.llm.arrays import run_offsets
from tallyard.llm.batches import Columns, map_groups

# Approximate bytes of input text per shard. A task holds all of a shard's records in memory.
SHARD_BYTES = 8 * 1024 * 1024

_SHARDS_PER_TASK = 3


@dataclass(frozen=True)
class ShardPartitioner:
    """Hash-partitions records into shards whose size stays constant as the corpus grows."""

    count: int

    @classmethod
    def for_texts(cls, rows: DataFrame, column: str) -> Self:
        """Choose a shard count from the column's total bytes, with enough shards for every core."""
        n_bytes = rows.select(F.sum(F.octet_length(column))).first()[0] or 0
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        return cls(max(2 * n_cores * _SHARDS_PER_TASK, -(-n_bytes // SHARD_BYTES)))

    def parcels(self, records: pa.RecordBatch, hashes: np.ndarray) -> Columns:
        """Pack records into one row per `shard` (hash modulo `count`), with an array per column."""
        shard_ids = (hashes % self.count).astype(np.min_scalar_type(self.count))
        order = np.argsort(shard_ids, kind="stable")
        bounds = run_offsets(shard_ids[order])
        offsets, records = pa.array(bounds, pa.int32()), records.take(order)
        return {"shard": shard_ids[order[bounds[:-1]]]} | {
            name: pa.ListArray.from_arrays(offsets, records[name])
            for name in records.schema.names
        }

    def map(
        self,
        rows: DataFrame,
        schema: str,
        func: Callable[[pa.RecordBatch], Iterable[Columns]],
    ) -> DataFrame:
        """Apply `func` to each complete shard using `map_groups`."""
        n_tasks = self.count // _SHARDS_PER_TASK
        return map_groups(
            rows, ["shard"], [], schema, func, block_size=0, n_tasks=n_tasks
        )


def shard_batch_schema(record_schema: str) -> str:
    """Return the DDL schema for shard batches of records with the given schema."""
    array_fields = (
        f"{f.name} array<{f.dataType.simpleString()}>"
        for f in StructType.fromDDL(record_schema)
    )
    return ", ".join(["shard int", *array_fields])


def flatten_shard_batches(shard_batches: pa.RecordBatch) -> pa.RecordBatch:
    """Flatten the array columns of shard batches back into individual records."""
    names = [
        field.name for field in shard_batches.schema if pa.types.is_list(field.type)
    ]
    return pa.record_batch({name: shard_batches[name].flatten() for name in names})
