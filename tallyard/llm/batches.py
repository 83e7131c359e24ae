"""Helpers for running NumPy and Arrow code on size-limited blocks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.llm.arrays import slice_by_size, run_offsets
from tallyard.llm.corpus import sanitised_text
from tallyard.llm.texts import as_arrow

# Sized so that the arrays derived from one block of text fit in the CPU cache.
BLOCK_SIZE = 256 * 1024

Columns = Mapping[str, np.ndarray | pa.Array | list] | pa.RecordBatch


def with_computed_columns(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[[pa.Array], Columns],
    of: Column | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply `func` to each block of texts and add its output columns, defined by `schema_ddl`.

    `of` overrides the input column with an array, or a struct whose first field is text. Only the
    input column is serialised to Python. A block holds at most `block_size` bytes or array
    elements, unless a single value is larger.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for block in slice_by_size(_value_sizes(values) + 1, block_size):
                yield _to_record_batch(
                    func(values[block]), arrow_schema
                ).to_struct_array()

    # The `inline` generator stops a filter on the new columns from evaluating the UDF twice.
    result = F.inline(F.array(compute_udf(sanitised_text() if of is None else of)))
    return df.drop(*schema.names).select("*", result)


def _value_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        values = values.field(0)
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def map_batches(
    df: DataFrame, schema_ddl: str, func: Callable[[pa.RecordBatch], Iterable[Columns]]
) -> DataFrame:
    """Apply `func` to each record batch and return the rows it yields, with schema `schema_ddl`."""
    return _map_in_arrow(df, schema_ddl, func, lambda batches: batches)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    schema_ddl: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    block_size: int = 4 * BLOCK_SIZE,
    n_tasks: int | None = None,
) -> DataFrame:
    """Like `map_batches`, but on complete groups, sorted by numeric `keys` and then by `order`.

    Small groups are batched into a single call. The caller must bound the group size. If `n_tasks`
    is set, the first key must be an int, and rows are partitioned by that key modulo `n_tasks`
    instead of by hash.
    """
    partitioned_df = (
        df.repartitionById(n_tasks, keys[0]) if n_tasks else df.repartition(*keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*keys, *order)
    return _map_in_arrow(
        sorted_df, schema_ddl, func, lambda b: _rebatch_by_group(b, keys, block_size)
    )


def _map_in_arrow(
    df: DataFrame, schema_ddl: str, func: Callable, rebatch: Callable
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(filter(len, batches)):
            for columns in func(batch):
                yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], block_size: int
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for input_batch in batches:
        batch = pa.concat_batches([*pending, input_batch])
        group_starts = run_offsets(*columns_to_numpy(batch, *keys))[:-1]
        rows_per_block = block_size * len(batch) // batch.nbytes
        for groups in slice_by_size(np.diff(group_starts), rows_per_block):
            yield batch[group_starts[groups.start] : group_starts[groups.stop]]
        pending = [batch[group_starts[-1] :]]
    yield from pending


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named numeric or boolean columns to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [as_arrow(columns[field.name]).cast(field.type) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
