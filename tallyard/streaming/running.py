"""Helpers for reading published tables as streams and running checkpointed streaming queries."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyard.operators.lookups import lookup_join
from tallyard.session import with_setting
from tallyard.sources.schemas import PUBLISHED_SCHEMAS, to_ddl
from tallyard.sources.tables import PublishedTables
from tallyard.storage import folders
from tallyard.storage.parts import PartitionedTableSpec, PartitionedTables
from tallyard.storage.workspace import short_lived_staging, stage

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    With an `interval`, such as '1 minute', the query runs until stopped; without one, it processes
    the available data and stops. `files_per_batch` limits the size of each micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    source_tables: PublishedTables, table_name: str, pace: TriggerConfig
) -> DataFrame:
    """Read a published table as a file stream, using its declared schema."""
    spark = source_tables.spark
    path = source_tables.path(table_name)
    reader = spark.readStream.schema(to_ddl(PUBLISHED_SCHEMAS[table_name]))
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # The file source requires a directory or a glob, so convert a single file path to a glob.
    return reader.parquet(
        re.sub(r"(.)\Z", r"[\1]", path) if folders.is_file(spark, path) else path
    )


def run_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    checkpoint_path: str,
    pace: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch to `batch_handler`, resuming from the checkpoint.

    The last batch may be replayed after a restart, so handlers must be idempotent. State never
    expires, so it is kept on disk in RocksDB unless the session configures another state store.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_staging(batch_df.sparkSession):
            batch_handler(batch_df)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    spark = stream_df.sparkSession
    with with_setting(
        spark,
        _STATE_STORE_SETTING,
        spark.conf.get(_STATE_STORE_SETTING, None) or ROCKSDB_PROVIDER,
    ):
        query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def checkpoint_folder(output: str, stream_name: str) -> str:
    """Return the checkpoint path, colocated with the output because they are only valid together."""
    return folders.join(output, "checkpoints", stream_name)


def maintain_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    output: str,
    table_name: str,
    pace: TriggerConfig,
) -> DataFrame:
    """Upsert a streaming aggregate into `<output>/<table_name>` and return the table.

    The table is partitioned by the first key, and each batch rewrites only the partitions that
    contain updated rows.
    """
    table_specs = {table_name: PartitionedTableSpec(aggregate_df.schema, by=keys[:1])}

    def upsert_batch(batch_df: DataFrame) -> None:
        tables = PartitionedTables(batch_df.sparkSession, output, table_specs)
        updates_df = stage(batch_df, table_name)
        unchanged_df = lookup_join(
            tables.read_parts(table_name, of=updates_df), updates_df, keys, "anti"
        )
        tables.replace_parts({table_name: unchanged_df.unionByName(updates_df)})

    run_stream(
        aggregate_df,
        upsert_batch,
        checkpoint_folder(output, table_name),
        pace,
        "update",
    )
    tables = PartitionedTables(aggregate_df.sparkSession, output, table_specs)
    return tables.read(table_name).select(*aggregate_df.columns)
