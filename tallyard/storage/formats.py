"""Parquet, CSV and JSON readers and writers that round-trip data without loss.

Every output is a folder of part files written in parallel. Writes overwrite the output of a
previous run. Text is roughly 30 times the size of the source Parquet, so CSV and JSON outputs
from large tables are gzipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallyard.storage import folders
from tallyard.storage.sizes import estimate_input_bytes

# Session config key that overrides the CSV and JSON compression codec, e.g. 'none' or 'gzip'.
TEXT_COMPRESSION_SETTING = "spark.tallyard.textCompression"

# If no codec is configured, text output is left uncompressed for inputs up to this size.
MAX_PLAIN_INPUT_BYTES = 8 * 1024 * 1024

# Gzip and multiline CSV are not splittable, so each file is read by a single task.
MAX_RECORDS_PER_TEXT_FILE = 250_000

# RFC 4180 quoting. Preserves whitespace, line breaks and microsecond timestamp precision.
_CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Null is written as an empty field and the empty string as "". The reader distinguishes them only
# if its `nullValue` is something other than the empty string.
_NULL_MARKER = "\0null\0"


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` tells the optimizer that it has no rows."""
    return spark.createDataFrame([], schema).limit(0)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows as Parquet and return a DataFrame that reads them back."""
    _build_writer(rows, partition_by).parquet(path, mode="overwrite")
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not folders.exists(spark, path):
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write CSV with a header in every file."""
    _build_text_writer(rows, partition_by).options(header=True, **_CSV_DIALECT).csv(
        path, mode=mode
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    header: bool = True,
) -> DataFrame:
    """Read the output of `write_csv`. With `header=False`, header lines are read as records."""
    options = {
        "header": header,
        "multiLine": True,
        "nullValue": _NULL_MARKER,
        **_CSV_DIALECT,
    }
    return spark.read.schema(schema).options(**options).csv(path)


def write_json(rows: DataFrame, path: str) -> None:
    """Write one JSON record per line, with explicit nulls."""
    _build_text_writer(rows).json(path, mode="overwrite", ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_json`, failing on malformed records."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def _build_text_writer(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    codec = rows.sparkSession.conf.get(TEXT_COMPRESSION_SETTING, None)
    codec = codec or (
        "gzip" if estimate_input_bytes(rows) > MAX_PLAIN_INPUT_BYTES else "none"
    )
    options = {
        "compression": codec,
        "zlib.compress.level": "THREE",
        "maxRecordsPerFile": MAX_RECORDS_PER_TEXT_FILE,
    }
    return _build_writer(rows, partition_by).options(**options)


def _build_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    if not partition_by:
        return rows.write
    # Force static overwrite: a session in dynamic mode would keep stale partitions from past runs.
    return rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
