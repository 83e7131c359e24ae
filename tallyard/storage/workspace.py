"""Staging storage in the cluster's shared checkpoint folder."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyard.storage import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_APP_FOLDER_NAME = f"tallyard-{uuid.uuid4().hex}"
_scoped_staging_paths: ContextVar[list[str]] = ContextVar("staged_in_block")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's configured checkpoint folder.

    If none is configured, fall back to an application-specific folder in the Spark warehouse, which
    is also shared by all executors. The fallback folder is deleted when the application exits.
    """
    sc = spark.sparkContext
    if (
        checkpoint_folder := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_folder
    app_folder = folders.join(
        spark.conf.get("spark.sql.warehouse.dir"), _APP_FOLDER_NAME
    )
    folders.create(spark, app_folder)
    folders.delete_on_exit(spark, app_folder)
    return app_folder


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Jobs write there when given no output folder."""
    return folders.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def stage(df: DataFrame, prefix: str, lasting: bool = False) -> DataFrame:
    """Materialize `df` as Parquet at a new staging path and return a DataFrame that scans it.

    Unlike a cache, the staged table survives executor loss and gives the optimizer accurate size
    statistics. It is deleted when the application exits or, unless `lasting` is set, when the
    enclosing `short_lived_staging` block exits.
    """
    spark = df.sparkSession
    path = new_staging_path(spark, prefix)
    df.write.parquet(path, mode="error")
    folders.delete_on_exit(spark, path)
    if not lasting:
        _scoped_staging_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_staging(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged in this block on exit, so they do not accumulate in streaming jobs."""
    staging_paths: list[str] = []
    token = _scoped_staging_paths.set(staging_paths)
    try:
        yield
    finally:
        _scoped_staging_paths.reset(token)
        for staging_path in staging_paths:
            folders.delete_temp_folder(spark, staging_path)
