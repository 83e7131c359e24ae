"""Folder operations through Hadoop's file system API, so that any cluster URI works."""

import posixpath

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

join = posixpath.join


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of the `column=value` subfolders; empty if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    prefix = f"{column}="
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def create(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a status marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename_if_absent(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder atomically. Raise `FileExistsError` if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    no_overwrite = spark.sparkContext._gateway.new_array(
        _get_hadoop_class(spark, "Options$Rename"), 0
    )
    try:
        file_context.rename(
            source_path, _get_hadoop_class(spark, "Path")(target), no_overwrite
        )
    except Py4JJavaError as error:
        if exists(spark, target):
            raise FileExistsError(target) from error
        raise


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Register a uniquely named folder, just created by this application, for deletion on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


def keep(spark: SparkSession, own_folder: str) -> None:
    """Cancel `delete_on_exit`, so that the folder persists after the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    fs.cancelDeleteOnExit(hadoop_path)


def delete_temp_folder(spark: SparkSession, own_folder: str) -> None:
    """Immediately delete a folder registered with `delete_on_exit`. Other paths are ignored."""
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
