"""SparkSession creation, default settings and temporary configuration overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Maps (session, setting) to the original value followed by the active `with_setting` overrides.
_active_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = threading.Lock()

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # The sheets compress to a few bytes per row, so even 512 KB of input justifies a task.
    "spark.sql.files.openCostInBytes": "512k",
    # Adaptive query execution splits partitions with skewed join keys, such as the capital area.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Concurrent writers let a task write to every year partition without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Sketches are aggregated per year and category. Above the default of 128 groups, a task would
    # fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Recording the Python call site of every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # ICU case mappings take seconds to load per executor; the JVM mappings give the same labels.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A refresh runs hundreds of similar stages. Omitting the stage ID from class names lets
    # identical stages reuse compiled code, and the default 100-entry codegen cache is too small.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyard").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        _SHUFFLE_PARTITIONS_SETTING, None
    ):
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. Overrides from multiple threads may overlap."""
    with _overrides_lock:
        values = _active_overrides.setdefault(
            (spark, name), [spark.conf.get(name, None)]
        )
        spark.conf.set(name, value)
        values.append(value)
    try:
        yield
    finally:
        with _overrides_lock:
            del values[-1 - values[::-1].index(value)]
            if len(values) == 1:
                del _active_overrides[spark, name]
            if values[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[-1])
