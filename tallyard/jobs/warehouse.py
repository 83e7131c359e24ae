"""Export the star schema and selected tables to an external SQL warehouse over JDBC.

The warehouse is configured through the Spark session: every `spark.tallyard.warehouse.<option>`
setting, such as `url`, `user` or `password`, is passed to Spark's JDBC writer. The export is
skipped if `url` is not set.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyard.jobs.ingest import flagged, with_caveat
from tallyard.jobs.star import Star, fact_name, summary, view_name, write_star_schema
from tallyard.operators.aggregates import sum_by
from tallyard.operators.reshape import union_by_name
from tallyard.products import PRODUCTS, STATE_PRODUCTS
from tallyard.sources.audit_log import LOG_COLUMNS
from tallyard.sources.sheets import AREA_TOTALS, SHEETS
from tallyard.sources.store import national_subsets
from tallyard.sources.tables import MEASURE_COLUMNS, PublishedTables, Tables
from tallyard.storage.workspace import new_staging_path

SETTINGS_PREFIX = "spark.tallyard.warehouse."

# `numPartitions` caps the number of connections a large cluster opens to one database.
DEFAULT_OPTIONS = {"numPartitions": "16", "batchsize": "10000"}

_log = logging.getLogger(__name__)


def get_warehouse_options(spark: SparkSession) -> dict[str, str] | None:
    """Return the warehouse JDBC options from the session config, or None if no URL is set."""
    options = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if not options.get("url"):
        _log.info("No warehouse is loaded because %surl is not set.", SETTINGS_PREFIX)
        return None
    return DEFAULT_OPTIONS | options


def build_star_tables(star: Star) -> dict[str, DataFrame]:
    """Return the star schema and its summaries, all as tables to avoid dialect-specific SQL."""
    return {**star, **{view_name(p): summary(p, star[fact_name(p)]) for p in PRODUCTS}}


def build_analytical_tables(
    tables: Tables, audit_entries: DataFrame, with_detail: bool = False
) -> dict[str, DataFrame]:
    """Build statewide sums, flagged area totals, national subsets with caveats, and the audit log.

    Suburb-level tables are included only if `with_detail` is set, because write throughput is
    limited to a few database connections regardless of cluster size.
    """
    totals_df = flagged(tables, AREA_TOTALS)
    national_df = with_caveat(tables.national())
    exports = {"data_requests": audit_entries.select(*LOG_COLUMNS)}
    for product in STATE_PRODUCTS:
        df = tables.statewide(product)
        exports[f"statewide_{product.column}"] = sum_by(
            df, df.drop(*MEASURE_COLUMNS).columns, MEASURE_COLUMNS
        )
        product_totals_df = totals_df.filter(totals_df.product == product.name)
        exports[product.totals_table] = product_totals_df.drop("product_table")
        if with_detail:
            exports[product.detail_table] = tables.non_blank(
                SHEETS[product.detail_table]
            )
    subsets = national_subsets(tables.layout)
    return exports | {
        name: national_df.filter(condition) for name, condition in subsets.items()
    }


def copy_to_warehouse(
    tables: Mapping[str, DataFrame], options: Mapping[str, str]
) -> None:
    """Overwrite the given tables in the warehouse. Write failures are raised, not skipped."""
    properties = {name: value for name, value in options.items() if name != "url"}
    for name, df in tables.items():
        # Rebalance so that the connection limit does not also cap upstream parallelism.
        df.hint("rebalance").write.jdbc(options["url"], name, "overwrite", properties)


def external_warehouse_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    with_detail: bool = False,
) -> DataFrame:
    """Build the star schema in `output` and load it and the analytical tables into the warehouse.

    Returns each table's row count and status ('loaded' or 'skipped'). If no warehouse is
    configured, the call triggers no Spark job and builds no star schema; the result is then a dry
    run over the analytical tables.
    """
    options = get_warehouse_options(spark)
    published = PublishedTables(spark, folder)
    tables = build_analytical_tables(
        published, published.raw("data_requests"), with_detail
    )
    if options:
        tables |= build_star_tables(
            write_star_schema(published, output or new_staging_path(spark, "star"))
        )
        copy_to_warehouse(tables, options)
    status = "loaded" if options else "skipped"
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count", f"'{status}' AS status"
        )
        for name, df in tables.items()
    )
