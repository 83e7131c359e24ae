"""CSV exports for analysts: the standard tables, the named queries and the chart data."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.concurrency import run_concurrently
from tallyard.operators.reshape import constant_table
from tallyard.plans import (
    areas,
    national,
    offences,
    offenders,
    outcomes,
    quality,
    suite,
    trends,
)
from tallyard.plans.catalogue import Report, index_by_name, build_sql_reports
from tallyard.plans.charts import CHART_QUERIES
from tallyard.sources.shared import COMMON_VIEWS, share_tables
from tallyard.sources.tables import Source, Tables
from tallyard.storage import folders
from tallyard.storage.formats import read_csv, write_csv
from tallyard.storage.workspace import new_staging_path

ANALYSIS_TABLES = index_by_name(
    quality.quality_snapshot,
    national.jurisdiction_ranking,
    national.home_vs_nation,
    trends.statewide_product_trends,
    trends.product_comparison,
    offences.division_trends,
    offences.subdivision_change,
    offences.top_subgroups,
    outcomes.status_shares,
    outcomes.family_flag_share,
    areas.area_latest_snapshot,
    areas.area_yoy,
    areas.zone_trends,
    offenders.sex_share,
    offenders.youth_vs_adult,
)

# SQL expression for the name of an input file's parent directory.
PARENT_FOLDER_SQL = "split_part(_metadata.file_path, '/', -2)"


def write_reports(
    tables: Tables,
    reports: Mapping[str, Report],
    output_dir: str,
    writer: Callable[[DataFrame, str], None] = write_csv,
) -> dict[str, StructType]:
    """Write the reports concurrently to `<output_dir>/<name>`, and return their schemas."""

    def export_report(name: str) -> StructType:
        report_df = reports[name](tables.spark, tables)
        writer(report_df, folders.join(output_dir, name))
        return report_df.schema

    return dict(
        zip(
            reports,
            run_concurrently(
                tables.spark, *(partial(export_report, name) for name in reports)
            ),
        )
    )


def count_export_rows_and_columns(
    spark: SparkSession, export_dir: str, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Count the data rows and columns of each CSV export in a single scan of the written files."""
    max_columns = max(map(len, schemas.values()))
    fields = [f"field_{index}" for index in range(max_columns + 1)]
    paths = [folders.join(export_dir, name) for name in schemas]
    lines_df = read_csv(
        spark, paths, ", ".join(f"{field} string" for field in fields), header=False
    )
    # Every file starts with a header, and no row has more non-null fields than the header.
    non_null_count_sql = " + ".join(f"int({field} IS NOT NULL)" for field in fields)
    return (
        lines_df.selectExpr(
            f"{PARENT_FOLDER_SQL} AS export_name",
            "_metadata.file_name",
            f"{non_null_count_sql} AS filled",
        )
        .groupBy("export_name")
        .agg(
            F.expr("count(*) - count(DISTINCT file_name) AS row_count"),
            F.expr("max(filled) AS column_count"),
        )
    )


def export_analysis_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the fifteen standard analysis tables, and return their row and column counts."""
    return _export_reports(
        spark, source, ANALYSIS_TABLES, output or new_staging_path(spark, "exports")
    )


def chart_datasets(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the report's chart datasets, and return their row and column counts."""
    return _export_reports(
        spark,
        source,
        build_sql_reports(CHART_QUERIES),
        output or new_staging_path(spark, "charts"),
    )


def named_query_suite(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the 32 named query results by number and title, and return row and column counts."""
    manifest = [
        {
            "statement_no": number,
            "title": title,
            "export_name": suite.export_name(number, title),
        }
        for number, title in enumerate(suite.STATEMENTS, start=1)
    ]
    statements = {
        entry["export_name"]: suite.STATEMENTS[entry["title"]] for entry in manifest
    }
    counts_df = _export_reports(
        spark,
        source,
        build_sql_reports(statements),
        output or new_staging_path(spark, "suite"),
    )
    manifest_df = constant_table(
        spark, manifest, "statement_no int, title string, export_name string"
    )
    return manifest_df.join(counts_df, "export_name").select(
        *manifest_df.columns, "row_count", "column_count"
    )


def _export_reports(
    spark: SparkSession, source: Source, reports: Mapping[str, Report], output_dir: str
) -> DataFrame:
    tables = share_tables(spark, source)
    schemas = tables.while_staging(
        COMMON_VIEWS, lambda: write_reports(tables, reports, output_dir)
    )
    return count_export_rows_and_columns(spark, output_dir, schemas)
