"""Jobs that write dashboard data: the data mart, CSV extracts, a JSON payload and a map layer."""

from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.concurrency import run_concurrently
from tallyard.jobs.exports import (
    PARENT_FOLDER_SQL,
    count_export_rows_and_columns,
    write_reports,
)
from tallyard.operators.reshape import constant_table, union_by_name
from tallyard.plans import (
    areas,
    mart,
    national,
    offences,
    offenders,
    outcomes,
    quality,
    trends,
)
from tallyard.plans.catalogue import Report, index_by_name, build_sql_reports
from tallyard.plans.charts import PAYLOAD_QUERIES
from tallyard.products import HOME_STATE, OFFENCES, PRODUCTS
from tallyard.sources.shared import COMMON_VIEWS, share_tables
from tallyard.sources.tables import Source, open_tables
from tallyard.storage import folders
from tallyard.storage.formats import read_json, write_csv, write_json, write_parquet
from tallyard.storage.workspace import new_staging_path

ZONE_NOTE = (
    "Metropolitan and regional are groupings made for analysis, not official geography."
)
SOURCE_NOTE = (
    "Published aggregates only. The dataset 'sources' names publishers and licences."
)


def build_extract_reports(
    expected_year: int = quality.EXPECTED_YEAR,
    threshold: float = quality.PUBLISH_THRESHOLD,
) -> dict[str, Report]:
    """Return the dashboard extract reports by name. None combines products into one measure."""
    return {
        "long_mart": partial(mart.mart_rows, expected_year=expected_year),
        "quality_report": partial(
            quality.quality_scores, expected_year=expected_year, threshold=threshold
        ),
    } | index_by_name(
        trends.statewide_product_trends,
        trends.product_comparison,
        offences.division_trends,
        outcomes.status_shares,
        outcomes.family_flag_share,
        areas.area_profile,
        areas.area_latest_snapshot,
        areas.area_yoy,
        areas.zone_trends,
        offenders.age_distribution,
        offenders.sex_share,
        offenders.youth_vs_adult,
        offenders.youth_single_age,
        offenders.principal_offence_totals,
        national.jurisdiction_ranking,
        national.national_trend_yoy,
        national.product_note,
    )


def write_mart(df: DataFrame, table_path: str, csv_copy: str) -> DataFrame:
    """Overwrite the mart and its CSV copy with `mart_rows` output, and return the stored mart."""
    mart_df, _ = run_concurrently(
        df.sparkSession,
        lambda: write_parquet(df, table_path),
        lambda: write_csv(df, csv_copy),
    )
    return mart_df


def long_mart(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the mart and a CSV copy; return row counts and control totals by dataset and product."""
    table_path = folders.join(
        output or new_staging_path(spark, "dashboard"), "long_mart"
    )
    mart_df = write_mart(
        mart.mart_rows(spark, source), table_path, csv_copy=f"{table_path}_csv"
    )
    return mart_df.groupBy("dataset", "product").agg(
        F.expr("count(*) AS row_count"), F.expr("sum(measure_count) AS count_sum")
    )


def dashboard_extracts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one CSV extract per dashboard dataset, and count the records written."""
    output_dir = output or new_staging_path(spark, "extracts")
    schemas = write_reports(
        share_tables(spark, source), build_extract_reports(), output_dir
    )
    counts_df = count_export_rows_and_columns(spark, output_dir, schemas)
    return counts_df.selectExpr("export_name AS extract_name", "row_count")


def dashboard_json_payload(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the web dashboard's datasets and notes as JSON, and return their record counts.

    Each dataset is written to its own directory, so a page loads only the data it displays.
    """
    output_dir = output or new_staging_path(spark, "payload")
    metadata_reports = {
        "product_caveats": _build_product_caveats,
        "sources": _build_sources_extract,
        "about": _build_about_extract,
    }
    reports = build_sql_reports(PAYLOAD_QUERIES) | metadata_reports
    tables = share_tables(spark, source)
    views = [partial(quality.quality_profile, spark), *COMMON_VIEWS]
    tables.while_staging(
        views, lambda: write_reports(tables, reports, output_dir, write_json)
    )

    lines_df = spark.read.text([folders.join(output_dir, name) for name in reports])
    dataset_names_df = constant_table(
        spark, [{"dataset": name} for name in reports], "dataset string"
    )
    return (
        union_by_name(
            [
                lines_df.selectExpr(f"{PARENT_FOLDER_SQL} AS dataset", "1 AS record"),
                dataset_names_df,
            ]
        )
        .groupBy("dataset")
        .agg(F.expr("count(record) AS records"))
    )


def area_map_records(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the symbol map layer to `<output>/area_map` as JSON records, and read it back."""
    layer_df = areas.area_map_layer(spark, source)
    path = folders.join(output or new_staging_path(spark, "dashboard"), "area_map")
    write_json(layer_df, path)
    return read_json(spark, path, layer_df.schema)


def _build_product_caveats(spark: SparkSession, source: Source) -> DataFrame:
    fields = ("name", "unit", "period_basis", "comparability_class", "caveat")
    schema = ", ".join(f"{field} string" for field in fields)
    return constant_table(spark, [asdict(product) for product in PRODUCTS], schema)


def _build_sources_extract(spark: SparkSession, source: Source) -> DataFrame:
    return open_tables(spark, source).sources().drop("fetch_id")


def _build_about_extract(spark: SparkSession, source: Source) -> DataFrame:
    return (
        open_tables(spark, source)
        .statewide(OFFENCES)
        .select(
            F.lit(f"Crime and justice statistics of {HOME_STATE}").alias("title"),
            F.lit(datetime.now(UTC).isoformat()).alias("generated_at"),
            F.min("year").alias("first_year"),
            F.max("year").alias("latest_year"),
            F.lit([SOURCE_NOTE, ZONE_NOTE]).alias("notes"),
        )
    )
