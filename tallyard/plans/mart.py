"""Long-format data mart for the dashboards, combining many datasets in one sparse table.

Every row is labelled with its `dataset` and `product`. Measures should not be summed across
products. National and state datasets never share a name.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.concurrency import run_concurrently
from tallyard.operators.periods import filter_to_year, with_yearly_change
from tallyard.operators.reshape import (
    conform_to_schema,
    union_by_name,
    explode_memberships,
)
from tallyard.plans import (
    areas,
    national,
    offences,
    offenders,
    outcomes,
    quality,
    trends,
)
from tallyard.products import (
    HOME_STATE,
    INCIDENTS,
    OFFENCES,
    OFFENDER_INCIDENTS,
    STATE_PRODUCTS,
    UNIQUE_OFFENDERS,
    Product,
)
from tallyard.sources.shared import STATEWIDE_VIEWS, share_tables
from tallyard.sources.tables import MEASURE_COLUMNS, Source, open_tables
from tallyard.sources.workbooks import (
    HOME_SHEET,
    PERSONS,
    STATES_LATEST_FILTER,
    TREND_FILTER,
    YOUTH_FILTER,
)
from tallyard.storage.workspace import stage

MART_SCHEMA = {
    "dataset": "string",
    "product": "string",
    "release_id": "bigint",
    "year": "int",
    "financial_year": "string",
    "country": "string",
    "state": "string",
    "jurisdiction": "string",
    "local_government_area": "string",
    "police_region": "string",
    "metro_regional": "string",
    "latitude": "double",
    "longitude": "double",
    "sex": "string",
    "age_group": "string",
    "age_band": "string",
    "offence_division": "string",
    "offence_subdivision": "string",
    "offence_subgroup": "string",
    "investigation_status": "string",
    "family_incident_flag": "string",
    "charge_status": "string",
    "table_name": "string",
    "measure_count": "bigint",
    "rate_per_100000": "double",
    "share_pct": "double",
    "yoy_count": "bigint",
    "yoy_pct": "double",
    "quality_score": "double",
}

# National dataset names mapped to their SQL filter conditions.
NATIONAL_TRENDS = {
    "Home and nation trend": f"{TREND_FILTER} AND sex = '{PERSONS}'",
    "Home youth trend": f"{YOUTH_FILTER} AND jurisdiction = '{HOME_STATE}'",
}
NATIONAL_DATASETS = {
    "Home sex": f"source_table = '{HOME_SHEET}' AND year_end = latest_year_end",
    "Youth by state": f"{YOUTH_FILTER} AND year_end = latest_year_end",
    "Home principal offence": (
        f"{STATES_LATEST_FILTER} AND offence_level = 'division' AND jurisdiction = '{HOME_STATE}'"
    ),
    **NATIONAL_TRENDS,
}


def mart_offence_datasets(spark: SparkSession, source: Source) -> DataFrame:
    """Build the seven statewide datasets on offences and incidents."""
    tables = share_tables(spark, source)
    tables.stage_views(*STATEWIDE_VIEWS)
    statuses_df = outcomes.status_shares(spark, tables)
    return _union_datasets(
        trends.statewide_product_trends(spark, tables).selectExpr(
            "'Statewide products' AS dataset", "* EXCEPT (avg_3yr)"
        ),
        _label_dataset(
            "Recorded offence divisions",
            OFFENCES,
            offences.division_trends(spark, tables).drop("share_pct"),
        ),
        _label_dataset(
            "Offence subdivision change",
            OFFENCES,
            offences.subdivision_change(spark, tables).selectExpr(
                "end_year AS year",
                *offences.SUBDIVISION_KEY,
                "end_count AS measure_count",
                "change_count AS yoy_count",
                "change_pct AS yoy_pct",
            ),
        ),
        _label_dataset(
            "Recorded offence subgroups",
            OFFENCES,
            offences.top_subgroups(spark, tables).select(
                "year", "offence_subgroup", "measure_count"
            ),
        ),
        _label_dataset(
            "Investigation status",
            OFFENCES,
            statuses_df.withColumnRenamed("status", "investigation_status").drop(
                "share_pct"
            ),
        ),
        _label_dataset(
            "Family incident offences",
            OFFENCES,
            outcomes.family_flag_share(spark, tables),
        ),
        _label_dataset(
            "Charge status",
            INCIDENTS,
            statuses_df.withColumnRenamed("status", "charge_status"),
        ),
    )


def mart_area_datasets(spark: SparkSession, source: Source) -> DataFrame:
    """Build the five geographic datasets: each product by area, zone trends and latest YoY change."""
    tables = open_tables(spark, source)
    stack_args = ", ".join(
        f"'LGA {p.name.lower()}', '{p.name}', {p.column}, {p.column}_rate"
        for p in STATE_PRODUCTS
    )
    products_by_area_df = areas.area_profile(spark, tables).selectExpr(
        f"stack({len(STATE_PRODUCTS)}, {stack_args}) AS (dataset, product, {', '.join(MEASURE_COLUMNS)})",
        *areas.AREA_YEAR_COLUMNS,
        "country",
        "state",
        "latitude",
        "longitude",
    )
    zones_df = areas.zone_trends(spark, tables).selectExpr(
        "year", "metro_regional", "measure_count", "avg_rate AS rate_per_100000"
    )
    yoy_df = tables.once("report_area_yoy", partial(areas.area_yoy, spark, tables))
    latest_yoy_df = filter_to_year(yoy_df).drop("yoy_rate")
    return _union_datasets(
        products_by_area_df.filter("measure_count IS NOT NULL"),
        _label_dataset("Metro regional recorded offences", OFFENCES, zones_df),
        _label_dataset("LGA YoY recorded offences", OFFENCES, latest_yoy_df),
    )


def mart_offender_datasets(spark: SparkSession, source: Source) -> DataFrame:
    """The four datasets on alleged offender incidents."""
    tables = open_tables(spark, source)
    datasets = {
        "Alleged offender age-sex": offenders.age_sex_trends(spark, tables),
        "Youth vs adult": offenders.youth_vs_adult(spark, tables)
        .filter("known_age_count IS NOT NULL")
        .selectExpr("year", "age_band", "known_age_count AS measure_count"),
        "Youth single year of age": offenders.youth_single_age(
            spark, tables
        ).selectExpr("year", "sex", "string(age) AS age_group", "measure_count"),
        "Principal alleged offender offence": offenders.principal_offence_totals(
            spark, tables
        ).drop("is_latest"),
    }
    return _union_datasets(
        *(_label_dataset(name, OFFENDER_INCIDENTS, df) for name, df in datasets.items())
    )


def mart_national_datasets(spark: SparkSession, source: Source) -> DataFrame:
    """Build the six datasets on unique offenders in one pass over the national records."""
    tables = open_tables(spark, source)
    national_df = tables.national()
    partition_keys = [*national.SHEET_KEY, "principal_offence"]
    yoy_df = (
        national_df.filter(
            f"offence_level = 'total' OR ({NATIONAL_DATASETS['Home principal offence']})"
        )
        .withColumn(
            "latest_year_end",
            F.max("year_end").over(Window.partitionBy(*partition_keys)),
        )
        .transform(
            with_yearly_change,
            by=[*partition_keys, "jurisdiction", "sex"],
            order=national.PERIOD_SORT_COLUMNS,
            measure=national.COUNT,
        )
    )
    dataset_filters = {"State totals": tables.layout.state_totals, **NATIONAL_DATASETS}
    conditions = {
        name: F.expr(condition) for name, condition in dataset_filters.items()
    }
    return explode_memberships(yoy_df, "dataset", conditions).selectExpr(
        "dataset",
        f"'{UNIQUE_OFFENDERS.name}' AS product",
        "release_id",
        "year_end AS year",
        "financial_year",
        "jurisdiction",
        "IF(dataset = 'Home sex', sex, NULL) AS sex",
        "age_group AS age_band",
        "IF(dataset = 'Home principal offence', principal_offence, NULL) AS offence_division",
        f"{national.COUNT} AS measure_count",
        f"{national.RATE} AS rate_per_100000",
        f"IF(dataset IN {tuple(NATIONAL_TRENDS)}, yoy_pct, NULL) AS yoy_pct",
    )


def mart_rows(
    spark: SparkSession, source: Source, expected_year: int = quality.EXPECTED_YEAR
) -> DataFrame:
    """Build the full mart: 24 datasets in one sparse table with a fixed schema.

    The dataset groups are staged concurrently first, so any build error is raised here,
    before an existing mart is overwritten.
    """
    tables = share_tables(spark, source)
    builders = (
        partial(_build_quality_dataset, expected_year=expected_year),
        mart_offence_datasets,
        mart_area_datasets,
        mart_offender_datasets,
        mart_national_datasets,
        _build_product_note_dataset,
    )

    def build_and_stage(
        builder: Callable[[SparkSession, Source], DataFrame],
    ) -> DataFrame:
        return conform_to_schema(stage(builder(spark, tables), "datasets"), MART_SCHEMA)

    return union_by_name(
        run_concurrently(
            spark, *(partial(build_and_stage, builder) for builder in builders)
        )
    )


def _build_quality_dataset(
    spark: SparkSession, source: Source, expected_year: int
) -> DataFrame:
    return quality.quality_scores(spark, source, expected_year).selectExpr(
        "'Data quality' AS dataset",
        "table_name",
        "row_count AS measure_count",
        "overall AS quality_score",
    )


def _build_product_note_dataset(spark: SparkSession, source: Source) -> DataFrame:
    return national.product_note(spark, source).selectExpr(
        "'Product note' AS dataset",
        "release_id",
        f"""stack(2, '{OFFENDER_INCIDENTS.name}', state_measure,
                     '{UNIQUE_OFFENDERS.name}', national_measure) AS (product, measure_count)""",
    )


def _label_dataset(name: str, product: Product, df: DataFrame) -> DataFrame:
    """Add `dataset` and `product` labels to a report, filtering out rows for other products."""
    if "product" in df.columns:
        df = df.filter(F.col("product") == product.name)
    return df.withColumns({"dataset": F.lit(name), "product": F.lit(product.name)})


def _union_datasets(*datasets: DataFrame) -> DataFrame:
    union_df = union_by_name(datasets)
    return union_df.select(*sorted(union_df.columns, key=list(MART_SCHEMA).index))
