"""Reports on published area totals: snapshots, rankings, year-over-year change and zone trends.

Each area's rate is based on its own population, so rates are compared or averaged, never summed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.classes import is_area
from tallyard.operators.aggregates import first_by
from tallyard.operators.periods import (
    filter_to_latest_year,
    latest_year,
    with_yearly_change,
)
from tallyard.operators.ranking import TopNSpec, top_n_lists
from tallyard.products import (
    HOME_STATE,
    INCIDENTS,
    NATION,
    OFFENCES,
    OFFENDER_INCIDENTS,
    STATE_PRODUCTS,
)
from tallyard.sources.schemas import AREA
from tallyard.sources.sheets import with_zone
from tallyard.sources.tables import MEASURE_COLUMNS, Source, Tables, open_tables

AREA_YEAR_COLUMNS = ("year", "police_region", AREA, "metro_regional")

AREA_RANKINGS = (
    TopNSpec("offence_count", 20, "measure_count", f"product = '{OFFENCES.name}'"),
    TopNSpec("offence_rate", 20, "rate_per_100000", f"product = '{OFFENCES.name}'"),
    TopNSpec(
        "lowest_offence_rate", 5, "-rate_per_100000", f"product = '{OFFENCES.name}'"
    ),
    TopNSpec("incident_rate", 10, "rate_per_100000", f"product = '{INCIDENTS.name}'"),
    TopNSpec(
        "offender_rate", 20, "rate_per_100000", f"product = '{OFFENDER_INCIDENTS.name}'"
    ),
)


def get_latest_area_rows(tables: Tables) -> DataFrame:
    """Return the area rows for each product's latest year, with no fallback to earlier years."""
    return filter_to_latest_year(tables.totals(), per="product").filter(is_area())


def area_latest_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return each area's count, rate, region and zone for each product's latest year."""
    tables = open_tables(spark, source)
    zoned_df = with_zone(get_latest_area_rows(tables), tables.places())
    return zoned_df.select("row_no", "product", *AREA_YEAR_COLUMNS, *MEASURE_COLUMNS)


def area_league_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Rank areas by highest count, and by highest and lowest rate, in the latest year.

    Counts favour large, busy areas, so rates are ranked too. Ties are broken by load order.
    """
    tables = open_tables(spark, source)
    ranked_df = top_n_lists(
        get_latest_area_rows(tables), AREA_RANKINGS, ties=["row_no"]
    )
    zoned_df = with_zone(ranked_df, tables.places())
    return zoned_df.select(
        "list_name", "rank_no", "row_no", *AREA_YEAR_COLUMNS, *MEASURE_COLUMNS
    )


def area_yoy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each area's change in recorded offences and rate since its previous available year.

    Rows are deduplicated by area and year, keeping the first loaded. Years whose previous count
    is missing or suppressed are excluded.
    """
    tables = open_tables(spark, source)
    previous_rate = f"lag(rate_per_100000) OVER (PARTITION BY {AREA} ORDER BY year)"
    changes_df = (
        _offence_changes(tables.area_rows(OFFENCES))
        .withColumn("yoy_rate", F.expr(f"rate_per_100000 - {previous_rate}"))
        .filter("prev_count IS NOT NULL")
    )
    zoned_df = with_zone(changes_df, tables.places())
    return zoned_df.select(
        *AREA_YEAR_COLUMNS, *MEASURE_COLUMNS, "yoy_count", "yoy_pct", "yoy_rate"
    )


def area_yoy_movers(
    spark: SparkSession, source: Source, risers: int = 20, fallers: int = 10
) -> DataFrame:
    """Rank areas by largest percentage rise and fall in recorded offences in the latest year."""
    tables = open_tables(spark, source)
    area_df = tables.area_rows(OFFENCES)
    latest_df = _offence_changes(area_df).filter(F.col("year") == latest_year(area_df))
    specs = [TopNSpec("rise", risers, "yoy_pct"), TopNSpec("fall", fallers, "-yoy_pct")]
    return with_zone(
        top_n_lists(latest_df, specs, ties=[AREA]), tables.places()
    ).selectExpr(
        "list_name AS direction",
        "rank_no",
        *AREA_YEAR_COLUMNS,
        "prev_count",
        "measure_count",
        "yoy_count",
        "round(yoy_pct, 1) AS yoy_pct",
    )


def zone_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Compare offences in metropolitan and regional areas by year. The mean rate is unweighted."""
    tables = open_tables(spark, source)
    zoned_df = with_zone(tables.area_rows(OFFENCES), tables.places())
    return zoned_df.groupBy("year", "metro_regional").agg(
        F.expr(f"count(DISTINCT {AREA}) AS areas"),
        F.expr("sum(measure_count) AS measure_count"),
        F.expr("avg(rate_per_100000) AS avg_rate"),
        F.expr("min(rate_per_100000) AS min_rate"),
        F.expr("max(rate_per_100000) AS max_rate"),
    )


def area_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the three products to one row per year, region and area, with location attributes.

    A single aggregation picks each product's first row, avoiding outer joins.
    """
    tables = open_tables(spark, source)
    agg_exprs = {}
    for product in STATE_PRODUCTS:
        product_row_no = f"IF(product = '{product.name}', row_no, NULL)"
        agg_exprs[product.column] = f"min_by(measure_count, {product_row_no})"
        agg_exprs[f"{product.column}_rate"] = (
            f"min_by(rate_per_100000, {product_row_no})"
        )
    wide_df = (
        tables.area_rows(*STATE_PRODUCTS)
        .groupBy("year", "police_region", AREA)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )
    return with_zone(wide_df, tables.places(), "latitude", "longitude").selectExpr(
        *AREA_YEAR_COLUMNS,
        *agg_exprs,
        f"'{NATION}' AS country",
        f"'{HOME_STATE}' AS state",
        "latitude",
        "longitude",
    )


def area_map_layer(spark: SparkSession, source: Source) -> DataFrame:
    """Recorded offences and mean rate per year for every area that can be drawn on a map."""
    tables = open_tables(spark, source)
    mappable_df = tables.places().filter("latitude IS NOT NULL AND NOT off_map")
    yearly_df = (
        tables.area_rows(OFFENCES)
        .groupBy("year", AREA)
        .agg(
            F.expr("sum(measure_count) AS measure_count"),
            F.expr("avg(rate_per_100000) AS rate_per_100000"),
        )
    )
    return yearly_df.join(mappable_df, AREA).select(
        "year", AREA, "latitude", "longitude", *MEASURE_COLUMNS
    )


def _offence_changes(area_df: DataFrame) -> DataFrame:
    """Compute yearly change per area, deduplicating first so each window has one row per year."""
    return with_yearly_change(
        first_by(area_df, [AREA, "year"], order="row_no"), by=[AREA]
    )
