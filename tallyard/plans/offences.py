"""Statewide reports by offence division, subdivision and subgroup."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.operators.aggregates import sum_by, with_share
from tallyard.operators.periods import (
    change_between_years,
    earliest_year,
    filter_to_year,
    latest_year,
    with_yearly_change,
)
from tallyard.operators.ranking import top_n
from tallyard.operators.rollup import rollup_with_places
from tallyard.plans.trends import aggregate_by_year
from tallyard.products import INCIDENTS, OFFENCES
from tallyard.sources.schemas import AREA, OFFENCE_LEVELS
from tallyard.sources.tables import MEASURE_COLUMNS, Source, open_tables

SUBDIVISION_KEY = OFFENCE_LEVELS[:2]
LEVEL_NAMES = ("total", "division", "subdivision", "subgroup")


def division_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return each division's yearly count, rate and share for offences and incidents."""
    tables = open_tables(spark, source)
    totals = aggregate_by_year(tables, [OFFENCES, INCIDENTS], by=["offence_division"])
    return with_share(totals, within=["product", "year"], decimals=1)


def division_yoy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each division's change in recorded offences since its previous available year."""
    totals = sum_by(
        open_tables(spark, source).statewide(OFFENCES), ["year", "offence_division"]
    )
    changes = with_yearly_change(totals, by=["offence_division"]).filter(
        "prev_count IS NOT NULL"
    )
    return changes.withColumn("yoy_pct", F.round("yoy_pct", 1))


def subdivision_change(
    spark: SparkSession,
    source: Source,
    start_year: int | None = None,
    end_year: int | None = None,
) -> DataFrame:
    """Compare counts and rates between two years for subdivisions present in both.

    `start_year` and `end_year` default to the earliest and latest years in the data.
    """
    offences = open_tables(spark, source).statewide(OFFENCES)
    comparison_rows = offences.withColumns(
        {
            "start_year": earliest_year(offences, unless=start_year),
            "end_year": latest_year(offences, unless=end_year),
        }
    ).filter("year = start_year OR year = end_year")
    changes = change_between_years(
        comparison_rows,
        SUBDIVISION_KEY,
        F.expr("sum(IF(year = start_year, rate_per_100000, NULL)) AS start_rate"),
        F.expr("sum(IF(year = end_year, rate_per_100000, NULL)) AS end_rate"),
        F.expr("any(year = start_year) AND any(year = end_year) AS in_both"),
    )
    valid_df = changes.filter("in_both").dropna(subset=SUBDIVISION_KEY)
    return valid_df.selectExpr(
        "* EXCEPT (in_both, start_rate, end_rate)", "start_rate", "end_rate"
    )


def subdivision_movers(
    spark: SparkSession, source: Source, n: int = 8, min_base: int = 1000
) -> DataFrame:
    """Return the top and bottom `n` subdivisions from one ranking of long-term percentage change.

    Subdivisions starting below `min_base` are excluded, as small bases give volatile percentages.
    """
    period_window = Window.partitionBy("start_year", "end_year")
    rank_window = period_window.orderBy(F.desc("change_pct"), *SUBDIVISION_KEY)
    return (
        subdivision_change(spark, source)
        .filter((F.col("start_count") >= min_base) & F.isnotnull("end_count"))
        .withColumns(
            {
                "rank_no": F.row_number().over(rank_window),
                "last": F.count("*").over(period_window),
            }
        )
        .filter(F.expr("least(rank_no, last - rank_no + 1)") <= n)
        .select("rank_no", *SUBDIVISION_KEY, "start_count", "end_count", "change_pct")
    )


def subdivision_rate_leaders(
    spark: SparkSession, source: Source, n: int = 15
) -> DataFrame:
    """Return the top `n` subdivisions by latest-year rate, with their earliest-year rates."""
    subdivision_rates = subdivision_change(spark, source).filter("end_rate IS NOT NULL")
    # Round so that equal rates tie regardless of floating-point summation order.
    sort_order = [F.round("end_rate", 6).desc(), *SUBDIVISION_KEY]
    return top_n(subdivision_rates, ["end_year"], sort_order, n).select(
        "rank_no", *SUBDIVISION_KEY, "start_year", "end_year", "start_rate", "end_rate"
    )


def top_subgroups(
    spark: SparkSession, source: Source, year: int | None = None, n: int = 15
) -> DataFrame:
    """Return the top `n` offence subgroups by count for `year` (default: latest)."""
    offences = filter_to_year(open_tables(spark, source).statewide(OFFENCES), year)
    totals = sum_by(offences, ["year", *OFFENCE_LEVELS], MEASURE_COLUMNS)
    sort_order = [F.desc("measure_count"), *map(F.asc_nulls_last, OFFENCE_LEVELS)]
    return top_n(totals, ["year"], sort_order, n)


def fastest_growing_subgroups(
    spark: SparkSession, source: Source, n: int = 20, min_base: int = 500
) -> DataFrame:
    """Return the top `n` subgroups by year-on-year growth in the latest year.

    The previous count must be at least `min_base`. Subgroup labels are not unique, so the
    grouping key includes all three offence levels.
    """
    offences = open_tables(spark, source).statewide(OFFENCES)
    changes = with_yearly_change(
        sum_by(offences, ["year", *OFFENCE_LEVELS]), by=OFFENCE_LEVELS
    )
    candidates = changes.filter(
        (F.col("year") == latest_year(offences))
        & (F.col("prev_count") >= min_base)
        & F.isnotnull("measure_count")
    )
    sort_order = [F.desc("yoy_pct"), *map(F.asc_nulls_last, OFFENCE_LEVELS)]
    return top_n(candidates, ["year"], sort_order, n).selectExpr(
        "rank_no",
        "year",
        *OFFENCE_LEVELS,
        "prev_count",
        "measure_count",
        "round(yoy_pct, 1) AS yoy_pct",
    )


def offence_hierarchy_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up statewide offences to each hierarchy level, with distinct area and suburb counts.

    `offence_level` distinguishes subtotal nulls from null labels in the source. Offence counts
    are additive across levels; the distinct counts in `areas` and `suburbs` are not.
    """
    cells = open_tables(spark, source).cells(OFFENCES)
    location_columns = {"areas": AREA, "suburbs": "suburb"}
    rollup_df = rollup_with_places(
        cells, "year", OFFENCE_LEVELS, MEASURE_COLUMNS, location_columns
    )
    level = F.get(F.lit(list(LEVEL_NAMES)), "depth").alias("offence_level")
    return rollup_df.select(
        "year", level, *OFFENCE_LEVELS, *MEASURE_COLUMNS, *location_columns
    )
