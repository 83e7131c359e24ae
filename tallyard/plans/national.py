"""National unique offender reports, computed separately for each release."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.labels import year_end
from tallyard.functions.percentages import percent, percent_change, round_decimal_result
from tallyard.operators.aggregates import greatest_by, sum_by
from tallyard.operators.periods import (
    filter_to_year,
    with_rolling_mean,
    with_yearly_change,
)
from tallyard.products import (
    HOME_STATE,
    NATION,
    OFFENDER_INCIDENTS,
    UNIQUE_OFFENDERS,
    are_comparable,
)
from tallyard.sources import workbooks
from tallyard.sources.tables import PublishedTables, Source, open_tables
from tallyard.sources.workbooks import (
    HOME_SHEET,
    NATION_SHEET,
    PERSONS,
    STATES_SHEET,
    YOUTH_FILTER,
    YOUTH_SHEET,
    WorkbookLayout,
)

COUNT = "offender_count"
RATE = "rate_per_100000_age_10_plus"
SHEET_KEY = ("release_id", "source_table")
SERIES_KEY = (*SHEET_KEY, "jurisdiction", "sex")
PERIOD_SORT_COLUMNS = ("year_end", "financial_year")


def national_label_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw heading with its occurrence count and parsed fields."""
    tables = PublishedTables(spark, folder)
    headings = (
        workbooks.extract_heading_cells(tables.raw("sheet_rows"))
        .filter("raw_text IS NOT NULL")
        .groupBy("raw_text")
        .agg(F.expr("count(*) AS occurrences"))
    )
    parsed_headings = workbooks.parse_headings(headings, tables.aliases())
    return parsed_headings.withColumn("year_end", year_end("financial_year"))


def national_layout_check(
    spark: SparkSession, folder: str, n_periods: int = WorkbookLayout.n_periods
) -> DataFrame:
    """Validate the layout of each expected sheet per release and report any failure reason."""
    return PublishedTables(spark, folder, WorkbookLayout(n_periods)).sheet_layouts()


def jurisdiction_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank states in the latest year, by rate for all ages and by count for youth.

    Ties share a rank. The national total and states with a null metric get a null rank.
    """
    tables = open_tables(spark, source)
    records = tables.national().filter(
        f"({tables.layout.state_totals}) OR ({YOUTH_FILTER})"
    )
    metric = F.expr(
        f"IF(jurisdiction = '{NATION}', NULL, IF({YOUTH_FILTER}, {COUNT}, {RATE}))"
    )
    window = Window.partitionBy("release_id", "age_group")
    rank = F.rank().over(window.orderBy(metric.desc()))
    return (
        records.withColumn("latest", F.max("year_end").over(window))
        .filter("year_end = latest")
        .select(
            *SHEET_KEY,
            "age_group",
            "financial_year",
            "jurisdiction",
            COUNT,
            RATE,
            F.when(F.isnotnull(metric), rank).alias("rank_no"),
        )
    )


def national_trend_yoy(spark: SparkSession, source: Source) -> DataFrame:
    """Return the national, home state by sex and youth by state series with year-on-year change."""
    records = open_tables(spark, source).national()
    series = records.filter(
        f"source_table != '{STATES_SHEET}' AND offence_level = 'total'"
    )
    is_latest = F.col("year_end") == F.max("year_end").over(
        Window.partitionBy(*SHEET_KEY)
    )
    return (
        series.withColumn("is_latest", is_latest)
        .transform(with_yearly_change, SERIES_KEY, PERIOD_SORT_COLUMNS, COUNT)
        .transform(with_rolling_mean, SERIES_KEY, PERIOD_SORT_COLUMNS, COUNT)
        .select(
            *SERIES_KEY,
            "age_group",
            "financial_year",
            "year_end",
            COUNT,
            RATE,
            "yoy_count",
            "yoy_pct",
            "avg_3yr",
            "is_latest",
        )
    )


def national_principal_offences(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each jurisdiction's latest-year divisions by descending count, with the total last.

    Published cells are adjusted for confidentiality, so the total is never recomputed from them.
    """
    tables = open_tables(spark, source)
    latest_records = tables.national().filter(
        f"""source_table IN ('{NATION_SHEET}', '{STATES_SHEET}')
            AND financial_year = '{tables.layout.period()}'
            AND offence_level IN ('division', 'total')"""
    )
    window = Window.partitionBy(*SHEET_KEY, "jurisdiction").orderBy(
        F.expr("offence_level = 'total'"), F.desc(COUNT), "principal_offence"
    )
    position_no = F.row_number().over(window).alias("position_no")
    return latest_records.select(
        *SHEET_KEY,
        "jurisdiction",
        position_no,
        "principal_offence",
        "offence_level",
        COUNT,
        RATE,
    )


def home_vs_nation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the home state's national share, rate index, year-on-year change and youth share."""
    tables = open_tables(spark, source)
    latest_period = tables.layout.period()
    previous_period = tables.layout.period(years_back=1)
    is_home = _total_predicate(STATES_SHEET, HOME_STATE, latest_period)
    is_nation = _total_predicate(NATION_SHEET, NATION, latest_period)
    is_home_previous = _total_predicate(HOME_SHEET, HOME_STATE, previous_period)
    is_home_youth = _total_predicate(YOUTH_SHEET, HOME_STATE, latest_period)
    metrics = (
        tables.national()
        .filter(f"offence_level = 'total' AND sex = '{PERSONS}'")
        .filter(" OR ".join([is_home, is_nation, is_home_previous, is_home_youth]))
        .groupBy("release_id")
        .agg(
            F.expr(f"any({is_home}) AND any({is_nation}) AS has_both"),
            F.expr(f"max({COUNT}) FILTER (WHERE {is_home}) AS home_offenders"),
            F.expr(f"max({RATE}) FILTER (WHERE {is_home}) AS home_rate"),
            F.expr(f"max({COUNT}) FILTER (WHERE {is_nation}) AS nation_offenders"),
            F.expr(f"max({RATE}) FILTER (WHERE {is_nation}) AS nation_rate"),
            F.expr(f"max({COUNT}) FILTER (WHERE {is_home_previous}) AS home_before"),
            F.expr(
                f"max({COUNT}) FILTER (WHERE {is_home_youth}) AS home_youth_offenders"
            ),
        )
    )
    return metrics.filter("has_both").select(
        "release_id",
        F.lit(latest_period).alias("financial_year"),
        "home_offenders",
        "home_rate",
        "nation_offenders",
        "nation_rate",
        percent("home_offenders", "nation_offenders", 1).alias("home_share_pct"),
        round_decimal_result(percent("home_rate", "nation_rate"), 1).alias(
            "home_rate_index"
        ),
        percent_change("home_before", "home_offenders", 1).alias("home_yoy_pct"),
        "home_youth_offenders",
        percent("home_youth_offenders", "home_offenders", 1).alias(
            "home_youth_share_pct"
        ),
    )


def product_note(spark: SparkSession, source: Source) -> DataFrame:
    """Return the state incident count and the unique offender count, flagged as not comparable."""
    tables = open_tables(spark, source)
    state_total = sum_by(filter_to_year(tables.statewide(OFFENDER_INCIDENTS)), ["year"])
    persons = tables.national().filter(
        f"source_table = '{HOME_SHEET}' AND sex = '{PERSONS}'"
    )
    return (
        greatest_by(persons, ["release_id"], [*PERIOD_SORT_COLUMNS, COUNT])
        .withColumn(
            "state", state_total.selectExpr("struct(year, measure_count)").scalar()
        )
        .selectExpr(
            "release_id",
            f"'{OFFENDER_INCIDENTS.period_basis} ' || state.year AS state_period",
            "state.measure_count AS state_measure",
            f"'{UNIQUE_OFFENDERS.period_basis} ' || financial_year AS national_period",
            f"{COUNT} AS national_measure",
            f"{are_comparable(OFFENDER_INCIDENTS, UNIQUE_OFFENDERS):d} AS comparable",
        )
    )


def _total_predicate(sheet: str, jurisdiction: str, period: str) -> str:
    return (
        f"(source_table = '{sheet}' AND jurisdiction = '{jurisdiction}' "
        f"AND financial_year = '{period}')"
    )
