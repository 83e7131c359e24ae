"""Alleged offender incidents by offence, outcome, sex and age.

The age sheets print subtotals among their rows. Every report here leaves those out, so nothing
is counted twice.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.classes import (
    AGE_BANDS,
    KNOWN_SEXES,
    classify_age_band,
    is_known_sex,
    is_sex,
    is_total,
    is_youth,
    single_youth_age,
)
from tallyard.operators.aggregates import sum_by, with_share
from tallyard.operators.periods import filter_to_year, latest_year
from tallyard.operators.reshape import pivot_sums
from tallyard.products import OFFENDER_INCIDENTS
from tallyard.sources.tables import Source, open_tables

# The youth sheet category that holds counts; all other categories hold rates.
YOUTH_COUNT_CATEGORY = "Alleged Offender Incidents"


def filter_known_sex_rows(ages: DataFrame) -> DataFrame:
    """Filter the age sheet to rows with a known sex, excluding all-ages subtotals."""
    return ages.filter(is_known_sex() & ~is_total("age_group"))


def pivot_by_sex(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum counts per key into `males` and `females` columns, matching sex case-insensitively."""
    return pivot_sums(df, keys, {sex: is_sex(sex) for sex in KNOWN_SEXES})


def principal_offence_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Alleged offender incidents per year and principal offence, marking the latest year."""
    incidents = open_tables(spark, source).statewide(OFFENDER_INCIDENTS)
    totals = sum_by(incidents, ["year", "offence_division", "offence_subdivision"])
    return totals.withColumn("is_latest", F.col("year") == latest_year(incidents))


def offender_outcome_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Alleged offender incidents per year and police outcome."""
    return sum_by(
        open_tables(spark, source).statewide(OFFENDER_INCIDENTS), ["year", "outcome"]
    )


def sex_by_division(
    spark: SparkSession, source: Source, year: int | None = None
) -> DataFrame:
    """Sum incidents by known sex and principal offence division for `year` (default: latest)."""
    incidents = filter_to_year(
        open_tables(spark, source).statewide(OFFENDER_INCIDENTS), year
    )
    return sum_by(incidents.filter(is_known_sex()), ["year", "sex", "offence_division"])


def age_sex_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Sum incidents by year, known sex and published age group, classified as youth or adult."""
    ages = filter_known_sex_rows(open_tables(spark, source).ages())
    return sum_by(ages, ["year", "sex", "age_group"]).withColumn(
        "age_band", classify_age_band()
    )


def age_distribution(
    spark: SparkSession, source: Source, year: int | None = None
) -> DataFrame:
    """Return male and female counts per published age band for `year` (default: latest)."""
    ages = filter_to_year(open_tables(spark, source).ages(), year)
    age_band_rows = ages.filter(is_known_sex() & F.col("age_group").isin(*AGE_BANDS))
    return pivot_by_sex(age_band_rows, ["year", "age_group"]).select(
        "year",
        F.array_position(F.lit(list(AGE_BANDS)), F.col("age_group"))
        .cast("int")
        .alias("band_no"),
        "age_group",
        is_youth().cast("int").alias("is_youth"),
        "males",
        "females",
        F.expr("males + females AS measure_count"),
    )


def sex_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly male and female shares of incidents with a known sex."""
    totals = sum_by(
        filter_known_sex_rows(open_tables(spark, source).ages()), ["year", "sex"]
    )
    return with_share(totals, within=["year"], decimals=1)


def youth_vs_adult(spark: SparkSession, source: Source) -> DataFrame:
    """Sum youth and adult incidents by year.

    `known_age_count` excludes unknown ages; `all_ages_count` counts them as adults.
    """
    ages = filter_known_sex_rows(open_tables(spark, source).ages())
    is_known_age = "age_group NOT RLIKE '(?i)unknown'"
    return ages.groupBy("year", classify_age_band().alias("age_band")).agg(
        F.expr(f"sum(measure_count) FILTER (WHERE {is_known_age}) AS known_age_count"),
        F.expr("sum(measure_count) AS all_ages_count"),
    )


def youth_single_age(spark: SparkSession, source: Source) -> DataFrame:
    """Sum youth incidents by year, sex and single year of age, flagging each year's peak age."""
    single_age_rows = (
        open_tables(spark, source)
        .youth()
        .filter((F.col("category") == YOUTH_COUNT_CATEGORY) & is_known_sex())
        .withColumn("age", single_youth_age())
        .filter("age IS NOT NULL")
    )
    age_total = F.sum("measure_count").over(
        Window.partitionBy("year").orderBy("age").rangeBetween(0, 0)
    )
    is_peak = F.expr("(both_sexes = max(both_sexes) OVER (PARTITION BY year)) IS TRUE")
    return (
        sum_by(single_age_rows, ["year", "sex", "age"])
        .withColumn("both_sexes", age_total)
        .withColumn("is_peak_age", is_peak)
        .drop("both_sexes")
    )
