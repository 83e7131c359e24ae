"""Statewide trends of the three state products, and comparisons between them."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.operators.aggregates import sum_by
from tallyard.operators.periods import (
    change_between_years,
    with_rolling_mean,
    with_yearly_change,
)
from tallyard.operators.statistics import describe_in_place
from tallyard.products import (
    INCIDENTS,
    OFFENCES,
    OFFENDER_INCIDENTS,
    PRODUCTS,
    STATE_PRODUCTS,
    Product,
    StateProduct,
    are_comparable,
    product_ratio,
    union_products,
)
from tallyard.sources.tables import MEASURE_COLUMNS, Source, Tables, open_tables

# Unpivot the count and rate columns into one row per measure.
UNPIVOT_MEASURES_EXPR = """stack(2, 'count', double(measure_count), 'rate', rate_per_100000)
                 AS (measure, figure)"""


def aggregate_by_year(
    tables: Tables,
    products: Sequence[StateProduct] = STATE_PRODUCTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum counts and rates by product, year and any additional `by` columns.

    Rates in the detail sheets are additive because they all use the statewide population.
    """
    return union_products(
        {
            product: sum_by(tables.statewide(product), ["year", *by], MEASURE_COLUMNS)
            for product in products
        }
    )


def statewide_product_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's yearly count, rate, year-on-year change and three-year rolling mean."""
    changes = with_yearly_change(
        aggregate_by_year(open_tables(spark, source)), by=["product"]
    )
    return with_rolling_mean(changes, by=["product"]).drop("prev_count")


def statewide_descriptive_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return descriptive statistics for each product's yearly statewide count and rate."""
    yearly_measures = aggregate_by_year(open_tables(spark, source)).selectExpr(
        "product", UNPIVOT_MEASURES_EXPR
    )
    return describe_in_place(yearly_measures, ["product", "measure"], "figure")


def long_term_change(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's change from its earliest to latest year, overall and by division."""
    product_window = Window.partitionBy("product")
    yearly_totals = aggregate_by_year(
        open_tables(spark, source), by=["offence_division"]
    ).withColumns(
        {
            "start_year": F.min("year").over(product_window),
            "end_year": F.max("year").over(product_window),
        }
    )
    totals_by_scope = yearly_totals.selectExpr(
        "* EXCEPT (offence_division)",
        "stack(2, 'total', NULL, 'division', offence_division) AS (scope, offence_division)",
    )
    return change_between_years(
        totals_by_scope, ["product", "scope", "offence_division"]
    )


def product_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the counts of the three state products for each year they all cover.

    Includes the ratios of offences and alleged offenders per incident.
    """
    counts = _pivot_counts_by_year(open_tables(spark, source)).filter(
        _has_all_products(*STATE_PRODUCTS)
    )
    return counts.drop("products").withColumns(
        {
            "offences_per_incident": F.round(product_ratio(OFFENCES, INCIDENTS), 2),
            "offenders_per_incident": F.round(
                product_ratio(OFFENDER_INCIDENTS, INCIDENTS), 2
            ),
        }
    )


def product_ratio_guard(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ratio of each ordered product pair in its latest common year.

    Incomparable pairs have `comparable` set to 0 and a null year and ratio.
    """
    pairs = F.array(*(_latest_ratio(*pair) for pair in permutations(PRODUCTS, 2)))
    counts = _pivot_counts_by_year(open_tables(spark, source))
    return counts.agg(pairs.alias("pairs")).select(F.inline("pairs"))


def _pivot_counts_by_year(tables: Tables) -> DataFrame:
    """Pivot yearly counts to one column per product, listing those with rows in `products`."""
    count_columns = (
        F.expr(
            f"max(IF(product = '{product.name}', measure_count, NULL)) AS {product.column}"
        )
        for product in STATE_PRODUCTS
    )
    products = F.collect_list("product").alias("products")
    return aggregate_by_year(tables).groupBy("year").agg(*count_columns, products)


def _has_all_products(*products: Product) -> Column:
    return F.expr(
        " AND ".join(f"array_contains(products, '{p.name}')" for p in products)
    )


def _latest_ratio(numerator: Product, denominator: Product) -> Column:
    is_comparable = are_comparable(numerator, denominator)
    year = ratio = F.lit(None)
    if is_comparable:
        common_year = F.when(_has_all_products(numerator, denominator), F.col("year"))
        year = F.max(common_year)
        ratio = F.max_by(product_ratio(numerator, denominator), common_year)
    fields = F.struct(
        F.lit(numerator.name),
        F.lit(denominator.name),
        F.lit(is_comparable),
        year,
        ratio,
    )
    return fields.cast(
        "struct<numerator string, denominator string, comparable int, year int, ratio double>"
    )
