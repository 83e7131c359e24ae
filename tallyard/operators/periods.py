"""Year filters, year-over-year change and rolling means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.percentages import percent_change
from tallyard.operators.lookups import broadcast_if_small, few_rows, lookup_join

# Years have four digits, so the distinct values are safe to collect.
MAX_YEARS = 10_000


def latest_year(df: DataFrame, unless: int | None = None) -> Column:
    """Return the maximum year as a scalar subquery, or `unless` as a literal if given."""
    return df.selectExpr("max(year)").scalar() if unless is None else F.lit(unless)


def earliest_year(df: DataFrame, unless: int | None = None) -> Column:
    """Return the minimum year as a scalar subquery, or `unless` as a literal if given."""
    return df.selectExpr("min(year)").scalar() if unless is None else F.lit(unless)


def collect_distinct_years(df: DataFrame) -> set[int | None]:
    """Collect the distinct years for use in partition pruning."""
    return {row.year for row in few_rows(df.select("year").distinct(), MAX_YEARS)}


def filter_to_year(df: DataFrame, year: int | None = None) -> DataFrame:
    """Filter to the given year, defaulting to the latest."""
    return df.filter(F.col("year") == latest_year(df, unless=year))


def filter_to_latest_year(df: DataFrame, per: str) -> DataFrame:
    """Filter each group to its own latest year.

    The years are also applied as a literal filter so the scan can skip other years' files. The
    per-group years are broadcast when small, because a shuffle would send each group to one task.
    """
    latest_years_df = df.groupBy(per).agg(F.expr("max(year) AS year"))
    years = sorted(collect_distinct_years(latest_years_df) - {None})
    df = df.filter(F.col("year").isin(years))
    latest_years_df = broadcast_if_small(
        df.groupBy(per).agg(F.expr("max(year) AS year"))
    )
    return lookup_join(df, latest_years_df, [per, "year"], "semi")


def with_yearly_change(
    series: DataFrame,
    by: Sequence[str],
    order: Sequence[str] = ("year",),
    measure: str = "measure_count",
) -> DataFrame:
    """Add `prev_count`, `yoy_count` and `yoy_pct` to time series with one row per period.

    Each row is compared with the previous available period, even across a gap.
    """
    prev_value = F.lag(measure).over(Window.partitionBy(*by).orderBy(*order))
    return series.withColumn("prev_count", prev_value).withColumns(
        {
            "yoy_count": F.expr(f"{measure} - prev_count"),
            "yoy_pct": percent_change("prev_count", measure),
        }
    )


def with_rolling_mean(
    series: DataFrame,
    by: Sequence[str],
    order: Sequence[str] = ("year",),
    measure: str = "measure_count",
    periods: int = 3,
) -> DataFrame:
    """Add `avg_<periods>yr`, a trailing mean that is null unless it covers `periods` values."""
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(1 - periods, Window.currentRow)
    )
    mean = F.when(F.count(measure).over(window) == periods, F.avg(measure).over(window))
    return series.withColumn(f"avg_{periods}yr", mean)


def change_between_years(
    df: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    measure: str = "measure_count",
) -> DataFrame:
    """Sum the measure per key for `start_year` and `end_year`, and compute the change.

    Both years are summed in one pass. `extra_aggs` are additional aggregates over the same groups.
    """
    totals_df = df.groupBy(*keys, "start_year", "end_year").agg(
        F.expr(f"sum(IF(year = start_year, {measure}, NULL)) AS start_count"),
        F.expr(f"sum(IF(year = end_year, {measure}, NULL)) AS end_count"),
        *extra_aggs,
    )
    return totals_df.withColumns(
        {
            "change_count": F.expr("end_count - start_count"),
            "change_pct": percent_change("start_count", "end_count"),
        }
    )
