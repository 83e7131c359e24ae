"""Definitions of the six published sheets, with their cleaning, type parsing and flag columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.classes import is_total, is_youth, classify_zone
from tallyard.functions.figures import count_figure, rate_figure
from tallyard.functions.text import trimmed
from tallyard.operators.evaluation import with_columns_apart
from tallyard.operators.lookups import lookup_join
from tallyard.sources.schemas import AREA, OFFENCE_LEVELS, PUBLISHED_SCHEMAS

# Columns added at ingestion. They are populated even when the source row is blank.
METADATA_COLUMNS = ("row_no", "product", "published_at")


@dataclass(frozen=True)
class Sheet:
    """A published sheet. `key` is its natural key, which may have duplicates or nulls."""

    name: str
    key: tuple[str, ...]
    count: str
    rate: str
    count_printed_in: str | None = None

    @property
    def typed_schema(self) -> dict[str, str]:
        """The output schema of `typed`."""
        return {
            **PUBLISHED_SCHEMAS[self.name],
            self.count: "bigint",
            self.rate: "double",
        }

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Trim the string columns and parse the count and rate. No rows are dropped."""
        string_columns = [
            name for name, sql_type in self.typed_schema.items() if sql_type == "string"
        ]
        column_exprs = {
            **{column: trimmed(column) for column in string_columns},
            self.count: count_figure(self.count_printed_in or self.count),
            self.rate: rate_figure(self.rate),
        }
        return with_columns_apart(raw_df, column_exprs)

    def non_blank(self, raw_df: DataFrame) -> DataFrame:
        """Drop rows whose data columns are all null, then apply `typed`. Keeps unparseable rows."""
        data_columns = [name for name in raw_df.columns if name not in METADATA_COLUMNS]
        return self.typed(
            raw_df.filter(" OR ".join(f"{name} IS NOT NULL" for name in data_columns))
        )

    def with_common_names(self, typed_df: DataFrame) -> DataFrame:
        """Rename the measures to `measure_count` and `rate_per_100000`, as used by all reports."""
        return typed_df.withColumnsRenamed(
            {self.count: "measure_count", self.rate: "rate_per_100000"}
        )


OFFENCE_CELLS = Sheet(
    "lga_offences",
    key=(
        "year",
        AREA,
        "suburb",
        *OFFENCE_LEVELS,
        "investigation_status",
        "family_incident_flag",
    ),
    count="offence_count",
    rate="rate_per_100_000_population",
)
INCIDENT_CELLS = Sheet(
    "lga_incidents",
    key=(
        "year",
        AREA,
        "suburb",
        *OFFENCE_LEVELS,
        "charge_status",
        "family_incident_flag",
    ),
    count="incidents_recorded",
    rate="rate_per_100_000_population",
)
OFFENDER_CELLS = Sheet(
    "lga_offenders",
    key=(
        "year",
        AREA,
        "suburb",
        *OFFENCE_LEVELS[:2],
        "offence_group",
        "sex",
        "outcome",
    ),
    count="alleged_offender_incidents",
    rate="rate_per_100_000_population_10_years_and_older",
)
AREA_TOTALS = Sheet(
    "lga_totals",
    key=("product", "year", "police_region", AREA),
    count="measure_count",
    rate="rate_per_100_000_population",
)
AGE_SEX = Sheet(
    "offenders_age_sex",
    key=("year", "police_region", "sex", "age_group"),
    count="alleged_offender_incidents",
    rate="rate_per_100_000_population_10_years_and_older",
)
# This sheet stores counts and rates in one column, so that column is parsed as both.
YOUTH_METRICS = Sheet(
    "youth_metrics",
    key=("year", "police_region", "sex", "age_group", "category"),
    count="metric_count",
    rate="metric_value",
    count_printed_in="metric_value",
)

SHEETS = {
    sheet.name: sheet
    for sheet in (
        OFFENCE_CELLS,
        INCIDENT_CELLS,
        OFFENDER_CELLS,
        AREA_TOTALS,
        AGE_SEX,
        YOUTH_METRICS,
    )
}


def with_zone(
    areas_df: DataFrame, places_df: DataFrame, *place_columns: str
) -> DataFrame:
    """Join area rows to the places lookup to add `metro_regional` and any `place_columns`."""
    joined_df = lookup_join(
        areas_df, places_df.select(AREA, "metro_listed", *place_columns), [AREA]
    )
    return joined_df.withColumn(
        "metro_regional", classify_zone("police_region", "metro_listed")
    ).drop("metro_listed")


def with_geography_flags(totals_df: DataFrame, places_df: DataFrame) -> DataFrame:
    """Flag each row as a region subtotal or an area, and add the zone to area rows."""
    is_subtotal = is_total(AREA)
    return with_zone(totals_df, places_df).select(
        *totals_df.columns,
        is_subtotal.cast("int").alias("is_region_total"),
        F.when(is_subtotal, "Police region total")
        .otherwise("LGA")
        .alias("geography_type"),
        F.when(~is_subtotal, F.col("metro_regional")).alias("metro_regional"),
    )


def with_age_flags(ages_df: DataFrame) -> DataFrame:
    """Flag the subtotal rows and the youth rows of an age sheet."""
    return ages_df.withColumns(
        {
            "is_total_row": is_total("sex", "age_group").cast("int"),
            "is_youth": is_youth().cast("int"),
        }
    )
