"""A common interface to the typed tables that reports read, independent of their storage.

Every report and job takes a `source`: the path to a folder of published tables, or any `Tables`.
The same report can therefore run directly on the published sheets, on the analytical store, or on
aggregates that a job shares across reports.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.classes import is_area
from tallyard.products import OFFENCES, StateProduct
from tallyard.sources import workbooks
from tallyard.sources.csv_sheets import LOCATION_TYPE_SCHEMA, parse_csv_bodies
from tallyard.sources.fetches import (
    filter_successful_fetches,
    deduplicate_fetches,
    build_source_records,
)
from tallyard.sources.schemas import AREA, PUBLISHED_SCHEMAS, to_ddl
from tallyard.sources.sheets import AGE_SEX, AREA_TOTALS, SHEETS, YOUTH_METRICS, Sheet
from tallyard.sources.workbooks import WorkbookLayout
from tallyard.storage import folders
from tallyard.storage.formats import create_empty_table

MEASURE_COLUMNS = ("measure_count", "rate_per_100000")
LOCATION_COLUMNS = ("year", AREA, "location_type", "offence_count")

# Lookup tables up to this size on disk are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 8 * 1024 * 1024


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a published table or has the wrong type."""


class Tables(ABC):
    """Base class providing the typed tables and the views that reports have in common."""

    # Whether the typed tables are materialized on disk, so rereading does not repeat the cleaning.
    is_stored = False

    # The edition-specific layout of the national workbooks.
    layout: WorkbookLayout

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def typed(self, sheet: Sheet) -> DataFrame:
        """Return a sheet with strings trimmed and measures parsed. May include blank rows."""

    @abstractmethod
    def non_blank(self, sheet: Sheet) -> DataFrame:
        """Return `typed` without blank rows. Filtering them may require scanning every column."""

    @abstractmethod
    def places(self) -> DataFrame:
        """Return one row per listed area, with its coordinates and its map and zone flags."""

    @abstractmethod
    def national_printed(self) -> DataFrame:
        """Return the national records as published, including duplicates."""

    @abstractmethod
    def sources(self) -> DataFrame:
        """Return each source's publisher, licence, dates and catalogue URL; empty if no fetches."""

    @abstractmethod
    def location_types(self) -> DataFrame:
        """Return offences by area and location type, from fetches deduplicated by source."""

    def national(self) -> DataFrame:
        """Return the national records, deduplicated by key."""
        return workbooks.deduplicate_records(self.national_printed())

    def dated(self, sheet: Sheet) -> DataFrame:
        """Return a sheet's rows with a non-null year, using the standard measure column names."""
        return sheet.with_common_names(self.typed(sheet).filter("year IS NOT NULL"))

    def cells(self, product: StateProduct) -> DataFrame:
        """Return a product's suburb-level rows with a non-null year."""
        return self.dated(SHEETS[product.detail_table])

    def totals(self, *products: StateProduct) -> DataFrame:
        """Return area totals and subtotals with a non-null year. Defaults to all products."""
        totals_df = self._all_totals()
        product_names = [product.name for product in products]
        return (
            totals_df.filter(F.col("product").isin(product_names))
            if product_names
            else totals_df
        )

    def area_rows(self, *products: StateProduct) -> DataFrame:
        """Return the rows of `totals` for individual areas."""
        return self.totals(*products).filter(is_area())

    def statewide(self, product: StateProduct) -> DataFrame:
        """Return a product's measures by year and non-geographic dimensions. Use only in sums."""
        dimensions = [
            key
            for key in SHEETS[product.detail_table].key
            if key not in (AREA, "suburb")
        ]
        return self._summable(
            product.column, lambda: self.cells(product), dimensions, MEASURE_COLUMNS
        )

    def area_divisions(self) -> DataFrame:
        """Recorded offences by year, area and division. Use it only through sums."""
        dimensions = ["year", AREA, "offence_division"]
        return self._summable(
            "area_divisions", lambda: self.cells(OFFENCES), dimensions
        )

    def ages(self) -> DataFrame:
        """Alleged offender incidents by year, sex and age group. Use it only through sums."""
        return self._summable(
            "ages", lambda: self.dated(AGE_SEX), ["year", "sex", "age_group"]
        )

    def youth(self) -> DataFrame:
        """Return youth metrics as counts, by year, sex, age and category. Use only in sums."""
        dimensions = ["year", "sex", "age_group", "category"]
        return self._summable("youth", lambda: self.dated(YOUTH_METRICS), dimensions)

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build a result used by several reports. `SharedTables` computes it only once."""
        return build()

    def _all_totals(self) -> DataFrame:
        return self.dated(AREA_TOTALS).drop("year_ending")

    def _summable(
        self,
        name: str,
        rows: Callable[[], DataFrame],
        dimensions: Sequence[str],
        measures: Sequence[str] = ("measure_count",),
    ) -> DataFrame:
        """Select without pre-aggregating, so each report scans only the dimensions it uses."""
        return rows().select(*dimensions, *measures)


class PublishedTables(Tables):
    """A folder of published tables, each stored as `<name>.parquet` and cleaned on read."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: WorkbookLayout = WorkbookLayout(),
    ):
        super().__init__(spark)
        self.folder = str(folder)
        self.layout = layout

    def path(self, name: str) -> str:
        """Return the path of a published table, which may be a single file or a folder."""
        return folders.join(self.folder, f"{name}.parquet")

    def holds(self, name: str) -> bool:
        """Return whether the table exists in the folder."""
        return folders.exists(self.spark, self.path(name))

    def raw(self, name: str) -> DataFrame:
        """Read a published table with its declared schema, without cleaning it."""
        return self.spark.read.schema(to_ddl(PUBLISHED_SCHEMAS[name])).parquet(
            self.path(name)
        )

    def check_columns(self, *names: str) -> None:
        """Raise `SchemaMismatchError` if a declared column is missing or has the wrong type.

        Load jobs call this first, because a missing column would otherwise be read as all nulls.
        """
        for name in names:
            actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
            mismatches = [
                f"{column} is {actual_types.get(column, 'missing')}, expected {sql_type}"
                for column, sql_type in PUBLISHED_SCHEMAS[name].items()
                if actual_types.get(column)
                not in (sql_type, sql_type.removesuffix("_ntz"))
            ]
            if mismatches:
                raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")

    def typed(self, sheet: Sheet) -> DataFrame:
        return sheet.typed(self.raw(sheet.name))

    def non_blank(self, sheet: Sheet) -> DataFrame:
        return sheet.non_blank(self.raw(sheet.name))

    def places(self) -> DataFrame:
        return broadcast_if_small(self.raw("lga_places"), self.path("lga_places"))

    def aliases(self) -> DataFrame:
        """Return the alias lookup for the jurisdiction and sex labels used in the workbooks."""
        return broadcast_if_small(self.raw("label_aliases"), self.path("label_aliases"))

    def sheet_layouts(self) -> DataFrame:
        """Return the layout validation status and header count of each national sheet."""
        return workbooks.sheet_layouts(
            self.raw("sheet_rows"), self.aliases(), self.layout
        )

    def national_printed(self) -> DataFrame:
        return workbooks.extract_records(
            self.raw("sheet_rows"), self.aliases(), self.layout
        )

    def fetches(self) -> DataFrame:
        """Return the download log, or an empty DataFrame if the folder has none."""
        if self.holds("source_files"):
            return self.raw("source_files")
        return create_empty_table(self.spark, to_ddl(PUBLISHED_SCHEMAS["source_files"]))

    def sources(self) -> DataFrame:
        return build_source_records(self.fetches())

    def location_types(self) -> DataFrame:
        fetches_df = deduplicate_fetches(
            filter_successful_fetches(self.fetches()), per="source_key"
        )
        schema = {name: LOCATION_TYPE_SCHEMA[name] for name in LOCATION_COLUMNS}
        return parse_csv_bodies(fetches_df, schema).select(*LOCATION_COLUMNS)


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a source to `Tables`, treating a path as a folder of published tables."""
    return source if isinstance(source, Tables) else PublishedTables(spark, source)


def broadcast_if_small(lookup_df: DataFrame, path: str) -> DataFrame:
    """Add a broadcast hint if the lookup table's size on disk is within `MAX_BROADCAST_BYTES`."""
    is_small = (
        folders.size_in_bytes(lookup_df.sparkSession, path) <= MAX_BROADCAST_BYTES
    )
    return F.broadcast(lookup_df) if is_small else lookup_df
