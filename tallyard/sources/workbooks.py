"""Parse the national unique-offender workbooks from spreadsheet rows into tidy records.

Sheets are in wide format: the header row lists periods or jurisdictions once for the counts and
again for the rates. Parsing a row requires context from the rows above it: the header, the current
section and whether the total row has already appeared.

Parsing a sheet sequentially would limit it to one task. Instead, sheets are split into blocks of
rows. A single aggregation collects the small amount of metadata that later rows need from each
block. It is joined back to the rows, which can then be parsed independently and in parallel.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.figures import count_figure, rate_figure
from tallyard.functions.labels import (
    financial_year,
    heading_label,
    offence_level,
    year_end,
)
from tallyard.operators.aggregates import first_by
from tallyard.operators.evaluation import with_column_once
from tallyard.products import HOME_STATE, NATION

# The workbook layout of a release.
NATION_SHEET = "Table 1"
STATES_SHEET = "Table 6"
HOME_SHEET = "Table 8"
YOUTH_SHEET = "Table 20"
EXPECTED_SHEETS = (NATION_SHEET, STATES_SHEET, HOME_SHEET, YOUTH_SHEET)
HEADER_ROW = 5
PERSONS = "Persons"
ALL_AGES = "All ages 10+"
YOUTH_AGES = "Youth 10-17"

BLOCK_ROWS = 512

RECORD_KEY = (
    "release_id",
    "source_table",
    "financial_year",
    "jurisdiction",
    "sex",
    "age_group",
    "principal_offence",
)
RECORD_SCHEMA = {
    "release_id": "bigint",
    "source_workbook": "string",
    "source_table": "string",
    "financial_year": "string",
    "year_end": "int",
    "jurisdiction": "string",
    "sex": "string",
    "age_group": "string",
    "principal_offence": "string",
    "offence_level": "string",
    "offender_count": "bigint",
    "rate_per_100000_age_10_plus": "double",
}

# SQL predicates that select the published subsets of the records.
STATES_LATEST_FILTER = f"source_table = '{STATES_SHEET}'"
TREND_FILTER = (
    f"source_table IN ('{NATION_SHEET}', '{HOME_SHEET}') AND offence_level = 'total'"
)
YOUTH_FILTER = f"source_table = '{YOUTH_SHEET}'"

_BLOCK_EXPR = f"row_idx DIV {BLOCK_ROWS} AS block"
_IS_STATES_SHEET = f"sheet = '{STATES_SHEET}'"
_IS_DATA_ROW = f"row_idx > {HEADER_ROW} + IF({_IS_STATES_SHEET}, 1, 0)"


@dataclass(frozen=True)
class WorkbookLayout:
    """Edition-specific settings: the number of columns to read and the last year covered."""

    n_periods: int = 17
    n_jurisdictions: int = 8
    last_year: int = 2025

    def period(self, years_back: int = 0) -> str:
        """Return the label of the financial year `years_back` years before the edition's last."""
        end_year = self.last_year - years_back
        return f"{end_year - 1}–{end_year % 100:02d}"

    @property
    def state_totals(self) -> str:
        """The SQL predicate that selects the latest total for each jurisdiction."""
        return (
            f"source_table IN ('{NATION_SHEET}', '{STATES_SHEET}') AND offence_level = 'total' "
            f"AND financial_year = '{self.period()}'"
        )

    @property
    def count_columns(self) -> str:
        """The SQL expression for the expected number of count columns in a `sheet`."""
        return f"IF({_IS_STATES_SHEET}, {self.n_jurisdictions:d}, {self.n_periods:d})"


def extract_heading_cells(rows_df: DataFrame) -> DataFrame:
    """Explode the candidate heading cells into `position` and `raw_text`.

    Candidates are all cells of the header row, cell 0 of other rows, and cell 1 where cell 0 is
    empty. A row without cells produces one row with nulls in both columns.
    """
    slice_length = f"""CASE WHEN row_idx = {HEADER_ROW} THEN size(cells)
                     WHEN get(cells, 0) != '' THEN 1 ELSE 2 END"""
    return rows_df.selectExpr(
        "release_id",
        "sheet",
        "row_idx",
        f"posexplode_outer(slice(cells, 1, {slice_length})) AS (position, raw_text)",
    )


def parse_headings(headings_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Parse `raw_text` into label, offence level, jurisdiction, sex and financial year."""
    labelled_df = with_column_once(headings_df, "label", heading_label("raw_text"))
    return (
        labelled_df.join(aliases_df, F.expr("lower(label) = spelling"), "left")
        .withColumns(
            {
                "offence_level": offence_level("label"),
                "jurisdiction": F.expr("IF(kind = 'jurisdiction', canonical, NULL)"),
                "sex": F.expr("IF(kind = 'sex', canonical, NULL)"),
                "financial_year": financial_year("raw_text"),
            }
        )
        .drop(*aliases_df.columns)
    )


def sheet_layouts(
    rows_df: DataFrame, aliases_df: DataFrame, layout: WorkbookLayout
) -> DataFrame:
    """Return the row count, header count and validation status per release and expected sheet."""
    sheet_stats_df = (
        _summarise_blocks(rows_df, aliases_df)
        .withColumn("expected", F.explode(F.lit(list(EXPECTED_SHEETS))))
        .groupBy("release_id", "expected")
        .agg(
            F.expr("sum(IF(sheet = expected, row_count, 0)) AS row_count"),
            F.expr("max(IF(sheet = expected, size(header), 0)) AS headers_found"),
            F.expr("min(IF(sheet = expected, first_total, NULL)) AS first_total"),
        )
        .withColumnRenamed("expected", "sheet")
    )
    return sheet_stats_df.selectExpr(
        "* EXCEPT (first_total)",
        f"""CASE WHEN row_count = 0 THEN 'missing'
                 WHEN headers_found < {layout.count_columns} THEN 'bad_header'
                 WHEN sheet = '{NATION_SHEET}' AND first_total IS NULL THEN 'no_total'
                 ELSE 'ok' END AS status""",
    )


def extract_records(
    rows_df: DataFrame, aliases_df: DataFrame, layout: WorkbookLayout
) -> DataFrame:
    """Extract every record and its `row_idx` from the valid sheets, including duplicates."""
    rows_df = rows_df.filter(F.col("sheet").isin(*EXPECTED_SHEETS)).filter(
        f"row_idx >= {HEADER_ROW}"
    )
    cells_df = _extract_record_rows(
        rows_df,
        _resolve_block_structure(_summarise_blocks(rows_df, aliases_df), layout),
    ).selectExpr(
        "*",
        # National division rows are extracted for the last period only.
        f"inline(IF({_IS_STATES_SHEET} OR offence_level = 'total', header, slice(header, -1, 1)))",
    )
    records_df = cells_df.selectExpr(
        "release_id",
        "row_idx",
        "workbook AS source_workbook",
        "sheet AS source_table",
        f"IF({_IS_STATES_SHEET}, '{layout.period()}', heading) AS financial_year",
        f"""CASE sheet WHEN '{NATION_SHEET}' THEN '{NATION}'
                       WHEN '{HOME_SHEET}' THEN '{HOME_STATE}'
                       WHEN '{STATES_SHEET}' THEN heading ELSE section END AS jurisdiction""",
        f"IF(sheet = '{HOME_SHEET}', section, '{PERSONS}') AS sex",
        f"IF(sheet = '{YOUTH_SHEET}', '{YOUTH_AGES}', '{ALL_AGES}') AS age_group",
        "IF(offence_level = 'total', 'Total', label) AS principal_offence",
        "offence_level",
        f"offence_level = 'total' AND NOT {_IS_STATES_SHEET} AS in_series",
        "get(cells, position) AS count_cell",
        "get(cells, position + rate_offset) AS rate_cell",
    )
    measures = {
        "offender_count": count_figure("count_cell"),
        "rate_per_100000_age_10_plus": rate_figure("rate_cell"),
    }
    is_record = F.expr(f"NOT in_series OR coalesce({', '.join(measures)}) IS NOT NULL")
    return (
        records_df.withColumns(measures)
        .transform(with_column_once, "is_record", is_record)
        .filter("is_record")
        .withColumn("year_end", year_end("financial_year"))
        .select(*RECORD_SCHEMA, "row_idx")
    )


def deduplicate_records(records_df: DataFrame) -> DataFrame:
    """Deduplicate records by key, keeping the one with the lowest `row_idx`."""
    # Year and level are determined by the key. Grouping by them enables predicate pushdown on them.
    keys = [*RECORD_KEY, "year_end", "offence_level"]
    return first_by(records_df, keys, order="row_idx").select(*RECORD_SCHEMA)


def _summarise_blocks(rows_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Return each block's row count, distinct headers, first total row and section rows."""
    headings_df = parse_headings(extract_heading_cells(rows_df), aliases_df).selectExpr(
        "*",
        _BLOCK_EXPR,
        f"""IF(row_idx = {HEADER_ROW},
               IF({_IS_STATES_SHEET}, jurisdiction, financial_year), NULL) AS heading""",
        f"""IF(position = 1 AND {_IS_DATA_ROW},
               CASE sheet WHEN '{HOME_SHEET}' THEN sex WHEN '{YOUTH_SHEET}' THEN jurisdiction END,
               NULL) AS section""",
        f"position = 0 AND {_IS_DATA_ROW} AND offence_level = 'total' AS is_total_row",
    )
    blocks_df = headings_df.groupBy("release_id", "sheet", "block").agg(
        F.expr("count_if(coalesce(position, 0) = 0) AS row_count"),
        F.expr("""sort_array(collect_list(struct(position, heading))
                          FILTER (WHERE heading IS NOT NULL)) AS header"""),
        F.expr("min(row_idx) FILTER (WHERE is_total_row) AS first_total"),
        F.expr(
            "collect_list(struct(row_idx, section)) FILTER (WHERE section IS NOT NULL) AS sections"
        ),
    )
    distinct_headers = (
        "filter(header, (h, i) -> array_position(header.heading, h.heading) = i + 1)"
    )
    return blocks_df.withColumn("header", F.expr(distinct_headers))


def _resolve_block_structure(blocks_df: DataFrame, layout: WorkbookLayout) -> DataFrame:
    """Resolve the count columns, first total row and active sections per block of a valid sheet."""
    sheet_window = Window.partitionBy("release_id", "sheet").orderBy("block")
    all_blocks = sheet_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_blocks = sheet_window.rowsBetween(Window.unboundedPreceding, -1)
    count_headers = F.expr(f"slice(header, 1, {layout.count_columns})")
    return (
        blocks_df.withColumns(
            {
                "header": F.max(count_headers).over(all_blocks),
                "first_total": F.min("first_total").over(all_blocks),
                "carried_section": F.max(F.array_max("sections")).over(
                    preceding_blocks
                ),
            }
        )
        .filter(f"size(header) = {layout.count_columns}")
        .filter(f"sheet != '{NATION_SHEET}' OR first_total IS NOT NULL")
        .withColumn(
            "rate_offset",
            F.expr("array_max(header.position) - array_min(header.position) + 1"),
        )
    )


def _extract_record_rows(rows_df: DataFrame, block_metadata_df: DataFrame) -> DataFrame:
    """Return the rows that contain records, with their label, level, section and count columns."""
    data_rows_df = rows_df.filter(_IS_DATA_ROW).selectExpr("*", _BLOCK_EXPR)
    labelled_df = with_column_once(
        data_rows_df, "label", heading_label("get(cells, 0)")
    )
    level_expr = F.when(F.col("sheet") != YOUTH_SHEET, offence_level("label")).when(
        F.expr("startswith(lower(label), 'youth offender')"), "total"
    )
    section_expr = """coalesce(array_max(filter(sections, s -> s.row_idx < row_idx)),
                          carried_section).section"""
    return (
        with_column_once(labelled_df, "offence_level", level_expr)
        .filter("offence_level IS NOT NULL")
        # Force a sort-merge join: broadcasting the rows would parse a whole sheet in one task.
        .join(block_metadata_df.hint("merge"), ["release_id", "sheet", "block"])
        .withColumn("section", F.expr(section_expr))
        .filter(f"""CASE sheet
                WHEN '{NATION_SHEET}'
                    THEN row_idx <= first_total AND offence_level IN ('division', 'total')
                WHEN '{STATES_SHEET}' THEN row_idx <= first_total OR first_total IS NULL
                ELSE offence_level = 'total' AND section IS NOT NULL END""")
    )
