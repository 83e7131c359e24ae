"""Parse CSV files stored in a text column, allowing for differing header spelling and order.

Spark's CSV reader matches columns by position, so it needs the same layout in every file. This
module resolves columns by name once per file, then splits lines with built-in functions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.figures import count_figure, rate_figure
from tallyard.functions.text import trimmed
from tallyard.operators.evaluation import evaluated_first, with_columns_apart
from tallyard.sources.headers import select_cells_by_header, with_header_positions

LOCATION_TYPE_SCHEMA = {
    "year": "int",
    "year_ending": "string",
    "local_government_area": "string",
    "location_type": "string",
    "offence_count": "bigint",
    "rate_per_100_000_population": "double",
}

# The quantifiers are possessive so that fields of any length match without backtracking. The
# closing quote is optional because a download can be truncated mid-field.
_QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)"
_EMPTY_ROW_PATTERN = r'\A(?:"")?+(?:,(?:"")?+)*+\z'
_BOM_PATTERN = r"\A\x{FEFF}"

_PARSERS_BY_TYPE = {
    "string": trimmed,
    "int": count_figure,
    "bigint": count_figure,
    "double": rate_figure,
}


def parse_csv_bodies(
    files: DataFrame, schema: Mapping[str, str], id_column: str = "fetch_id"
) -> DataFrame:
    """Parse each CSV `body` into one typed row per data line, tagged with the file ID.

    Each `schema` column is read from the first header whose standardised name matches.
    Missing columns and empty fields become null, and lines with only empty fields are dropped.
    """
    files_with_lines = files.filter("body IS NOT NULL").select(
        id_column,
        F.split(F.replace("body", F.lit("\r\n"), F.lit("\n")), "\n").alias("lines"),
    )
    header = _split_fields(F.regexp_replace(F.get("lines", 0), _BOM_PATTERN, ""))
    data_lines = (
        with_header_positions(files_with_lines, header, list(schema))
        .selectExpr(id_column, "positions", "posexplode(lines) AS (line_no, line)")
        .filter((F.col("line_no") > 0) & ~F.col("line").rlike(_EMPTY_ROW_PATTERN))
        .withColumn("fields", _split_fields(F.col("line")))
    )
    typed_columns = {
        name: _PARSERS_BY_TYPE[sql_type](name).try_cast(sql_type)
        for name, sql_type in schema.items()
    }
    return (
        data_lines.select(id_column, *select_cells_by_header("fields", list(schema)))
        .transform(with_columns_apart, {name: _unquote_field(name) for name in schema})
        .transform(with_columns_apart, typed_columns)
        .transform(evaluated_first)
    )


def _unquote_field(field: str) -> Column:
    unquoted_expr = rf"regexp_replace({field}, r'\A{_QUOTED_FIELD_PATTERN}', '$1')"
    return F.expr(f"""CASE WHEN {field} IN ('', '"', '""') THEN NULL
                 WHEN startswith({field}, '"') THEN replace({unquoted_expr}, '""', '"')
                 ELSE {field} END""")


def _split_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))
