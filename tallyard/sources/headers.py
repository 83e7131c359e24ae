"""Resolve columns by standardised header name, regardless of column order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.text import standard_name


def with_header_positions(
    sheets: DataFrame, header: Column, columns: Sequence[str]
) -> DataFrame:
    """Add `positions`, the zero-based index of each column's first header match (-1 if missing)."""
    positions_sql = ", ".join(
        f"int(array_position(_names, '{name}')) - 1" for name in columns
    )
    sheets_with_names = sheets.withColumn("_names", F.transform(header, standard_name))
    return sheets_with_names.withColumn(
        "positions", F.expr(f"array({positions_sql})")
    ).drop("_names")


def select_cells_by_header(cells_column: str, columns: Sequence[str]) -> list[Column]:
    """Return expressions that extract each column by its `positions` index (null if missing)."""
    return [
        F.expr(f"get({cells_column}, get(positions, {index})) AS {name}")
        for index, name in enumerate(columns)
    ]
