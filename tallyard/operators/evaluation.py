"""Helpers that control the cost of evaluating a column without changing its value."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, even when used in later filters.

    Predicate pushdown inlines a regular column's expression into every filter that references it,
    but the optimizer does not inline the output of a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def evaluated_first(rows: DataFrame) -> DataFrame:
    """Evaluate all columns before later filters, as `with_column_once` does for one column."""
    return rows.selectExpr("inline(array(struct(*)))")


def with_columns_apart(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns with large expressions, compiling each into a separate generated method.

    Spark codegen would otherwise put them all in one method, which the JVM takes seconds to
    optimise, if it does at all. Repeating an expression triggers subexpression elimination, which
    extracts it and still evaluates it once. A filter on such a column inlines both occurrences, so
    it should reference the column only once.
    """
    return rows.withColumns(
        {name: F.coalesce(value, value) for name, value in columns.items()}
    )
