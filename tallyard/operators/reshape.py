"""Helpers to union, pivot and conform DataFrames to a schema."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine DataFrames of at most one row into exactly one row; empty inputs yield nulls."""
    union_df = union_by_name(dfs)
    return union_df.selectExpr(*(f"max({name}) AS {name}" for name in union_df.columns))


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {sql_type}) AS {name}"
            for name, sql_type in schema.items()
        )
    )


def pivot_sums(
    df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    measure: str = "measure_count",
) -> DataFrame:
    """Pivot in one pass, summing the measure into one column per condition, defaulting to 0."""
    value, zero = F.col(measure), F.lit(0)
    return df.groupBy(*keys).agg(
        *(
            F.coalesce(F.sum(F.when(condition, value)), zero).alias(name)
            for name, condition in conditions.items()
        )
    )


def explode_memberships(
    df: DataFrame, output_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching group, with the group name in `output_col`.

    This extracts overlapping subsets in a single pass instead of one pass per subset.
    """
    matched_groups = F.array(
        *(F.when(condition, group) for group, condition in conditions.items())
    )
    return df.withColumn(output_col, F.explode(matched_groups)).filter(
        f"{output_col} IS NOT NULL"
    )


def typed_literal(value: Any, sql_type: StructType | str) -> Column:
    """Convert nested Python lists and dictionaries to a single literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), sql_type, {"mode": "FAILFAST"})


def constant_table(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from static records without using Python workers."""
    record_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    wrapper_schema = StructType().add("records", ArrayType(record_schema))
    return spark.tvf.inline(typed_literal({"records": records}, wrapper_schema).records)
