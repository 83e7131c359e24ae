"""Tests for report parameters and for reports that cannot be expressed in SQL."""

import pytest
from tallyard.plans.catalogue import run_sql
from tallyard.plans.offences import (
    subdivision_change,
    subdivision_movers,
    top_subgroups,
)
from tallyard.products import (
    INCIDENTS,
    OFFENCES,
    OFFENDER_INCIDENTS,
    UNIQUE_OFFENDERS,
    IncomparableProductsError,
    product_ratio,
    union_products,
)
from tests.comparison import assert_same_rows, connect
from tests.tables import make_offence_row, append_tables


def test_products_of_different_classes_cannot_be_combined(spark):
    df = spark.range(1)
    assert union_products({OFFENCES: df, INCIDENTS: df}).count() == 2
    with pytest.raises(IncomparableProductsError, match="Financial year"):
        union_products({OFFENDER_INCIDENTS: df, UNIQUE_OFFENDERS: df})
    with pytest.raises(IncomparableProductsError, match="people"):
        product_ratio(UNIQUE_OFFENDERS, OFFENCES)


def test_run_sql_error_names_unknown_reports(spark):
    with pytest.raises(ValueError, match="called convictions"):
        run_sql(
            spark,
            "not read",
            "SELECT * FROM {zone_trends} JOIN {convictions} USING (year)",
        )


def test_years_and_top_n_are_configurable(spark, tmp_path):
    rows = [
        make_offence_row(2024, "10"),
        make_offence_row(2025, "15"),
        make_offence_row(2026, "99"),
    ]
    folder = append_tables(
        tmp_path,
        lga_offences=[*rows, make_offence_row(2025, "1", offence_subgroup="A12")],
    )
    change = subdivision_change(spark, folder, start_year=2024, end_year=2025).first()
    assert (change.start_count, change.end_count, change.change_pct) == (10, 16, 60.0)
    [top_row] = top_subgroups(spark, folder, year=2025, n=1).collect()
    assert (top_row.year, top_row.measure_count) == (2025, 15)


def test_movers_returns_top_and_bottom_n_from_same_ranking(spark, tmp_path):
    rows = [
        make_offence_row(
            year, str(1000 + growth * (year - 2025)), offence_subdivision=f"S{growth}"
        )
        for growth in range(20)
        for year in (2025, 2026)
    ]
    movers_df = subdivision_movers(
        spark, append_tables(tmp_path, lga_offences=rows), n=2
    )
    assert_same_rows(
        movers_df.select("rank_no", "offence_subdivision").collect(),
        [(1, "S19"), (2, "S18"), (19, "S1"), (20, "S0")],
    )
