"""Tests for the physical plan properties that let jobs scale to large inputs."""

import re

import pytest

from tallyard.operators import lookups
from tallyard.plans import areas, offences
from tallyard.plans.catalogue import FOLDER_REPORTS, REPORTS
from tallyard.sources import tables as table_sources
from tests.tables import (
    make_area_total_rows,
    make_form_row,
    make_offence_row,
    append_tables,
)

# Bytecode size limit beyond which the JVM does not JIT-compile a method.
JVM_HUGE_METHOD_BYTES = 8000

# Settings under which a few thousand rows behave like a table too large to broadcast.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def skewed_folder(tmp_path_factory):
    """Write skewed tables in which one area accounts for a third of the totals and forms."""
    folder = tmp_path_factory.mktemp("skewed")
    area_names = ["Capital" if i % 3 == 0 else f"Area {i}" for i in range(60000)]
    totals = make_area_total_rows(
        *((2026, name, str(i), str(i / 7)) for i, name in enumerate(area_names))
    )
    for file_index in range(4):
        append_tables(folder, lga_totals=totals[file_index::4])
    places = [
        {"local_government_area": "Capital", "metro_listed": True, "off_map": False}
    ]
    forms = [
        make_form_row(i, lga=name, start_year=-i) for i, name in enumerate(area_names)
    ]
    return append_tables(
        folder,
        lga_places=places,
        lga_offences=[make_offence_row(2026, "1")],
        request_forms=forms,
    )


@pytest.mark.parametrize(
    "name",
    [
        "product_ratio_guard",
        "product_note",
        "subdivision_movers",
        "headline_figures",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, dirty_folder, plan_of, name):
    plan = plan_of((REPORTS | FOLDER_REPORTS)[name](spark, dirty_folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


def test_scan_prunes_unused_columns(spark, dirty_folder, plan_of):
    plan = plan_of(offences.division_yoy(spark, dirty_folder))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<year:int,offence_division:string,offence_count:string>"
    ]
    assert "PushedFilters: [IsNotNull(year)]" in plan


def test_latest_year_filter_is_pushed_down(spark, sample_folder, dirty_folder, plan_of):
    assert "EqualTo(year,2026)" in plan_of(
        areas.area_latest_snapshot(spark, sample_folder)
    )
    assert "In(year, [2020,2024,2026])" in plan_of(
        areas.area_latest_snapshot(spark, dirty_folder)
    )


def test_broadcasts_only_tables_within_row_limit(
    spark, configured, monkeypatch, plan_of
):
    configured(LARGE_INPUT_SETTINGS)
    monkeypatch.setattr(lookups, "MAX_FEW_ROWS", 5)

    def is_broadcast(n_rows):
        lookup_df = lookups.broadcast_if_small(spark.range(n_rows))
        return "BroadcastHashJoin" in plan_of(
            lookups.lookup_join(spark.range(99), lookup_df, ["id"])
        )

    assert is_broadcast(5) and not is_broadcast(6)


@pytest.mark.parametrize("name", ["youth_single_age"])
def test_codegen_methods_stay_below_jit_size_limit(
    spark, dirty_folder, configured, capsys, name
):
    configured({"spark.sql.adaptive.enabled": "false"})
    (REPORTS | FOLDER_REPORTS)[name](spark, dirty_folder).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert sizes and all(0 < int(size) < JVM_HUGE_METHOD_BYTES for size in sizes)


def test_top_n_limit_is_applied_before_shuffle(spark, dirty_folder, plan_of):
    assert "row_number(), 20, Partial" in plan_of(
        areas.area_league_tables(spark, dirty_folder)
    )


@pytest.mark.parametrize("report", [areas.zone_trends])
def test_skewed_join_key_is_split_across_tasks(
    spark, skewed_folder, configured, monkeypatch, plan_of, report
):
    configured(LARGE_INPUT_SETTINGS)
    monkeypatch.setattr(table_sources, "MAX_BROADCAST_BYTES", 0)
    result_df = report(spark, skewed_folder)
    result_df.collect()
    assert "skew=true" in plan_of(result_df)
