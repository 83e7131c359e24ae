"""Test the optimisations that limit shuffle volume and task size for large inputs."""

import re

import pytest

from tallyard.jobs.revisions import CurrentCellsTable
from tallyard.operators import lookups, periods, revisions
from tallyard.sources.tables import PublishedTables
from tallyard.sql_definitions import get_sql_definition
from tallyard.streaming.ledger import CellLedger
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def steps_of(capsys):
    """Return a function that lists a DataFrame's physical plan lines, final operator first."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out.splitlines()

    return explain


@pytest.fixture
def sliced_load(spark, dirty_folder, monkeypatch):
    """Return input with several slices per bucket, and fail on any hint to reshuffle by bucket."""
    raw_df = PublishedTables(spark, dirty_folder).raw("lga_offences")
    monkeypatch.setattr(revisions, "ROWS_PER_SLICE", raw_df.count() // 5)
    original_hint = type(raw_df).hint

    def reject_bucket_hint(df, name, *columns):
        assert "bucket" not in columns
        return original_hint(df, name, *columns)

    monkeypatch.setattr(type(raw_df), "hint", reject_bucket_hint)
    return raw_df


def test_merge_into_new_partitions_shuffles_once(
    spark, dirty_folder, sliced_load, tmp_path
):
    cells_table = CurrentCellsTable(spark, str(tmp_path), n_buckets=2)
    cells_table.merge(sliced_load)
    assert_matches_sql(
        cells_table.read(), get_sql_definition("offence_revision_upsert"), dirty_folder
    )


def test_deduplication_sorts_and_shuffles_once(spark, dirty_folder, steps_of):
    raw_df = PublishedTables(spark, dirty_folder).raw("lga_offences")
    keys = ["year", "local_government_area", "suburb"]
    plan = "".join(
        steps_of(revisions.deduplicate_by_location(raw_df, keys, ["published_at"], 4))
    )
    assert re.findall(r"\b(Sort|Exchange) ", plan) == ["Sort", "Exchange"]


@pytest.mark.parametrize("limit", [0, 10])
def test_upserts_are_correct_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(revisions, "MAX_BROADCAST_KEYS", limit)
    # The hash function skips nulls, so the first two keys collide.
    current_df = spark.sql(
        "VALUES ('a', NULL, 1), (NULL, 'a', 9), ('b', 'b', 1) AS t (x, y, n)"
    )
    incoming_df = spark.sql("VALUES ('a', NULL, 2), ('c', 'c', 1) AS t (x, y, n)")
    upserts_df = revisions.find_upserts(incoming_df, current_df, ["x", "y"], ["n"])
    assert sorted(upserts_df.collect()) == [("a", None, 2, (1,)), ("c", "c", 1, None)]
    unchanged_df = revisions.filter_unchanged_rows(
        current_df, incoming_df, ["x", "y"]
    ).orderBy("n")
    assert unchanged_df.collect() == [("b", "b", 1), (None, "a", 9)]


def test_ledger_batch_for_new_partitions_shuffles_once(
    spark, dirty_folder, sliced_load, tmp_path
):
    ledger = CellLedger(spark, str(tmp_path), n_buckets=2)
    ledger.record(sliced_load)
    assert_matches_sql(
        ledger.totals(), get_sql_definition("stream_division_totals"), dirty_folder
    )


def test_batch_shuffle_keeps_high_cardinality_columns_adjacent(
    spark, dirty_folder, tmp_path, capsys
):
    raw_df = PublishedTables(spark, dirty_folder).raw("lga_offences")
    CellLedger(spark, str(tmp_path))._newest_of_each_cell(raw_df).explain("formatted")
    [exchange_input] = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert re.findall(r"(\w+)#", exchange_input)[:3] == [
        "key_high",
        "key_low",
        "offence_count",
    ]


def test_latest_year_filter_avoids_partition_skew(spark, configured):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(800, numPartitions=8).selectExpr(
        "string(id % 2) AS name", "int(2023 + id % 4) AS year"
    )
    latest_df = periods.filter_to_latest_year(df, per="name")
    partition_counts = (
        latest_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert [row["count"] for row in partition_counts.collect()] == [50] * 8


def test_latest_year_filter_skips_broadcast_for_many_groups(
    spark, configured, monkeypatch, steps_of
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(lookups, "MAX_FEW_ROWS", 2)
    values = (
        "('a', 2020), ('a', 2026), ('a', 2026), ('b', 2020), ('c', NULL), (NULL, 2026)"
    )
    latest_df = periods.filter_to_latest_year(
        spark.sql(f"VALUES {values} AS t (name, year)"), per="name"
    )
    assert not any("Broadcast" in line for line in steps_of(latest_df))
    assert_same_rows(
        latest_df.collect(), [("a", 2026), ("a", 2026), ("b", 2020), (None, 2026)]
    )
