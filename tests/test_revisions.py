"""Tests for upserting publications into the current cells table and the ledger."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyard.jobs.revisions import CurrentCellsTable, offence_revision_upsert
from tallyard.operators import revisions
from tallyard.sources.tables import PublishedTables
from tallyard.sql_definitions import get_sql_definition
from tallyard.storage import folders
from tallyard.streaming.ledger import CellLedger
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import snapshot_files, make_offence_row, append_tables


def test_merge_is_independent_of_batching_and_order(spark, dirty_folder, tmp_path):
    raw_df = PublishedTables(spark, dirty_folder).raw("lga_offences")
    for batch_index in (1, 0, 1):
        batch_df = raw_df.filter(
            f"pmod(hash(offence_count, published_at), 2) = {batch_index}"
        )
        CurrentCellsTable(spark, str(tmp_path)).merge(batch_df)
    table = CurrentCellsTable(spark, str(tmp_path))
    assert_matches_sql(
        table.read(), get_sql_definition("offence_revision_upsert"), dirty_folder
    )
    quarantined_rows = table.set_aside().collect()
    assert len(set(quarantined_rows)) == len(quarantined_rows) > 0
    assert {row.year for row in quarantined_rows} == {None}


@pytest.fixture
def load(spark, tmp_path_factory):
    def make_batch(*rows):
        folder = append_tables(tmp_path_factory.mktemp("load"), lga_offences=rows)
        return PublishedTables(spark, folder).raw("lga_offences")

    return make_batch


def find_changed_partitions(before, after):
    changed_files = {
        path for path, _ in before.items() ^ after.items() if path.endswith(".parquet")
    }
    return {Path(path).parent for path in changed_files}


def test_merge_rewrites_only_revised_bucket_and_rerun_is_noop(spark, load, tmp_path):
    table = CurrentCellsTable(spark, str(tmp_path))
    initial_df = load(
        *(
            make_offence_row(y, "5", suburb=str(n))
            for y in (2025, 2026)
            for n in range(40)
        )
    )
    table.merge(initial_df)
    before = snapshot_files(tmp_path / "current_cells")

    suppressed_row = make_offence_row(
        2026, "np", suburb="3", published_at=datetime(2026, 9, 1)
    )
    CurrentCellsTable(spark, str(tmp_path), n_buckets=99).merge(
        initial_df.union(load(suppressed_row))
    )
    after = snapshot_files(tmp_path / "current_cells")
    [partition] = find_changed_partitions(before, after)
    assert partition.parent.name == "year=2026" and len(after) == len(before)
    assert Counter(row.offence_count for row in table.read().collect()) == {
        5: 79,
        None: 1,
    }

    before_rerun = snapshot_files(tmp_path)
    table.merge(initial_df.union(load(suppressed_row)))
    assert snapshot_files(tmp_path) == before_rerun


def test_ledger_is_order_independent_and_idempotent(spark, dirty_folder, tmp_path):
    raw_df = PublishedTables(spark, dirty_folder).raw("lga_offences")
    for batch_index in (2, 0, 1, 0):
        before = snapshot_files(tmp_path)
        batch_df = raw_df.filter(
            f"pmod(hash(offence_count, published_at), 3) = {batch_index}"
        )
        CellLedger(spark, str(tmp_path), n_buckets=2).record(batch_df)
    totals_df = CellLedger(spark, str(tmp_path)).totals()
    assert_matches_sql(
        totals_df, get_sql_definition("stream_division_totals"), dirty_folder
    )
    assert snapshot_files(tmp_path) == before
    file_counts = Counter(
        file.parent for file in (tmp_path / "cell_ledger").rglob("*.parquet")
    )
    assert set(file_counts.values()) == {1}


def test_ledger_recovers_from_failure_between_cell_and_totals_writes(
    spark, load, tmp_path, monkeypatch
):
    CellLedger(spark, str(tmp_path)).record(load(make_offence_row(2026, "5")))
    revision_df = load(make_offence_row(2026, "7", published_at=datetime(2026, 9, 1)))
    original_write = DataFrameWriter.parquet

    def fail_on_totals_write(writer, path, **options):
        if path == str(tmp_path / "division_totals"):
            raise RuntimeError("stopped")
        original_write(writer, path, **options)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(DataFrameWriter, "parquet", fail_on_totals_write)
        CellLedger(spark, str(tmp_path)).record(revision_df)
    ledger = CellLedger(spark, str(tmp_path))
    ledger.record(revision_df)
    assert ledger.totals().collect() == [(2026, "A Harm", 1, 7)]


@pytest.fixture
def cell_writes(monkeypatch):
    """Record the output path of each Parquet write that contains cell rows."""
    paths = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        if "published_at" in writer._df.columns:
            paths.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return paths


def test_ledger_writes_new_partitions_once(spark, load, cell_writes, tmp_path):
    ledger = CellLedger(spark, str(tmp_path))
    for year in (2025, 2026):
        ledger.record(
            load(*(make_offence_row(year, "5", suburb=str(n)) for n in range(40)))
        )
    assert sorted(ledger.totals().collect()) == [
        (y, "A Harm", 40, 200) for y in (2025, 2026)
    ]
    assert len(cell_writes) == 2 and not any(
        Path(path).exists() for path in cell_writes
    )


def test_ledger_counts_null_keys_and_duplicates_once(spark, load, tmp_path):
    null_keys = dict.fromkeys(["local_government_area", "suburb", "offence_division"])
    blank_row = {"published_at": datetime(2026, 6, 1)}
    ledger = CellLedger(spark, str(tmp_path))
    ledger.record(load())
    ledger.record(
        load(
            *[
                make_offence_row(2026, "4", **null_keys),
                make_offence_row(None, "9"),
                blank_row,
            ]
            * 2
        )
    )
    assert ledger.totals().collect() == [(2026, None, 1, 4)]

    suppressed_row = make_offence_row(
        2026, None, published_at=datetime(2026, 9, 1), **null_keys
    )
    ledger.record(
        load(
            suppressed_row,
            make_offence_row(-1, "3"),
            make_offence_row(-1, "8", published_at=None),
        )
    )
    assert_same_rows(
        ledger.totals().collect(), [(2026, None, 1, None), (-1, "A Harm", 1, 3)]
    )


@pytest.mark.parametrize("n_moved", [0, 3])
def test_ledger_recovers_from_failure_while_moving_new_partitions(
    spark, load, tmp_path, monkeypatch, n_moved
):
    batch_df = load(*(make_offence_row(2026, "5", suburb=str(n)) for n in range(40)))
    original_rename = folders.rename_if_absent

    def fail_after_n_moves(*args):
        if len(list(tmp_path.glob("cell_ledger/*/bucket=*"))) == n_moved:
            raise RuntimeError("stopped")
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(folders, "rename_if_absent", fail_after_n_moves)
        CellLedger(spark, str(tmp_path)).record(batch_df)
    ledger = CellLedger(spark, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "cell_ledger")).count() == 40
    ledger.record(batch_df)
    assert ledger.totals().collect() == [(2026, "A Harm", 40, 200)]


def test_merge_writes_new_partitions_once(spark, load, cell_writes, tmp_path):
    table = CurrentCellsTable(spark, str(tmp_path))
    for year in (2025, 2026, None):
        table.merge(
            load(*(make_offence_row(year, "5", suburb=str(n)) for n in range(40)))
        )
    assert (table.read().count(), table.set_aside().count()) == (80, 40)
    assert len(cell_writes) == 3 and not any(
        Path(path).exists() for path in cell_writes
    )


def test_upsert_splits_batches_without_calling_count(spark, tmp_path, monkeypatch):
    older_rows = [make_offence_row(2025, "5", suburb=str(n)) for n in range(90)]
    latest_rows = [
        {**row, "year": 2026, "published_at": datetime(2026, 9, 1)}
        for row in older_rows[:20]
    ]
    folder = append_tables(tmp_path / "in", lga_offences=older_rows + latest_rows)
    monkeypatch.setattr(revisions, "ROWS_PER_SLICE", 40)
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda df: pytest.fail("counted again")
    )
    assert (
        len(offence_revision_upsert(spark, folder, str(tmp_path), buckets=1).collect())
        == 110
    )
    file_counts = Counter(
        file.parts[-3] for file in (tmp_path / "current_cells").rglob("*.parquet")
    )
    assert file_counts == {"year=2025": 3, "year=2026": 1}


def test_upsert_keeps_null_keys_and_quarantines_rows_without_year(spark, tmp_path):
    output_path = str(tmp_path / "Île 100%")
    folder = append_tables(tmp_path / "in", lga_offences=[])
    assert offence_revision_upsert(spark, folder, output_path).collect() == []

    null_keys = dict.fromkeys(["local_government_area", "suburb", "offence_division"])
    later_publication = {"published_at": datetime(2026, 9, 1)}
    older_rows = [
        make_offence_row(2026, "4", **null_keys),
        make_offence_row(None, "9"),
        make_offence_row(-1, "3", published_at=None),
    ]
    latest_rows = [
        make_offence_row(2026, "np", **null_keys, **later_publication),
        make_offence_row(None, "8", **later_publication),
        later_publication,
    ]
    append_tables(tmp_path / "in", lga_offences=(older_rows + latest_rows) * 2)
    for _ in range(2):
        cells_df = offence_revision_upsert(spark, folder, output_path).select(
            "year", "offence_count"
        )
        assert sorted(cells_df.collect()) == [(-1, 3), (2026, None)]
    quarantined_df = CurrentCellsTable(spark, output_path).set_aside()
    assert sorted(row.offence_count for row in quarantined_df.collect()) == [8, 9]
