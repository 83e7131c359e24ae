"""Tests for file formats, append-only tables, staging and concurrent actions."""

import csv
import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyard.concurrency import run_concurrently
from tallyard.jobs.exports import count_export_rows_and_columns
from tallyard.storage import folders
from tallyard.storage.formats import read_csv, write_csv, write_json, write_parquet
from tallyard.storage.parts import PartitionedTableSpec, PartitionedTables
from tallyard.storage.workspace import get_shared_folder, short_lived_staging, stage

EDGE_CASE_TEXTS = [
    "a,b",
    'say "x"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "Île ≤",
    " pad ",
    "\\",
    "#x",
    "",
    None,
]


def test_csv_round_trips_edge_case_values(spark, tmp_path):
    timestamp = datetime(2026, 1, 2, 3, 4, 5, 678901)
    df = spark.createDataFrame(
        [(text, 0.1 + 0.2, timestamp) for text in EDGE_CASE_TEXTS],
        "text string, figure double, at timestamp_ntz",
    )
    write_csv(df.coalesce(1), str(tmp_path / "full"))
    write_csv(df.limit(0), str(tmp_path / "empty"))

    assert read_csv(spark, str(tmp_path / "full"), df.schema).collect() == df.collect()
    [file] = (tmp_path / "full").glob("*.csv")
    with file.open(newline="", encoding="utf-8") as handle:
        assert [row["text"] for row in csv.DictReader(handle)] == [
            t or "" for t in EDGE_CASE_TEXTS
        ]
    counts_df = count_export_rows_and_columns(
        spark, str(tmp_path), {"full": df.schema, "empty": df.schema}
    )
    assert sorted(counts_df.collect()) == [
        ("empty", 0, 3),
        ("full", len(EDGE_CASE_TEXTS), 3),
    ]


def test_json_has_explicit_nulls(spark, tmp_path):
    write_json(spark.sql("SELECT 1 AS a, double(NULL) AS b"), str(tmp_path / "records"))
    [file] = (tmp_path / "records").glob("*.json")
    assert json.loads(file.read_text()) == {"a": 1, "b": None}


def test_read_parts_opens_only_requested_partitions(spark, tmp_path):
    spec = PartitionedTableSpec("id bigint, part bigint", by=["part"])
    tables = PartitionedTables(spark, str(tmp_path), {"rows": spec})
    tables.replace_parts(
        {"rows": spark.range(6).selectExpr("id", "nullif(id % 3, 0) AS part")}
    )
    # Add a corrupt file so that the read fails if it opens this partition.
    (tmp_path / "rows" / "part=2" / "broken.parquet").write_text("not Parquet")
    partitions_df = spark.sql("VALUES (1L), (NULL) AS t (part)")
    assert sorted(
        row.id for row in tables.read_parts("rows", of=partitions_df).collect()
    ) == [0, 1, 3, 4]


def test_staging_uses_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in stage(spark.range(3), "test").inputFiles()
    )


def test_short_lived_staging_deletes_only_files_staged_in_its_scope(spark, tmp_path):
    outer_df = stage(spark.range(3), "test")
    with short_lived_staging(spark):
        temp_files = stage(outer_df, "test").inputFiles()
    assert temp_files and not any(folders.exists(spark, file) for file in temp_files)
    assert outer_df.count() == 3

    folders.delete_temp_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_table_overwrite_removes_stale_partitions(spark, configured, tmp_path):
    configured({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for partition in (1, 2):
        written_df = write_parquet(
            spark.sql(f"SELECT 0 AS n, {partition} AS part"), str(tmp_path), ["part"]
        )
    assert written_df.collect() == [(0, 2)]


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir(spark, tmp_path):
    stub_session = SimpleNamespace(
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
        conf={"spark.sql.warehouse.dir": str(tmp_path)},
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    assert {get_shared_folder(stub_session), get_shared_folder(stub_session)} == set(
        map(str, tmp_path.iterdir())
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
