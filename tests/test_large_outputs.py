"""Test the optimisations that limit disk usage and task size for large outputs."""

import csv
import gzip
import json
from pathlib import Path

from tallyard.jobs.dashboard import area_map_records
from tallyard.jobs.requests import read_extract, request_extracts
from tallyard.session import with_setting
from tallyard.storage import formats
from tallyard.storage.sizes import estimate_input_bytes
from tests.tables import (
    make_area_total_rows,
    make_form_row,
    make_offence_row,
    append_tables,
)

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_json_from_large_tables_is_gzipped(spark, dirty_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(formats, "MAX_PLAIN_INPUT_BYTES", 100)
    output_df = area_map_records(spark, dirty_folder, str(tmp_path))
    contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.json.gz")
    ]
    records = [
        json.loads(line) for content in contents for line in content.splitlines()
    ]
    assert len(records) == output_df.count() > 0


def test_input_size_estimate_handles_special_characters_in_path(spark, tmp_path):
    folder = append_tables(
        tmp_path / "Île 100%", lga_offences=[make_offence_row(2026, "1")]
    )
    [file] = Path(folder, "lga_offences.parquet").iterdir()
    assert (
        estimate_input_bytes(spark.read.parquet(str(file.parent)))
        == file.stat().st_size
    )
    assert estimate_input_bytes(spark.range(3)) == 0


def test_setting_is_restored_after_last_overlapping_context_exits(spark, configured):
    configured({MAX_FILE_WRITERS_SETTING: "0"})
    first, second = (
        with_setting(spark, MAX_FILE_WRITERS_SETTING, "5") for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == "5"
    assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == "0"


def test_large_extract_respects_max_records_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(formats, "MAX_RECORDS_PER_TEXT_FILE", 10)
    folder = append_tables(
        tmp_path / "in",
        lga_totals=make_area_total_rows(
            *((2026, f"Area {n}", str(n)) for n in range(45))
        ),
        lga_offences=[make_offence_row(2026, "4")],
        request_forms=[make_form_row(1, lga="All LGAs")],
    )
    request_extracts(spark, folder, str(tmp_path))
    contents = [file.read_text() for file in tmp_path.rglob("*.csv")]
    assert (
        max(len(list(csv.DictReader(content.splitlines()))) for content in contents)
        == 10
    )
    rows = read_extract(spark, str(tmp_path), form_id=1).collect()
    assert sorted(row.measure_count for row in rows) == list(range(45))
