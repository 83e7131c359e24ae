"""Tests that streams resume from checkpoints and count late or duplicate rows exactly once."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyard.streaming import requests
from tallyard.streaming.offences import stream_division_totals, stream_quality_monitor
from tallyard.streaming.running import ROCKSDB_PROVIDER, TriggerConfig
from tests.tables import (
    make_area_total_rows,
    snapshot_files,
    make_form_row,
    make_request_row,
    make_offence_row,
    append_tables,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
EVERY_SECOND = TriggerConfig(interval="1 second")


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that appends rows, streams all available input and returns sorted output."""

    def run_stream(stream, **tables):
        folder = append_tables(tmp_path / "published", **tables)
        return sorted(
            stream(spark, folder, str(tmp_path / "out"), ONE_FILE_PER_BATCH).collect()
        )

    return run_stream


def test_request_service_logs_once_when_batch_is_replayed(run, monkeypatch):
    original_answer_and_log = requests.answer_and_log

    def fail_after_logging(*args):
        original_answer_and_log(*args)
        raise RuntimeError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(requests, "answer_and_log", fail_after_logging)
        run(
            requests.stream_request_service,
            lga_totals=make_area_total_rows((2026, "Alder", "-15")),
            lga_offences=[],
            data_requests=[make_request_row("DR-2026-0007")],
            request_forms=[make_form_row(5)],
        )

    late_form = make_form_row(1, datetime(2026, 1, 1), lga=None)
    assert run(
        requests.stream_request_service, request_forms=[late_form, make_form_row(5)]
    ) == [
        (1, "DR-2026-0009", "no_rows", 0, 0),
        (5, "DR-2026-0008", "completed", 1, -15),
    ]


def test_request_activity_counts_late_and_duplicate_forms_once(run, tmp_path):
    request_type = "Recorded offences by LGA"
    run(
        requests.stream_request_activity,
        request_forms=[make_form_row(1), make_form_row(2, lga="All LGAs")],
    )
    unchanged_partition = (
        tmp_path / "out" / "request_activity" / "request_day=2026-12-01"
    )
    before = snapshot_files(unchanged_partition)
    late_form = make_form_row(3, datetime(2020, 1, 1), wants_file=None)
    assert run(
        requests.stream_request_activity, request_forms=[make_form_row(1), late_form]
    ) == [
        (date(2020, 1, 1), request_type, 1, 0, 0),
        (date(2026, 12, 1), request_type, 2, 2, 1),
    ]
    assert before and snapshot_files(unchanged_partition) == before
    assert (
        ROCKSDB_PROVIDER
        in (tmp_path / "out/checkpoints/request_activity/offsets/0").read_text()
    )


def test_division_totals_apply_newer_revisions_and_ignore_stale_rows(run):
    other_suburb = {"suburb": "Alder West"}
    initial_rows = [
        make_offence_row(2025, "5"),
        make_offence_row(2026, "10"),
        make_offence_row(2026, "1", **other_suburb),
    ]
    run(stream_division_totals, lga_offences=initial_rows)
    newer_row = make_offence_row(2026, "7", published_at=datetime(2026, 9, 1))
    stale_row = make_offence_row(
        2026, "500", published_at=datetime(2026, 1, 1), **other_suburb
    )
    assert run(stream_division_totals, lga_offences=[newer_row, stale_row]) == [
        (2025, "A Harm", 1, 5),
        (2026, "A Harm", 2, 8),
    ]


def test_total_becomes_null_when_its_only_count_is_suppressed(run):
    assert run(stream_division_totals, lga_offences=[make_offence_row(None, "9")]) == []
    run(stream_division_totals, lga_offences=[make_offence_row(2026, "5")])
    suppressed_row = make_offence_row(2026, "≤ 3", published_at=datetime(2026, 9, 1))
    assert run(stream_division_totals, lga_offences=[suppressed_row]) == [
        (2026, "A Harm", 1, None)
    ]


def test_quality_monitor_accumulates_daily_metrics_across_runs(run):
    run(
        stream_quality_monitor,
        lga_offences=[make_offence_row(2026, "5"), make_offence_row(2026, "np")],
    )
    expected = [(date(2026, 6, 1), 4, 1, 1, 0, 1, 75.0, 75.0)]
    new_rows = [
        make_offence_row(2025, "-1"),
        make_offence_row(None, "2"),
        {"published_at": datetime(2026, 6, 1)},
    ]
    assert run(stream_quality_monitor, lga_offences=new_rows) == expected
    assert run(stream_quality_monitor) == expected


def test_single_file_table_can_be_streamed(spark, sample_folder):
    activity_rows = requests.stream_request_activity(spark, sample_folder).collect()
    forms_df = spark.read.parquet(f"{sample_folder}/request_forms.parquet").distinct()
    assert sum(row.forms for row in activity_rows) == forms_df.count()


def test_processing_time_trigger_picks_up_new_files_until_stopped(spark, tmp_path):
    folder = append_tables(tmp_path / "published", request_forms=[make_form_row(1)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            requests.stream_request_activity, spark, folder, pace=EVERY_SECOND
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            append_tables(folder, request_forms=[make_form_row(1), make_form_row(2)])
            # The first call may return after a directory listing that began before the file was added.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().first().forms == 2
