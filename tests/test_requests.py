"""Tests for the request service: ID assignment, idempotent reruns and extracts."""

from datetime import datetime

import pytest

from tallyard.jobs.requests import read_extract, request_audit_append, request_extracts
from tallyard.products import OFFENCES
from tests.tables import (
    make_area_total_rows,
    make_form_row,
    make_request_row,
    make_offence_row,
    append_tables,
)


@pytest.fixture
def folder(tmp_path):
    return append_tables(
        tmp_path / "published",
        lga_totals=make_area_total_rows(
            (2025, "Alder", "10"), (2026, "Alder", "15"), (2026, "Birch", "1")
        ),
        lga_offences=[make_offence_row(2026, "4")],
        data_requests=[
            make_request_row("DR-2026-0002"),
            make_request_row("DR-2026-9999"),
        ],
    )


def test_audit_log_continues_id_sequence_and_deduplicates_forms(
    spark, folder, tmp_path
):
    def run_audit_append():
        log_df = request_audit_append(spark, folder, str(tmp_path / "store"))
        return sorted(
            (row.request_id, row.summary) for row in log_df.collect() if row.status
        )

    append_tables(
        folder,
        request_forms=[
            make_form_row(2),
            make_form_row(2),
            make_form_row(1, lga="Nowhere"),
        ],
    )
    initial_entries = [("DR-2026-10000", "total=0"), ("DR-2026-10001", "total=25")]
    assert run_audit_append() == initial_entries

    late_form = make_form_row(3, datetime(2026, 1, 1))
    next_year_form = make_form_row(4, datetime(2027, 1, 1), lga="All LGAs")
    append_tables(folder, request_forms=[late_form, next_year_form, make_form_row(2)])
    assert run_audit_append() == [
        *initial_entries,
        ("DR-2026-10002", "total=25"),
        ("DR-2027-0001", "total=26"),
    ]


def test_extract_is_read_by_form_id_and_includes_methodology_note(
    spark, folder, tmp_path
):
    append_tables(
        folder,
        request_forms=[
            make_form_row(-3, lga="All LGAs"),
            make_form_row(13),
            make_form_row(5, wants_file=False),
        ],
    )
    output_path = str(tmp_path / "out")
    assert request_extracts(spark, folder, output_path).count() == 5
    rows = read_extract(spark, output_path, form_id=-3).collect()
    assert sorted(row.measure_count for row in rows) == [1, 10, 15]
    assert all(row.methodology_note.startswith(OFFENCES.caveat) for row in rows)
