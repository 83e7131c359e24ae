"""Builders for small published tables. All rows are synthetic test data."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyard.sources.schemas import PUBLISHED_SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

PERIODS = [f"20{year:02d}–{year + 1:02d}" for year in range(8, 25)]
STATES = [
    "Corvale",
    "Île Tarn",
    "Quillon",
    "Ashmark",
    "Dunmere",
    "Holt",
    "Enclave",
    "Southland",
]
ALIASES = [
    {"spelling": spelling, "kind": kind, "canonical": canonical}
    for spelling, kind, canonical in [
        *((name.lower(), "jurisdiction", name) for name in [*STATES, "Merovia"]),
        *((name.lower(), "sex", name) for name in ["Males", "Females", "Persons"]),
        ("cor", "jurisdiction", "Corvale"),
        ("male", "sex", "Males"),
    ]
]


def append_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Append one Parquet file to each named table in `folder`. Missing values are null."""
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: ARROW_TYPES[dtype]
                for column, dtype in PUBLISHED_SCHEMAS[name].items()
            }
        )
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        temp_file = table_dir / f".{part_file.name}"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_file)
        temp_file.rename(part_file)
    return str(folder)


def snapshot_files(folder: Path | str) -> dict[str, bytes]:
    """Map each file path under `folder` to its contents, for asserting that nothing changed."""
    return {
        str(path): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def make_offence_row(year, count, **overrides) -> dict:
    """Build an `lga_offences` row."""
    return {
        "year": year,
        "local_government_area": "Alder",
        "suburb": "Alder East",
        "offence_division": "A Harm",
        "offence_subdivision": "A10 Assault",
        "offence_subgroup": "A11 Common",
        "investigation_status": "Unsolved",
        "offence_count": count,
        "published_at": datetime(2026, 6, 1),
        **overrides,
    }


def make_area_total_rows(*rows: tuple) -> list[dict]:
    """Build recorded-offence `lga_totals` rows from (year, area, count[, rate]) tuples."""
    columns = [
        "year",
        "local_government_area",
        "measure_count",
        "rate_per_100_000_population",
    ]
    return [
        {"row_no": row_no, "product": "Recorded offences", **dict(zip(columns, row))}
        for row_no, row in enumerate(rows, start=1)
    ]


def make_form_row(form_id, submitted_at=datetime(2026, 12, 1), **overrides) -> dict:
    """Build a `request_forms` row."""
    return {
        "form_id": form_id,
        "submitted_at": submitted_at,
        "request_type": "Recorded offences by LGA",
        "lga": "Alder",
        "start_year": 2025,
        "end_year": 2026,
        "wants_file": True,
        **overrides,
    }


def make_request_row(request_id) -> dict:
    """Build a `data_requests` row."""
    return {
        "request_id": request_id,
        "requested_at": datetime(2026, 1, 5),
        "request_type": "Recorded offences by LGA",
        "summary": "total=10",
    }


def make_fetch_row(fetch_id, file_name, body, day=None) -> dict:
    """Build a `source_files` row. The day of the month in `fetched_at` defaults to `fetch_id`."""
    return {
        "fetch_id": fetch_id,
        "file_name": file_name,
        "source_key": file_name.lower(),
        "fetched_at": datetime(2026, 7, day or fetch_id),
        "body": body,
    }


def make_sheet_rows(
    sheet_name: str, cells_by_row: Mapping[int, list], release_id: int = 1
) -> list[dict]:
    """Build `sheet_rows` rows from a mapping of row index to cell values."""
    return [
        {
            "release_id": release_id,
            "workbook": f"book {row_idx % 2}.xlsx",
            "sheet": sheet_name,
            "row_idx": row_idx,
            "cells": cells,
        }
        for row_idx, cells in cells_by_row.items()
    ]
