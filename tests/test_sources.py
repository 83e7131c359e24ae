"""Tests for workbook parsing, CSV parsing and schema validation."""

import csv
import re

import pytest

from tallyard.functions.text import WHITE_SPACE
from tallyard.sources.csv_sheets import LOCATION_TYPE_SCHEMA
from tallyard.sources.tables import PublishedTables
from tallyard.sources.workbooks import BLOCK_ROWS
from tests.comparison import assert_same_rows
from tests.tables import ALIASES, PERIODS, STATES, append_tables, make_sheet_rows


def load_national_records(spark, folder, rows, *columns):
    tables = PublishedTables(
        spark, append_tables(folder, sheet_rows=rows, label_aliases=ALIASES)
    )
    return tables.national().select(
        *columns, "offender_count", "rate_per_100000_age_10_plus"
    )


def test_section_is_forward_filled_across_blocks_until_next_known_header(
    spark, tmp_path
):
    rows = {
        5: ["Offence", *PERIODS, *PERIODS],
        6: ["Total", "1"],
        7: [None, "Male(a)"],
        2 * BLOCK_ROWS: ["", "Not a sex"],
        5 * BLOCK_ROWS: ["Total(b)", "2", *["np"] * 16, "0.5"],
        5 * BLOCK_ROWS + 1: ["Total proceedings", "3", "4"],
        5 * BLOCK_ROWS + 2: ["", "PERSONS"],
        5 * BLOCK_ROWS + 3: ["Total", "5"],
    }
    records_df = load_national_records(
        spark, tmp_path, make_sheet_rows("Table 8", rows), "sex", "year_end"
    )
    assert_same_rows(
        records_df.collect(),
        [("Males", 2009, 2, 0.5), ("Males", 2010, 4, None), ("Persons", 2009, 5, None)],
    )


def test_states_sheet_ignores_rows_after_first_total(spark, tmp_path):
    rows = {
        5: ["Offence", "Cor.(d)", *STATES[1:], *STATES],
        6: ["24 months are shown", "1"],
        7: ["01 Harm(h)", "np"],
        8: ["Total(x)", "60", *[None] * 7, "961.6"],
        3 * BLOCK_ROWS: ["02 Reprinted below the total", "7"],
    }
    records_df = load_national_records(
        spark,
        tmp_path,
        make_sheet_rows("Table 6", rows),
        "jurisdiction",
        "principal_offence",
    )
    assert_same_rows(
        records_df.filter("jurisdiction = 'Corvale'").collect(),
        [("Corvale", "01 Harm", None, None), ("Corvale", "Total", 60, 961.6)],
    )


def parse_csv_reference(fetch_id, body):
    reader = csv.reader(re.split(r"\r?\n", body.removeprefix("﻿")))
    columns = [
        re.sub("[^0-9a-zA-Z]+", "_", name).strip("_").lower() for name in next(reader)
    ]
    for fields in filter(any, reader):
        record = {
            name: dict(enumerate(fields)).get(columns.index(name)) for name in columns
        }
        yield fetch_id, *(
            typed(record.get(name), dtype)
            for name, dtype in LOCATION_TYPE_SCHEMA.items()
        )


def typed(field, dtype):
    if not field:
        return None
    text = field.strip(WHITE_SPACE)
    if dtype == "string":
        return text
    if dtype == "double":
        return (
            float(text) if re.fullmatch(r"[+-]?[0-9]{1,12}(\.[0-9]+)?", text) else None
        )
    is_valid = re.fullmatch(r"[+-]?[0-9]{1,12}", text) and (
        dtype == "bigint" or abs(int(text)) < 2**31
    )
    return int(text) if is_valid else None
