"""Test CLI command listing, parameter passing and argument validation."""

import re
from pathlib import Path

import pytest

from tallyard import cli
from tests.tables import make_offence_row, append_tables


def test_list_shows_all_registry_entries_with_parameters(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 2 * sum(map(len, cli.REGISTRY_BY_COMMAND.values()))
    assert "report top_subgroups [year] [n]" in lines


def test_report_accepts_parameters(spark, tmp_path, capsys):
    folder = append_tables(
        tmp_path,
        lga_offences=[make_offence_row(2025, "4321"), make_offence_row(2026, "8765")],
    )
    assert cli.main(["report", "top_subgroups", folder, "--set", "year=2025"]) == 0
    stdout = capsys.readouterr().out
    assert "4321" in stdout and "8765" not in stdout


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("report top_subgroups in --set month=3", "it has year, n"),
        ("report top_subgroups in --set year=last", "NAME=NUMBER"),
        ("job store_rebuild in out --store", "not a store"),
        ("request store out --type Convictions --years 2020 2026", "must be one of"),
    ],
)
def test_invalid_arguments_are_reported_before_execution(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert complaint in capsys.readouterr().err


def test_all_registry_entries_are_documented():
    catalogue = (
        Path(__file__).parents[1].joinpath("docs", "catalogue.md").read_text("utf-8")
    )
    documented = set(re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE))
    assert documented == set().union(*cli.REGISTRY_BY_COMMAND.values())


def test_sql_binds_parameters_and_preserves_non_placeholder_braces(
    spark, tmp_path, capsys
):
    folder = append_tables(
        tmp_path,
        lga_offences=[make_offence_row(2025, "4321"), make_offence_row(2026, "8765")],
    )
    statement = """SELECT measure_count, '{zone_trends}' AS word FROM {area_offence_mix} -- {note}
                   WHERE year = :year AND offence_division IN (:name, :odd)
                   AND offence_division RLIKE '^[A-Z]{1} '"""
    bind_args = [
        "--bind",
        "year=2025",
        "--bind",
        "name=A Harm",
        "--bind",
        "odd=' OR true",
    ]
    assert cli.main(["sql", folder, statement, *bind_args]) == 0
    stdout = capsys.readouterr().out
    assert "4321" in stdout and "{zone_trends}" in stdout and "8765" not in stdout
