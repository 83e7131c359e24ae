"""Test column functions on explicit cases and against Python equivalents on generated strings."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyard.functions import classes, labels
from tallyard.functions.figures import count_figure, rate_figure
from tallyard.functions.text import WHITE_SPACE, standard_name, trimmed, without_code
from tallyard.operators.reshape import constant_table


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, cells):
        df = constant_table(spark, [{"cell": cell} for cell in cells], "cell string")
        return dict(df.select("cell", column).collect())

    return evaluate_column


def enumerate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_trimming_matches_python_strip(evaluate):
    cells = enumerate_strings(" \xa0　\x1f​a~é", 3)
    cells += [f"{space}a{space}b{space}" for space in WHITE_SPACE]
    assert evaluate(trimmed("cell"), cells) == {
        cell: cell.strip(WHITE_SPACE) for cell in cells
    }


@pytest.mark.parametrize(
    ("reader", "pattern", "convert"),
    [
        (count_figure, r"[+-]?[0-9]{1,12}", int),
        (rate_figure, r"[+-]?[0-9]{1,12}(\.[0-9]+)?", float),
    ],
)
def test_numeric_parsers_accept_only_plain_decimal_notation(
    evaluate, reader, pattern, convert
):
    cells = enumerate_strings("01.-+ \xa0,ed", 4)
    cells += [
        "np",
        "≤ 3",
        "inf",
        "NaN",
        "0x1p3",
        "1_0",
        "１２",
        "1２1",
        "12\x00",
        "\x1f12",
        "12\n",
    ]
    cells += [
        "9" * 12,
        "9" * 13,
        "-" + "9" * 12,
        "9" * 12 + ".5",
        "9" * 13 + ".5",
        "0." + "1" * 30,
    ]

    def parse_in_python(cell):
        text = cell.strip(WHITE_SPACE)
        return convert(text) if re.fullmatch(pattern, text) else None

    assert evaluate(reader("cell"), cells) == {
        cell: parse_in_python(cell) for cell in cells
    }


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            labels.heading_label,
            {
                "Cor.(d)": "Cor",
                "DT(e)(f)": "DT",
                " A\n\xa0b (®a). ": "A b",
                "A (abcd)": "A (abcd)",
            },
        ),
        (
            labels.offence_level,
            {
                "01 Lethal acts": "division",
                "01": "division",
                "021 Assault": "subdivision",
                "TOTAL offenders": "total",
                "Fare evasion": "other",
                "0211 Deeper": None,
                "01é": None,
                "01_": None,
            },
        ),
        (
            labels.financial_year,
            {
                "2024-25": "2024–25",
                "to 2008—09(b), 2010–11": "2008–09",
                "1999-00": None,
            },
        ),
        (labels.year_end, {"2024–25": 2025, "2008–09": 2009, None: None}),
        (
            classes.is_youth,
            {
                "10-11 years": True,
                "10 - 17 years": True,
                "15": True,
                "015": True,
                "9": False,
                "18": False,
                "30-34 years": False,
                "10-11 YEARS": False,
                None: False,
            },
        ),
        (
            classes.single_youth_age,
            {"10": 10, "017": 17, "10 - 17 years": None, "110": None},
        ),
        (
            classes.is_total,
            {"Total": True, "TOTAL": True, "Totals": False, None: False},
        ),
        (classes.is_area, {"Alder": True, "total": False, "": False, None: False}),
        (classes.is_filled, {"Total": True, "": False, None: False}),
        (
            classes.is_known_sex,
            {"MALES": True, "females": True, "Males\n": False, None: False},
        ),
        (
            without_code,
            {"B Property and fraud": "Property and fraud", "Other": "Other"},
        ),
        (
            lambda cell: standard_name(F.col(cell)),
            {
                " YEAR ": "year",
                "Rate per 100,000 (#)": "rate_per_100_000",
                "a__é_b": "a_b",
            },
        ),
    ],
)
def test_labels_are_parsed_and_classified(evaluate, function, cases):
    assert evaluate(function("cell"), cases) == cases


def test_zone_is_derived_from_region_unless_area_is_listed_as_metropolitan(evaluate):
    regions = {
        "1 North Metro": "Metropolitan",
        "1 NORTH METRO": "Regional",
        None: "Regional",
    }
    assert evaluate(classes.classify_zone("cell", "boolean(NULL)"), regions) == regions
    assert set(evaluate(classes.classify_zone("cell", "true"), regions).values()) == {
        "Metropolitan"
    }
