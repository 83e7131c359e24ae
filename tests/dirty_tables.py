"""Generate small, fully synthetic releases with deliberately corrupted text.

Labels and numeric values are sampled from short lists so that ties, duplicate keys, gaps, zero
divisors and all-null groups all occur.
"""

from datetime import datetime
from random import Random

from tests.tables import (
    ALIASES,
    PERIODS,
    STATES,
    make_fetch_row,
    make_form_row,
    make_request_row,
    make_sheet_rows,
)

YEARS = [2016, 2019, 2020, 2023, 2024, 2025, 2026, None]
AREAS = [
    *(f"Area {letter}" for letter in "ABCDEFGHIJKLMNOPQRSTUVWX"),
    "Île",
    'Al, "der"\r\nEnd',
]
PRODUCTS = ["Recorded offences", "Criminal incidents", "Alleged offender incidents"]
DIVISIONS = ["A Harm", "B Property, fraud", "Other"]
SEXES = ["Males", "Females", "Unknown", "Total"]
AGES = [
    "10-11 years",
    "10 - 17 years",
    "10–17 years",
    "20-24 years",
    "Age unknown",
    "Total",
]
SINGLE_AGES = [
    "9",
    "10",
    "015",
    "15",
    "17",
    "18",
    "10 - 17 years",
    "0000000000000000000016",
]
INVALID_NUMBERS = [
    "≤ 3",
    "np",
    "1,204",
    "12*",
    "inf",
    "NaN",
    "1.0d",
    "1e3",
    "1234567890123",
    "１２",
]
PADDING = [" ", "\t", "\n", "\xa0", " ", "\x85", "　 "]


class _DirtyDataGenerator(Random):
    def label(self, choices):
        text = self.choice(choices)
        padding = self.choice(PADDING)
        dirty_variants = [
            padding + text,
            text + padding,
            text.upper(),
            "",
            padding,
            None,
        ]
        return self.choice(dirty_variants) if self.random() < 0.2 else text

    def count(self):
        return self.label(
            ["0", "0", "1", "+8", "16", "-16", "400", "2500", "2.0", self._junk()]
        )

    def rate(self):
        return self.label(
            ["0", "0.25", "12.00005", "-3.5", "961.6", "123456789.5", self._junk()]
        )

    def moment(self):
        return datetime(
            self.choice([2025, 2026, 2027]), self.choice([6, 7]), self.choice([1, 30])
        )

    def heading(self, text):
        dirty_variants = [
            f"{text}(b)",
            f" {text} (ab)(C).",
            f"{text}®",
            text.upper(),
            f"{text}\n",
        ]
        return self.choice(
            [text, text, text.replace("–", self.choice("-—")), *dirty_variants]
        )

    def _junk(self):
        return self.choice(INVALID_NUMBERS)


def generate_dirty_tables(seed: int, n_rows: int = 600) -> dict[str, list[dict]]:
    """Generate all published tables, with about `n_rows` rows in each raw sheet."""
    dirt = _DirtyDataGenerator(seed)

    def generate_rows(make_row):
        rows = [make_row(dirt) if dirt.random() > 0.02 else {} for _ in range(n_rows)]
        return rows + rows[: n_rows // 10]

    offences = generate_rows(_make_detail_row)
    revisions = [
        {**row, "offence_count": dirt.count()} for row in offences[: n_rows // 4]
    ]
    forms = [_make_form_row(dirt, form_id) for form_id in range(-5, n_rows // 3)]
    return {
        "lga_offences": [
            {**row, "published_at": dirt.moment()} for row in offences + revisions
        ],
        "lga_incidents": [
            row for row in generate_rows(_make_detail_row) if row.get("year") != 2026
        ],
        "lga_offenders": [
            row for row in generate_rows(_make_detail_row) if row.get("year") != 2019
        ],
        "lga_totals": [
            {
                **row,
                "row_no": 9999 - row_idx,
                "product": dirt.label(PRODUCTS) or PRODUCTS[0],
            }
            for row_idx, row in enumerate(generate_rows(_make_total_row))
        ],
        "offenders_age_sex": generate_rows(_make_age_row),
        "youth_metrics": generate_rows(_make_youth_row),
        "lga_places": [
            _make_place_row(dirt, area) for area in [*AREAS[3:], " Area A", "Total"]
        ],
        "label_aliases": ALIASES,
        "sheet_rows": [
            row
            for release_id in range(1, 9)
            for row in _make_release_rows(dirt, release_id)
        ],
        "request_forms": forms + forms[:20],
        "data_requests": [
            make_request_row(f"DR-2026-{number:04d}")
            for number in [*range(1, 60, 2), 9990]
        ],
        "source_files": [_make_fetch_row(dirt, fetch_id) for fetch_id in range(1, 40)],
    }


def _make_detail_row(dirt):
    """Build a row with the columns of all three detail sheets."""
    return {
        "year": dirt.choice(YEARS),
        "year_ending": dirt.label(["March"]),
        "local_government_area": dirt.label([*AREAS[-8:], "Total"]),
        "suburb": dirt.label(["North", "South"]),
        "offence_division": dirt.label(DIVISIONS),
        "offence_subdivision": dirt.label([f"{code}0 Kind" for code in range(1, 4)]),
        "offence_subgroup": dirt.label(["Basic", "Other"]),
        "offence_group": dirt.label(["Basic"]),
        "investigation_status": dirt.label(
            ["Unsolved", "Sent to court", "Closed otherwise"]
        ),
        "charge_status": dirt.label(["Unsolved", "Charged"]),
        "family_incident_flag": dirt.label(["Family related", "Not family related"]),
        "sex": dirt.label(SEXES[:3]),
        "outcome": dirt.label(["Arrest", "Caution"]),
        "offence_count": dirt.count(),
        "incidents_recorded": dirt.count(),
        "alleged_offender_incidents": dirt.count(),
        "rate_per_100_000_population": dirt.rate(),
        "rate_per_100_000_population_10_years_and_older": dirt.rate(),
    }


def _make_total_row(dirt):
    return {
        **_make_detail_row(dirt),
        "police_region": dirt.label(["1 North Metro", "2 Hills", "2 Hills"]),
        "local_government_area": dirt.label([*AREAS, "Total", "total"]),
        "measure_count": dirt.count(),
    }


def _make_age_row(dirt):
    return {
        **_make_total_row(dirt),
        "sex": dirt.label(SEXES),
        "age_group": dirt.label([*AGES, "15", "18"]),
    }


def _make_youth_row(dirt):
    return {
        **_make_age_row(dirt),
        "age_group": dirt.label(SINGLE_AGES),
        "category": dirt.label(["Alleged Offender Incidents"] * 3 + ["Rate"]),
        "metric_value": dirt.count(),
    }


def _make_place_row(dirt, area):
    return {
        "local_government_area": area,
        "latitude": dirt.choice([-42.5, -40.125, None]),
        "longitude": dirt.choice([147.25, None]),
        "metro_listed": dirt.random() < 0.3,
        "off_map": dirt.random() < 0.2,
    }


def _make_form_row(dirt, form_id):
    request_types = [
        *(f"{product} by LGA" for product in PRODUCTS),
        "Recorded offences by offence division",
    ]
    return make_form_row(
        form_id,
        dirt.moment(),
        request_type=dirt.label([*request_types, request_types[-1]])
        or "Unique offenders by jurisdiction",
        offence_category=dirt.label([*DIVISIONS, "All categories", "Z None"]),
        lga=dirt.label([*AREAS[-4:], "All LGAs", "All LGAs", "Total"]),
        start_year=dirt.choice([-(2**31), 2016, 2016, 2021, 2025, None]),
        end_year=dirt.choice([2019, 2025, 2026, 2026, 2**31 - 1, None]),
        wants_file=dirt.choice([True, True, False, None]),
    )


def _make_fetch_row(dirt, fetch_id):
    body = dirt.choice([None, "", "Service busy", "x" * 1000, "é" * 501, "y" * 1200])
    file_name = dirt.choice([f"{letter}.csv" for letter in "aAbBcdefghij"])
    return make_fetch_row(fetch_id, file_name, body, day=dirt.choice([1, 2, 3]))


def _make_release_rows(dirt, release_id):
    offences = [
        "01 Harm",
        "02  Theft",
        "021 Shop",
        "03x",
        "0411",
        "Fare evasion",
        "05",
        "Notes",
    ]
    row_labels_by_sheet = {
        "Table 1": [*offences, "Total"],
        "Table 6": [*offences, "Total"],
        "Table 8": ["01 Harm", "Total", "Total proceedings"],
        "Table 20": ["Youth offenders", "Youth offender rate", "Adult offenders"],
        "Contents": ["Total"],
    }
    sections_by_sheet = {
        "Table 8": ["Male", "Females", "Persons", "Persons", "Corvale"],
        "Table 20": ["Cor.", "Corvale", "Île Tarn", "Merovia", "Atlantis", "Males"],
    }
    for sheet_name, row_labels in row_labels_by_sheet.items():
        header = _make_header_row(dirt, STATES if sheet_name == "Table 6" else PERIODS)
        rows = {0: [], 3: [None, "Persons"], 4: ["Total", "1"], 5: header}
        row_idx = 6
        for _ in range(18):
            values = [
                dirt.count() if i < len(header) / 2 else dirt.rate() for i in range(40)
            ]
            cells = [dirt.heading(dirt.choice(row_labels)), *values]
            if sheet_name in sections_by_sheet and dirt.random() < 0.35:
                blank_label = dirt.choice([None, "", "", " "])
                cells = [
                    blank_label,
                    dirt.heading(dirt.choice(sections_by_sheet[sheet_name])),
                ]
            rows[row_idx] = cells[: dirt.choice([12, 41, 41, 41])]
            row_idx += dirt.choice([1, 1, 1, 700])
        if dirt.random() > 0.08:
            yield from make_sheet_rows(sheet_name, rows, release_id)


def _make_header_row(dirt, headings):
    cells = [dirt.heading(heading) for heading in headings]
    random_value = dirt.random()
    if random_value < 0.1:
        cells[3] = cells[2]
    elif random_value < 0.3:
        cells.insert(3, dirt.choice([None, cells[0]]))
    elif random_value < 0.4:
        dirt.shuffle(cells)
    return ["Offence", *cells, *cells, *dirt.choice([[], ["2025–26", "Merovia"]])]
