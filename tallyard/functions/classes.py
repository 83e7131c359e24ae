"""Classify trimmed labels: subtotals, areas, zones, sexes and ages. Predicates are never null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

METROPOLITAN = "Metropolitan"
REGIONAL = "Regional"
KNOWN_SEXES = ("males", "females")
YOUTH_BAND = "Youth (10-17)"
ADULT_BAND = "Adult (18+)"

# The published age bands, youngest first.
AGE_BANDS = (
    "10-11 years",
    "12-14 years",
    "15-17 years",
    "18-19 years",
    "20-24 years",
    "25-29 years",
    "30-34 years",
    "35-39 years",
    "40-44 years",
    "45-49 years",
    "50-54 years",
    "55-59 years",
    "60-64 years",
    "65-69 years",
    "70-74 years",
    "75 years and over",
)

# Source age groups classified as youth: three bands and two spellings of their subtotal.
YOUTH_GROUPS = (
    "10-11 years",
    "12-14 years",
    "15-17 years",
    "10-17 years",
    "10 - 17 years",
)
_SINGLE_YOUTH_AGE = r"\A0*1[0-7]\z"


def is_filled(*labels: str) -> Column:
    """Check whether all labels are non-null and non-empty."""
    return F.expr(" AND ".join(f"({label} != '') IS TRUE" for label in labels))


def is_total(*labels: str) -> Column:
    """Check whether any label is 'total' (case-insensitive)."""
    return F.expr(
        " OR ".join(
            f"{_matches_any_word_sql(label, 'total')} IS TRUE" for label in labels
        )
    )


def is_area(label: str = "local_government_area") -> Column:
    """Check whether the label names an area: it is not null, empty or a region's subtotal."""
    return F.expr(f"{_matches_any_word_sql(label, '', 'total')} IS FALSE")


def classify_zone(police_region: str, is_metro_listed: str) -> Column:
    """Return Metropolitan if the region contains 'Metro' or the area is flagged, else Regional."""
    return F.expr(
        f"IF(contains({police_region}, 'Metro') OR {is_metro_listed}, '{METROPOLITAN}', '{REGIONAL}')"
    )


def is_sex(*sexes: str, label: str = "sex") -> Column:
    """Check whether the label is one of `sexes` (case-insensitive)."""
    return F.expr(f"{_matches_any_word_sql(label, *sexes)} IS TRUE")


def is_known_sex(label: str = "sex") -> Column:
    """Check whether the label is 'males' or 'females' (case-insensitive)."""
    return is_sex(*KNOWN_SEXES, label=label)


def single_youth_age(label: str = "age_group") -> Column:
    """Parse a digits-only label as an age from 10 to 17; return null for bands and other values."""
    return F.expr(
        f"IF({label} RLIKE r'{_SINGLE_YOUTH_AGE}', int(substring({label}, -2)), NULL)"
    )


def is_youth(label: str = "age_group") -> Column:
    """Check whether the label is a youth band or a single youth age."""
    groups_sql = ", ".join(f"'{group}'" for group in YOUTH_GROUPS)
    return F.expr(
        f"({label} IN ({groups_sql}) OR {label} RLIKE r'{_SINGLE_YOUTH_AGE}') IS TRUE"
    )


def classify_age_band(label: str = "age_group") -> Column:
    """Map youth labels to the youth band and all others, including unknown ages, to adult."""
    return F.when(is_youth(label), YOUTH_BAND).otherwise(ADULT_BAND)


def _matches_any_word_sql(label: str, *words: str) -> str:
    return rf"({label} RLIKE r'\A(?i:{'|'.join(words)})\z')"
