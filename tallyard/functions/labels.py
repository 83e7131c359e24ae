"""Parse labels, offence levels and periods from the headings of the national workbooks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.text import WHITE_SPACE_PATTERN

FOOTNOTE_MARK = r"\([A-Za-z]{1,3}\)"
PERIOD = "20[0-9]{2}[-–—][0-9]{2}"
_CODE_END_BOUNDARY = r"(?![\p{L}\p{N}_])"


def heading_label(cell: str) -> Column:
    """Remove '®' and footnote markers, collapse whitespace, and trim spaces and dots."""
    cleaned_sql = f"regexp_replace(replace({cell}, '®', ''), r'{FOOTNOTE_MARK}', '')"
    return F.expr(
        f"btrim(regexp_replace({cleaned_sql}, r'{WHITE_SPACE_PATTERN}+', ' '), ' .')"
    )


def offence_level(label: str) -> Column:
    """Return 'total', 'other', 'division' (2-digit code), 'subdivision' (3-digit code) or null."""
    return F.expr(
        f"""CASE WHEN {label} RLIKE '(?i)^total' THEN 'total'
                 WHEN {label} RLIKE '(?i)^fare evasion' THEN 'other'
                 WHEN {label} RLIKE r'^[0-9]{{2}}{_CODE_END_BOUNDARY}' THEN 'division'
                 WHEN {label} RLIKE r'^[0-9]{{3}}{_CODE_END_BOUNDARY}' THEN 'subdivision' END"""
    )


def financial_year(cell: str) -> Column:
    """Extract the first period, normalised to an en dash: '2024-25(b)' gives '2024–25'."""
    return F.expr(f"translate(regexp_substr({cell}, '{PERIOD}'), '-—', '––')")


def year_end(period: str) -> Column:
    """Return the calendar year in which a financial year ends: '2024–25' gives 2025."""
    return F.expr(f"2000 + int(substring({period}, -2))")
