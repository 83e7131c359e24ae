"""Parse raw cell values as numbers.

Only plain numerals are valid. Suppressed values ('np', '≤ 3'), annotated values ('12*'), grouped
digits ('1,204') and other formats a cast would accept ('inf', '1e5', '1.0d') all become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.text import WHITE_SPACE_PATTERN, edges_between_sql

MAX_DIGITS = 12
COUNT_PATTERN = f"[+-]?[0-9]{{1,{MAX_DIGITS}}}"
RATE_PATTERN = rf"{COUNT_PATTERN}(?:\.[0-9]+)?"


def count_figure(cell: str) -> Column:
    """Parse an optional sign and 1 to 12 ASCII digits as a bigint, or null. Padding is ignored."""
    return _parse_number(cell, COUNT_PATTERN, "bigint", suspect_characters=",.")


def rate_figure(cell: str) -> Column:
    """Parse a count with an optional fractional part as a double; return null if invalid."""
    return _parse_number(cell, RATE_PATTERN, "double", suspect_characters=",eExX")


def _parse_number(
    cell: str, pattern: str, sql_type: str, suspect_characters: str
) -> Column:
    """Cast typical short values directly, and fall back to regex matching for the rest.

    A short value that starts and ends with a digit and contains none of `suspect_characters` is
    a plain numeral if and only if the cast accepts it.
    """
    fast_path_condition = " AND ".join(
        [
            edges_between_sql(cell, "0", "9"),
            f"octet_length({cell}) <= {MAX_DIGITS}",
            *(
                f"NOT contains({cell}, '{character}')"
                for character in suspect_characters
            ),
        ]
    )
    padded_pattern = rf"\A{WHITE_SPACE_PATTERN}*({pattern}){WHITE_SPACE_PATTERN}*\z"
    extract_sql = f"get(regexp_extract_all({cell}, r'{padded_pattern}'), 0)"
    return F.expr(
        f"try_cast(CASE WHEN {fast_path_condition} THEN {cell} ELSE {extract_sql} END AS {sql_type})"
    )
