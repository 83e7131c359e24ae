"""Column expressions for cleaning raw text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, and the equivalent regex pattern.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"


def edges_between_sql(cell: str, low: str, high: str) -> str:
    """Build a SQL predicate that checks a cell's first and last characters are in an ASCII range.

    It inspects only two bytes, regardless of length. The cleaning functions use it as a fast path,
    so that the many already clean cells skip the expensive general case.
    """
    last_byte = f"substring(binary({cell}), -1)"
    return (
        f"{cell} >= '{low}' AND {cell} < '{chr(ord(high) + 1)}' "
        f"AND {last_byte} >= X'{ord(low):02X}' AND {last_byte} <= X'{ord(high):02X}'"
    )


def trimmed(cell: str) -> Column:
    """Trim leading and trailing Unicode whitespace. Whitespace-only values become ''."""
    return F.expr(
        f"CASE WHEN {edges_between_sql(cell, '!', '~')} THEN {cell} "
        f"ELSE btrim({cell}, '{WHITE_SPACE}') END"
    )


def standard_name(header: Column) -> Column:
    """Convert a raw header to snake_case: ' Offence count (#)' gives 'offence_count'."""
    words = F.regexp_extract_all(header, F.lit("[0-9A-Za-z]+"), 0)
    return F.translate(F.array_join(words, "_"), ascii_uppercase, ascii_lowercase)


def without_code(label: str) -> Column:
    """Strip the code prefix through the first space, if any: 'B Property' gives 'Property'."""
    return F.expr(f"substring({label}, instr({label}, ' ') + 1)")
