"""Column expressions for cleaning worksheet text.

Everything here builds JVM-side expressions, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII blanks and controls
# 0x1C-0x1F, NEL, no-break space, Ogham space mark, the U+2000 spaces, line and
# paragraph separators, narrow no-break space, medium math space and the
# ideographic space U+3000 that CJK spreadsheets often contain.  Spark's `trim`
# only removes ASCII spaces.  This class is for regular expressions; the same
# pattern text is valid in Java regex and RE2.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as a plain set, for btrim (no regular expression per row).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Full-width digits and their ASCII counterparts, in order.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# An ASCII decimal number: optional sign, digits, optional point and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _starts_plain(c: Column) -> Column:
    """True when the first character is certainly no white space: visible ASCII, or beyond the last white space, U+3000."""
    return ((c >= "!") & (c < "\x7f")) | (c >= "\u3001")


def ustrip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null.

    btrim searches its whole set for each character, so texts with nothing to strip,
    which are nearly all, are told by two comparisons and kept as they are.
    """
    c = col_of(c)
    return F.when(_starts_plain(c) & _starts_plain(F.substring(c, -1, 1)), c).otherwise(F.btrim(c, F.lit(WHITESPACE_CHARS)))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only white space."""
    c = col_of(c)
    return c.isNull() | (F.length(ustrip(c)) == 0)


def blank_to_null(c: Column | str) -> Column:
    """Keep a value unchanged unless it is blank, which becomes null."""
    c = col_of(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def ascii_digits(c: Column | str) -> Column:
    """Turn full-width digits into ASCII digits."""
    return F.translate(col_of(c), FULLWIDTH_DIGITS, ASCII_DIGITS)


def is_decimal_text(c: Column | str) -> Column:
    """True when the stripped value is an ASCII decimal number (no NaN, no exponent).

    Nearly all numbers have nothing to strip, so the value is tried as it is first.
    """
    c = col_of(c)
    return F.coalesce(c.rlike(DECIMAL_PATTERN) | F.btrim(c, F.lit(WHITESPACE_CHARS)).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_value(c: Column | str, precision: str = "decimal(38,6)") -> Column:
    """The stripped value as a decimal when it is an ASCII decimal number, else null."""
    s = ustrip(c)
    return F.when(is_decimal_text(c), s.try_cast(precision))
