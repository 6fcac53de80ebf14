"""Text predicates and normalisation for free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lablake.functions._util import as_col

# Every Unicode White_Space code point, plus the information separators
# U+001C..U+001F that Python's str.split() also treats as blanks.  Spark's
# plain \s only covers ASCII, and trim() only strips U+0020, so runs are
# collapsed with this class first.
WHITESPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A plain number: ASCII digits, optionally one ',' or '.' and more digits.
PLAIN_NUMBER = r"^[0-9]+([.,][0-9]+)?\z"


def present(c) -> Column:
    """True when the value is neither NULL nor ''.  Never NULL itself.

    No trimming: ' ' is present.
    """
    c = as_col(c)
    return F.coalesce(c != F.lit(""), F.lit(False))


def normalize_text(c) -> Column:
    """Lower-case, collapse white-space runs to one space, trim.  Accents stay.

    NULL stays NULL; an all-blank value becomes ''.  Idempotent.
    """
    c = as_col(c)
    collapsed = F.regexp_replace(F.lower(c), WHITESPACE_CLASS + "+", " ")
    return F.trim(collapsed)


def is_plain_number(c) -> Column:
    """True for '98', '98,5', '98.5'; false for signs, '<0,5', '1.234,5', NULL."""
    c = as_col(c)
    return F.coalesce(c.rlike(PLAIN_NUMBER), F.lit(False))


def numeric_value(c) -> Column:
    """The value of a plain number, reading ',' as the decimal point; else NULL."""
    c = as_col(c)
    return F.when(is_plain_number(c), F.regexp_replace(c, ",", ".").try_cast("double"))


def reference_range(c) -> Column:
    """Parse a normalised 'LOW a HIGH' range into struct<low double, high double>.

    Both bounds must be plain numbers; anything else (units, signs, words)
    gives NULL.
    """
    c = as_col(c)
    num = r"([0-9]+(?:[.,][0-9]+)?)"
    pattern = "^" + num + " a " + num + r"\z"
    ok = F.coalesce(c.rlike(pattern), F.lit(False))
    low = F.regexp_replace(F.regexp_extract(c, pattern, 1), ",", ".").try_cast("double")
    high = F.regexp_replace(F.regexp_extract(c, pattern, 2), ",", ".").try_cast("double")
    return F.when(ok, F.struct(low.alias("low"), high.alias("high")))
