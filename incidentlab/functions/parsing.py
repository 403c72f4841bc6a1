"""Column expressions that read the raw text of incident extracts.

Every helper returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation.  Dirty input never raises:
values that cannot be read become NULL, whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a value before it is read.
WHITESPACE = " \t\n\r\f\v"

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), then an optional exponent.  Java's own parser would
# also take '1d', '0x1p3', 'NaN' or 'Infinity'; the pattern keeps those out.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A calendar date written yyyy-mm-dd, optionally followed by a time of day; nothing may follow, not even a line break.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?)?\z"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The text without leading and trailing white space."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """True for a non-NULL text that is empty after trimming."""
    return trimmed(c) == F.lit("")


def parse_decimal(c: str | Column) -> Column:
    """Trimmed text read as a double; NULL unless it is a plain decimal number."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_int(c: str | Column) -> Column:
    """Trimmed text read as a number and truncated toward zero.

    NULL when the text is not a plain decimal number or the truncated value
    falls outside the 32-bit range.
    """
    d = parse_decimal(c)
    in_range = (d > F.lit(INT_MIN - 1)) & (d < F.lit(INT_MAX + 1))
    return F.when(in_range, d.cast("int"))


def iso_date(c: str | Column) -> Column:
    """Date of a value written yyyy-mm-dd (optionally with a time), else NULL.

    Impossible dates such as '2001-00-00' or '2001-02-30' give NULL.
    """
    c = col_of(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def month_of(c: str | Column) -> Column:
    """Calendar month (1-12) of an ISO date text, else NULL."""
    return F.month(iso_date(c))


def nfc(c: str | Column) -> Column:
    """Unicode NFC form of a text, computed in the JVM by ICU (bundled with Spark)."""
    c = col_of(c)
    return F.when(
        c.isNotNull(),
        F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False)),
    )


def place_key(c: str | Column) -> Column:
    """Comparable key of a place name.

    NFC form, trimmed, inner runs of white space made one space, lower-cased.
    Empty keys and 'unknown' become NULL.
    """
    key = F.lower(F.regexp_replace(trimmed(nfc(c)), r"\s+", " "))
    return F.when(~key.isin("", "unknown"), key)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))


def finite(c: str | Column) -> Column:
    """The value when it is a finite number, else NULL."""
    c = col_of(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
