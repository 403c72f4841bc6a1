"""Column expressions for reading raw incident text."""

from incidentlab.functions.parsing import (
    finite,
    is_blank,
    iso_date,
    month_of,
    nfc,
    parse_decimal,
    parse_int,
    place_key,
    trimmed,
    utc_date,
)

__all__ = [
    "finite",
    "is_blank",
    "iso_date",
    "month_of",
    "nfc",
    "parse_decimal",
    "parse_int",
    "place_key",
    "trimmed",
    "utc_date",
]
