"""Strict parsers for string columns. Malformed values parse to null.

Spark's casts accept ``NaN``, ``1d`` or ``2024-1``, so each parser validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL_TYPE = "decimal(38,18)"

_PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_SCIENTIFIC = r"\A(-?)([0-9]++)\.?([0-9]*+)[eE]([+-]?[0-9]+)\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def is_non_empty(name: str) -> Column:
    """Filter condition: the column is neither null nor ``''``."""
    return F.col(name) != ""


def normalize_lookup_key(name: str) -> Column:
    """Trim and lowercase a manually entered label."""
    return F.lower(F.trim(name))


def to_number(text: Column) -> Column:
    """Parse a plain number (optional minus sign, digits, optional fraction) as a double."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))


def to_exact(text: Column, precision: int = 38, scale: int = 18) -> Column:
    """Parse a plain number as a decimal that rounds or truncates to fewer places like the original.

    A direct cast would round a long fraction, causing double rounding later. Instead, the last
    decimal place acts as a sticky digit: it takes the first non-zero digit at or after that
    position, which is all that any later rounding depends on.
    """
    truncated = F.regexp_replace(
        text, rf"(\.[0-9]{{{scale - 1}}})0*+([0-9]?)[0-9]*", "$1$2"
    )
    return F.when(
        text.rlike(_PLAIN_NUMBER), truncated.try_cast(f"decimal({precision},{scale})")
    )


def to_cents(dollars: Column) -> Column:
    """Parse a dollar amount as decimal cents, for the caller to round or truncate exactly."""
    return to_exact(dollars, precision=24, scale=4) * 100


def expand_scientific_notation(text: Column) -> Column:
    """Rewrite a number such as ``1.5e3`` in plain decimal notation. Other text is unchanged."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _SCIENTIFIC, n) for n in (1, 2, 3, 4)
    )
    # Clamp the exponent: beyond this, the number overflows or underflows every decimal type.
    max_shift = F.length(text) + 40
    shift = F.greatest(F.least(exponent.try_cast("double"), max_shift), -max_shift)
    point_pos = F.length(integer_part) + shift.cast("int")
    digits = F.concat(integer_part, fraction)
    zero = F.lit("0")
    shifted_fraction = F.concat(
        F.repeat(zero, -point_pos),
        F.substr(digits, F.greatest(point_pos, F.lit(0)) + 1),
    )
    expanded = F.concat(
        sign, zero, F.rpad(digits, point_pos, zero), F.lit("."), shifted_fraction, zero
    )
    return F.when(text.rlike(_SCIENTIFIC), expanded).otherwise(text)


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_date_prefix(text: Column) -> Column:
    """Parse the leading date of a string, ignoring any suffix such as a time of day."""
    return to_date(F.substring(text, 1, 10))
