"""Parse numbers and dates from raw strings. Malformed input returns null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_ZERO_PATTERN = r"\A[^1-9eE]*(?:[eE]|\z)"
_LARGE_EXPONENT_PATTERN = r"[eE][+-]?0*[1-9][0-9]{4}"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_double(text: Column) -> Column:
    """Parse a decimal string as the nearest double; return null for non-numeric input, NaN and overflow."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_long(text: Column) -> Column:
    """Parse a string such as ``7``, ``12.0`` or ``1e6`` as an exact 64-bit integer, or return null.

    Casting through decimal silently rounds off any fractional part, however small, so the
    result is accepted only if it preserves all of the input's non-zero digits.
    """
    rounded = text.try_cast("decimal(19,0)").try_cast("bigint")
    return (
        F.when(text.rlike(_INTEGER_PATTERN), text.cast("bigint"))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(text.rlike(_ZERO_PATTERN), 0)
        .when(text.rlike(_LARGE_EXPONENT_PATTERN), None)
        .when(
            _non_zero_digits(rounded.cast("string")) == _non_zero_digits(text), rounded
        )
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, or return null. A plain cast would accept ``2010``."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def _non_zero_digits(number: Column) -> Column:
    return F.regexp_replace(number, r"[eE].*|[^1-9]", "")
