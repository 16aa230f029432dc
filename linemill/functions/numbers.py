"""Strict number parsing and formatting.

A plain cast accepts whitespace, exponents and literals such as ``NaN``. In a raw file these
indicate a malformed record, so the parsers here return null for them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


def to_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, or return null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, or return null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def to_double(text: Column) -> Column:
    """Parse digits with an optional sign and fraction as a double, or return null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def fixed_point(number_text: Column, places: int = 2) -> Column:
    """Format a decimal string to exactly ``places`` decimal places, rounding half away from zero.

    Rounding operates on the digit string, at any length, to avoid floating-point error: the nearest
    double to 1.005 would round down. A zero result is unsigned, and invalid input returns null.
    """
    integer_part = F.regexp_extract(number_text, "[0-9]+", 0)
    fraction = F.rpad(F.regexp_extract(number_text, r"\.([0-9]+)", 1), places + 1, "0")
    truncated = F.concat(F.lit("0"), integer_part, F.left(fraction, F.lit(places)))
    digits = F.when(
        F.right(fraction, F.lit(1)) >= "5", _increment_digits(truncated)
    ).otherwise(truncated)
    is_negative = number_text.startswith("-") & (F.ltrim(digits, F.lit("0")) != "")
    formatted = F.regexp_replace(
        digits, rf"\A0*(.+)(.{{{places}}})\z", "$1.$2" if places else "$1"
    )
    return F.when(
        number_text.rlike(_DECIMAL_PATTERN),
        F.concat_ws("", F.when(is_negative, "-"), formatted),
    )


def order_total(unit_price: Column, quantity: Column) -> Column:
    """Return the order line total as an unrounded double."""
    return unit_price.cast("double") * quantity


def _increment_digits(digits: Column) -> Column:
    """Increment a digit string by one. The digits must not all be 9."""
    prefix = F.rtrim(digits, F.lit("9"))
    incremented_digit = F.translate(F.right(prefix, F.lit(1)), "012345678", "123456789")
    return F.rpad(
        F.overlay(prefix, incremented_digit, F.length(prefix)),
        F.length(digits),
        F.lit("0"),
    )
