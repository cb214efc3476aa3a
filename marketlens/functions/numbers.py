"""Parsers for Chilean number formats, and null-safe arithmetic.

Every parser returns null for invalid input, regardless of the session's ANSI mode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.text import PADDING_PATTERN, WHITE_SPACE


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so they do not propagate through aggregates."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < math.inf, value)


def parse_plain_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and an optional dot-separated fractional part."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"), text.try_cast("double"))


def parse_plain_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as an integer."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def parse_comma_decimal(text: Column | str) -> Column:
    """Parse a number with a decimal comma or point: ' 913,90' is 913.9, '1.234,50' is null."""
    is_valid = F.rlike(
        text,
        F.lit(rf"\A{PADDING_PATTERN}[+-]?[0-9]+(?:[.,][0-9]+)?{PADDING_PATTERN}\z"),
    )
    return F.when(
        is_valid, F.translate(text, "," + WHITE_SPACE, ".").try_cast("double")
    )


def parse_locale_number(text: Column | str) -> Column:
    """Parse a number with dot thousands separators and a decimal comma: '1.234,56' is 1234.56."""
    return parse_comma_decimal(F.replace(text, F.lit(".")))


def parse_percent(text: Column | str) -> Column:
    """Parse a percentage: '-0,35%' is -0.35."""
    return parse_comma_decimal(F.replace(text, F.lit("%")))


def parse_digits(text: Column | str) -> Column:
    """Parse a whole-number price, ignoring dots and commas: '1.008' is 1008."""
    digits = F.translate(text, ".,", "")
    return F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("double"))


def rescue_whole_number(text: Column | str) -> Column:
    """Extract the integer part of a price from noisy text: '$ 1.234,75' is 1234."""
    cleaned = F.regexp_replace(text, "[^0-9,]", "")
    integer_part = F.concat(F.lit("0"), F.substring_index(cleaned, ",", 1))
    return F.when(
        cleaned.rlike(r"\A(?:[0-9]++,?[0-9]*|,[0-9]+)\z"),
        integer_part.try_cast("bigint"),
    )


def round_even(value: Column | str, decimals: int = 0) -> Column:
    """Round half to even. The result is a double and never a negative zero."""
    rounded = F.rint(value) if decimals == 0 else F.bround(value, decimals)
    return rounded + 0.0


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(100.0 * part, total)


def percent_change(current: Column, previous: Column) -> Column:
    """Compute the percent change between two integers, rounded half to even to 2 decimals.

    Returns null if ``previous`` is zero. Scaling before dividing keeps rounding ties exact:
    800 to 801 gives 0.12.
    """
    return round_even(F.try_divide(10000 * (current - previous), previous)) / 100
