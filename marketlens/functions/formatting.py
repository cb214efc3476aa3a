"""Display formatting for the dashboards. Rounding is half to even, and nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.dates import month_title
from marketlens.functions.numbers import round_even
from marketlens.vocabulary import MISSING


def fixed(value: Column, decimals: int, unit: str = "") -> Column:
    """Format a number to ``decimals`` places with a unit suffix and no thousands separators."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.concat(
        F.call_function("format_number", value, F.lit(pattern)), F.lit(unit)
    )


def format_money(
    value: Column, signed_zero: bool = False, thousands_sep: str = ","
) -> Column:
    """Format as whole pesos, e.g. '$1,235' or '$-50'. With ``signed_zero``, -0.3 gives '$-0'."""
    formatted = F.format_number(value if signed_zero else round_even(value), 0)
    return F.concat(F.lit("$"), F.translate(formatted, ",", thousands_sep))


def temperature(value: Column) -> Column:
    """Format a temperature to one decimal place, e.g. '18.0°C'."""
    return fixed(round_even(value, 1), 1, "°C")


def humidity(value: Column) -> Column:
    """Format as a whole percentage, rounding to one decimal first to match the harvest table."""
    return fixed(round_even(round_even(value, 1)), 0, "%")


def format_yes_no(flag: Column) -> Column:
    """Format a boolean as 'Si' or 'No'."""
    return F.when(flag, "Si").when(~flag, "No")


def null_to_dash(text: Column) -> Column:
    """Replace null with a dash."""
    return F.coalesce(text, F.lit(MISSING))


def day_label(day: Column) -> Column:
    """Format a date as dd-MM."""
    return F.date_format(day, "dd-MM")


def week_label(week_start: Column, month: Column) -> Column:
    """Label the part of a week that falls in ``month``, e.g. '24-02 (Mar)'."""
    return F.concat(
        day_label(week_start), F.lit(" ("), month_title(month).substr(1, 3), F.lit(")")
    )


def period_label(year: Column, month: Column) -> Column:
    """Format a month and year, e.g. 'Marzo 2025'."""
    return F.concat(month_title(month), F.lit(" "), year)
