"""Parsers for the source date formats, and calendar features.

Each value is parsed independently, so the result never depends on other rows.
Malformed and invalid dates return null.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.text import PADDING_PATTERN, strip
from marketlens.vocabulary import MONTH_NAMES

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIME_PATTERN = " (?:[01][0-9]|2[0-3]):[0-5][0-9]"


def _day_first_pattern(
    separators: str, quantifier: str = "{1,2}", time: str = ""
) -> str:
    """Build a regex with capture groups for day, separator, month, year and time."""
    return rf"([0-9]{quantifier})([{re.escape(separators)}])([0-9]{quantifier})\2({_YEAR_PATTERN})({time})"


def _matches(text: Column | str, layout: str) -> Column:
    return F.rlike(text, F.lit(rf"\A{layout}\z"))


def _to_year_first(text: Column | str, pattern: str) -> Column:
    """Reorder a day-first date to year-first so Spark can cast it; null if it does not match."""
    reordered = F.regexp_replace(text, pattern, "$4-$3-$1$5")
    return F.when(_matches(text, pattern), reordered)


def _normalize_date_order(text: Column | str, time: str = "") -> Column:
    text = F.col(text) if isinstance(text, str) else text
    year_first_pattern = f"{_YEAR_PATTERN}-[0-9]{{1,2}}-[0-9]{{1,2}}{time}"
    return (
        F.when(_matches(text, year_first_pattern), text)
        .when(
            _matches(text, PADDING_PATTERN + year_first_pattern + PADDING_PATTERN),
            strip(text),
        )
        .otherwise(
            _to_year_first(
                text,
                PADDING_PATTERN
                + _day_first_pattern("-/.", time=time)
                + PADDING_PATTERN,
            )
        )
    )


def parse_day_first(text: Column | str, separators: str) -> Column:
    """Parse a day, month and four-digit year delimited by one of ``separators``."""
    return _to_year_first(text, _day_first_pattern(separators)).try_cast("date")


def parse_date(text: Column | str) -> Column:
    """Parse a year-month-day date, or a day-first date delimited by '-', '/' or '.'.

    Surrounding whitespace is ignored, and leading zeros on the day and month are optional.
    """
    return _normalize_date_order(text).try_cast("date")


def parse_timestamp(text: Column | str) -> Column:
    """Parse a :func:`parse_date` date followed by a space and HH:mm:ss as a local timestamp."""
    return _normalize_date_order(text, f"{_TIME_PATTERN}:[0-5][0-9]").try_cast(
        "timestamp_ntz"
    )


def parse_reading_date(text: Column | str) -> Column:
    """Parse the dd-MM-yyyy prefix of a station reading's timestamp."""
    return _to_year_first(text, _day_first_pattern("-", "{2}") + "(?s:.*)").try_cast(
        "date"
    )


def parse_reading_time(text: Column | str) -> Column:
    """Parse a station reading's timestamp in strict dd-MM-yyyy HH:mm format."""
    return _to_year_first(text, _day_first_pattern("-", "{2}", _TIME_PATTERN)).try_cast(
        "timestamp_ntz"
    )


def assemble_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date, or null if invalid. ``make_date`` would fail the job on 30 February."""
    date_str = F.concat(F.lpad(year, 4, "0"), F.lit("-"), month, F.lit("-"), day)
    return F.when(year.between(1, 9999), date_str.try_cast("date"))


def date_from_day_of_year(year: Column, day_of_year: Column) -> Column:
    """Convert a year and day of year to a date, where day 1 is 1 January."""
    year_start = F.make_date(F.when(year.between(1, 9999), year), F.lit(1), F.lit(1))
    return F.date_add(year_start, day_of_year - 1)


def expand_two_digit_year(year: Column) -> Column:
    """Expand a two-digit year to 20xx."""
    return F.when(year < 100, year + 2000).otherwise(year)


def _names_array(names: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(names)), " ")


def month_name(month: Column) -> Column:
    """Return the lowercase Spanish name for a month number; null outside 1 to 12."""
    return F.get(_names_array(MONTH_NAMES), month - 1)


def month_title(month: Column) -> Column:
    """Return the capitalized Spanish name for a month number."""
    return F.get(_names_array([name.title() for name in MONTH_NAMES]), month - 1)


def month_number(name: Column, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Return the month number for an exact match in ``names``, otherwise null."""
    return F.nullif(F.array_position(_names_array(names), name).cast("int"), F.lit(0))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def season_index(month: Column) -> Column:
    """Return the Southern Hemisphere season, from 0 (Dec-Feb) to 3 (Sep-Nov)."""
    return F.floor(month % 12 / 3).cast("int")
