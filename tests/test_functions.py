"""Test parsers and formatters on hand-picked values. Malformed inputs are synthetic test data."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from marketlens.functions import dates, formatting, numbers, text

TEXT_CASES = {
    numbers.parse_locale_number: {
        "1.234,56": 1234.56,
        " 980\xa0": 980.0,
        "-1.000": -1000.0,
        **dict.fromkeys(["$ 980", "1,", ",5", "1e3", "NaN", "9 80", "٣", ""]),
    },
    numbers.parse_comma_decimal: {
        "913,90": 913.9,
        "+0.5\n": 0.5,
        **dict.fromkeys(["1.234,50", "--", "1d", ""]),
    },
    numbers.parse_percent: {"-0,35%": -0.35, " 2 % ": 2.0, "-": None, "%": None},
    numbers.parse_digits: {"1.008": 1008.0, "9,5": 95.0, "-3": None, "n/d": None},
    numbers.rescue_whole_number: {
        "$ 1.234,75": 1234,
        "-980 pesos": 980,
        ",9": 0,
        "7,": 7,
        **dict.fromkeys(["s/i", ",", "1,2,3"]),
    },
    dates.parse_date: {
        **dict.fromkeys(
            ["2025-03-04", "2025-3-4", "\xa02025-03-04 "], date(2025, 3, 4)
        ),
        **dict.fromkeys(["04-03-2025", "4/3/2025", "\t4.03.2025 "], date(2025, 3, 4)),
        **dict.fromkeys(
            ["2025-02-30", "04-03-25", "2025", "2025-03-04T10", "0000-01-01", ""]
        ),
    },
    dates.parse_timestamp: {
        "2025-03-04 06:30:00": datetime(2025, 3, 4, 6, 30),
        " 8/9/2024 00:30:00 ": datetime(2024, 9, 8, 0, 30),
        **dict.fromkeys(["2025-03-04", "2025-03-04 24:00:00", "30/02/2025 01:00:00"]),
    },
    dates.parse_reading_date: {
        "01-07-2025 99": date(2025, 7, 1),
        "1-7-2025 10:00": None,
    },
    dates.parse_reading_time: {
        "01-07-2025 23:59": datetime(2025, 7, 1, 23, 59),
        "01-07-2025": None,
    },
    text.clean_text: {
        "\t Ñu\xa0": "Ñu",
        "NONE": "NONE",
        " ": "",
        " nan": None,
        "None": None,
    },
}


def evaluate(spark, expression, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", TEXT_CASES, ids=lambda parse: parse.__name__)
def test_parsers(spark, parse, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    cases = TEXT_CASES[parse] | {None: None}
    assert dict(zip(cases, evaluate(session, parse("value"), cases, "string"))) == cases


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.finite_or_null("value"), values, "double") == [
        1.5,
        *[None] * 4,
    ]


def test_percent_change_rounds_half_to_even(spark):
    change = numbers.percent_change(F.col("value")[0], F.col("value")[1])
    pairs = [[801.0, 800.0], [803.0, 800.0], [20029.0, 20000.0], [5.0, 0.0]]
    assert evaluate(spark, change, pairs, "array<double>") == [0.12, 0.38, 0.14, None]


def test_calendar_helpers(spark):
    value = F.col("value")
    assert evaluate(spark, dates.season_index(value), [12, 2, 3, 6, 11], "int") == [
        0,
        0,
        1,
        2,
        3,
    ]
    assert evaluate(
        spark, dates.expand_two_digit_year(value), [17, 2024, None], "int"
    ) == [2017, 2024, None]
    assert evaluate(spark, dates.month_name(value), [0, 3, 13], "int") == [
        None,
        "marzo",
        None,
    ]
    leap_day = dates.assemble_date(value, F.lit(2), F.lit(29))
    assert evaluate(spark, leap_day, [2024, 2025, 20240], "int") == [
        date(2024, 2, 29),
        None,
        None,
    ]
    last_day = dates.date_from_day_of_year(value, F.lit(366))
    assert evaluate(spark, last_day, [2024, 2**31 - 1], "int") == [
        date(2024, 12, 31),
        None,
    ]


def test_formatters(spark):
    value = F.col("value")
    amounts = [1234.5, 1235.5, -50.0, -0.3, None]

    def render(expression):
        return evaluate(spark, formatting.null_to_dash(expression), amounts, "double")

    assert render(formatting.format_money(value)) == [
        "$1,234",
        "$1,236",
        "$-50",
        "$0",
        "—",
    ]
    assert render(formatting.format_money(value, True, ".")) == [
        "$1.234",
        "$1.236",
        "$-50",
        "$-0",
        "—",
    ]
    assert render(formatting.fixed(value, 1, "%")) == [
        "1234.5%",
        "1235.5%",
        "-50.0%",
        "-0.3%",
        "—",
    ]
    assert render(formatting.fixed(value / 1000, 2))[3] == "-0.00"
    assert render(formatting.format_yes_no(value > 0)) == ["Si", "Si", "No", "No", "—"]
