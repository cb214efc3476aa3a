"""Small edge-case datasets for tests. All names, values and malformed strings are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

CHANNELS = [
    "Feria libre",
    "Supermercado",
    "Supermercado",
    "Feria libre",
    "Mayorista",
    None,
]
CONSTANT_WEATHER = {"temperature": 15.0, "humidity": 50.0, "rainfall": 0.0, "uv": 3.0}


def market_prices():
    """Generate price rows with a skewed product key, degenerate groups and missing values."""
    rng = random.Random(1)

    def make_rows(product, n, **overrides):
        for _ in range(n):
            row = {
                "product": product,
                "variety": rng.choice(["Roja", None]),
                "quality": rng.choice(["Primera", "Primera", "Segunda", None]),
                "channel": rng.choice(CHANNELS),
                "district": rng.choice(["Norte", "Norte", "Sur", "", None]),
                "obs_date": date(2024, 12, 20)
                + timedelta(rng.choice([*range(0, 99, 4), 10, 12])),
                "price": rng.randrange(2000, 8000) / 4,
                "temperature": rng.randrange(-64, 1024) / 32,
                "humidity": rng.randrange(80, 400) / 4,
                "rainfall": rng.choice([0.0, 0.0, -0.0, rng.randrange(200) / 10]),
                "uv": rng.randrange(140) / 10,
            }
            yield row | {
                k: value(row) if callable(value) else value
                for k, value in overrides.items()
            }

    rows = [
        *make_rows("Papa", 400),
        *make_rows("Palta", 60, price=lambda row: 4000 - 100 * row["rainfall"] // 1),
        *make_rows("Uva", 45, obs_date=date(2025, 3, 3)),
        *make_rows('Ají, "verde" ', 40, rainfall=0.0, uv=7.3),
        *make_rows("Limón", 40, humidity=lambda row: 2 * row["temperature"] + 30),
        *make_rows("Apio", 35, price=1234.5),
        *make_rows("Ajo", 32, temperature=17.3, humidity=61.1, rainfall=0.0, uv=5.7),
        *make_rows(
            "Pera",
            31,
            price=800.0,
            temperature=17.3,
            humidity=61.1,
            rainfall=0.2,
            uv=5.7,
        ),
        *make_rows(
            "Kiwi", 16, price=lambda _: rng.choice([5.0, 9.0, 70.0]), **CONSTANT_WEATHER
        ),
        *make_rows("Regalo", 6, price=0.0, obs_date=date(2025, 3, 4)),
        *make_rows("🍅", 1, channel=None),
        *make_rows("ｚ", 2, channel=None),
        *make_rows("", 3),
        *make_rows("papa", 4),
        *(
            row
            for name in ("petroleo", "PETROLEO", "petroleo ", None)
            for row in make_rows(name, 2)
        ),
        *make_rows("Papa", 3, obs_date=None),
        *make_rows("Papa", 2, obs_date=None, obs_year=2024, day_of_year=366),
        *make_rows("Papa", 1, obs_date=None, obs_year=2024),
        *make_rows("Papa", 1, temperature=-0.03125),
    ]
    for price in (0.0, -0.5, -1.0, -250.0, 90_000.0):
        rows += make_rows("Papa", 1, price=price)
    for column in ("price", "temperature", "humidity", "rainfall", "uv"):
        for value in (None, math.nan, math.inf, -math.inf):
            rows += make_rows("Papa", 1, **{column: value})
    rows += rows[:10] + rows[-20:]
    ids = rng.sample(range(-(2**61), 2**61), len(rows))
    return [
        row | {"obs_id": obs_id}
        for row, obs_id in zip(rng.sample(rows, len(rows)), ids)
    ]


def raw_records():
    """Generate records in both layouts with mixed date and district formats, skewed to one series."""
    rng = random.Random(2)
    dates = [
        "2025-03-04",
        "4.3.2025",
        " 05/03/2025\t",
        "2025-4-1",
        "31-12-2024",
        "2025-01-15",
    ]
    dates += ["2025-02-30", "04-03-25", "sin fecha", "", None]
    districts = ["Norte", "Norte", "Norte", " Norte\xa0", "NORTE", "Sur", "Ñu"]
    districts += ["", "None", "nan ", None]
    capture_times = [
        "2025-03-05 06:00:00",
        "6/3/2025 07:30:00",
        "2025-03-05 25:00:00",
        "ayer",
        None,
    ]

    def sample_value(*choices):
        return rng.choice([*choices, *choices, None, math.nan, math.inf])

    record_factories = [
        lambda: {
            "product": "Papa",
            "district": "Norte",
            "price": sample_value(800.0, 801.0, 0.0, 2.5),
        },
        lambda: {
            "product": rng.choice(["Uva", "papa", ""]),
            "price": sample_value(100.5, 101.5, -40.0),
        },
        lambda: {
            "product": "Uva",
            "district": "Sin estación",
            "price": sample_value(7.0),
        },
        lambda: {
            "product": "usd_clp",
            "price": sample_value(950.25, 0.0),
            "open_text": " 913,90 ",
        },
        lambda: {
            "price_usd_clp": sample_value(940.5),
            "opening_text": "913,9",
            "high_text": "1.020,50",
        },
        lambda: {
            "price": sample_value(5.0),
            "price_oil": sample_value(1008.0),
            "price_usd_clp": sample_value(930.0),
        },
        lambda: {
            "fertilizer": "Urea",
            "price": sample_value(3e5, 4e5),
            "tax": sample_value(1.0),
        },
        lambda: {
            "temperature": sample_value(12.5, 18.0),
            "rainfall": sample_value(0.0, 3.5),
        },
        lambda: {
            "humidity": sample_value(55.0, 80.0),
            "product": rng.choice([None, None, "Papa"]),
        },
    ]
    return [
        {
            "record_id": record_id,
            "extractor": rng.choice(["report", "fx", "Report", None]),
            "date_text": rng.choice(dates),
            "district": rng.choice(districts),
            "captured_text": rng.choice(capture_times),
            "year_num": rng.choice([2025, 25, 2024, 0, None]),
            "month_name": rng.choice(["enero", "diciembre", "Enero", None]),
            "channel": rng.choice(CHANNELS),
            "variety": rng.choice(["a", "Z", "Á", "🍅", "ｚ", None]),
        }
        | rng.choice(record_factories[:1] * 3 + record_factories)()
        for record_id in rng.sample(range(-(2**40), 2**40), 500)
    ]


def station_hours():
    """Generate hourly readings with duplicates, tied arrival times, invalid timestamps and an unknown station."""
    rng = random.Random(3)
    hours = [
        "30-06-2025 23:00",
        "01-07-2025 00:00",
        "01-07-2025 00:30",
        "01-07-2025 01:00",
    ]
    hours += [
        "01-07-2025 27:00",
        "31-06-2025 10:00",
        "1-7-2025 10:00",
        "01-07-2025",
        "--",
        None,
    ]
    values = ["12,5", " -0,5 ", "3.25", "+7", "--", "err", "1e3", "", None]
    return [
        {
            "station_id": rng.choice([1, 1, 2, 9]),
            "hour_text": rng.choice(hours),
            "temperature_text": rng.choice(values),
            "rain_text": rng.choice(values),
            "received_at": datetime(2025, 7, rng.choice([1, 2])),
        }
        for _ in range(200)
    ]


def stations():
    return [
        {"station_id": 1, "station": "Loma", "district": "Norte"},
        {"station_id": 2, "station": "Valle", "district": None},
    ]
