"""DuckDB reference queries that compute each live table's final contents in a single batch."""

from marketlens.cleaning.sql import RECORDS, exact_percent_change
from marketlens.indicators.sql import ASSESSED, OBSERVATIONS, WEEKLY_AMPLITUDE
from marketlens.sources.sql import parse_decimal_sql

LATEST_PRICES = f"""
WITH {RECORDS}
SELECT product, district, variety, quality, channel, obs_date, record_id, price, captured_at
FROM records WHERE product IS NOT NULL AND price IS NOT NULL AND obs_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product, district, variety, quality, channel, obs_date
    ORDER BY captured_at DESC NULLS LAST, record_id DESC) = 1
"""

MONTHLY_STATISTICS = f"""
WITH {OBSERVATIONS}
SELECT product, year_num, month_num, count(*) AS n, avg(price) AS price_mean,
       stddev_samp(price) AS price_std, min(price) AS price_min, max(price) AS price_max,
       avg(price) FILTER (channel = 'Feria libre') AS street_price,
       avg(price) FILTER (channel = 'Supermercado') AS super_price
FROM dated GROUP BY product, year_num, month_num
"""

CORRECTED_STATION_DAYS = rf"""
WITH timed AS (
    SELECT *, try_strptime(regexp_extract(hour_text, '^\d\d-\d\d-\d\d\d\d \d\d:\d\d$'),
                           '%d-%m-%Y %H:%M') AS moment
    FROM station_hours
), winners AS (
    SELECT * FROM timed WHERE moment IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, moment
        ORDER BY received_at DESC, temperature_text DESC NULLS LAST, rain_text DESC NULLS LAST) = 1
)
SELECT station_id, moment::DATE AS obs_date, district, count(*) AS n_hours,
       avg({parse_decimal_sql("temperature_text")}) AS temperature,
       coalesce(sum({parse_decimal_sql("rain_text")}), 0) AS rainfall
FROM winners LEFT JOIN stations USING (station_id) GROUP BY station_id, obs_date, district
"""

WEEKLY_ADVICE = f"""
SELECT product, year_num, month_num, week_start, n, amplitude, advice FROM ({WEEKLY_AMPLITUDE})
"""

LATEST_HARVEST_STATUS = f"""
WITH {ASSESSED}
SELECT product, district, obs_id, obs_date, temperature, humidity, status
FROM assessed WHERE district IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product, district ORDER BY obs_date DESC, obs_id DESC) = 1
"""

PRICES_WITH_WEATHER = f"WITH {RECORDS} SELECT * FROM matched"

LATEST_PRICE_CHANGE = f"""
WITH {RECORDS}, latest AS (
    SELECT product, district, count(*) OVER (PARTITION BY product, district) AS n_records,
           record_id, obs_date, price_rounded AS last_price,
           lead(price_rounded) OVER newest_first AS previous_price
    FROM products WHERE district IS NOT NULL AND obs_date IS NOT NULL AND price IS NOT NULL
    WINDOW newest_first AS (PARTITION BY product, district ORDER BY obs_date DESC, record_id DESC)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT *, {exact_percent_change("last_price", "previous_price")} AS variation FROM latest
"""
