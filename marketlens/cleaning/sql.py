"""DuckDB reference queries for the cleaning steps, used to independently verify the Spark results."""

from marketlens.sources.sql import parse_decimal_sql, trim_sql
from marketlens.vocabulary import MONTH_NAMES, WEATHER


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinity in ``value`` with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def exact_percent_change(current: str, previous: str) -> str:
    """Return SQL for the percent change between integers, rounded half-even in integer arithmetic."""
    numerator = f"10000 * abs({current} - {previous})::HUGEINT"
    denominator = f"abs({previous})::HUGEINT"
    quotient = f"(({numerator}) // {denominator})"
    remainder = f"(({numerator}) % {denominator})"
    rounded = f"{quotient} + (2 * {remainder} + {quotient} % 2 > {denominator})::INT"
    sign = f"sign({current} - {previous}) * sign({previous})"
    return f"CASE WHEN {previous} <> 0 THEN ({sign} * ({rounded}))::DOUBLE / 100 END"


def _format_columns(template: str, columns=(*WEATHER, "fx_rate")) -> str:
    return ", ".join(template.format(name) for name in columns)


def _parse_timestamp_sql(
    text: str, time_pattern: str = "", time_format: str = ""
) -> str:
    pattern = r"(\d{4}-\d\d?-\d\d?|\d\d?[-/.]\d\d?[-/.]\d{4})" + time_pattern
    formats = [
        date_format + time_format
        for date_format in ("%d-%m-%Y", "%d/%m/%Y", "%d.%m.%Y", "%Y-%m-%d")
    ]
    return f"try_strptime(regexp_extract({trim_sql(text)}, '^{pattern}$'), {formats})"


RECORDS = rf"""
typed AS (
    SELECT * REPLACE (
               {_format_columns(finite_or_null("{0}") + " AS {0}", ["price", "price_oil", "price_usd_clp", "tax"])},
               {_format_columns(finite_or_null("{0}") + " AS {0}", WEATHER)},
               nullif(nullif({trim_sql("district")}, 'None'), 'nan') AS district,
               year_num + CASE WHEN year_num < 100 THEN 2000 ELSE 0 END AS year_num),
           {_parse_timestamp_sql("date_text")}::DATE AS obs_date,
           {_parse_timestamp_sql("captured_text", " [0-9]{2}:[0-9]{2}:[0-9]{2}", " %H:%M:%S")} AS captured_at
    FROM raw_records
), records AS (
    SELECT * EXCLUDE (variation) REPLACE (
               CASE WHEN product IS NOT NULL OR price IS NOT NULL THEN product
                    WHEN price_oil IS NOT NULL THEN 'petroleo'
                    WHEN price_usd_clp IS NOT NULL THEN 'usd_clp' END AS product,
               coalesce(price, price_oil, price_usd_clp) AS price),
           round_even(coalesce(price, price_oil, price_usd_clp), 0) AS price_rounded,
           {parse_decimal_sql("coalesce(open_text, opening_text)")} AS open_rate,
           {parse_decimal_sql("high_text")} AS high_rate,
           {parse_decimal_sql("low_text")} AS low_rate,
           month(obs_date)::INT AS month_num, dayofyear(obs_date)::INT AS day_of_year,
           week(obs_date)::INT AS iso_week, (month(obs_date) % 12 // 3)::INT AS season_index
    FROM typed
), products AS (
    SELECT * FROM records WHERE product <> 'usd_clp'
), weather AS (
    SELECT obs_date, district, {_format_columns("avg({0}) AS {0}", WEATHER)}, count(*) AS n_records
    FROM records
    WHERE product IS NULL AND coalesce(temperature, humidity, uv) IS NOT NULL
      AND obs_date IS NOT NULL AND district IS NOT NULL
    GROUP BY obs_date, district
), rates AS (
    SELECT obs_date, avg(price) AS fx_rate, count(*) AS n_records
    FROM records WHERE product = 'usd_clp' AND obs_date IS NOT NULL
    GROUP BY obs_date
), matched AS (
    SELECT record_id, product, district, obs_date, price, {_format_columns("weather.{0}", WEATHER)}, fx_rate
    FROM products LEFT JOIN weather USING (obs_date, district) LEFT JOIN rates USING (obs_date)
)"""

NORMALIZED_RECORDS = f"""
WITH {RECORDS}
SELECT record_id, product, price, price_rounded, open_rate, high_rate, low_rate, year_num,
       district, obs_date, captured_at, month_num, day_of_year, iso_week, season_index
FROM records
"""

EXTRACTION_SUMMARY = f"""
WITH {RECORDS}
SELECT extractor, count(*) AS n_records,
       count(*) FILTER (product <> 'usd_clp') AS n_product,
       count(*) FILTER (product = 'usd_clp') AS n_rate,
       count(coalesce(temperature, humidity, uv)) FILTER (product IS NULL) AS n_weather,
       n_records - n_product - n_rate - n_weather AS n_unused,
       min(price) AS price_min, max(price) AS price_max, avg(price) AS price_mean
FROM records GROUP BY extractor
"""

DAILY_WEATHER = f"WITH {RECORDS} SELECT * FROM weather"

DAILY_FX_RATE = f"WITH {RECORDS} SELECT * FROM rates"

_DISTRICT_MEAN = (
    "CASE WHEN district IS NOT NULL THEN avg({0}) OVER (PARTITION BY district) END"
)

ENRICHED_PRICES = f"""
WITH {RECORDS}, by_district AS (
    SELECT * REPLACE ({_format_columns("coalesce({0}, " + _DISTRICT_MEAN + ") AS {0}")}) FROM matched
)
SELECT * REPLACE ({_format_columns("coalesce({0}, avg({0}) OVER (), 0) AS {0}")}) FROM by_district
"""

WEATHER_COVERAGE = f"""
WITH {RECORDS}
SELECT district, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n_records,
       {_format_columns("count({0}) AS n_{0}", WEATHER)},
       count(temperature + humidity + rainfall + uv) AS n_complete, count(fx_rate) AS n_fx
FROM matched GROUP BY district, month_start
"""

PRICE_CHANGE = f"""
WITH {RECORDS}, levels AS (
    SELECT *, last_value(price_rounded IGNORE NULLS) OVER series AS level
    FROM products
    WINDOW series AS (PARTITION BY product, district ORDER BY obs_date NULLS LAST, record_id)
), steps AS (
    SELECT *, CASE WHEN district IS NOT NULL THEN lag(level) OVER in_order END AS previous
    FROM levels
    WINDOW in_order AS (PARTITION BY product, district ORDER BY obs_date NULLS LAST, record_id)
)
SELECT record_id, product, district, obs_date, price_rounded,
       {exact_percent_change("level", "previous")} AS variation
FROM steps
"""

CATEGORY_CODES = f"""
WITH {RECORDS}, categories AS (
    SELECT 'district' AS column_name, district AS category FROM products
    UNION ALL SELECT 'channel', channel FROM products
    UNION ALL SELECT 'variety', variety FROM products
)
SELECT column_name, category,
       (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
       count(*) AS n_records
FROM categories WHERE category IS NOT NULL GROUP BY column_name, category
"""

_CATEGORY_CODE_TEMPLATE = "CASE WHEN {0} IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY {0} NULLS LAST) - 1 END"

PROCESSED_PRICES = f"""
WITH {RECORDS}, coded AS (
    SELECT * EXCLUDE ({_format_columns("{0}", WEATHER)}),
           {_format_columns(_CATEGORY_CODE_TEMPLATE + "::INT AS {0}_index", ["district", "channel", "variety"])}
    FROM products
)
SELECT record_id, extractor, product, fertilizer, variety, quality, channel, district, station,
       obs_date, year_num, month_name, month_num, day_of_year, iso_week, season_index, price,
       price_rounded, variation, tax, open_rate, high_rate, low_rate, {_format_columns("{0}")},
       district_index, channel_index, variety_index
FROM coded
JOIN (SELECT record_id, variation FROM ({PRICE_CHANGE})) USING (record_id)
JOIN (SELECT record_id, {_format_columns("{0}")} FROM ({ENRICHED_PRICES})) USING (record_id)
"""

MONTHLY_INPUT_COSTS = f"""
WITH {RECORDS}, costs AS (
    SELECT CASE product WHEN 'petroleo' THEN 'diesel' ELSE 'fx' END AS kind, product AS series,
           year(obs_date)::INT AS year_num, month_num, price
    FROM records WHERE product IN ('petroleo', 'usd_clp')
    UNION ALL
    SELECT 'fertilizer', fertilizer, year_num, list_position({list(MONTH_NAMES)}, month_name), price
    FROM records WHERE product IS NULL AND fertilizer IS NOT NULL
), months AS (
    SELECT kind, series, year_num, month_num, count(*) AS n, avg(price) AS price_mean
    FROM costs WHERE year_num + month_num + price IS NOT NULL
    GROUP BY kind, series, year_num, month_num
)
SELECT this.*, earlier.price_mean AS previous_mean
FROM months this LEFT JOIN months earlier
  ON earlier.kind = this.kind AND earlier.series = this.series
 AND 12 * earlier.year_num + earlier.month_num + 1 = 12 * this.year_num + this.month_num
"""
