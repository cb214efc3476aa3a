"""DuckDB SQL for the daily station aggregation, used to cross-check the Spark implementation."""

WHITE_SPACE = r"[\pZ\t-\r\x85]"


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a number with a decimal comma or point."""
    number_sql = f"regexp_extract({trim_sql(expr)}, '^[+-]?[0-9]+([.,][0-9]+)?$')"
    return f"try_cast(replace({number_sql}, ',', '.') AS DOUBLE)"


HOURLY_TO_DAILY_WEATHER = rf"""
WITH readings AS (
    SELECT station_id,
           try_strptime(regexp_extract(hour_text, '^\d\d-\d\d-\d\d\d\d'), '%d-%m-%Y')::DATE
               AS obs_date,
           {parse_decimal_sql("temperature_text")} AS temperature,
           {parse_decimal_sql("rain_text")} AS rain
    FROM station_hours
)
SELECT station_id, obs_date, station, district, count(*) AS n_readings,
       avg(temperature) AS temperature, coalesce(sum(rain), 0) AS rainfall
FROM readings LEFT JOIN stations USING (station_id)
GROUP BY station_id, obs_date, station, district
"""
