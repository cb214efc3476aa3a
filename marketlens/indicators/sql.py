"""DuckDB reference queries used to independently validate the Spark indicators."""

from marketlens.cleaning.sql import finite_or_null
from marketlens.vocabulary import MONTH_NAMES, WEATHER

_DATE = "coalesce(obs_date, make_date(obs_year, 1, 1) + (day_of_year - 1))"
_MONTH_TITLES = str([name.title() for name in MONTH_NAMES])

OBSERVATIONS = f"""
priced AS (
    SELECT * REPLACE ({", ".join(f"{finite_or_null(name)} AS {name}" for name in WEATHER)}),
           CASE WHEN price > -1 THEN ln(1 + price) END AS log_price, {_DATE} AS day
    FROM market_prices WHERE lower(product) <> 'petroleo' AND isfinite(price)
), dated AS (
    SELECT * REPLACE (day AS obs_date), year(day)::INT AS year_num, month(day)::INT AS month_num,
           week(day)::INT AS iso_week, date_trunc('week', day)::DATE AS week_start
    FROM priced WHERE day IS NOT NULL
)"""

ASSESSED = f"""
{OBSERVATIONS}, limited AS (
    SELECT dated.*, coalesce(low, 10) AS temperature_min, coalesce(high, 30) AS temperature_max,
           coalesce(damp, 80) AS humidity_max
    FROM dated LEFT JOIN (
        VALUES ('Palta', 15, 20, 30), ('Limón', 12, 28, 75), ('Naranja', 10, 30, 75),
               ('Tomate', 18, 28, 70), ('Papa', 10, 25, 80), ('Uva', 15, 30, 65)
    ) limits (product, low, high, damp) USING (product)
    WHERE temperature IS NOT NULL AND humidity IS NOT NULL
), assessed AS (
    SELECT *, temperature BETWEEN temperature_min AND temperature_max AS temperature_ok,
           humidity <= humidity_max AS humidity_ok,
           ['No óptimo', 'Parcial', 'Óptimo'][1 + temperature_ok::INT + humidity_ok::INT] AS status
    FROM limited
)"""


def _format_money(value: str) -> str:
    return f"'$' || format('{{:,}}', round_even({value}, 0)::BIGINT)"


def _format_one_decimal(value: str, unit: str) -> str:
    return f"printf('%.1f', if({value} = 0, 0, {value})) || '{unit}'"


def _sell_status_sql(price: str) -> str:
    return f"if({price} >= reference_price, 'Sobre precio referencial', 'Bajo precio referencial')"


ANALYSIS_TABLE = f"""
WITH {OBSERVATIONS}
SELECT obs_id, product, variety, quality, channel, district, obs_date, year_num, month_num,
       {_MONTH_TITLES}[month_num] AS month_name, iso_week, week_start, price, log_price,
       temperature, humidity, rainfall, uv
FROM dated
"""

DISCARD_LEDGER = f"""
WITH {OBSERVATIONS}
SELECT count(*) AS n_initial, count(*) - count(product) AS n_no_product,
       count(*) FILTER (lower(product) = 'petroleo') AS n_diesel,
       count(*) FILTER (lower(product) <> 'petroleo' AND isfinite(price) IS NOT TRUE) AS n_no_price,
       (SELECT count(*) FROM priced WHERE day IS NULL) AS n_no_date,
       (SELECT count(*) FROM dated) AS n_final,
       coalesce(100 * (count(*) - (SELECT count(*) FROM dated)) / nullif(count(*), 0), 0)
           AS discarded_pct,
       (SELECT min(obs_date) FROM dated) AS date_min, (SELECT max(obs_date) FROM dated) AS date_max,
       (SELECT count(DISTINCT product) FROM dated) AS n_products
FROM market_prices
"""

CHANNEL_QUALITY_PRICES = f"""
WITH {OBSERVATIONS}
SELECT product, channel, quality, count(*) AS n, avg(price) AS price_mean
FROM dated WHERE channel IS NOT NULL AND quality IS NOT NULL
GROUP BY product, channel, quality HAVING n >= 5
"""

CHANNEL_QUALITY_GAP = f"""
WITH grades AS (
    SELECT *, sum(n) OVER (PARTITION BY product, quality)::BIGINT AS n_total
    FROM ({CHANNEL_QUALITY_PRICES})
)
SELECT product, quality, street.price_mean AS street_price, shop.price_mean AS super_price,
       shop.price_mean - street.price_mean AS gap, shop.n_total
FROM grades street JOIN grades shop USING (product, quality)
WHERE street.channel = 'Feria libre' AND shop.channel = 'Supermercado'
"""

WEEKLY_AMPLITUDE = f"""
WITH {OBSERVATIONS}, weeks AS (
    SELECT product, year_num, month_num, week_start, iso_week, count(*) AS n,
           min(price) AS price_min, max(price) AS price_max,
           round_even(max(price) - min(price), 0) AS amplitude
    FROM dated GROUP BY product, year_num, month_num, week_start, iso_week HAVING n >= 3
)
SELECT *, if(amplitude >= median(amplitude) OVER (PARTITION BY product),
             'Venta escalonada', 'Concentrar venta') AS advice
FROM weeks
"""


def _stability_sql(keys: str) -> str:
    return f"""
WITH {OBSERVATIONS}, means AS (
    SELECT {keys}, count(*) AS n, avg(price) AS price_mean, stddev_samp(price) AS price_std,
           avg(price) FILTER (channel = 'Feria libre') AS street,
           avg(price) FILTER (channel = 'Supermercado') AS shop
    FROM dated GROUP BY {keys} HAVING n >= 5
), months AS (
    SELECT * EXCLUDE (street, shop),
           round_even(100 * price_std / nullif(price_mean, 0), 1) AS cv_pct,
           round_even(street, 0) AS street_price, round_even(shop, 0) AS super_price,
           round_even(shop - street, 0) AS gap,
           CASE WHEN street > 0 THEN round_even(100 * gap / street, 1) END AS gap_pct
    FROM means
), rated AS (
    SELECT *, cv_pct >= median(cv_pct) OVER () AS restless,
           abs(gap) >= median(abs(gap)) OVER () AS wide
    FROM months
)
SELECT * EXCLUDE (restless, wide),
       CASE WHEN restless AND wide THEN 'Volátil + priorizar supermercado'
            WHEN restless THEN 'Volátil + venta flexible'
            WHEN wide THEN 'Estable + priorizar supermercado'
            ELSE 'Estable + contrato viable' END AS zone
FROM rated
"""


MONTHLY_STABILITY = _stability_sql("product, year_num, month_num")

MONTHLY_STABILITY_ALL_YEARS = _stability_sql("product, month_num")

SELL_SIGNAL_PER_OBSERVATION = f"""
WITH {OBSERVATIONS}, months AS (
    SELECT product, year_num, month_num, avg(price) AS reference_price FROM dated GROUP BY ALL
)
SELECT obs_id, product, obs_date, price, reference_price, {_sell_status_sql("price")} AS status
FROM dated JOIN months USING (product, year_num, month_num)
"""

SELL_SIGNAL = f"""
SELECT product, obs_date, count(*) AS n, avg(price) AS day_price, reference_price,
       {_sell_status_sql("avg(price)")} AS status
FROM ({SELL_SIGNAL_PER_OBSERVATION}) GROUP BY product, obs_date, reference_price
"""

HARVEST_WINDOW = f"""
WITH {ASSESSED}
SELECT obs_id, product, coalesce(quality, '—') AS quality, obs_date,
       round_even(temperature, 1) AS temperature, round_even(humidity, 1) AS humidity,
       temperature_ok, humidity_ok, status
FROM assessed
"""

HARVEST_AND_SELL_DAYS = f"""
WITH {ASSESSED}, places AS (
    SELECT product, district, obs_date, count(*) AS n,
           count(*) FILTER (temperature_ok AND humidity_ok) AS n_optimal
    FROM assessed WHERE district IS NOT NULL GROUP BY ALL
)
SELECT places.*, day_price >= reference_price AS sell,
       sell AND n_optimal = places.n AS harvest_and_sell
FROM places JOIN ({SELL_SIGNAL}) USING (product, obs_date)
"""

BEST_CHANNEL_RETURN = f"""
WITH {OBSERVATIONS}, months AS (
    SELECT product, year_num, month_num,
           avg(price) FILTER (channel = 'Feria libre') AS street_price,
           avg(price) FILTER (channel = 'Supermercado') AS super_price
    FROM dated WHERE channel IN ('Feria libre', 'Supermercado') GROUP BY ALL
), best AS (
    SELECT *, if(street_price IS NULL OR super_price >= street_price, 'Supermercado', 'Feria libre')
               AS best_channel,
           if(best_channel = 'Supermercado', super_price, street_price) AS best_price
    FROM months
)
SELECT *, avg(best_price) OVER (PARTITION BY product ORDER BY year_num, month_num ROWS 2 PRECEDING)
           AS return_price
FROM best
"""

PRICE_VOLATILITY = f"""
WITH {OBSERVATIONS}, months AS (
    SELECT product, 100 * stddev_samp(price) / avg(price) AS cv_pct
    FROM dated GROUP BY product, year_num, month_num HAVING count(*) >= 5 AND avg(price) <> 0
), products AS (
    SELECT product, count(*) AS n_months, avg(cv_pct) AS mean_cv_pct,
           median(avg(cv_pct)) OVER () AS median_cv_pct
    FROM months GROUP BY product
)
SELECT *, if(mean_cv_pct <= median_cv_pct, 'baja', 'alta') AS volatility FROM products
"""

FILTER_OPTIONS = f"""
WITH {OBSERVATIONS}, grades AS ({CHANNEL_QUALITY_PRICES}), choices AS (
    SELECT 'product' AS filter_name, product AS choice, 0 AS year_num FROM dated
    UNION SELECT 'year', year_num::VARCHAR, year_num FROM dated
    UNION SELECT 'quality', quality, 0 FROM grades
    UNION SELECT 'channel', channel, 0 FROM grades
)
SELECT filter_name, choice,
       row_number() OVER (PARTITION BY filter_name ORDER BY year_num, choice)::INT AS seq_no
FROM choices
"""

CHANNEL_QUALITY_CHART = f"""
WITH grades AS ({CHANNEL_QUALITY_PRICES}), series AS (
    SELECT quality, channel, (row_number() OVER (ORDER BY quality, channel) - 1)::INT AS series_no
    FROM grades GROUP BY quality, channel
), bars AS (
    SELECT unnest((SELECT list(DISTINCT product) FROM grades)) AS product, * FROM series
)
SELECT product, quality, channel, series_no, quality || ' — ' || channel AS series_name,
       round_even(price_mean, 0) AS price
FROM bars LEFT JOIN grades USING (product, quality, channel)
"""

CHANNEL_GAP_BOARD = f"""
SELECT product, quality, {_format_money("street_price")} AS street_text,
       {_format_money("super_price")} AS super_text, {_format_money("gap")} AS gap_text, n_total
FROM ({CHANNEL_QUALITY_GAP})
"""

AMPLITUDE_BOARD = f"""
SELECT product, year_num, month_num, week_start, iso_week,
       (row_number() OVER (PARTITION BY product ORDER BY week_start, year_num, month_num) - 1)::INT
           AS bar_no,
       {_MONTH_TITLES}[month_num] AS month_name,
       strftime(week_start, '%d-%m') || ' (' || month_name[:3] || ')' AS week_label,
       amplitude, {_format_money("amplitude")} AS amplitude_text, advice
FROM ({WEEKLY_AMPLITUDE})
"""

STABILITY_BOARD = f"""
SELECT product, year_num, month_num, {_MONTH_TITLES}[month_num] || ' ' || year_num AS period_label,
       n, cv_pct, coalesce({_format_one_decimal("cv_pct", "%")}, '—') AS cv_text,
       coalesce({_format_money("street_price")}, '—') AS street_text,
       coalesce({_format_money("super_price")}, '—') AS super_text,
       coalesce({_format_money("gap")}, '—') AS gap_text,
       coalesce({_format_one_decimal("gap_pct", "%")}, '—') AS gap_pct_text, zone,
       CASE WHEN gap IS NOT NULL THEN
           row_number() OVER (PARTITION BY product, gap IS NULL ORDER BY year_num, month_num) - 1
       END::INT AS point_no,
       (street_price + super_price) / 2 AS midpoint
FROM ({MONTHLY_STABILITY})
"""

SELL_SIGNAL_BOARD = f"""
SELECT product, obs_date,
       (row_number() OVER (PARTITION BY product ORDER BY obs_date) - 1)::INT AS point_no,
       strftime(obs_date, '%d-%m') AS day_label, {_format_money("day_price")} AS price_text,
       {_format_money("reference_price")} AS reference_text, day_price < reference_price AS below
FROM ({SELL_SIGNAL}) WHERE year(obs_date) = 2025 AND month(obs_date) = 3
"""

HARVEST_BOARD = f"""
WITH {ASSESSED}
SELECT obs_id, row_number() OVER (ORDER BY obs_id) - 1 AS point_id, product,
       {_format_one_decimal("round_even(temperature, 1)", "°C")} AS temperature_text,
       round_even(round_even(humidity, 1), 0)::BIGINT || '%' AS humidity_text,
       if(temperature_ok, 'Si', 'No') AS temperature_ok_text,
       if(humidity_ok, 'Si', 'No') AS humidity_ok_text,
       status, temperature_min, temperature_max, humidity_max
FROM assessed
"""
