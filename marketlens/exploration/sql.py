"""DuckDB reference queries for the exact statistics, used to cross-check the Spark results."""

from marketlens.indicators.sql import OBSERVATIONS
from marketlens.vocabulary import WEATHER

_VARIABLES = [*WEATHER, "log_price"]
_NUMERIC_COLUMNS = ["price", *WEATHER, "fx_rate"]

DEDUPED_OBSERVATIONS = f"""
WITH copies AS (
    SELECT * EXCLUDE (obs_id)
             REPLACE ({", ".join(f"if(isnan({x}), NULL, {x}) AS {x}" for x in _NUMERIC_COLUMNS)}),
           min(obs_id) AS obs_id, count(*) AS n_copies
    FROM market_prices GROUP BY ALL
)
SELECT obs_id, product, district, obs_date, price, n_copies FROM copies
"""

_OUTLIER_BOUNDS_CTES = f"""
{OBSERVATIONS}, scoped AS (
    SELECT 'product' AS scope, product, obs_id, price FROM priced
    UNION ALL SELECT 'global', NULL, obs_id, price FROM priced
), quartiles AS (
    SELECT *, quantile_cont(price, 0.25) OVER (PARTITION BY product) AS q1,
           quantile_cont(price, 0.75) OVER (PARTITION BY product) AS q3,
           count(*) OVER (PARTITION BY product, price) AS ties
    FROM scoped
), fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM quartiles
)"""

PRICE_PROFILE = f"""
WITH {_OUTLIER_BOUNDS_CTES}
SELECT scope, product, count(*) AS n, round_even(avg(price), 3) AS price_mean,
       round_even(median(price), 3) AS price_median,
       round_even(first(price ORDER BY ties DESC, price), 3) AS price_mode,
       round_even(stddev_samp(price), 3) AS price_std,
       round_even(100 * stddev_samp(price) / nullif(avg(price), 0), 3) AS cv_pct,
       CASE WHEN n >= 3 THEN if(min(price) = max(price), 0, round_even(skewness(price - q1), 3))
       END AS skewness,
       CASE WHEN n >= 4 THEN if(min(price) = max(price), 0, round_even(kurtosis(price - q1), 3))
       END AS kurtosis,
       round_even(round(1000 * quantile_cont(price, 0.05), 4), 0) / 1000 AS p05,
       round_even(min(q1), 3) AS q1, round_even(min(q3), 3) AS q3,
       round_even(round(1000 * quantile_cont(price, 0.95), 4), 0) / 1000 AS p95,
       count(*) FILTER (price < lower_fence OR price > upper_fence) AS n_outliers
FROM fenced GROUP BY scope, product
"""

PRICE_OUTLIERS = f"""
WITH {_OUTLIER_BOUNDS_CTES}
SELECT obs_id, product, price, lower_fence, upper_fence,
       if(price < lower_fence, 'low', 'high') AS side
FROM fenced WHERE scope = 'product' AND (price < lower_fence OR price > upper_fence)
"""

BOX_SUMMARY = f"""
WITH {_OUTLIER_BOUNDS_CTES}
SELECT product, row_number() OVER (ORDER BY median(price) DESC, product)::INT AS rank_no,
       count(*) AS n, least(min(price) FILTER (price >= lower_fence), q1) AS whisker_low, q1,
       median(price) AS price_median, q3,
       greatest(max(price) FILTER (price <= upper_fence), q3) AS whisker_high,
       count(*) FILTER (price < lower_fence) AS n_low,
       count(*) FILTER (price > upper_fence) AS n_high
FROM fenced WHERE scope = 'product' GROUP BY product, q1, q3
"""

SEASONAL_CV_MATRIX = f"""
WITH {OBSERVATIONS}, cells AS (
    SELECT product, month(obs_date) AS month_num, stddev_pop(price) / nullif(avg(price), 0) AS cv
    FROM priced WHERE obs_date IS NOT NULL GROUP BY product, month_num HAVING count(*) >= 3
)
SELECT product,
       {", ".join(f"max(cv) FILTER (month_num = {m}) AS cv_{m:02d}" for m in range(1, 13))}
FROM cells GROUP BY product
"""

PRICE_HISTOGRAM = f"""
WITH {OBSERVATIONS}, summary AS (
    SELECT count(*) AS n, min(price) AS lowest, max(price) - min(price) AS spread,
           nullif(quantile_cont(price, 0.75) - quantile_cont(price, 0.25), 0) AS iqr
    FROM priced HAVING n > 0
), layout AS (
    SELECT n, if(spread = 0, lowest - 0.5, lowest) AS low, if(spread = 0, 1, spread) AS extent,
           if(spread = 0, 1,
              ceil(spread / least(spread / (log2(n) + 1), 2 * iqr / pow(n, 1 / 3))))::INT AS bins
    FROM summary
), counts AS (
    SELECT (SELECT least(floor((price - low) * bins / extent), bins - 1) FROM layout) AS bin_no,
           count(*) AS n_rows
    FROM priced GROUP BY bin_no
)
SELECT bin_no::INT AS bin_no, low + bin_no * extent / bins AS bin_low,
       low + (bin_no + 1) * extent / bins AS bin_high, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_rows, 0) / (n * extent / bins) AS density
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM layout) LEFT JOIN counts USING (bin_no)
"""


def _spearman_sql(source: str, group_col: str, target_cols: list[str]) -> str:
    keys = f"{group_col}, var_a, var_b"

    def mean_rank_sql(column: str) -> str:
        ties = f"count(*) OVER (PARTITION BY {keys}, usable, {column})"
        return f"rank() OVER (PARTITION BY {keys}, usable ORDER BY {column}) + ({ties} - 1) / 2"

    return f"""
WITH {OBSERVATIONS}, firsts AS (
    SELECT *, 'all' AS pool, unnest({_VARIABLES}) AS var_a, unnest([{", ".join(_VARIABLES)}]) AS x
    FROM {source}
), pairs AS (
    SELECT {group_col}, var_a, x, unnest({target_cols}) AS var_b, unnest([{", ".join(target_cols)}]) AS y
    FROM firsts
), ranks AS (
    SELECT {keys}, usable, {mean_rank_sql("x")} AS x, {mean_rank_sql("y")} AS y
    FROM (SELECT *, x IS NOT NULL AND y IS NOT NULL AS usable FROM pairs)
)
SELECT {keys}, count(*) FILTER (usable) AS n,
       nullif(corr(x, y) FILTER (usable), 'nan'::DOUBLE) AS rho
FROM ranks GROUP BY {keys}
"""


# An all-null row affects no counts, but ensures every pair appears even when the input is empty.
_PRICED_WITH_NULL_ROW = (
    "(SELECT * FROM priced UNION ALL BY NAME SELECT NULL AS product)"
)

SPEARMAN_MATRIX = f"""
SELECT var_a, var_b, n, rho FROM ({_spearman_sql(_PRICED_WITH_NULL_ROW, "pool", _VARIABLES)})
"""

SPEARMAN_BY_PRODUCT = f"""
SELECT product, var_a AS feature, n, rho
FROM ({_spearman_sql("dated", "product", ["log_price"])}) WHERE var_a <> 'log_price'
"""

COLLINEAR_PRUNING = f"""
WITH matrix AS MATERIALIZED ({SPEARMAN_MATRIX}), features AS (
    SELECT var_a AS feature, list_position({_VARIABLES}, var_a) AS feature_no, rho AS rho_price
    FROM matrix WHERE var_b = 'log_price' AND var_a <> 'log_price'
), defeats AS (
    SELECT own.feature, list(other.feature ORDER BY other.feature_no) AS lost_to
    FROM matrix
    JOIN features own ON own.feature = var_a JOIN features other ON other.feature = var_b
    WHERE var_a <> var_b AND abs(rho) > 0.6
      AND if(own.feature_no > other.feature_no, abs(own.rho_price) < abs(other.rho_price),
             (abs(other.rho_price) < abs(own.rho_price)) IS NOT TRUE)
    GROUP BY own.feature
)
SELECT feature, feature_no, rho_price, coalesce(lost_to, []) AS lost_to,
       defeats.lost_to IS NULL AS kept
FROM features LEFT JOIN defeats USING (feature)
"""
