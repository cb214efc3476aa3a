"""DuckDB reference queries for model preprocessing, as an independent check of the Spark plans."""

from marketlens.indicators.sql import OBSERVATIONS
from marketlens.vocabulary import WEATHER

_COMPLETE_ROWS_CTES = f"""
{OBSERVATIONS}, complete AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS n
    FROM dated WHERE log_price + temperature + humidity + rainfall + uv IS NOT NULL
)"""

TEMPORAL_SPLIT = f"""
WITH {_COMPLETE_ROWS_CTES}
SELECT obs_id, product, obs_date,
       row_number() OVER (PARTITION BY product ORDER BY obs_date, obs_id) AS seq_no,
       if(seq_no <= greatest(1, floor(0.8 * n)), 'train', 'test') AS split_name
FROM complete
"""

_Z_SCORE_TEMPLATE = """
       if(min({0}) OVER own = max({0}) OVER own, 0,
          ({0} - avg({0}) OVER own) / stddev_pop({0}) OVER own) AS z_{0}"""

STANDARDIZED_FEATURES = f"""
WITH {_COMPLETE_ROWS_CTES}
SELECT obs_id, product, {",".join(_Z_SCORE_TEMPLATE.format(name) for name in ("log_price", *WEATHER))}
FROM complete WHERE n >= 15 WINDOW own AS (PARTITION BY product)
"""
