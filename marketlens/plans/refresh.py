"""End-to-end pipeline from fetched files and pages to the daily sell signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.cleaning.conditions import CONDITION_COLUMNS
from marketlens.indicators.selling import (
    PRODUCT_DAY_KEYS,
    SIGNAL_COLUMNS,
    with_sell_signal,
)
from marketlens.indicators.totals import aggregate_price_totals
from marketlens.observations import dated
from marketlens.plans.clean import PROCESSED_TABLE, clean
from marketlens.plans.ingest import ingest
from marketlens.sources.tables import Table


def signals_with_conditions(processed_df: DataFrame) -> DataFrame:
    """Return each product's daily sell signal, with the day's mean weather and exchange rate."""
    mean_exprs = {name: F.avg(name) for name in CONDITION_COLUMNS}
    daily_totals = aggregate_price_totals(
        dated(processed_df), *PRODUCT_DAY_KEYS, **mean_exprs
    )
    return with_sell_signal(daily_totals).select(*SIGNAL_COLUMNS, *CONDITION_COLUMNS)


def refresh(
    spark: SparkSession, source_dir: str, output_dir: str, run_id: str
) -> DataFrame:
    """Update ``raw``, ``processed`` and ``signals`` under ``output_dir``; return the signals.

    Each stage reads the previous stage's persisted output. After a failure, rerun with the same
    ``run_id``: the append is idempotent and the later stages overwrite their tables.
    """
    raw_table, processed_table, signals_table = (
        Table(spark, f"{output_dir}/{name}") for name in ("raw", "processed", "signals")
    )
    ingest(spark, source_dir, raw_table.path, run_id)
    if raw_table.exists():
        clean(spark, raw_table.path, processed_table.path)
    processed_df = (
        processed_table.read()
        if processed_table.exists()
        else spark.createDataFrame([], PROCESSED_TABLE)
    )
    return signals_table.replace(signals_with_conditions(processed_df)).read()
