"""Compute the dashboard tables and export filtered subsets of them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import observations
from marketlens.indicators import (
    amplitude,
    boards,
    channels,
    harvest,
    selling,
    stability,
)
from marketlens.indicators.attractiveness import attractiveness
from marketlens.indicators.summary import PriceSummary
from marketlens.indicators.totals import PRODUCT_MONTH_KEYS
from marketlens.schemas import require_columns, require_rows, weather_columns
from marketlens.selection import ALL_TIME, Period, Selection
from marketlens.sources.tables import write_tables_concurrently

# The decision column of each indicator table.
DECISION_COLUMNS = {
    "attractiveness": "light",
    "weekly_amplitude": "advice",
    "monthly_stability": "zone",
    "sell_signal": "status",
    "harvest_window": "status",
}

# The key columns of each filterable table, also used as the sort order for exports.
SORT_KEYS = {
    "channel_quality_prices": channels.CHANNEL_QUALITY_KEYS,
    "channel_quality_gap": ["product", "quality"],
    "weekly_amplitude": amplitude.PRODUCT_WEEK_KEYS,
    "monthly_stability": PRODUCT_MONTH_KEYS,
    "sell_signal": selling.PRODUCT_DAY_KEYS,
    "harvest_window": ["obs_id"],
}


def read_validated_prices(spark: SparkSession, prices_path: str) -> DataFrame:
    """Read prices and validate them for all six indicators, failing before anything is written."""
    prices_df = require_columns(
        observations.read_prices(spark, prices_path), ["obs_date", "quality"]
    )
    weather_columns(prices_df)
    return require_rows(prices_df)


def get_indicator_builders(
    prices_df: DataFrame, summary: PriceSummary, period: Period = ALL_TIME
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder per indicator table. Only those that need weather data rescan the prices."""
    dated_df = observations.dated(prices_df)
    return {
        "attractiveness": lambda: attractiveness(dated_df, period, summary.months()),
        "channel_quality_prices": summary.grades,
        "channel_quality_gap": lambda: channels.channel_quality_gap(summary.grades()),
        "weekly_amplitude": lambda: amplitude.weekly_amplitude(summary.totals),
        "monthly_stability": lambda: stability.monthly_stability(summary.months()),
        "sell_signal": lambda: selling.sell_signal(summary.totals),
        "harvest_window": lambda: harvest.harvest_window(dated_df),
    }


def filter_indicator(name: str, df: DataFrame, selection: Selection) -> DataFrame:
    """Return the rows of the indicator table ``name`` that match ``selection``."""
    return (
        selection.by_grade(df)
        if "quality" in SORT_KEYS[name]
        else selection.by_period(df)
    )


def refresh_dashboard(
    spark: SparkSession, prices_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the indicator tables under ``output_dir`` and return the written tables.

    Also writes ``load_summary``, with the kept and discarded row counts and the date range,
    and ``filter_options``, with the available products and years. The input files are listed
    once, so all tables reflect the same snapshot.
    """
    prices_df = read_validated_prices(spark, prices_path)
    summary = PriceSummary(prices_df)
    indicator_builders = get_indicator_builders(prices_df, summary)
    summary_builders = {
        "load_summary": summary.ledger,
        "filter_options": lambda: boards.filter_options(summary.totals),
    }
    written_tables = write_tables_concurrently(
        spark, indicator_builders | summary_builders, output_dir
    )
    return {name: written_tables[name] for name in indicator_builders}


def export_indicators(
    spark: SparkSession,
    prices_path: str,
    output_dir: str,
    selection: Selection = Selection(),
) -> dict[str, DataFrame]:
    """Export the selected rows of each filterable indicator as sorted CSV, and read them back.

    Indicators are computed before they are filtered, so their medians and reference prices
    do not depend on the selection.
    """
    prices_df = observations.read_prices(spark, prices_path)
    builders = get_indicator_builders(prices_df, PriceSummary(prices_df))

    def build_export(name: str) -> DataFrame:
        return filter_indicator(name, builders[name](), selection).orderBy(
            *SORT_KEYS[name]
        )

    return write_tables_concurrently(
        spark,
        {name: partial(build_export, name) for name in SORT_KEYS},
        output_dir,
        "csv",
    )


def count_decisions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table, product and decision ('all' for tables with no decision column)."""
    decision_dfs = (
        df.select(
            F.lit(name).alias("table_name"),
            "product",
            (
                F.col(DECISION_COLUMNS[name])
                if name in DECISION_COLUMNS
                else F.lit("all")
            ).alias("decision"),
        )
        for name, df in tables.items()
    )
    grouped = reduce(DataFrame.union, decision_dfs).groupBy(
        "table_name", "product", "decision"
    )
    return grouped.agg(F.count("*").alias("n_rows"))
