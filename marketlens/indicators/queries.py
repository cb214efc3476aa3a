"""Indicator and dashboard queries over the ``market_prices`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens import observations
from marketlens.indicators import (
    amplitude,
    boards,
    channels,
    harvest,
    selling,
    stability,
)
from marketlens.indicators import attractiveness as ranking
from marketlens.indicators.totals import aggregate_monthly_prices
from marketlens.observations import load_dated, read_prices
from marketlens.operators.staging import work_folder
from marketlens.schemas import align_to_schema, require_rows
from marketlens.selection import ALL, ALL_TIME, REFERENCE_MONTH, Period, Selection
from marketlens.sources.tables import export_csv, load, table_path

_ANALYSIS_TABLE_SCHEMA = """
    obs_id bigint, product string, variety string, quality string, channel string,
    district string, obs_date date, year_num int, month_num int, month_name string,
    iso_week int, week_start date, price double, log_price double, temperature double,
    humidity double, rainfall double, uv double
"""


def analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return farm-product rows with a date and price. Fails if the source has no rows or dates."""
    prices_df = require_rows(read_prices(spark, table_path(data_dir, "market_prices")))
    return align_to_schema(observations.dated(prices_df), _ANALYSIS_TABLE_SCHEMA)


def discard_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows retained for analysis and those discarded for each reason."""
    return observations.discard_ledger(load(spark, data_dir, "market_prices"))


def channel_quality_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price by product, sales channel and quality."""
    return channels.channel_quality_prices(load_dated(spark, data_dir))


def channel_quality_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supermarket minus street-market price by product and quality."""
    return channels.channel_quality_gap(channel_quality_prices(spark, data_dir))


def weekly_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly price ranges with advice to stagger or concentrate sales."""
    return amplitude.weekly_amplitude(load_dated(spark, data_dir))


def monthly_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volatility, channel gap and decision zone per product, year and month."""
    return stability.monthly_stability(
        aggregate_monthly_prices(load_dated(spark, data_dir))
    )


def monthly_stability_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stability metrics per product and calendar month, aggregated across years."""
    return stability.monthly_stability(
        aggregate_monthly_prices(load_dated(spark, data_dir), by_year=False)
    )


def sell_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's daily mean price to its monthly reference price."""
    return selling.sell_signal(load_dated(spark, data_dir))


def sell_signal_per_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each observed price to its product's monthly reference price."""
    return selling.signal_per_observation(load_dated(spark, data_dir))


def harvest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each observation's weather against its product's harvest limits."""
    return harvest.harvest_window(load_dated(spark, data_dir))


def harvest_and_sell_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each product, district and day with optimal harvest conditions and a sell signal."""
    return harvest.harvest_and_sell_days(load_dated(spark, data_dir))


def best_channel_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-paying channel and moving average price per product and month."""
    return ranking.compute_best_channel_return(
        aggregate_monthly_prices(load_dated(spark, data_dir))
    )


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's mean monthly price volatility as low or high."""
    return ranking.compute_price_volatility(
        aggregate_monthly_prices(load_dated(spark, data_dir))
    )


def attractiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's score and traffic light, and export a CSV in descending score order."""
    prices_df = read_prices(spark, table_path(data_dir, "market_prices"))
    scores_df = ranking.attractiveness(observations.dated(prices_df))
    export_csv(ranking.sort_by_score(scores_df), work_folder(spark, "attractiveness"))
    return scores_df


def attractiveness_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time scores for each month end, without look-ahead."""
    return ranking.attractiveness_history(load_dated(spark, data_dir))


def attractiveness_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product scores for each year."""
    return ranking.attractiveness_by_year(load_dated(spark, data_dir))


def attractiveness_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product scores for each calendar month, aggregated across years."""
    periods = [Period(month=month) for month in range(1, 13)]
    return ranking.attractiveness_by_period(load_dated(spark, data_dir), periods).drop(
        "year_num"
    )


def _load_scores_with_advice(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    return ranking.with_advice(
        ranking.attractiveness(load_dated(spark, data_dir), period)
    )


def attractiveness_advice(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return each product's rank, score and advice text."""
    return _load_scores_with_advice(spark, data_dir, period).select(
        "product", "rank_no", "score", "advice"
    )


def attractiveness_board(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the product ranking as formatted table rows."""
    return boards.attractiveness_board(
        _load_scores_with_advice(spark, data_dir, period)
    )


def attractiveness_detail(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the formatted score fields for each product's detail card."""
    return boards.attractiveness_cards(
        _load_scores_with_advice(spark, data_dir, period)
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available product, year, quality and channel filter options."""
    return boards.filter_options(load_dated(spark, data_dir))


def channel_quality_chart(
    spark: SparkSession, data_dir: str, shown: Selection = ALL
) -> DataFrame:
    """Return the full grid of price bars by product, quality and channel."""
    return boards.channel_quality_chart(
        shown.by_grade(channel_quality_prices(spark, data_dir))
    )


def channel_gap_board(
    spark: SparkSession, data_dir: str, shown: Selection = ALL
) -> DataFrame:
    """Return channel price gaps as formatted table rows."""
    return boards.channel_gap_board(
        shown.by_grade(channel_quality_gap(spark, data_dir))
    )


def amplitude_board(
    spark: SparkSession, data_dir: str, shown: Selection = ALL
) -> DataFrame:
    """Return weekly price amplitudes as labelled bars, numbered after filtering."""
    return boards.amplitude_board(shown.by_period(weekly_amplitude(spark, data_dir)))


def stability_board(
    spark: SparkSession, data_dir: str, shown: Selection = ALL
) -> DataFrame:
    """Return monthly stability as formatted rows and chart points, numbered after filtering."""
    return boards.stability_board(shown.by_period(monthly_stability(spark, data_dir)))


def sell_signal_board(
    spark: SparkSession, data_dir: str, shown: Selection = REFERENCE_MONTH
) -> DataFrame:
    """Return sell signals as formatted rows and chart points.

    If a single year and month are selected, only that month is read.
    """
    prices_df = load(spark, data_dir, "market_prices")
    if shown.year is not None and len(shown.months) == 1:
        dated_df = observations.filter_dated_by_month(
            prices_df, shown.year, *shown.months
        )
    else:
        dated_df = observations.dated(prices_df)
    return boards.sell_signal_board(selling.sell_signal(shown.by_period(dated_df)))


def harvest_board(
    spark: SparkSession, data_dir: str, shown: Selection = ALL
) -> DataFrame:
    """Return harvest conditions as scatter points, numbered after filtering."""
    return boards.harvest_board(shown.by_period(load_dated(spark, data_dir)))
