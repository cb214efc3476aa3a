"""Verify that every query with a SQL equivalent matches DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlens.cleaning import queries as cleaning
from marketlens.cleaning import sql as cleaning_sql
from marketlens.exploration import queries as exploration
from marketlens.exploration import sql as exploration_sql
from marketlens.indicators import queries as indicators
from marketlens.indicators import sql as indicators_sql
from marketlens.models import queries as models
from marketlens.models import sql as models_sql
from marketlens.plans import queries as plans
from marketlens.schemas import InputError
from marketlens.sources import queries as sources
from marketlens.sources import sql as sources_sql
from marketlens.streaming import queries as streaming
from marketlens.streaming import sql as streaming_sql
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, collect_dicts, run_sql

SIZE_INDEPENDENT_QUERIES = [
    (sources.hourly_to_daily_weather, sources_sql.HOURLY_TO_DAILY_WEATHER),
    (cleaning.normalize_raw_records, cleaning_sql.NORMALIZED_RECORDS),
    (cleaning.extraction_summary, cleaning_sql.EXTRACTION_SUMMARY),
    (cleaning.daily_weather, cleaning_sql.DAILY_WEATHER),
    (cleaning.daily_fx_rate, cleaning_sql.DAILY_FX_RATE),
    (cleaning.weather_coverage, cleaning_sql.WEATHER_COVERAGE),
    (cleaning.monthly_input_costs, cleaning_sql.MONTHLY_INPUT_COSTS),
    (indicators.analysis_table, indicators_sql.ANALYSIS_TABLE),
    (indicators.discard_ledger, indicators_sql.DISCARD_LEDGER),
    (indicators.channel_quality_prices, indicators_sql.CHANNEL_QUALITY_PRICES),
    (indicators.channel_quality_gap, indicators_sql.CHANNEL_QUALITY_GAP),
    (indicators.channel_gap_board, indicators_sql.CHANNEL_GAP_BOARD),
    (indicators.weekly_amplitude, indicators_sql.WEEKLY_AMPLITUDE),
    (indicators.amplitude_board, indicators_sql.AMPLITUDE_BOARD),
    (indicators.sell_signal, indicators_sql.SELL_SIGNAL),
    (indicators.sell_signal_board, indicators_sql.SELL_SIGNAL_BOARD),
    (indicators.harvest_window, indicators_sql.HARVEST_WINDOW),
    (indicators.harvest_and_sell_days, indicators_sql.HARVEST_AND_SELL_DAYS),
    (indicators.best_channel_return, indicators_sql.BEST_CHANNEL_RETURN),
    (exploration.dedupe_observations, exploration_sql.DEDUPED_OBSERVATIONS),
    (exploration.seasonal_cv_matrix, exploration_sql.SEASONAL_CV_MATRIX),
    (streaming.upsert_latest_prices, streaming_sql.LATEST_PRICES),
    (streaming.incremental_monthly_stats, streaming_sql.MONTHLY_STATISTICS),
    (streaming.stream_daily_station_weather, streaming_sql.CORRECTED_STATION_DAYS),
    (streaming.stream_sell_signal, indicators_sql.SELL_SIGNAL),
    (streaming.stream_weekly_amplitude, streaming_sql.WEEKLY_ADVICE),
    (streaming.stream_harvest_status, streaming_sql.LATEST_HARVEST_STATUS),
    (streaming.stream_latest_price_change, streaming_sql.LATEST_PRICE_CHANGE),
]

SIZE_DEPENDENT_QUERIES = [
    (cleaning.enrich_prices, cleaning_sql.ENRICHED_PRICES),
    (cleaning.price_change, cleaning_sql.PRICE_CHANGE),
    (cleaning.category_codes, cleaning_sql.CATEGORY_CODES),
    (plans.clean_prices, cleaning_sql.PROCESSED_PRICES),
    (indicators.monthly_stability, indicators_sql.MONTHLY_STABILITY),
    (
        indicators.monthly_stability_all_years,
        indicators_sql.MONTHLY_STABILITY_ALL_YEARS,
    ),
    (indicators.stability_board, indicators_sql.STABILITY_BOARD),
    (
        indicators.sell_signal_per_observation,
        indicators_sql.SELL_SIGNAL_PER_OBSERVATION,
    ),
    (indicators.price_volatility, indicators_sql.PRICE_VOLATILITY),
    (indicators.filter_options, indicators_sql.FILTER_OPTIONS),
    (indicators.channel_quality_chart, indicators_sql.CHANNEL_QUALITY_CHART),
    (indicators.harvest_board, indicators_sql.HARVEST_BOARD),
    (exploration.price_profile, exploration_sql.PRICE_PROFILE),
    (exploration.price_outliers, exploration_sql.PRICE_OUTLIERS),
    (exploration.box_summary, exploration_sql.BOX_SUMMARY),
    (exploration.price_histogram, exploration_sql.PRICE_HISTOGRAM),
    (exploration.spearman_matrix, exploration_sql.SPEARMAN_MATRIX),
    (exploration.spearman_by_product, exploration_sql.SPEARMAN_BY_PRODUCT),
    (exploration.prune_collinear, exploration_sql.COLLINEAR_PRUNING),
    (models.temporal_split, models_sql.TEMPORAL_SPLIT),
    (models.standardized_features, models_sql.STANDARDIZED_FEATURES),
    (streaming.stream_price_weather_join, streaming_sql.PRICES_WITH_WEATHER),
]

ALL_QUERIES = SIZE_INDEPENDENT_QUERIES + SIZE_DEPENDENT_QUERIES

# Queries to run for each scenario. analysis_table raises on empty input, so "empty" excludes it.
SCENARIOS = {
    "sample": ALL_QUERIES,
    "odd": ALL_QUERIES,
    "odd_as_if_large": SIZE_DEPENDENT_QUERIES,
    "empty": [pair for pair in ALL_QUERIES if pair[0] is not indicators.analysis_table],
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd_dir, empty_dir):
    """Yield a future for each selected test case's rows, keyed by (scenario, query).

    Query planning dominates the runtime on small inputs, so the queries run concurrently.
    """
    large_data_session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(name, value)
    inputs = {
        "sample": (spark, data_dir),
        "odd": (spark, odd_dir),
        "odd_as_if_large": (large_data_session, odd_dir),
        "empty": (spark, empty_dir),
    }

    def run_query(scenario, query):
        return collect_dicts(query(*inputs[scenario]))

    selected = (
        item for item in request.session.items if item.function is test_same_rows
    )
    cases = [
        (item.callspec.params["scenario"], item.callspec.params["query"])
        for item in selected
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "scenario, query, statement",
    [
        pytest.param(scenario, query, statement, id=f"{query.__name__}-{scenario}")
        for scenario, pairs in SCENARIOS.items()
        for query, statement in pairs
    ],
)
def test_same_rows(results, data_dir, odd_dir, empty_dir, scenario, query, statement):
    expected = run_sql(
        statement, {"sample": data_dir, "empty": empty_dir}.get(scenario, odd_dir)
    )
    assert expected or scenario == "empty"
    assert_same_rows(results.pop((scenario, query)).result(), expected)


def test_analysis_table_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(InputError, match="empty"):
        indicators.analysis_table(spark, empty_dir)
