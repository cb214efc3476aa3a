"""Empty or sparse input yields empty results or nulls, never errors or spurious rows."""

from datetime import date

import pytest

from marketlens.exploration import queries as exploration
from marketlens.indicators import queries as indicators
from marketlens.models import queries as models
from marketlens.plans import queries as plans
from marketlens.sources import queries as sources
from marketlens.streaming import queries as streaming
from marketlens.vocabulary import WEATHER
from tests.support import collect_sorted_tuples, write_tables


@pytest.mark.parametrize(
    "query",
    [
        sources.page_table_rows,
        plans.ingest_all_sources,
        indicators.attractiveness_as_of_month,
        indicators.attractiveness_detail,
        exploration.approx_price_quantiles,
        exploration.approx_outlier_share,
        exploration.price_density,
        exploration.master_table,
        models.shuffled_split,
        models.weather_effects,
        models.ols_pruned_features,
        models.score_cleaned_prices,
        models.pca_projection,
        models.climate_reading,
        streaming.stream_landed_records,
        streaming.stream_model_refit,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_spearman_matrix_includes_all_pairs_for_empty_input(spark, empty_dir):
    matrix_df = exploration.approx_spearman_matrix(spark, empty_dir)
    assert collect_sorted_tuples(matrix_df, "n", "rho") == [(0, None)] * 10


@pytest.fixture
def one_row_dir(spark, tmp_path):
    row = {"obs_id": 1, "product": "Uva", "obs_date": date(2025, 3, 1), "price": 900.0}
    return write_tables(tmp_path, market_prices=[row])


def test_final_report_has_no_findings_for_single_observation(spark, one_row_dir):
    report_df = plans.final_report(spark, one_row_dir)
    assert report_df.collect() == [(1, 1, 0, None, False, 0, None, False)]


def test_single_observation_is_profiled_but_not_segmented(spark, one_row_dir):
    report_df = plans.eda_report(spark, one_row_dir)
    assert report_df.collect() == [
        ("Uva", 1, 900.0, 0, list(WEATHER), 0, None, None, None)
    ]


def test_dashboard_summary_omits_empty_tables(spark, one_row_dir):
    assert collect_sorted_tuples(
        plans.dashboard_refresh(spark, one_row_dir), "table_name", "decision"
    ) == [
        ("attractiveness", "Rojo"),
        ("sell_signal", "Sobre precio referencial"),
    ]
