"""Test each business rule on small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from marketlens.cleaning import codes, conditions, series
from marketlens.cleaning.records import normalize
from marketlens.exploration import collinearity, profiles
from marketlens.indicators import amplitude, channels, harvest, selling, stability
from marketlens.indicators.attractiveness import compute_best_channel_return
from marketlens.indicators.totals import aggregate_monthly_prices
from marketlens.models import weather
from marketlens.observations import dated, deduplicate
from marketlens.operators.correlation import spearman
from marketlens.selection import Selection
from marketlens.vocabulary import STREET_MARKET, SUPERMARKET
from tests.support import make_input_df, collect_sorted_tuples


@pytest.fixture
def observe(spark):
    def build_df(rows):
        defaults = {
            "product": "Uva",
            "quality": "Primera",
            "obs_date": date(2025, 3, 3),
            "price": 1,
        }
        rows = [defaults | row | {"obs_id": i} for i, row in enumerate(rows)]
        return dated(make_input_df(spark, "market_prices", rows))

    return build_df


@pytest.fixture
def record(spark):
    def build_df(rows):
        defaults = {"product": "Uva", "district": "Sur", "date_text": "2025-03-03"}
        rows = [defaults | row | {"record_id": i} for i, row in enumerate(rows)]
        return normalize(make_input_df(spark, "raw_records", rows))

    return build_df


def in_order(df, order, column):
    return [value for _, value in collect_sorted_tuples(df, order, column)]


def test_reference_price_averages_observations_not_days(observe):
    prices = {3: [100, 140], 4: [80, 100, 120], 10: [300], 11: [140]}
    rows = [
        {"obs_date": date(2025, 3, day), "price": p}
        for day in prices
        for p in prices[day]
    ]
    signals_df = selling.sell_signal(observe(rows))
    assert in_order(signals_df, "obs_date", "reference_price") == [140] * 4
    assert (
        in_order(signals_df, "obs_date", "status")
        == [selling.WAIT] * 2 + [selling.SELL] * 2
    )


def test_constant_price_is_never_below_its_mean(observe):
    df = observe(
        [{"price": 0.1}, {"price": 0.1}, {"price": 0.1, "obs_date": date(2025, 3, 9)}]
    )
    for signals_df in (selling.sell_signal(df), selling.signal_per_observation(df)):
        assert set(collect_sorted_tuples(signals_df, "status")) == {(selling.SELL,)}


def test_channel_gap_requires_both_channels_and_counts_all_eligible_channels(observe):
    samples = [
        (STREET_MARKET, 100, 5),
        (SUPERMARKET, 130, 6),
        ("Mayorista", 90, 7),
        ("Otro", 1, 4),
    ]
    rows = [
        {"channel": channel, "price": price}
        for channel, price, n in samples
        for _ in range(n)
    ]
    rows += [{"channel": SUPERMARKET, "quality": "Segunda"}] * 5
    gaps_df = channels.channel_quality_gap(
        channels.channel_quality_prices(observe(rows))
    )
    assert collect_sorted_tuples(gaps_df, "quality", "gap", "n_total") == [
        ("Primera", 30, 18)
    ]


def test_weekly_amplitude_splits_weeks_at_month_boundary(observe):
    days = [date(2024, 12, 30)] * 3 + [date(2025, 1, 2)] * 2
    df = observe([{"obs_date": day, "price": 1.25 * i} for i, day in enumerate(days)])
    weekly_df = amplitude.weekly_amplitude(df)
    assert collect_sorted_tuples(
        weekly_df, "year_num", "iso_week", "n", "amplitude"
    ) == [(2024, 1, 3, 2)]


def test_monthly_gap_is_rounded_after_subtraction(observe):
    rows = [
        {"channel": STREET_MARKET, "price": 99.6},
        {"channel": SUPERMARKET, "price": 130.2},
    ]
    monthly_df = stability.monthly_stability(
        aggregate_monthly_prices(observe(rows * 3))
    )
    assert collect_sorted_tuples(
        monthly_df, "street_price", "super_price", "gap", "gap_pct"
    ) == [(100, 130, 31, 31.1)]


def test_return_price_averages_last_three_months_with_data(observe):
    prices = {1: 100, 2: 200, 7: 150, 12: 400}
    rows = [
        {"obs_date": date(2025, month, 1), "price": price, "channel": channel}
        for month, price in prices.items()
        for channel in (STREET_MARKET, SUPERMARKET)
    ]
    returns_df = compute_best_channel_return(aggregate_monthly_prices(observe(rows)))
    assert in_order(returns_df, "month_num", "return_price") == [100, 150, 150, 250]
    assert set(collect_sorted_tuples(returns_df, "best_channel")) == {(SUPERMARKET,)}


def test_harvest_limits_are_inclusive_and_configurable(observe):
    readings = [
        ("Palta", 20, 30),
        ("Palta", 20.04, 30),
        ("Palta", 25, 40),
        ("Kiwi", 10, 80),
    ]
    df = observe(
        [
            dict(zip(["product", "temperature", "humidity"], reading))
            for reading in readings
        ]
    )
    statuses = in_order(harvest.harvest_window(df), "obs_id", "status")
    assert statuses == [
        harvest.OPTIMAL,
        harvest.PARTIAL,
        harvest.NOT_OPTIMAL,
        harvest.OPTIMAL,
    ]
    custom_limits_df = harvest.harvest_window(
        df, {"Kiwi": harvest.HarvestLimits(12, 20, 60)}
    )
    assert in_order(custom_limits_df, "obs_id", "status")[-1] == harvest.NOT_OPTIMAL


def test_empty_selection_applies_no_filter(observe):
    df = observe([{}, {"product": "Papa"}, {"obs_date": date(2024, 3, 3)}])
    assert Selection().by_period(df).count() == Selection().by_grade(df).count() == 3
    assert collect_sorted_tuples(
        Selection(products=["Uva"], year=2025).by_period(df), "obs_id"
    ) == [(0,)]


def test_price_change_forward_fills_missing_prices(record):
    changes_df = series.with_price_change(
        record([{"price": p} for p in (100, None, 150, 120)])
    )
    assert in_order(changes_df, "record_id", "variation") == [None, 0, 50, -20]


def test_nulls_are_imputed_with_district_mean_then_global_mean(record):
    price_rows = [{}, {"date_text": None}, {"district": "Norte"}, {"district": "Isla"}]
    weather_rows = [
        {"product": None, "uv": 2},
        {"product": None, "district": "Norte", "uv": 8},
    ]
    enriched_df = conditions.enrich(record(price_rows + weather_rows))
    assert in_order(enriched_df, "record_id", "uv") == [2, 2, 8, (2 + 2 + 8) / 3]
    assert set(collect_sorted_tuples(enriched_df, "fx_rate")) == {(0,)}


def test_category_codes_follow_unicode_code_point_order(record):
    varieties_df = record([{"variety": name} for name in ("b", None, "a", "Á", "Z")])
    assert in_order(
        codes.build_category_codes(varieties_df, ["variety"]), "code", "category"
    ) == [*"ZabÁ"]


def test_price_profile_summary_statistics(observe):
    df = observe([{"price": price} for price in (10, 12, 12, 13, 15, 18, 100)])
    profile = profiles.price_profile(
        profiles.describe(profiles.count_prices(df))
    ).first()
    assert profile[2:8] == (7, 25.714, 13, 12, 32.857, 127.777)
    assert profile[8:] == (2.613, 6.863, 10.6, 12, 16.5, 75.4, 1)


def test_spearman_averages_tied_ranks_and_is_invariant_to_monotonic_transforms(spark):
    df = spark.createDataFrame(
        zip([1.0, 2.0, 2.0, 4.0, 5.0], [10, 9, 7, 7, 1]), ["x", "y"]
    )
    corr_df = spearman(
        df.selectExpr("x", "double(y)", "exp(y) AS z"), [("x", "y"), ("x", "z")]
    )
    assert in_order(corr_df, "var_b", "rho") == pytest.approx([-0.921053] * 2, abs=1e-6)


def test_pruning_drops_first_feature_on_tie_and_still_compares_dropped_features(spark):
    target_corrs = [
        ("a", "log_price", 0.5),
        ("b", "log_price", -0.5),
        ("c", "log_price", 0.1),
    ]
    feature_corrs = [("a", "b", 0.9), ("a", "c", -0.7), ("b", "c", 0.6)]
    matrix_df = spark.createDataFrame(
        target_corrs + feature_corrs, ["var_a", "var_b", "rho"]
    )
    pruning_df = collinearity.prune_collinear(matrix_df, ["a", "b", "c"])
    assert in_order(pruning_df, "feature", "lost_to") == [["b"], [], ["a"]]


def test_fit_recovers_exact_coefficients_and_skips_products_under_30_rows(observe):
    constant_features = {"temperature": 0, "humidity": 0, "rainfall": 0}
    rows = [
        constant_features | {"uv": i % 7, "price": 2 ** (i % 7) - 1} for i in range(30)
    ]
    rows += [row | {"product": "Ajo"} for row in rows[1:]]
    (model,) = weather.fit_models(observe(rows)).collect()
    assert (model.n_train, model.n_test, model.r2_test) == (24, 6, pytest.approx(1))
    assert model.model.coefficients == pytest.approx([0, 0, 0, 0, 0.693147], abs=1e-6)


def test_deduplicate_is_idempotent(observe):
    deduped_df = deduplicate(observe([{}, {}, {"variety": "Roja"}]))
    assert collect_sorted_tuples(deduped_df, "obs_id", "n_copies") == [(0, 2), (2, 1)]
    assert collect_sorted_tuples(
        deduplicate(deduped_df.drop("n_copies")), "n_copies"
    ) == [(1,), (1,)]
