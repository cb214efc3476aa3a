"""Compare per-product regressions with in-memory pseudo-inverse reference fits."""

import math

import numpy as np
import pytest

from marketlens.cleaning.sql import ENRICHED_PRICES
from marketlens.exploration.sql import COLLINEAR_PRUNING
from marketlens.models import queries, splits
from marketlens.numerics import tails
from marketlens.plans.queries import ols_fit_report
from marketlens.streaming.queries import stream_model_refit
from marketlens.vocabulary import WEATHER
from tests.plain import models as plain
from tests.support import (
    assert_same_rows,
    group_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def observations(any_dir):
    return plain.load_observations(any_dir)


@pytest.fixture(scope="module")
def fits(observations):
    return plain.fit_by_product(observations)


def split_sizes(product, fit):
    return {"product": product, "n_train": len(fit.train), "n_test": len(fit.test)}


def test_out_of_sample_r2(spark, any_dir, fits, either_size):
    expected = [
        split_sizes(product, fit) | {"r2_test": fit.r2_test}
        for product, fit in fits.items()
    ]
    assert_same_rows(queries.weather_r2(spark, any_dir), expected, TOLERANCE)


def coefficient_rows(fits):
    for product, fit in fits.items():
        for term, coef, std_error in zip(
            ["const", *WEATHER], fit.coefficients, fit.errors
        ):
            p_value = (
                plain.f_tail((coef / std_error) ** 2, 1, fit.degrees)
                if std_error
                else None
            )
            yield {
                "product": product,
                "term": term,
                "coefficient": coef,
                "std_error": std_error,
                "t_value": coef / std_error if std_error else None,
                "p_value": round(p_value, 4) if std_error else None,
                "significant": bool(std_error and p_value < 0.05),
            }


def test_coefficients(spark, any_dir, fits):
    actual = collect_dicts(queries.ols_coefficients(spark, any_dir))
    for row in actual:
        ci_low = row.pop("ci_low")
        ci_high = row.pop("ci_high")
        assert (ci_low + ci_high) / 2 == pytest.approx(row["coefficient"])
        if row["std_error"]:
            t = (ci_high - ci_low) / 2 / row["std_error"]
            assert plain.f_tail(
                t * t, 1, fits[row["product"]].degrees
            ) == pytest.approx(0.05)
    assert_same_rows(actual, coefficient_rows(fits), TOLERANCE)


def test_weather_effects(spark, any_dir, fits):
    expected = [
        {
            "product": row["product"],
            "feature": row["term"],
            "coefficient": row["coefficient"],
            "effect_pct": 100 * math.expm1(row["coefficient"]),
            "direction": "up" if row["coefficient"] > 0 else "down",
        }
        for row in coefficient_rows(fits)
        if row["significant"] and row["term"] != "const"
    ]
    assert expected
    assert_same_rows(queries.weather_effects(spark, any_dir), expected, TOLERANCE)


def test_predictions(spark, any_dir, fits):
    expected = [
        {name: row[name] for name in ("obs_id", "product", "obs_date", "price")}
        | {"predicted_log": predicted, "predicted_price": math.expm1(predicted)}
        for fit in fits.values()
        for row, predicted in zip(fit.test, fit.predicted[len(fit.train) :])
    ]
    assert_same_rows(queries.ols_predictions(spark, any_dir), expected, TOLERANCE)


def test_fit_report(spark, any_dir, fits):
    def build_report_row(product, fit):
        n, model_dof = len(fit.train), fit.rank - 1
        residuals = plain.to_matrix(fit.test, ["price"])[:, 0] - np.expm1(
            fit.predicted[n:]
        )
        has_f_test = fit.r2 is not None and model_dof > 0
        f_stat = has_f_test and fit.r2 / model_dof / ((1 - fit.r2) / fit.degrees)
        p_value = (
            round(plain.f_tail(f_stat, model_dof, fit.degrees), 4)
            if has_f_test
            else None
        )
        return split_sizes(product, fit) | {
            "adj_r2": (
                None if fit.r2 is None else 1 - (1 - fit.r2) * (n - 1) / fit.degrees
            ),
            "f_p_value": p_value,
            "r2_test": fit.r2_test,
            "mae": np.abs(residuals).mean(),
            "rmse": np.sqrt((residuals**2).mean()),
        }

    assert_same_rows(
        ols_fit_report(spark, any_dir),
        map(build_report_row, fits, fits.values()),
        TOLERANCE,
    )


def test_refit_on_pruned_features(spark, any_dir, observations, fits):
    selected_features = [
        row["feature"] for row in run_sql(COLLINEAR_PRUNING, any_dir) if row["kept"]
    ]
    expected = [
        {
            "product": product,
            "n_features": len(selected_features),
            "n_test": len(fit.test),
            "r2_full": fit.r2_test,
            "r2_pruned": plain.Fit(fit.train + fit.test, selected_features).r2_test,
        }
        for product, fit in fits.items()
    ]
    assert_same_rows(queries.ols_pruned_features(spark, any_dir), expected, TOLERANCE)


def test_scoring_cleaned_records(spark, any_dir, fits):
    def score_row(row):
        result = {
            name: row[name] for name in ("record_id", "product", "obs_date", "price")
        }
        result |= {"predicted_price": None, "residual_log": None}
        if row["product"] in fits:
            predicted = fits[row["product"]].coefficients @ [
                1,
                *(row[name] for name in WEATHER),
            ]
            result["predicted_price"] = math.expm1(predicted)
            if row["price"] is not None and row["price"] > -1:
                result["residual_log"] = math.log1p(row["price"]) - predicted
        return result

    enriched_rows = run_sql(ENRICHED_PRICES, any_dir)
    crop_rows = [row for row in enriched_rows if row["product"].lower() != "petroleo"]
    assert_same_rows(
        queries.score_cleaned_prices(spark, any_dir),
        map(score_row, crop_rows),
        TOLERANCE,
    )


def test_streaming_refit_matches_batch_fit(spark, any_dir, observations):
    terms = ["intercept", *(f"b_{name}" for name in WEATHER)]
    expected = [
        dict(
            product=product,
            n=len(fit.train),
            **dict(zip(terms, fit.coefficients)),
            r2=fit.r2,
        )
        for product, fit in plain.fit_by_product(observations, train_share=1).items()
    ]
    assert_same_rows(stream_model_refit(spark, any_dir), expected, TOLERANCE)


def test_shuffled_split_has_exact_sizes_and_no_bias(spark, any_dir):
    split_by_id = {
        row["obs_id"]: row
        for row in collect_dicts(queries.shuffled_split(spark, any_dir))
    }
    rows = plain.load_observations(any_dir, "priced")
    rows = [row for row in rows if all(row[name] is not None for name in WEATHER)]
    assert split_by_id.keys() == {row["obs_id"] for row in rows}

    def get_train_mask(group):
        return [split_by_id[row["obs_id"]]["split_name"] == "train" for row in group]

    for group in group_rows(rows, "product").values():
        assert (
            sum(get_train_mask(group))
            == max(1, len(group) * 8 // 10)
            == split_by_id[group[0]["obs_id"]]["n_train"]
        )
        for column in ("obs_id", "price") if len(group) >= 2000 else ():
            lower_half = sorted(group, key=lambda row: row[column])[: len(group) // 2]
            assert 0.74 <= np.mean(get_train_mask(lower_half)) <= 0.86


def test_shuffled_split_depends_only_on_ids_and_seed(spark, either_size):
    input_df = spark.range(200).selectExpr("id AS obs_id", "string(id % 2) AS product")

    def collect_split(df, seed):
        return collect_sorted_tuples(
            splits.shuffled_split(df, seed), "obs_id", "split_name"
        )

    assert (
        collect_split(input_df, 42)
        == collect_split(input_df.repartition(5), 42)
        != collect_split(input_df, 43)
    )


@pytest.mark.parametrize(
    "degrees, tabulated",
    [(1, 12.7062), (5, 2.5706), (19, 2.0930), (120, 1.9799), (1e12, 1.9600)],
)
def test_critical_t_matches_published_tables(degrees, tabulated):
    assert tails.t_critical(0.05, degrees) == pytest.approx(tabulated, abs=5e-5)


@pytest.mark.parametrize(
    "first, second", [(1, 19), (2, 30), (3, 500), (4, 25), (4, 2_000_000)]
)
def test_f_tail_matches_quadrature(first, second):
    for statistic in (0, 1e-6, 0.5, 1, 2.4, 9, 1e4):
        expected = plain.f_tail(statistic, first, second)
        assert tails.f_tail(statistic, first, second) == pytest.approx(
            expected, abs=1e-7
        )
    assert tails.f_tail(math.inf, first, second) == 0
    assert tails.f_tail(math.nan, first, second) is None
