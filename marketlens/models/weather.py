"""Per-product OLS regression of ln(1 + price) on weather features.

Each model is trained on the product's older observations and tested on its newer ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import round_even
from marketlens.models.history import monthly_split_moments
from marketlens.models.splits import split_moments
from marketlens.observations import is_diesel
from marketlens.operators import regression
from marketlens.operators.joins import lookup_join
from marketlens.schemas import weather_columns
from marketlens.selection import ALL_TIME, Period
from marketlens.vocabulary import WEATHER

MIN_ROWS = 30
SIGNIFICANCE_LEVEL = 0.05
INTERCEPT = "const"


def complete(observations: DataFrame, features: Sequence[str] = WEATHER) -> DataFrame:
    """Drop observations that are missing the log price or any of ``features``."""
    return observations.dropna(subset=["log_price", *features])


def fit_models(
    observations: DataFrame, periods: Sequence[Period] = (ALL_TIME,)
) -> DataFrame:
    """Fit a ``model`` and compute ``r2_test`` per period and product with enough complete rows.

    The features are the weather columns present in ``observations``.
    """
    features = weather_columns(observations)
    complete_df = complete(observations, features)
    return _fit_and_evaluate(
        split_moments(complete_df, [*features, "log_price"], periods, MIN_ROWS),
        features,
    )


def fit_monthly_models(observations: DataFrame) -> DataFrame:
    """Like :func:`fit_models`, on an expanding window through each ``month`` that has new rows."""
    features = weather_columns(observations)
    complete_df = complete(observations, features)
    return _fit_and_evaluate(
        monthly_split_moments(complete_df, [*features, "log_price"], MIN_ROWS), features
    )


def _fit_and_evaluate(moments: DataFrame, features: Sequence[str]) -> DataFrame:
    fitted = moments.withColumn(
        "model", regression.least_squares("train", range(len(features)))
    )
    return fitted.withColumns(
        {
            "n_train": F.col("train.n"),
            "n_test": F.col("test.n"),
            "r2_test": regression.holdout_r2(
                "model.coefficients", "test", len(features)
            ),
        }
    )


def thin_products(observations: DataFrame) -> DataFrame:
    """Return the products with too few complete rows to fit a model, and their row counts."""
    sum_expr = " + ".join(["log_price", *weather_columns(observations)])
    counts = observations.groupBy("product").agg(
        F.expr(f"count({sum_expr}) AS n_complete")
    )
    return counts.filter(F.col("n_complete") < MIN_ROWS)


def build_coefficient_table(
    models: DataFrame, features: Sequence[str] = WEATHER
) -> DataFrame:
    """Return each coefficient with its standard error, t-test and confidence interval."""
    terms = F.arrays_zip(
        F.lit([INTERCEPT, *features]).alias("term"),
        F.col("model.coefficients").alias("coefficient"),
        F.col("model.std_errors").alias("std_error"),
    )
    residual_dof = F.col("degrees")
    t_value = F.try_divide("coefficient", "std_error")
    term_stats = models.select(
        "product", F.expr("n_train - model.rank AS degrees"), F.inline(terms)
    )
    term_stats = term_stats.withColumns(
        {
            "p": regression.t_test_p(t_value, residual_dof),
            "margin": regression.t_critical(SIGNIFICANCE_LEVEL, residual_dof)
            * F.col("std_error"),
        }
    )
    return term_stats.select(
        "product",
        "term",
        "coefficient",
        "std_error",
        t_value.alias("t_value"),
        round_even("p", 4).alias("p_value"),
        F.expr("coefficient - margin AS ci_low"),
        F.expr("coefficient + margin AS ci_high"),
        F.coalesce(F.col("p") < SIGNIFICANCE_LEVEL, F.lit(False)).alias("significant"),
    )


def compute_weather_effects(coefficients: DataFrame) -> DataFrame:
    """Express the significant weather coefficients as percent change in price per unit."""
    return coefficients.filter(
        F.col("significant") & (F.col("term") != INTERCEPT)
    ).selectExpr(
        "product",
        "term AS feature",
        "coefficient",
        "100 * expm1(coefficient) AS effect_pct",
        "if(coefficient > 0, 'up', 'down') AS direction",
    )


def holdout_predictions(observations: DataFrame, models: DataFrame) -> DataFrame:
    """Return predicted and actual prices for observations after their model's training cutoff."""
    features = weather_columns(observations)
    fits = models.select("product", "model.coefficients", "last_trained")
    joined = lookup_join(complete(observations, features), fits, ["product"], "inner")
    predicted_log = regression.predict("coefficients", features)
    return joined.filter("struct(obs_date, obs_id) > last_trained").select(
        "obs_id",
        "product",
        "obs_date",
        "price",
        predicted_log.alias("predicted_log"),
        F.expm1(predicted_log).alias("predicted_price"),
    )


def fit_report(models: DataFrame, predictions: DataFrame) -> DataFrame:
    """Report each model's training goodness of fit, and its test MAE and RMSE in pesos."""
    errors = predictions.groupBy("product").agg(
        F.expr("avg(abs(price - predicted_price)) AS mae"),
        F.expr("sqrt(avg(pow(price - predicted_price, 2))) AS rmse"),
    )
    r2 = F.col("model.r2")
    model_dof = F.col("model.rank") - 1
    residual_dof = F.col("n_train") - F.col("model.rank")
    f_ratio = F.try_divide(r2 * residual_dof, (1 - r2) * model_dof)
    f_statistic = F.when(r2 == 1, float("inf")).otherwise(f_ratio)
    fit_stats = models.select(
        "product",
        "n_train",
        "n_test",
        (1 - (1 - r2) * (F.col("n_train") - 1) / residual_dof).alias("adj_r2"),
        round_even(regression.f_test_p(f_statistic, model_dof, residual_dof), 4).alias(
            "f_p_value"
        ),
        "r2_test",
    )
    return fit_stats.join(errors, "product")


def compare_with_pruned_models(
    models: DataFrame,
    selected_features: Sequence[str],
    features: Sequence[str] = WEATHER,
) -> DataFrame:
    """Refit on ``selected_features`` from the same moments; compare full and pruned R-squared."""
    pruned_model = regression.least_squares(
        "train", [features.index(name) for name in selected_features]
    )
    return models.withColumn("pruned", pruned_model).select(
        "product",
        F.lit(len(selected_features)).alias("n_features"),
        "n_test",
        F.col("r2_test").alias("r2_full"),
        regression.holdout_r2("pruned.coefficients", "test", len(features)).alias(
            "r2_pruned"
        ),
    )


def score(
    records: DataFrame, models: DataFrame, features: Sequence[str] = WEATHER
) -> DataFrame:
    """Return weather-based price predictions and residuals for enriched farm-product records."""
    farm_records = records.filter(~is_diesel())
    predicted_log = regression.predict("coefficients", features)
    return lookup_join(
        farm_records, models.select("product", "model.coefficients"), ["product"]
    ).select(
        "record_id",
        "product",
        "obs_date",
        "price",
        F.expm1(predicted_log).alias("predicted_price"),
        (F.log1p("price") - predicted_log).alias("residual_log"),
    )
