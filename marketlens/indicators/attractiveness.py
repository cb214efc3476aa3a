"""Crop attractiveness: a 0-100 score based on return, price stability and weather predictability.

Multiple periods are scored in a single query plan. Observations are aggregated once, and only
the aggregates are replicated per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.formatting import fixed, format_money, null_to_dash
from marketlens.functions.numbers import percent_of, round_even
from marketlens.indicators.totals import (
    MIN_MONTH_ROWS,
    PRODUCT_MONTH_KEYS,
    aggregate_monthly_prices,
)
from marketlens.models.weather import fit_models, fit_monthly_models
from marketlens.operators.joins import lookup_join
from marketlens.operators.ordering import with_row_number
from marketlens.operators.quantiles import overall_medians
from marketlens.operators.scaling import min_max_score
from marketlens.operators.staging import Staged, stage
from marketlens.selection import ALL_TIME, Period
from marketlens.vocabulary import STREET_MARKET, SUPERMARKET

# Component score weights, and the window size in months for the return's moving average.
SCORE_WEIGHTS = {"return_score": 0.40, "stability_score": 0.35, "weather_score": 0.25}
RETURN_MONTHS = 3

# Traffic light bands as (label, minimum score, recommended action).
TRAFFIC_LIGHT_BANDS = (
    ("Verde", 70, "Priorizar siembra/comercialización"),
    ("Amarillo", 40, "Monitorear y ajustar canal"),
    ("Rojo", 0, "Postergar o reducir exposición"),
)

# Minimum test R² for the advice to describe a product's price as aligned with the weather.
ALIGNED_R2 = 0.05


def _with_return(months: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Add each month's best-paying channel, its price and a moving average per partition."""
    best_price = F.greatest("street_price", "super_price")
    best_channel = F.when(best_price == F.col("super_price"), SUPERMARKET).otherwise(
        STREET_MARKET
    )
    window = Window.partitionBy(*partition_cols).orderBy("year_num", "month_num")
    moving_avg = F.avg(best_price).over(window.rowsBetween(1 - RETURN_MONTHS, 0))
    return months.withColumns(
        {
            "best_channel": best_channel,
            "best_price": best_price,
            "return_price": moving_avg,
        }
    )


def _has_main_channel() -> Column:
    return F.expr("street_price IS NOT NULL OR super_price IS NOT NULL")


def _monthly_cv() -> Column:
    cv_pct = percent_of(F.col("price_std"), F.col("price_mean"))
    return F.when(F.col("n") >= MIN_MONTH_ROWS, cv_pct)


def _classify_volatility(median_cv: Column) -> Column:
    is_stable = F.col("mean_cv_pct") <= median_cv
    return F.when(is_stable, "baja").when(~is_stable, "alta")


def compute_best_channel_return(months: DataFrame) -> DataFrame:
    """Return the best channel and moving average price per ``aggregate_monthly_prices`` row.

    The moving average is row-based: it spans months with prices, regardless of gaps between them.
    """
    priced_df = months.filter(_has_main_channel()).select(
        *PRODUCT_MONTH_KEYS, "street_price", "super_price"
    )
    return _with_return(priced_df, "product")


def compute_price_volatility(months: DataFrame) -> DataFrame:
    """Compare each product's mean monthly coefficient of variation to the overall median."""
    grouped = months.filter(_monthly_cv().isNotNull()).groupBy("product")
    product_stats = stage(
        grouped.agg(
            F.count("*").alias("n_months"), F.avg(_monthly_cv()).alias("mean_cv_pct")
        )
    )
    median_cv = overall_medians(product_stats, {"cv": F.col("mean_cv_pct")})["cv"]
    return product_stats.frame.withColumns(
        {"median_cv_pct": median_cv, "volatility": _classify_volatility(median_cv)}
    )


def _compute_return_and_stability(
    months: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return one row per period and product, including products with no data in the period."""
    period_flags = (
        F.struct(
            F.lit(index).alias("period"),
            (period.reaches() & _has_main_channel()).alias("feeds_return"),
            period.names().alias("is_named"),
            period.covers().alias("is_covered"),
        )
        for index, period in enumerate(periods)
    )
    exploded_df = months.select("*", F.inline(F.array(*period_flags))).repartition(
        "period", "product"
    )
    month_index = F.expr(
        "if(feeds_return AND is_named, 12 * year_num + month_num, null)"
    )
    return (
        _with_return(exploded_df, "period", "product", "feeds_return")
        .groupBy("period", "product")
        .agg(
            F.max_by("return_price", month_index).alias("return_price"),
            null_to_dash(F.max_by("best_channel", month_index)).alias("best_channel"),
            F.avg(F.when(F.col("is_covered"), _monthly_cv())).alias("mean_cv_pct"),
        )
    )


def _label_for_score(labels: Sequence[str]) -> Column:
    """Return the label for the first traffic light band whose threshold ``score`` meets."""
    cases = (
        F.when(F.col("score") >= band[1], label)
        for band, label in zip(TRAFFIC_LIGHT_BANDS, labels)
    )
    return F.coalesce(*cases)


def _compute_scores(metrics: Staged) -> DataFrame:
    """Min-max scale the three metrics within each period and compute their weighted sum."""
    inputs = {
        "return_score": F.col("return_price"),
        "stability_score": F.col("mean_cv_pct"),
        "weather_score": F.expr("if(r2_test < 0, 0, r2_test)"),
    }
    ranges_df = metrics.frame.groupBy("period").agg(
        *(
            F.array(F.min(value), F.max(value)).alias(name)
            for name, value in inputs.items()
        )
    )
    scores = {
        name: min_max_score(value, F.col(name)[0], F.col(name)[1])
        for name, value in inputs.items()
    }
    scores["stability_score"] = 100 - scores["stability_score"]
    weighted_sum = sum(
        weight * F.zeroifnull(name) for name, weight in SCORE_WEIGHTS.items()
    )
    return (
        lookup_join(metrics.frame, metrics.derive(ranges_df), ["period"])
        .withColumns(scores)
        .withColumn("score", round_even(weighted_sum, 1))
        .withColumn(
            "light", _label_for_score([name for name, _, _ in TRAFFIC_LIGHT_BANDS])
        )
    )


def attractiveness_by_period(
    observations: DataFrame,
    periods: Sequence[Period],
    months: DataFrame | None = None,
    models: DataFrame | None = None,
) -> DataFrame:
    """Score every product in each period, keyed by ``year_num`` and ``month_num``.

    Pass ``months`` to reuse the output of ``aggregate_monthly_prices``, or ``models`` to reuse
    the output of ``fit_models`` for the same periods.
    """
    if not periods:
        return attractiveness_by_period(observations.limit(0), [ALL_TIME])
    months = aggregate_monthly_prices(observations) if months is None else months
    models = fit_models(observations, periods) if models is None else models
    join_keys = ["period", "product"]
    r2_df = models.select(*join_keys, "r2_test")
    scores_df = _compute_scores(
        stage(
            _compute_return_and_stability(months, periods).join(
                r2_df, join_keys, "left"
            )
        )
    )
    return scores_df.select(
        F.get(F.lit([p.year for p in periods]), "period").cast("int").alias("year_num"),
        F.get(F.lit([p.month for p in periods]), "period")
        .cast("int")
        .alias("month_num"),
        *scores_df.drop("period").columns,
    )


def attractiveness(
    observations: DataFrame,
    period: Period = ALL_TIME,
    months: DataFrame | None = None,
    models: DataFrame | None = None,
) -> DataFrame:
    """Score every product for one period."""
    scores_df = attractiveness_by_period(observations, [period], months, models)
    return scores_df.drop("year_num", "month_num")


def attractiveness_by_year(observations: DataFrame) -> DataFrame:
    """Score every product in each observed year. Distinct years are few enough to collect."""
    months = stage(aggregate_monthly_prices(observations)).frame
    years = [
        Period(year)
        for (year,) in sorted(months.select("year_num").distinct().collect())
    ]
    return attractiveness_by_period(observations, years, months).drop("month_num")


def attractiveness_history(observations: DataFrame) -> DataFrame:
    """Score every product as of the end of each observed month, using running totals."""
    month_keys = ["year_num", "month_num"]
    months = stage(aggregate_monthly_prices(observations)).frame
    distinct_months = stage(months.select(*month_keys).distinct())
    periods = distinct_months.derive(
        with_row_number(distinct_months, [], month_keys, "period")
    )
    period_index = F.explode(F.sequence(F.lit(1), F.lit(distinct_months.rows))).alias(
        "period"
    )
    grid_df = lookup_join(
        months.select("product").distinct().select("*", period_index),
        periods,
        ["period"],
    )

    r2_df = fit_monthly_models(observations).selectExpr(
        "product", "year(month) AS year_num", "month(month) AS month_num", "r2_test"
    )
    joined_df = grid_df.join(months, PRODUCT_MONTH_KEYS, "left").join(
        r2_df, PRODUCT_MONTH_KEYS, "left"
    )
    running_window = Window.partitionBy("product").orderBy("period")
    metrics_df = _with_return(
        joined_df.repartition("product"), "product", _has_main_channel()
    ).select(
        "period",
        *month_keys,
        "product",
        "return_price",
        null_to_dash(F.when(_has_main_channel(), F.col("best_channel"))).alias(
            "best_channel"
        ),
        F.avg(_monthly_cv()).over(running_window).alias("mean_cv_pct"),
        F.last("r2_test", ignorenulls=True).over(running_window).alias("r2_test"),
    )
    return _compute_scores(stage(metrics_df)).drop("period")


def sort_by_score(scores_df: DataFrame) -> DataFrame:
    """Sort by descending score, then product, for display and export."""
    return scores_df.orderBy(F.desc("score"), "product")


def with_advice(scores_df: DataFrame) -> DataFrame:
    """Add each product's ``rank_no`` and ``advice`` text to a single period's scores."""
    staged = stage(scores_df)
    median_cv = overall_medians(staged, {"cv": F.col("mean_cv_pct")})["cv"]
    r2_test = F.col("r2_test")

    def concat_text(*parts: Column | str) -> Column:
        return F.concat(*map(F.lit, parts))

    price = format_money(F.col("return_price"), signed_zero=True)
    cv_pct = fixed(F.col("mean_cv_pct"), 1, "%")
    weather_label = F.when(r2_test >= ALIGNED_R2, "alineada").otherwise("limitada")
    details = F.concat_ws(
        ", ",
        concat_text("precio PM ", price, " en ", F.col("best_channel")),
        concat_text(
            "volatilidad ", _classify_volatility(median_cv), " (CV ", cv_pct, ")"
        ),
        concat_text(
            "viabilidad climática ", weather_label, " (R²=", fixed(r2_test, 2), ")"
        ),
    )
    details = F.when(details == "", "datos insuficientes").otherwise(details)
    action = _label_for_score([action for _, _, action in TRAFFIC_LIGHT_BANDS])
    ranked_df = with_row_number(staged, [], [-F.col("score"), "product"], "rank_no")
    return ranked_df.withColumns(
        {
            "rank_no": F.col("rank_no").cast("int"),
            "advice": concat_text(F.col("product"), ": ", details, " → ", action),
        }
    )
