"""Recommend a sales contract type based on monthly volatility and the channel price gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import percent_of, round_even
from marketlens.indicators.totals import MIN_MONTH_ROWS
from marketlens.operators.quantiles import overall_medians
from marketlens.operators.staging import stage

# The four decision zones.
VOLATILE_WIDE_GAP = "Volátil + priorizar supermercado"
VOLATILE = "Volátil + venta flexible"
STABLE_WIDE_GAP = "Estable + priorizar supermercado"
STABLE = "Estable + contrato viable"


def monthly_stability(monthly_df: DataFrame) -> DataFrame:
    """Classify ``aggregate_monthly_prices`` rows with ``n >= MIN_MONTH_ROWS`` into decision zones.

    Volatility and the absolute gap are high when at or above their medians across those rows.
    """
    street_price = F.col("street_price")
    super_price = F.col("super_price")
    gap = round_even(super_price - street_price)
    metrics = stage(
        monthly_df.filter(F.col("n") >= MIN_MONTH_ROWS).select(
            *monthly_df.drop("street_price", "super_price").columns,
            round_even(percent_of(F.col("price_std"), F.col("price_mean")), 1).alias(
                "cv_pct"
            ),
            round_even(street_price).alias("street_price"),
            round_even(super_price).alias("super_price"),
            gap.alias("gap"),
            F.when(
                street_price > 0, round_even(percent_of(gap, street_price), 1)
            ).alias("gap_pct"),
        )
    )
    medians = overall_medians(metrics, {"cv_pct": F.col("cv_pct"), "gap": F.abs("gap")})
    is_volatile = F.col("cv_pct") >= medians["cv_pct"]
    has_wide_gap = F.abs("gap") >= medians["gap"]
    zone = F.when(is_volatile & has_wide_gap, VOLATILE_WIDE_GAP).when(
        is_volatile, VOLATILE
    )
    return metrics.frame.withColumn(
        "zone", zone.when(has_wide_gap, STABLE_WIDE_GAP).otherwise(STABLE)
    )
