"""Enrich price records with the weather and exchange rate for their district and date.

Joins and imputation run on one row per district and day, weighted by its product record
count. The result is joined back to the records in a single lookup. This avoids data skew:
a high-volume district or day is never concentrated in one task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.cleaning.records import is_product, is_rate, is_weather
from marketlens.operators.joins import lookup_join
from marketlens.operators.staging import Staged, stage
from marketlens.vocabulary import WEATHER

DISTRICT_DAY_KEYS = ["obs_date", "district"]
CONDITION_COLUMNS = (*WEATHER, "fx_rate")


def aggregate_daily_weather(records: DataFrame) -> DataFrame:
    """Average the sparse weather records into one row per day and district."""
    means = (F.avg(name).alias(name) for name in WEATHER)
    grouped = (
        records.filter(is_weather())
        .dropna(subset=DISTRICT_DAY_KEYS)
        .groupBy(*DISTRICT_DAY_KEYS)
    )
    return grouped.agg(*means, F.count("*").alias("n_records"))


def aggregate_daily_fx_rate(records: DataFrame) -> DataFrame:
    """Return the mean exchange rate for each day that has rate records."""
    grouped = records.filter(is_rate()).dropna(subset="obs_date").groupBy("obs_date")
    return grouped.agg(F.avg("price").alias("fx_rate"), F.count("*").alias("n_records"))


def aggregate_district_days(records: DataFrame) -> Staged:
    """Aggregate all record types by district and day in one pass, including null keys.

    The totals hold the overall record count, the count per type, and the number of repaired years.
    """
    counts = {
        "n_raw": F.count("*"),
        "n_product": F.count_if(is_product()),
        "n_weather": F.count_if(is_weather()),
        "n_rate": F.count_if(is_rate()),
        "n_repaired_years": F.count_if("year_repaired"),
    }
    is_valid_weather = is_weather() & F.expr(
        "obs_date IS NOT NULL AND district IS NOT NULL"
    )
    rate = F.when(is_rate(), F.col("price"))
    summary = records.groupBy(*DISTRICT_DAY_KEYS).agg(
        *(count.alias(name) for name, count in counts.items()),
        *(F.avg(F.when(is_valid_weather, F.col(name))).alias(name) for name in WEATHER),
        F.sum(rate).alias("rate_sum"),
        F.count(rate).alias("rate_count"),
    )
    return stage(summary, **{name: F.zeroifnull(F.sum(name)) for name in counts})


def _measured(district_days: Staged) -> DataFrame:
    """Return the observed conditions for each district and day that has product records."""
    rates = district_days.frame.filter(
        "rate_count > 0 AND obs_date IS NOT NULL"
    ).groupBy("obs_date")
    rates = rates.agg((F.sum("rate_sum") / F.sum("rate_count")).alias("fx_rate"))
    joined = lookup_join(
        district_days.frame.filter("n_product > 0"),
        district_days.derive(rates),
        ["obs_date"],
    )
    return joined.select(*DISTRICT_DAY_KEYS, "n_product", *CONDITION_COLUMNS)


def impute_conditions(district_days: Staged) -> Staged:
    """Impute missing conditions for each :func:`aggregate_district_days` row with product records.

    Nulls are filled with the district mean, then the global mean of the partly imputed data, then 0.
    Each district's window partition has one row per day, so its size is bounded by the date range.
    """
    weighted_sums = {
        name: F.sum(F.col(name) * F.col("n_product")) for name in CONDITION_COLUMNS
    }
    weights = {
        name: F.expr(f"sum(if({name} IS NULL, null, n_product))")
        for name in CONDITION_COLUMNS
    }
    window = Window.partitionBy("district")
    has_district = F.col("district").isNotNull()
    imputed = _measured(district_days).withColumns(
        {
            name: F.coalesce(
                name,
                F.when(
                    has_district,
                    weighted_sums[name].over(window) / weights[name].over(window),
                ),
            )
            for name in CONDITION_COLUMNS
        }
    )
    staged = stage(
        imputed,
        **{c: F.zeroifnull(weighted_sums[c] / weights[c]) for c in CONDITION_COLUMNS},
    )
    return replace(
        staged, frame=staged.frame.fillna(dict(staged.totals)).drop("n_product")
    )


def with_conditions(
    products: DataFrame, conditions: Staged, key_source: DataFrame | None = None
) -> DataFrame:
    """Join conditions to product records by district and day, replacing their weather columns."""
    return lookup_join(
        products.drop(*WEATHER), conditions, DISTRICT_DAY_KEYS, key_source=key_source
    )


def enrich(records: DataFrame) -> DataFrame:
    """Return product records with weather and exchange rate columns, imputing missing values."""
    return with_conditions(
        records.filter(is_product()),
        impute_conditions(aggregate_district_days(records)),
    )


def compute_coverage(records: DataFrame) -> DataFrame:
    """Count the product records that have each measure before imputation, by district and month."""
    required_columns = {name: [name] for name in WEATHER} | {
        "complete": WEATHER,
        "fx": ["fx_rate"],
    }
    counts = (
        F.expr(f"sum(if({' + '.join(columns)} IS NULL, 0, n_product)) AS n_{label}")
        for label, columns in required_columns.items()
    )
    month = F.trunc("obs_date", "month").alias("month_start")
    grouped = _measured(aggregate_district_days(records)).groupBy("district", month)
    return grouped.agg(F.sum("n_product").alias("n_records"), *counts)
