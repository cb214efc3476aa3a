"""Price time series: changes between consecutive records and monthly input costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import month_number
from marketlens.functions.numbers import percent_change
from marketlens.operators.ordering import with_previous
from marketlens.operators.staging import Staged
from marketlens.vocabulary import DIESEL, DOLLAR


def with_price_change(products: DataFrame | Staged) -> DataFrame:
    """Add ``variation``, the percent change from the previous price for the product and district.

    Records are ordered by date (nulls last), then by id. Missing prices are forward-filled.
    Records with a null district get a null ``variation``.
    """
    order_by = [F.col("obs_date").isNull(), "obs_date", "record_id"]
    series = with_previous(
        products, ["product", "district"], order_by, "price_rounded", "previous"
    )
    change = percent_change(F.coalesce("price_rounded", "previous"), F.col("previous"))
    variation = F.when(F.col("district").isNotNull(), change)
    return series.withColumn("variation", variation).drop("previous")


def compute_monthly_input_costs(records: DataFrame) -> DataFrame:
    """Compute monthly and previous-month mean prices for diesel, the dollar and each fertilizer.

    Fertilizer records have no date, so their month is derived from ``month_name`` and ``year_num``.
    """
    product = F.col("product")
    is_fertilizer = product.isNull() & F.col("fertilizer").isNotNull()
    kind = F.when(product == DIESEL, "diesel").when(product == DOLLAR, "fx")
    year = F.when(is_fertilizer, F.col("year_num")).otherwise(F.year("obs_date"))
    month = F.when(is_fertilizer, month_number(F.col("month_name"))).otherwise(
        F.col("month_num")
    )
    costs = records.filter(is_fertilizer | product.isin(DIESEL, DOLLAR)).select(
        kind.otherwise("fertilizer").alias("kind"),
        F.coalesce(product, "fertilizer").alias("series"),
        year.alias("year_num"),
        month.alias("month_num"),
        "price",
    )
    monthly = costs.dropna().groupBy("kind", "series", "year_num", "month_num")
    monthly = monthly.agg(F.count("*").alias("n"), F.avg("price").alias("price_mean"))
    window = Window.partitionBy("kind", "series").orderBy(
        F.expr("12L * year_num + month_num")
    )
    previous_mean = F.first("price_mean").over(window.rangeBetween(-1, -1))
    return monthly.withColumn("previous_mean", previous_mean)
