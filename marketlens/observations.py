"""Load and filter the farm-product prices used by every indicator, statistic and model."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import date_from_day_of_year, month_title, week_start
from marketlens.functions.numbers import finite_or_null, percent_of
from marketlens.schemas import require_columns
from marketlens.session import get_rows_per_task, get_shuffle_partitions
from marketlens.sources.tables import load, read_table
from marketlens.vocabulary import DIESEL, WEATHER


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read a price archive, or the cleaning job's output with the archive's column names."""
    prices_df = read_table(spark, path)
    if "obs_id" in prices_df.columns:
        return prices_df
    return prices_df.withColumnsRenamed({"record_id": "obs_id", "year_num": "obs_year"})


def is_diesel() -> Column:
    """Check whether the product is diesel, ignoring case. Comparing lengths first is far cheaper."""
    return (F.octet_length("product") == len(DIESEL)) & (F.lower("product") == DIESEL)


def _number(name: str) -> Column:
    return F.col(name).try_cast("double")


def _observation_date(prices_df: DataFrame) -> Column:
    """Return the observation date, derived from year and day of year where older rows lack it."""
    columns = require_columns(prices_df, ["obs_date"]).columns
    if "obs_year" not in columns or "day_of_year" not in columns:
        return F.col("obs_date")
    return F.coalesce(
        "obs_date", date_from_day_of_year(F.col("obs_year"), F.col("day_of_year"))
    )


def priced(prices_df: DataFrame) -> DataFrame:
    """Filter to rows with a farm product and a finite price, and add ``log_price``.

    Rows without a date are kept. Weather values that are not finite numbers become null.
    """
    columns = require_columns(prices_df, ["product", "price"]).columns
    weather_cols = {
        name: finite_or_null(_number(name)) for name in WEATHER if name in columns
    }
    price = _number("price")
    valid_df = prices_df.filter(
        F.col("product").isNotNull() & ~is_diesel() & (F.abs(price) < math.inf)
    )
    return valid_df.withColumns(
        {"price": price, "log_price": F.log1p(price), **weather_cols}
    )


def dated(prices_df: DataFrame) -> DataFrame:
    """Return the :func:`priced` rows that have a date, with calendar features added."""
    dated_df = (
        priced(prices_df)
        .withColumn("obs_date", _observation_date(prices_df))
        .filter("obs_date IS NOT NULL")
    )
    return dated_df.withColumns(
        {
            "year_num": F.year("obs_date"),
            "month_num": F.month("obs_date"),
            "month_name": month_title(F.month("obs_date")),
            "iso_week": F.weekofyear("obs_date"),
            "week_start": week_start("obs_date"),
        }
    )


def filter_dated_by_month(prices_df: DataFrame, year: int, month: int) -> DataFrame:
    """Return one month's :func:`dated` rows. The stored-date filter is pushed down to the scan."""
    first_day = F.lit(date(year, month, 1))
    in_month = F.col("obs_date").between(first_day, F.last_day(first_day))
    return dated(prices_df.filter(in_month | F.col("obs_date").isNull())).filter(
        in_month
    )


def load_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the :func:`priced` rows from the price archive in ``data_dir``."""
    return priced(load(spark, data_dir, "market_prices"))


def load_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the :func:`dated` rows from the price archive in ``data_dir``."""
    return dated(load(spark, data_dir, "market_prices"))


def _discard_reason(prices_df: DataFrame) -> Column:
    """Return the ledger column name for a row's first discard reason, or ``n_final`` if valid."""
    return (
        F.when(F.col("product").isNull(), "n_no_product")
        .when(is_diesel(), "n_diesel")
        .when(finite_or_null(_number("price")).isNull(), "n_no_price")
        .when(_observation_date(prices_df).isNull(), "n_no_date")
        .otherwise("n_final")
    )


def with_discard_reason(prices_df: DataFrame) -> DataFrame:
    """Add each row's discard reason as ``fate``, and parse price and date as :func:`dated` does."""
    derived_cols = {
        "fate": _discard_reason(prices_df),
        "price": _number("price"),
        "obs_date": _observation_date(prices_df),
    }
    return prices_df.withColumns(derived_cols)


def discard_ledger(prices_df: DataFrame) -> DataFrame:
    """Return a one-row summary of the rows :func:`dated` keeps and drops, by first discard reason."""
    return build_ledger_from_counts(
        with_discard_reason(prices_df).withColumn("n", F.lit(1))
    )


def build_ledger_from_counts(counts: DataFrame) -> DataFrame:
    """Build the :func:`discard_ledger` from row counts ``n`` by product, ``fate`` and date."""
    per_product_df = counts.groupBy("product", "fate").agg(
        F.sum("n").alias("n"),
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
    )
    count_cols = ("n_no_product", "n_diesel", "n_no_price", "n_no_date", "n_final")
    n_discarded = F.expr("sum(if(fate = 'n_final', 0, n))")
    return per_product_df.agg(
        F.zeroifnull(F.sum("n")).alias("n_initial"),
        *(
            F.expr(f"zeroifnull(sum(if(fate = '{name}', n, 0))) AS {name}")
            for name in count_cols
        ),
        F.zeroifnull(percent_of(n_discarded, F.sum("n"))).alias("discarded_pct"),
        F.expr("min(first_day) FILTER (WHERE fate = 'n_final') AS date_min"),
        F.expr("max(last_day) FILTER (WHERE fate = 'n_final') AS date_max"),
        F.expr("count_if(fate = 'n_final') AS n_products"),
    )


def deduplicate(prices_df: DataFrame, id_column: str = "obs_id") -> DataFrame:
    """Deduplicate rows that differ only in their id, keeping the lowest id and adding ``n_copies``.

    NaN is treated as null, and nulls compare equal. Most rows are unique, so map-side aggregation
    would hold a whole input split in memory. The rows are counted and repartitioned first, into
    enough partitions to bound the number of distinct rows per task.
    """
    key_cols = [name for name in prices_df.columns if name != id_column]
    double_cols = [
        name
        for name, dtype in prices_df.dtypes
        if dtype == "double" and name != id_column
    ]
    normalised_df = prices_df.withColumns(
        {name: F.nanvl(name, F.lit(None)) for name in double_cols}
    )
    spark = prices_df.sparkSession
    n_partitions = max(
        get_shuffle_partitions(spark),
        math.ceil(prices_df.count() / get_rows_per_task(spark)),
    )
    grouped = normalised_df.repartition(n_partitions, *key_cols).groupBy(*key_cols)
    return grouped.agg(
        F.min(id_column).alias(id_column), F.count("*").alias("n_copies")
    )
