"""Pre-aggregate prices so a job can derive all its summary tables from a single scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import observations
from marketlens.indicators.channels import CHANNEL_QUALITY_KEYS, MIN_GROUP_ROWS
from marketlens.indicators.totals import PRODUCT_MONTH_KEYS, aggregate_price_totals
from marketlens.operators.staging import stage
from marketlens.vocabulary import STREET_MARKET, SUPERMARKET


def _mean_price_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("price_sum"))) / F.sum(
        F.when(condition, F.col("n"))
    )


class PriceSummary:
    """Staged price totals per product, day, channel and quality, and counts of discarded rows."""

    def __init__(self, prices_df: DataFrame):
        tagged_df = observations.with_discard_reason(prices_df)
        sum_of_squares = F.count("*") * F.var_pop("price")
        self._all = stage(
            aggregate_price_totals(
                tagged_df,
                "fate",
                *CHANNEL_QUALITY_KEYS,
                "obs_date",
                squares=sum_of_squares,
            )
        ).frame
        date_cols = {"year_num": F.year("obs_date"), "month_num": F.month("obs_date")}
        self.totals = self._all.filter("fate = 'n_final'").withColumns(date_cols)

    def ledger(self) -> DataFrame:
        """Compute the equivalent of ``discard_ledger`` from the staged totals."""
        return observations.build_ledger_from_counts(self._all)

    def grades(self) -> DataFrame:
        """Compute the equivalent of ``channel_quality_prices`` from the staged totals."""
        totals_df = aggregate_price_totals(
            self.totals.dropna(subset=CHANNEL_QUALITY_KEYS), *CHANNEL_QUALITY_KEYS
        )
        eligible_df = totals_df.filter(F.col("n") >= MIN_GROUP_ROWS)
        return eligible_df.selectExpr(
            *CHANNEL_QUALITY_KEYS, "n", "price_sum / n AS price_mean"
        )

    def months(self, by_year: bool = True) -> DataFrame:
        """Compute the equivalent of ``aggregate_monthly_prices`` from the staged totals.

        Variance is derived from the within-group and between-group sums of squares.
        """
        group_keys = PRODUCT_MONTH_KEYS if by_year else ["product", "month_num"]
        month_window = Window.partitionBy(*group_keys)
        mean_offset = F.expr("price_sum / n") - F.sum("price_sum").over(
            month_window
        ) / F.sum("n").over(month_window)
        stddev_sql = "sqrt(try_divide(sum(squares + n * offset * offset), sum(n) - 1))"
        return (
            self.totals.withColumn("offset", mean_offset)
            .groupBy(*group_keys)
            .agg(
                F.sum("n").alias("n"),
                _mean_price_where(F.lit(True)).alias("price_mean"),
                F.expr(
                    f"{stddev_sql} * int(min(price_min) < max(price_max)) AS price_std"
                ),
                _mean_price_where(F.col("channel") == STREET_MARKET).alias(
                    "street_price"
                ),
                _mean_price_where(F.col("channel") == SUPERMARKET).alias("super_price"),
            )
        )
