"""Format indicators as chart series and table rows that any front end can render."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import formatting as show
from marketlens.functions.dates import month_title
from marketlens.functions.numbers import round_even
from marketlens.indicators import harvest, selling
from marketlens.indicators.amplitude import PRODUCT_WEEK_KEYS
from marketlens.indicators.channels import CHANNEL_QUALITY_KEYS, MIN_GROUP_ROWS
from marketlens.indicators.totals import PRODUCT_MONTH_KEYS, aggregate_price_totals
from marketlens.operators.joins import lookup_join
from marketlens.operators.ordering import with_row_number
from marketlens.operators.staging import stage


def _position_in_product(*order: str) -> Column:
    """Return a zero-based row number within each product.

    Partition size is bounded by the number of days, weeks or months in the data.
    """
    return F.row_number().over(Window.partitionBy("product").orderBy(*order)) - 1


def filter_options(df: DataFrame) -> DataFrame:
    """Return the sorted options for each dashboard filter, from observations or price totals.

    Qualities and channels are included only if the channel indicator has a price for them.
    """
    yearly_df = aggregate_price_totals(df, *CHANNEL_QUALITY_KEYS, "year_num")
    is_eligible = (
        f"n >= {MIN_GROUP_ROWS} AND channel IS NOT NULL AND quality IS NOT NULL"
    )
    candidates_df = yearly_df.withColumn(
        "n", F.sum("n").over(Window.partitionBy(*CHANNEL_QUALITY_KEYS))
    ).selectExpr(
        "product",
        "string(year_num) AS year",
        f"if({is_eligible}, quality, null) AS quality",
        f"if({is_eligible}, channel, null) AS channel",
    )
    options = stage(
        candidates_df.unpivot([], None, "filter_name", "choice").dropna().distinct()
    )
    order = [
        F.expr("if(filter_name = 'year', try_cast(choice AS int), null)"),
        "choice",
    ]
    numbered_df = with_row_number(options, ["filter_name"], order, "seq_no")
    return numbered_df.withColumn("seq_no", F.col("seq_no").cast("int"))


def _format_scores(score_decimals: int, r2_decimals: int) -> dict[str, Column]:
    formatted_cols = {
        "product": F.col("product"),
        "score": show.fixed(F.col("score"), score_decimals),
        "light": F.col("light"),
        "return_price": show.format_money(F.col("return_price"), signed_zero=True),
        "best_channel": F.col("best_channel"),
        "mean_cv_pct": show.fixed(F.col("mean_cv_pct"), 1, "%"),
        "r2_test": show.fixed(F.col("r2_test"), r2_decimals),
        "advice": F.col("advice"),
    }
    return {name: show.null_to_dash(col) for name, col in formatted_cols.items()}


def attractiveness_board(scores_df: DataFrame) -> DataFrame:
    """Return one formatted row per product from the output of ``with_advice``."""
    formatted_cols = (col.alias(name) for name, col in _format_scores(1, 3).items())
    return scores_df.select("rank_no", *formatted_cols)


def attractiveness_cards(scores_df: DataFrame) -> DataFrame:
    """Unpivot the board's fields to one row per product and field, with higher precision."""
    fields = (
        F.struct(
            F.lit(index).alias("field_no"),
            F.lit(name).alias("field_name"),
            col.alias("value_text"),
        )
        for index, (name, col) in enumerate(_format_scores(4, 6).items(), start=1)
    )
    return scores_df.select("product", F.inline(F.array(*fields)))


def channel_quality_chart(channel_prices: DataFrame) -> DataFrame:
    """Return one bar per product and quality/channel series, with null for missing prices.

    Each product is exploded to one row per series, so the cost is proportional to the output size.
    """
    prices_df = stage(channel_prices).frame
    series_keys = ["quality", "channel"]
    distinct_series = stage(prices_df.select(*series_keys).distinct())
    series = distinct_series.derive(
        with_row_number(distinct_series, [], series_keys, "series_no", start=0)
    )
    series_index = F.explode(
        F.sequence(F.lit(0), F.lit(distinct_series.rows - 1))
    ).alias("series_no")
    grid_df = lookup_join(
        prices_df.select("product").distinct().select("*", series_index),
        series,
        ["series_no"],
    )
    return grid_df.join(prices_df, ["product", *series_keys], "left").select(
        "product",
        *series_keys,
        "series_no",
        F.concat_ws(" — ", *series_keys).alias("series_name"),
        round_even("price_mean").alias("price"),
    )


def channel_gap_board(gaps_df: DataFrame) -> DataFrame:
    """Format channel prices and their gaps as currency."""
    return gaps_df.select(
        "product",
        "quality",
        show.format_money(F.col("street_price")).alias("street_text"),
        show.format_money(F.col("super_price")).alias("super_text"),
        show.format_money(F.col("gap")).alias("gap_text"),
        "n_total",
    )


def amplitude_board(weekly_df: DataFrame) -> DataFrame:
    """Format weekly price amplitudes as numbered, labelled bars."""
    month = F.col("month_num")
    return weekly_df.select(
        *PRODUCT_WEEK_KEYS,
        "iso_week",
        _position_in_product("week_start", "year_num", "month_num").alias("bar_no"),
        month_title(month).alias("month_name"),
        show.week_label(F.col("week_start"), month).alias("week_label"),
        "amplitude",
        show.format_money(F.col("amplitude")).alias("amplitude_text"),
        "advice",
    )


def stability_board(monthly_df: DataFrame) -> DataFrame:
    """Format monthly stability rows. Only months with both channel prices get a chart point."""
    midpoint = (F.col("street_price") + F.col("super_price")) / 2
    running_window = Window.partitionBy("product").orderBy("year_num", "month_num")
    formatted_cols = {
        "cv_text": show.fixed(F.col("cv_pct"), 1, "%"),
        "street_text": show.format_money(F.col("street_price")),
        "super_text": show.format_money(F.col("super_price")),
        "gap_text": show.format_money(F.col("gap")),
        "gap_pct_text": show.fixed(F.col("gap_pct"), 1, "%"),
    }
    return monthly_df.select(
        *PRODUCT_MONTH_KEYS,
        show.period_label(F.col("year_num"), F.col("month_num")).alias("period_label"),
        "n",
        "cv_pct",
        *(show.null_to_dash(col).alias(name) for name, col in formatted_cols.items()),
        "zone",
        F.when(midpoint.isNotNull(), F.count(midpoint).over(running_window) - 1)
        .cast("int")
        .alias("point_no"),
        midpoint.alias("midpoint"),
    )


def sell_signal_board(signals_df: DataFrame) -> DataFrame:
    """Format daily and reference prices, and flag days below the reference price."""
    return signals_df.select(
        *selling.PRODUCT_DAY_KEYS,
        _position_in_product("obs_date").alias("point_no"),
        show.day_label(F.col("obs_date")).alias("day_label"),
        show.format_money(F.col("day_price")).alias("price_text"),
        show.format_money(F.col("reference_price")).alias("reference_text"),
        (F.col("status") == selling.WAIT).alias("below"),
    )


def harvest_board(observations: DataFrame) -> DataFrame:
    """Format harvest conditions and their limits as consecutively numbered scatter points."""
    points_df = observations.select(
        "obs_id", "product", "temperature", "humidity"
    ).dropna()
    return harvest.assess_harvest_conditions(
        with_row_number(points_df, [], ["obs_id"], "point_id", start=0)
    ).select(
        "obs_id",
        "point_id",
        "product",
        show.temperature(F.col("temperature")).alias("temperature_text"),
        show.humidity(F.col("humidity")).alias("humidity_text"),
        show.format_yes_no(F.col("temperature_ok")).alias("temperature_ok_text"),
        show.format_yes_no(F.col("humidity_ok")).alias("humidity_ok_text"),
        "status",
        *harvest.HarvestLimits._fields,
    )
