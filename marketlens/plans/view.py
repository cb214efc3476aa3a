"""Filter, sort, format and export the six dashboard panels for a user's selection."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import formatting as show
from marketlens.functions.dates import month_title
from marketlens.functions.numbers import round_even
from marketlens.indicators.attractiveness import with_advice
from marketlens.indicators.summary import PriceSummary
from marketlens.observations import read_prices
from marketlens.operators.ordering import with_row_number
from marketlens.operators.staging import run_concurrently, stage
from marketlens.plans.dashboard import (
    SORT_KEYS,
    get_indicator_builders,
    filter_indicator,
)
from marketlens.selection import ALL, ALL_TIME, Period, Selection
from marketlens.sources.tables import export_csv

log = logging.getLogger(__name__)

# Columns of each dashboard panel, in display order.
BOARD_COLUMNS = {
    "attractiveness": "product score light return_price best_channel mean_cv_pct r2_test advice",
    "channel_quality_gap": "product quality street_price super_price gap n_total",
    "weekly_amplitude": "product iso_week month_num year_num amplitude advice",
    "monthly_stability": (
        "product year_num month_num n cv_pct street_price super_price gap gap_pct zone"
    ),
    "sell_signal": "product obs_date day_price reference_price status",
    "harvest_window": (
        "product quality obs_date temperature humidity temperature_ok humidity_ok status"
    ),
}


@dataclass(frozen=True)
class DashboardView:
    """Formatted rows of all panels (``table_name``, ``line_no``, ``cells``) and a preview of each."""

    lines: DataFrame
    previews: dict[str, list[list[str]]]


def _format_cell(name: str) -> Column:
    """Format a column for display, choosing the format by column name."""
    value = F.col(name)
    if name.endswith("_price") or name in ("gap", "amplitude"):
        return show.format_money(value)
    if name.endswith("_pct"):
        return show.fixed(round_even(value, 1), 1, "%")
    if name.endswith("_ok"):
        return show.format_yes_no(value)
    formatters = {
        "score": partial(show.fixed, decimals=1),
        "r2_test": partial(show.fixed, decimals=3),
        "month_num": month_title,
        "temperature": show.temperature,
        "humidity": show.humidity,
    }
    return formatters[name](value) if name in formatters else value.cast("string")


def view_dashboard(
    spark: SparkSession,
    prices_path: str,
    output_dir: str,
    selection: Selection = ALL,
    period: Period = ALL_TIME,
    preview_lines: int = 5,
) -> DashboardView:
    """Build the six panels and export each one's unformatted rows as CSV in display order.

    Five panels are computed over all prices and then filtered by ``selection``, so it does not affect
    their medians or reference prices. The ranking lists every product and is recomputed for ``period``.
    """
    prices = read_prices(spark, prices_path)
    builders = get_indicator_builders(prices, PriceSummary(prices), period)

    def build_panel(name: str) -> tuple[DataFrame, list[list[str]]]:
        if name in SORT_KEYS:
            rows = stage(filter_indicator(name, builders[name](), selection))
            rows = with_row_number(rows, [], SORT_KEYS[name], "line_no", start=0)
        else:
            rows = with_advice(builders[name]())
            rows = rows.withColumn("line_no", F.expr("bigint(rank_no - 1)")).drop(
                "rank_no"
            )
        rows = stage(rows).frame
        export_csv(rows.orderBy("line_no").drop("line_no"), f"{output_dir}/{name}")

        cells = F.array(
            *(
                show.null_to_dash(_format_cell(column))
                for column in BOARD_COLUMNS[name].split()
            )
        )
        lines = rows.select(
            F.lit(name).alias("table_name"), "line_no", cells.alias("cells")
        )
        preview = [line.cells for line in lines.orderBy("line_no").take(preview_lines)]
        log.info("%s:\n%s", name, "\n".join(" | ".join(line) for line in preview))
        return lines, preview

    panels = run_concurrently(
        spark, {name: partial(build_panel, name) for name in BOARD_COLUMNS}
    )
    lines, previews = zip(*panels.values())
    return DashboardView(reduce(DataFrame.union, lines), dict(zip(panels, previews)))
