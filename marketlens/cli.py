"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlens.indicators.attractiveness import (
    attractiveness,
    sort_by_score,
    with_advice,
)
from marketlens.observations import dated, read_prices
from marketlens.plans.clean import clean
from marketlens.plans.dashboard import export_indicators, refresh_dashboard
from marketlens.plans.explore import explore
from marketlens.plans.ingest import ingest
from marketlens.plans.predict import predict
from marketlens.plans.refresh import refresh
from marketlens.plans.report import report
from marketlens.plans.top_up import top_up
from marketlens.plans.view import view_dashboard
from marketlens.schemas import TABLE_SCHEMAS, InputError, align_to_schema
from marketlens.selection import Period, Selection
from marketlens.session import build_session
from marketlens.sources.files import read_lines, read_pages
from marketlens.sources.tables import Table, export_csv, load, read_table, table_path
from marketlens.streaming import market, records
from marketlens.streaming.landing import LandedRecords
from marketlens.streaming.replay import read_file_stream
from marketlens.streaming.stations import StationDays

# Maps each live table name to its class and the name of its input schema.
LIVE_TABLES = {
    "landed-records": (LandedRecords, "landed_records"),
    "station-days": (StationDays, "station_hours"),
    "latest-prices": (records.LatestPrices, "raw_records"),
    "price-changes": (records.PriceChanges, "raw_records"),
    "prices-with-weather": (records.PricesWithWeather, "raw_records"),
    "sell-signals": (market.SellSignals, "market_prices"),
    "weekly-amplitudes": (market.WeeklyAmplitudes, "market_prices"),
    "harvest-statuses": (market.HarvestStatuses, "market_prices"),
    "monthly-statistics": (market.MonthlyStatistics, "market_prices"),
    "weather-models": (market.WeatherModels, "market_prices"),
}


def add_files(
    spark: SparkSession, source_dir: str, table: str, paths: Sequence[str]
) -> None:
    """Append downloaded exports or saved pages to a source table, skipping any already loaded."""
    reader, join_key = (
        (read_lines, "file_id") if table.endswith("_lines") else (read_pages, "page_id")
    )
    df = align_to_schema(reader(spark, paths), TABLE_SCHEMAS[table])
    with suppress(AnalysisException):
        df = df.join(
            load(spark, source_dir, table).select(join_key).distinct(),
            join_key,
            "left_anti",
        )
    if not df.isEmpty():
        df.write.parquet(table_path(source_dir, table), "append")


def export(spark: SparkSession, prices_path: str, output_dir: str, **choices) -> None:
    """Export the filtered indicator tables as CSV."""
    export_indicators(spark, prices_path, output_dir, Selection(**choices))


def view(
    spark: SparkSession,
    prices_path: str,
    output_dir: str,
    ranking_year: int | None,
    ranking_month: int | None,
    lines: int,
    **choices,
) -> None:
    """Preview the six dashboard tables with the given filters and export them as sorted CSV."""
    period = Period(ranking_year, ranking_month)
    view_dashboard(spark, prices_path, output_dir, Selection(**choices), period, lines)


def rank(
    spark: SparkSession, prices_path: str, output_dir: str, **period: int | None
) -> DataFrame:
    """Export the attractiveness ranking and advice for a period as CSV."""
    scores = attractiveness(dated(read_prices(spark, prices_path)), Period(**period))
    ranking = sort_by_score(with_advice(scores))
    export_csv(ranking, output_dir)
    return ranking.select("rank_no", "score", "advice")


def follow(
    spark: SparkSession,
    table: str,
    landing_dir: str,
    path: str,
    every: str | None,
    files_per_batch: int | None,
) -> None:
    """Stream Parquet files from a landing directory into a live table."""
    table_cls, schema_name = LIVE_TABLES[table]
    stream = read_file_stream(
        spark, landing_dir, TABLE_SCHEMAS[schema_name], files_per_batch
    )
    table_cls(spark, path).follow(stream, every).awaitTermination()


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    """Run a predefined query, such as exploration.price_profile, on a data directory."""
    package, _, function_name = name.partition(".")
    try:
        query_fn = getattr(
            import_module(f"marketlens.{package}.queries"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise InputError(f"there is no query named {name}") from error
    result = query_fn(spark, data_dir)
    return Table(spark, output).replace(result).read() if output else result


def show(
    spark: SparkSession, path: str, order_by: Sequence[str], live: str | None
) -> DataFrame:
    """Print a table's schema and first rows."""
    df = LIVE_TABLES[live][0](spark, path).read() if live else read_table(spark, path)
    df.printSchema()
    return df.orderBy(*order_by) if order_by else df


def _add_selection_arguments(
    parser: argparse.ArgumentParser,
) -> argparse.ArgumentParser:
    parser.add_argument("--year", type=int)
    parser.add_argument("--months", type=int, nargs="*", default=())
    for flag in ("--products", "--qualities", "--channels"):
        parser.add_argument(flag, nargs="*", default=())
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketlens", description="Farm-produce market analytics"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        summary = (job.__doc__ or name).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    run_id_help = "use the same id to restart a run, and a new one for a new run"
    subparser = add_command("add-files", add_files, "source_dir")
    subparser.add_argument(
        "table", choices=[t for t in TABLE_SCHEMAS if t.endswith(("_lines", "_pages"))]
    )
    subparser.add_argument("paths", nargs="+")
    subparser = add_command("ingest", ingest, "source_dir", "raw_path")
    subparser.add_argument("--run-id", required=True, help=run_id_help)
    subparser.add_argument(
        "--issues-path", help="table that lists the skipped files, pages and lines"
    )
    add_command("clean", clean, "raw_path", "processed_path")
    subparser = add_command("refresh", refresh, "source_dir", "output_dir")
    subparser.add_argument("--run-id", required=True, help=run_id_help)
    add_command(
        "top-up", top_up, "records_dir", "raw_path", "processed_path", "output_dir"
    )

    io_args = ("prices_path", "output_dir")
    add_command("dashboard", refresh_dashboard, *io_args)
    _add_selection_arguments(add_command("export", export, *io_args))
    subparser = _add_selection_arguments(add_command("view", view, *io_args))
    subparser.add_argument("--ranking-year", type=int)
    subparser.add_argument("--ranking-month", type=int, choices=range(1, 13))
    subparser.add_argument(
        "--lines", type=int, default=5, help="lines of each board to preview"
    )
    subparser = add_command("rank", rank, *io_args)
    subparser.add_argument("--year", type=int)
    subparser.add_argument("--month", type=int, choices=range(1, 13))
    add_command("explore", explore, *io_args)
    subparser = add_command("predict", predict, *io_args)
    subparser.add_argument("--products", nargs="*", default=())
    add_command("report", report, *io_args)

    subparser = add_command("follow", follow)
    subparser.add_argument("table", choices=LIVE_TABLES)
    subparser.add_argument("landing_dir")
    subparser.add_argument("path")
    subparser.add_argument(
        "--every", help="such as '1 minute'; without it, stop once caught up"
    )
    subparser.add_argument("--files-per-batch", type=int)
    subparser = add_command("query", query, "name", "data_dir")
    subparser.add_argument("--output", help="table to replace with the result")
    subparser = add_command("show", show, "path")
    subparser.add_argument("--order-by", nargs="*", default=())
    subparser.add_argument(
        "--live", choices=LIVE_TABLES, help="the kind of live table at the path"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and show the first rows if it returns a DataFrame."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketlens").setLevel(logging.INFO)
    try:
        result = options.pop("job")(build_session(), **options)
    except InputError as error:
        raise SystemExit(f"marketlens: {error}") from error
    if isinstance(result, DataFrame):
        result.show(truncate=False)
