"""Query wrappers that run each job on a data directory, writing to a new shared work directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.cleaning.conditions import CONDITION_COLUMNS
from marketlens.functions.dates import parse_date
from marketlens.indicators.harvest import OPTIMAL
from marketlens.indicators.totals import PRODUCT_MONTH_KEYS
from marketlens.observations import dated, read_prices
from marketlens.operators.staging import work_folder
from marketlens.plans import clean, dashboard, explore, ingest, predict, refresh, report
from marketlens.plans.top_up import top_up
from marketlens.plans.view import view_dashboard
from marketlens.schemas import RAW_TABLE_SCHEMA
from marketlens.selection import Period, Selection
from marketlens.session import get_shuffle_partitions
from marketlens.sources.tables import Table, load, table_path

# The six main crops' first-grade supermarket prices in the reference month.
MAIN_CROPS = Selection(
    products=("Limón", "Naranja", "Palta", "Papa", "Tomate", "Uva"),
    year=2025,
    months=(3,),
    qualities=("Primera",),
    channels=("Supermercado",),
)


def _read_or_empty(table: Table, schema: str) -> DataFrame:
    return table.read() if table.exists() else table.spark.createDataFrame([], schema)


def _archive_path(data_dir: str) -> str:
    return table_path(data_dir, "market_prices")


def ingest_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all six sources into a new raw table and return its records."""
    raw_table = Table(spark, work_folder(spark, "raw"))
    ingest.ingest(spark, data_dir, raw_table.path, run_id="initial")
    metadata_columns = [
        "record_id",
        "message_id",
        "landed_at",
        "source_file",
        "captured_text",
    ]
    records = _read_or_empty(raw_table, RAW_TABLE_SCHEMA).drop(*metadata_columns)
    parsed_df = records.withColumn("date_text", parse_date("date_text"))
    return parsed_df.withColumnRenamed("date_text", "obs_date")


def extraction_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file, page and line that the extractors skip or flag, with the reason."""
    extractions, _ = ingest.extract_all(spark, data_dir)
    return ingest.union_issues(extractions)


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed table from the raw records and return it."""
    processed_table = Table(spark, work_folder(spark, "processed"))
    clean.clean(spark, table_path(data_dir, "raw_records"), processed_table.path)
    return _read_or_empty(processed_table, clean.PROCESSED_TABLE)


def refresh_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean the fetched files and pages, and return the daily sell signals."""
    return refresh.refresh(
        spark, data_dir, work_folder(spark, "refresh"), run_id="initial"
    )


def refresh_from_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the landed messages as record files and return a monthly summary.

    Each product-month has its stability metrics, counts of new and harvest-optimal records, and
    mean weather and exchange rate.
    """
    work_dir = work_folder(spark, "top_up")
    records_dir, raw_path, processed_path = (
        f"{work_dir}/{name}" for name in ("files", "raw", "processed")
    )
    existing_df = load(spark, data_dir, "raw_records")
    Table(spark, raw_path).append(existing_df, "earlier")
    messages = load(spark, data_dir, "landed_records").select("message_id", "payload")
    deduplicated_df = messages.repartition(
        get_shuffle_partitions(spark), "message_id"
    ).distinct()
    deduplicated_df.select(
        F.regexp_replace(F.concat_ws("", "payload"), "[\r\n]", " ")
    ).write.text(records_dir)
    tables = top_up(
        spark, records_dir, raw_path, processed_path, f"{work_dir}/dashboard"
    )

    is_new = F.coalesce(
        F.col("obs_id") > existing_df.agg(F.max("record_id")).scalar(), F.lit(True)
    )
    records = dated(read_prices(spark, processed_path)).withColumn("is_new", is_new)
    monthly_df = records.groupBy(*PRODUCT_MONTH_KEYS).agg(
        F.count_if("is_new").alias("n_new"),
        *(F.avg(name).alias(name) for name in CONDITION_COLUMNS),
    )
    month_keys = F.year("obs_date").alias("year_num"), F.month("obs_date").alias(
        "month_num"
    )
    harvest_groups = tables["harvest_window"].groupBy("product", *month_keys)
    optimal_counts = harvest_groups.agg(
        F.count_if(F.col("status") == OPTIMAL).alias("n_optimal")
    )
    summary_df = (
        tables["monthly_stability"]
        .join(monthly_df, PRODUCT_MONTH_KEYS)
        .join(optimal_counts, PRODUCT_MONTH_KEYS)
    )
    metric_columns = ["n", "n_new", "n_optimal", "price_mean", "cv_pct", "gap", "zone"]
    return summary_df.select(*PRODUCT_MONTH_KEYS, *metric_columns, *CONDITION_COLUMNS)


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six panels' formatted rows for the main crops, with the ranking as of March 2025."""
    work_dir = work_folder(spark, "view")
    return view_dashboard(
        spark, _archive_path(data_dir), work_dir, MAIN_CROPS, Period(2025, 3)
    ).lines


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard tables and count their rows and products per decision."""
    tables = dashboard.refresh_dashboard(
        spark, _archive_path(data_dir), work_folder(spark, "dashboard")
    )
    grouped = dashboard.count_decisions(tables).groupBy("table_name", "decision")
    return grouped.agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_products")
    )


def export_filtered_indicators(
    spark: SparkSession, data_dir: str, selection: Selection = MAIN_CROPS
) -> DataFrame:
    """Export the filtered indicators as CSV and return decision counts for the exported rows."""
    work_dir = work_folder(spark, "export")
    exported_tables = dashboard.export_indicators(
        spark, _archive_path(data_dir), work_dir, selection
    )
    return dashboard.count_decisions(exported_tables)


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploratory analysis and return one summary row per product."""
    return explore.explore(
        spark, _archive_path(data_dir), work_folder(spark, "exploration")
    )


def ols_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prediction job and return each model's fit metrics and test errors."""
    return predict.predict(
        spark, _archive_path(data_dir), work_folder(spark, "prediction")
    )


def final_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full report and return its conclusions on how weather relates to prices."""
    return report.report(spark, _archive_path(data_dir), work_folder(spark, "report"))
