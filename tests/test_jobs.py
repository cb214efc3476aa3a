"""End-to-end job tests covering output tables, input validation and restart behaviour."""

import shutil
import subprocess
import sys
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.cleaning.sql import ENRICHED_PRICES
from marketlens.cli import main
from marketlens.exploration import sql as exploration_sql
from marketlens.exploration.queries import master_table
from marketlens.indicators import sql as indicators_sql
from marketlens.operators.staging import stage
from marketlens.plans import queries
from marketlens.plans.clean import CleanReport, clean
from marketlens.plans.dashboard import DECISION_COLUMNS, refresh_dashboard
from marketlens.plans.explore import explore
from marketlens.plans.ingest import ingest
from marketlens.plans.predict import predict
from marketlens.plans.refresh import refresh
from marketlens.plans.report import report
from marketlens.schemas import InputError
from marketlens.sources import extraction
from marketlens.sources.tables import Table, load, table_path
from marketlens.vocabulary import WEATHER
from tests.plain import extractors
from tests.plain import models as plain
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    group_rows,
    read_rows,
    collect_dicts,
    run_sql,
    stop_at_commit,
    collect_sorted_tuples,
    write_tables,
)

INDICATORS = {
    "channel_quality_prices": indicators_sql.CHANNEL_QUALITY_PRICES,
    "channel_quality_gap": indicators_sql.CHANNEL_QUALITY_GAP,
    "weekly_amplitude": indicators_sql.WEEKLY_AMPLITUDE,
    "monthly_stability": indicators_sql.MONTHLY_STABILITY,
    "sell_signal": indicators_sql.SELL_SIGNAL,
    "harvest_window": indicators_sql.HARVEST_WINDOW,
}


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: collect_dicts(Table(spark, tmp_path / name).read())


@pytest.fixture
def odd_prices(odd_dir):
    return table_path(odd_dir, "market_prices")


@pytest.fixture(scope="module")
def extracted(tiny_dir):
    def parse_pages(parse, name):
        return (record for page in read_rows(tiny_dir, name) for record in parse(page))

    station_tables = (
        read_rows(tiny_dir, name) for name in ("station_pages", "stations")
    )
    sources = {
        "report": extractors.price_reports(read_rows(tiny_dir, "report_lines")),
        "fx": extractors.exchange_rates(read_rows(tiny_dir, "fx_lines")),
        "diesel": parse_pages(extractors.diesel, "diesel_pages"),
        "fertilizer": parse_pages(extractors.fertilizer_prices, "fertilizer_pages"),
        "station": extractors.station_weather(*station_tables),
        "climate": parse_pages(extractors.climate, "climate_pages"),
    }
    return [row | {"extractor": name} for name, rows in sources.items() for row in rows]


def test_ingest_stores_every_extracted_record(spark, tiny_dir, extracted):
    raw_df = queries.ingest_all_sources(spark, tiny_dir)
    assert_same_rows(
        raw_df, [{name: row.get(name) for name in raw_df.columns} for row in extracted]
    )


def test_ingest_retry_is_idempotent_and_new_runs_append(
    spark, tiny_dir, tmp_path, stored, extracted
):
    with stop_at_commit(1):
        ingest(spark, tiny_dir, tmp_path / "raw", "monday")
    counts = ingest(spark, tiny_dir, tmp_path / "raw", "monday").records
    assert counts == Counter(row["extractor"] for row in extracted)
    assert ingest(spark, tiny_dir, tmp_path / "raw", "monday").total == 0
    assert len(stored("raw")) == len(extracted)
    ingest(spark, tiny_dir, tmp_path / "raw", "tuesday")
    assert len({row["record_id"] for row in stored("raw")}) == 2 * len(extracted)
    assert all(row["captured_text"] for row in stored("raw"))


def test_ingest_skips_failed_sources(spark, tiny_dir, tmp_path, stored):
    source_dir = Path(write_tables(tmp_path / "sources", fertilizer_pages=[]))
    shutil.copy(table_path(tiny_dir, "fx_lines"), source_dir)
    # Simulate a corrupt source file.
    (source_dir / "diesel_pages.parquet").write_text("not a parquet file")
    result = ingest(
        spark, str(source_dir), tmp_path / "raw", "run", tmp_path / "issues"
    )
    assert set(result.errors) == {"report", "diesel", "station", "climate"}
    assert len(stored("raw")) == result.total == result.records["fx"] > 0
    assert len(stored("issues")) == result.issues["fx"] > 0
    assert result.preview.count("extractor='fx'") == 5


def test_ingest_retry_appends_only_missing_sources(
    spark, tiny_dir, tmp_path, stored, extracted
):
    source_dir = write_tables(tmp_path / "sources")
    ingest_args = spark, source_dir, tmp_path / "raw", "run", tmp_path / "issues"
    with pytest.raises(InputError, match="no source"):
        ingest(*ingest_args)
    shutil.copy(table_path(tiny_dir, "fx_lines"), source_dir)
    first = ingest(*ingest_args)
    shutil.copy(table_path(tiny_dir, "report_lines"), source_dir)
    second = ingest(*ingest_args)
    expected = Counter(
        row["extractor"] for row in extracted if row["extractor"] in ("fx", "report")
    )
    assert Counter(row["extractor"] for row in stored("raw")) == expected
    assert (
        Counter(row["extractor"] for row in stored("issues"))
        == first.issues | second.issues
    )


def test_ingest_fails_on_staging_write_error(spark, tiny_dir, tmp_path, monkeypatch):
    def fail_report_staging(df, **totals):
        disk_full = F.raise_error("No space left on device").isNull()
        return stage(df.filter(disk_full) if "channel" in df.columns else df, **totals)

    monkeypatch.setattr(extraction, "stage", fail_report_staging)
    with pytest.raises(Exception, match="No space left"):
        ingest(spark, tiny_dir, tmp_path, "run")
    assert not Table(spark, tmp_path).exists()


def test_cancelled_ingest_raises_instead_of_skipping_sources(spark, tiny_dir, tmp_path):
    def run_in_cancelled_job_group():
        spark.sparkContext.setJobGroup("cancelled", "stopped for the test")
        spark.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs("cancelled")
        ingest(spark, tiny_dir, tmp_path, "run")

    with ThreadPoolExecutor() as pool, pytest.raises(Exception, match="cancelled"):
        pool.submit(run_in_cancelled_job_group).result()


def test_extraction_issues_include_every_failed_request(spark, data_dir):
    expected = [
        (source, f"page {page['page_id']}" + suffix.format(**page))
        for source, suffix in (("climate", ""), ("station", " of {quarter_label}"))
        for page in read_rows(data_dir, f"{source}_pages")
        if page["http_status"] != 200
    ]
    failed_df = queries.extraction_issues(spark, data_dir).filter(
        "issue = 'request failed'"
    )
    assert (
        collect_sorted_tuples(failed_df, "extractor", "issue_at")
        == sorted(expected)
        != []
    )


def test_empty_sources_write_nothing(spark, empty_dir, tmp_path):
    assert ingest(spark, empty_dir, tmp_path / "raw", "run").total == 0
    assert not (tmp_path / "raw").exists()
    assert queries.refresh_from_sources(spark, empty_dir).isEmpty()


def test_clean_overwrites_table_unless_interrupted_or_empty(
    spark, odd_dir, empty_dir, tmp_path
):
    target = Table(spark, tmp_path / "processed")
    source = str(tmp_path / "new_layout")
    raw_df = load(spark, odd_dir, "raw_records")
    raw_df.drop(
        "price_oil", "price_usd_clp", "opening_text", "variation_pct"
    ).write.parquet(source)
    target.replace(spark.range(3))
    with stop_at_commit(1):
        clean(spark, source, target.path)
    assert (
        clean(spark, table_path(empty_dir, "raw_records"), target.path) == CleanReport()
    )
    assert target.read().count() == 3
    counts = clean(spark, source, target.path)
    assert (counts.n_raw, counts.n_rate) == (
        raw_df.count(),
        raw_df.filter("product = 'usd_clp'").count(),
    )
    assert counts.n_written == counts.n_product == target.read().count()
    assert counts.n_product == raw_df.filter("product <> 'usd_clp'").count()
    assert counts.n_repaired_years == raw_df.filter("year_num < 100").count() > 0


def test_refresh_returns_same_signals_after_restart(
    spark, tiny_dir, tmp_path, extracted
):
    records = [
        row | {"record_id": i, "date_text": str(row.get("obs_date"))}
        for i, row in enumerate(extracted)
    ]
    means = ", ".join(f"avg({name}) AS {name}" for name in (*WEATHER, "fx_rate"))
    signals_sql = f"""
        SELECT product, obs_date, count(*) AS n, avg(price) AS day_price, reference_price,
               if(avg(price) >= reference_price, 'Sobre', 'Bajo') || ' precio referencial'
                   AS status, {means}
        FROM (SELECT *,
                     avg(price) OVER (PARTITION BY product, last_day(obs_date)) AS reference_price
              FROM ({ENRICHED_PRICES}) WHERE product <> 'petroleo')
        GROUP BY product, obs_date, reference_price
    """
    expected = run_sql(
        signals_sql, write_tables(tmp_path / "expected", raw_records=records)
    )
    with stop_at_commit(2):
        refresh(spark, tiny_dir, tmp_path, "run")
    assert_same_rows(refresh(spark, tiny_dir, tmp_path, "run"), expected)


def rows_with_decisions(tables):
    for name, rows in tables.items():
        for row in rows:
            yield row | {
                "table_name": name,
                "decision": row.get(DECISION_COLUMNS.get(name), "all"),
            }


def test_dashboard_summary(spark, any_dir):
    tables = {
        name: run_sql(statement, any_dir) for name, statement in INDICATORS.items()
    }
    tables["attractiveness"] = plain.attractiveness(plain.load_observations(any_dir))
    expected = [
        {"table_name": name, "decision": decision}
        | {"n_rows": len(group), "n_products": len(group_rows(group, "product"))}
        for (name, decision), group in group_rows(
            rows_with_decisions(tables), "table_name", "decision"
        ).items()
    ]
    assert_same_rows(queries.dashboard_refresh(spark, any_dir), expected)


def test_dashboard_restart_overwrites_every_table(
    spark, odd_dir, odd_prices, tmp_path, stored
):
    with stop_at_commit(4):
        refresh_dashboard(spark, odd_prices, tmp_path)
    refresh_dashboard(spark, odd_prices, tmp_path)
    for name, statement in (
        INDICATORS | {"load_summary": indicators_sql.DISCARD_LEDGER}
    ).items():
        assert_same_rows(stored(name), run_sql(statement, odd_dir))


def test_export_filters_after_computing_indicators(spark, data_dir):
    def matches_filter(row):
        if row["table_name"].startswith("channel"):
            return row["quality"] == "Primera" and row.get("channel") in (
                None,
                "Supermercado",
            )
        day = row.get("obs_date")
        return (
            (day.year, day.month) if day else (row["year_num"], row["month_num"])
        ) == (2025, 3)

    rows = rows_with_decisions(
        {name: run_sql(statement, data_dir) for name, statement in INDICATORS.items()}
    )
    rows = [
        row
        for row in rows
        if row["product"] in queries.MAIN_CROPS.products and matches_filter(row)
    ]
    keys = ["table_name", "product", "decision"]
    expected = [
        dict(zip(keys, key), n_rows=len(group))
        for key, group in group_rows(rows, *keys).items()
    ]
    assert_same_rows(queries.export_filtered_indicators(spark, data_dir), expected)


@pytest.mark.parametrize("job", [refresh_dashboard, explore, predict, report])
def test_jobs_reject_empty_input(spark, empty_dir, tmp_path, job):
    with pytest.raises(InputError, match="empty"):
        job(spark, table_path(empty_dir, "market_prices"), tmp_path)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("missing", [["obs_date"], ["quality"], WEATHER])
@pytest.mark.parametrize("job", [refresh_dashboard, report])
def test_jobs_reject_missing_columns(spark, odd_prices, tmp_path, job, missing):
    spark.read.parquet(odd_prices).drop(*missing).write.parquet(
        str(tmp_path / "prices")
    )
    with pytest.raises(InputError, match=missing[0]):
        job(spark, tmp_path / "prices", tmp_path / "output")


def test_predict_applies_product_filter(spark, odd_prices, tmp_path, stored):
    fits_df = predict(spark, odd_prices, tmp_path, ["Palta", "Kiwi"])
    assert collect_sorted_tuples(fits_df, "product", "n_train", "n_test") == [
        ("Palta", 48, 12)
    ]
    assert stored("thin_products") == [{"product": "Kiwi", "n_complete": 16}]
    assert (len(stored("coefficients")), len(stored("predictions"))) == (5, 12)


def test_exploration_summary_matches_output_tables(spark, any_dir, tmp_path, stored):
    summary_rows = collect_dicts(
        explore(spark, table_path(any_dir, "market_prices"), tmp_path)
    )
    pruning = group_rows(run_sql(exploration_sql.COLLINEAR_PRUNING, any_dir), "feature")
    features = [name for name in WEATHER if pruning[name][0]["kept"]]
    rows = plain.load_observations(any_dir, "priced")
    plain.assert_good_segments(
        plain.complete_rows_by_product(rows, 15, features), stored("segments"), features
    )
    assert len(stored("correlations")) == (len(features) + 1) ** 2
    assert_same_rows(
        stored("box_summary"), run_sql(exploration_sql.BOX_SUMMARY, any_dir)
    )
    assert_same_rows(
        stored("price_histogram"), run_sql(exploration_sql.PRICE_HISTOGRAM, any_dir)
    )

    profiles = group_rows(run_sql(exploration_sql.PRICE_PROFILE, any_dir), "product")
    profile_cols = ("product", "n", "price_median", "n_outliers")
    complete_rows = plain.complete_rows_by_product(rows, 0, features)
    clusters = group_rows(stored("segments"), "product")

    def build_expected_row(product):
        group = complete_rows.get(product, [])
        fit = dict.fromkeys(["k", "silhouette", "explained_pct"])
        if product in clusters:
            eigenvalues = (
                np.linalg.svd(plain.standard_scores(group, features), compute_uv=False)
                ** 2
            )
            fit["k"] = len(group_rows(clusters[product], "cluster_no"))
            fit["silhouette"] = clusters[product][0]["silhouette"]
            fit["explained_pct"] = 100 * eigenvalues[:2].sum() / eigenvalues.sum()
            assert fit["k"] <= 5
        profile = {name: profiles[product][0][name] for name in profile_cols}
        return profile | {"features": features, "n_segmented": len(group)} | fit

    assert_same_rows(summary_rows, map(build_expected_row, group_rows(rows, "product")))


def test_master_table(spark, odd_dir):
    rows = plain.load_observations(odd_dir)
    rho = group_rows(
        run_sql(exploration_sql.SPEARMAN_BY_PRODUCT, odd_dir), "product", "feature"
    )
    prices = {
        k: plain.to_matrix(group, ["price"])[:, 0]
        for k, group in group_rows(rows, "product").items()
    }

    def build_expected_row(rank_no, product):
        values = prices[product]
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        is_outlier = np.abs(values - (q1 + q3) / 2) > 2 * (q3 - q1)
        correlations = {
            f"rho_{x}": rho[product, x][0]["rho"] for x in ("temperature", "rainfall")
        }
        has_cv = len(values) > 1 and values.mean()
        return {
            **{"product": product, "rank_no": rank_no, "n": len(values)},
            **{"price_mean": round(values.mean()), "price_median": round(median)},
            "cv_pct": (
                round(100 * values.std(ddof=1) / values.mean(), 1) if has_cv else None
            ),
            "outlier_pct": round(100 * is_outlier.mean(), 1),
            **{name: value and round(value, 2) for name, value in correlations.items()},
            "weight": round(values.sum()),
        }

    ranked = sorted(
        prices, key=lambda product: (-round(prices[product].mean()), product)
    )
    master_df = master_table(spark, odd_dir)
    assert_same_rows(
        master_df.drop("k", "silhouette"),
        [build_expected_row(*pair) for pair in enumerate(ranked, 1)],
    )
    fits = {
        product: fit
        for product, *fit in collect_sorted_tuples(
            master_df, "product", "k", "silhouette"
        )
    }
    assert (fits["Kiwi"], fits["Pera"], fits["papa"]) == (
        [3, 1.0],
        [None, None],
        [None, None],
    )


def test_report_summary_matches_output_tables(
    spark, odd_dir, odd_prices, tmp_path, stored
):
    summary_df = report(spark, odd_prices, tmp_path)
    rows = plain.load_observations(odd_dir)
    r2_tests = [round(fit.r2_test, 4) for fit in plain.fit_by_product(rows).values()]
    plain.assert_good_segments(
        plain.complete_rows_by_product(rows, 15), stored("segment_products")
    )
    silhouettes = {
        row["product"]: row["silhouette"] for row in stored("segment_products")
    }
    assert {
        row["product"]: row["silhouette"] for row in stored("climate_reading")
    } == silhouettes
    expected = {
        "n_rows": len(rows),
        "n_products": len(stored("master_table")),
        "n_models": len(r2_tests),
        "mean_r2_test": fmean(r2_tests),
        "weather_insufficient": fmean(r2_tests) < 0.15,
        "n_segmented": len(silhouettes),
        "mean_silhouette": fmean(silhouettes.values()),
        "weather_segments": fmean(silhouettes.values()) >= 0.5,
    }
    assert_same_rows(summary_df, [expected], 1e-7)
    csv_rows = read_csv_rows(tmp_path / "attractiveness")
    scores = [row["score"] for row in plain.attractiveness(rows)]
    assert [float(row["score"]) for row in csv_rows] == sorted(scores, reverse=True)


def test_cli_runs_end_to_end_from_csv_to_recommendations(spark, tmp_path, capsys):
    header = "Fecha inicio;Producto;Sector;Variedad;Calidad;Tipo punto monitoreo;Precio promedio"
    body = [
        f"{day}-03-2025;Uva;Sur;Roja;Primera;Feria libre;1.{day}00"
        for day in range(1, 6)
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join(["Sondeo", "", "", "", header, *body])
    )
    for command in (
        "add-files {0}/sources report_lines {0}/export.csv",
        "add-files {0}/sources report_lines {0}/export.csv",
        "ingest {0}/sources {0}/raw --run-id first",
        "clean {0}/raw {0}/processed",
        "rank {0}/processed {0}/ranking --year 2025",
        "export {0}/processed {0}/export --products Uva --months 3",
        "view {0}/processed {0}/view --year 2025 --ranking-month 3 --lines 1",
        "show {0}/export/channel_quality_prices --order-by product",
    ):
        main(command.format(tmp_path).split())
    stdout = capsys.readouterr().out
    assert "Uva: precio PM $1,300 en Feria libre, volatilidad baja (CV 12.2%)" in stdout
    assert "|5  |1300.0" in stdout


def test_cli_runs_query_by_name(odd_dir, tmp_path, stored):
    main(
        [
            "query",
            "indicators.sell_signal",
            odd_dir,
            "--output",
            str(tmp_path / "signals"),
        ]
    )
    assert_same_rows(stored("signals"), run_sql(indicators_sql.SELL_SIGNAL, odd_dir))
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "sell_signal", odd_dir])


def test_cli_streams_directory_and_shows_latest_rows(tmp_path, capsys):
    base_row = {"product": "Uva", "obs_date": date(2025, 3, 1)}
    for i, price in enumerate([100.0, 300.0]):
        write_tables(
            tmp_path / "landing" / str(i), market_prices=[base_row | {"price": price}]
        )
        main(f"follow sell-signals {tmp_path}/landing/* {tmp_path}/live".split())
    main(f"show {tmp_path}/live --live sell-signals".split())
    stdout = capsys.readouterr().out
    assert stdout.count("|Uva") == 1 and "|2  |200.0" in stdout


def test_report_runs_without_package_on_executors(odd_prices, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parents[1])!r})
from marketlens.cli import main
main(["report", {odd_prices!r}, "output"])
"""
    command = [sys.executable, "-c", script]
    result = subprocess.run(command, cwd=tmp_path, capture_output=True, timeout=900)
    assert result.returncode == 0, result.stderr.decode()[-3000:]
    assert b"weather_segments" in result.stdout
