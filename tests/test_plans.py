"""Test query plans for column pruning, predicate pushdown and unnecessary scans or shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from marketlens import observations
from marketlens.cleaning import queries as cleaning
from marketlens.exploration import queries as exploration
from marketlens.indicators import queries as indicators
from marketlens.models import queries as models
from marketlens.models import segments
from marketlens.operators.correlation import spearman
from marketlens.plans import clean
from marketlens.plans import queries as plans
from marketlens.session import BROADCAST_BYTES
from marketlens.sources.tables import read_table
from tests.support import LARGE_DATA_SETTINGS


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(query):
        query(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def columns_read(plan):
    return set(
        re.findall(r"(\w+):\w", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_sell_signal_reads_five_columns_once(plan_of):
    plan = plan_of(indicators.sell_signal)
    assert columns_read(plan) == {
        "product",
        "price",
        "obs_date",
        "obs_year",
        "day_of_year",
    }
    assert plan.count("ReadSchema") == 1
    assert "partial_sum" in plan


def test_sell_signal_board_pushes_down_month_filter(plan_of):
    pushed_filters = re.search(
        "PushedFilters: .*", plan_of(indicators.sell_signal_board)
    )[0]
    assert "GreaterThanOrEqual(obs_date,2025-03-01)" in pushed_filters
    assert "LessThanOrEqual(obs_date,2025-03-31)" in pushed_filters


def test_enrich_prices_reads_only_required_columns(plan_of, either_size):
    price_cols = {"price", "price_oil", "price_usd_clp"}
    required_cols = price_cols | {"record_id", "product", "district", "date_text"}
    assert columns_read(plan_of(cleaning.enrich_prices)) == required_cols


@pytest.mark.parametrize(
    "query",
    [
        cleaning.enrich_prices,
        indicators.harvest_window,
        indicators.sell_signal_per_observation,
        exploration.price_outliers,
        models.ols_predictions,
        models.pca_projection,
        models.segment_products,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search(r"\) Exchange|Python|Pandas", plan_of(query))


@pytest.mark.parametrize(
    "job, settings, most",
    [
        (plans.clean_prices, {}, 2),
        (plans.clean_prices, LARGE_DATA_SETTINGS, 2),
        (plans.dashboard_refresh, {}, 4),
        (plans.eda_report, {}, 1),
        (plans.final_report, {}, 3),
    ],
)
def test_jobs_stay_within_source_scan_limit(
    spark, odd_dir, monkeypatch, job, settings, most
):
    scan_count = spark.sparkContext.accumulator(0)

    @F.pandas_udf("boolean")
    def count_scan(values):
        scan_count.add(1)
        return values.isna() | True

    def read_with_scan_count(*args):
        return read_table(*args).where(count_scan("product"))

    for module in (observations, clean):
        monkeypatch.setattr(module, "read_table", read_with_scan_count)
    # The empty-input check stops at the first row, so don't count it as a scan.
    monkeypatch.setattr(type(spark.range(0)), "isEmpty", lambda _: False)
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    job(session, odd_dir).collect()
    assert 0 < scan_count.value <= most


def columns_read_for_prices(spark, data_dir, job, monkeypatch, capsys):
    """Return the columns scanned when selecting price from the DataFrame a job's steps share."""

    def explain_and_abort(df, *_):
        df.select("price").explain("formatted")
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(segments, "complete", explain_and_abort)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        job(spark, data_dir)
    return columns_read(capsys.readouterr().out)


def test_report_steps_prune_unused_columns(spark, odd_dir, monkeypatch, capsys):
    scanned_cols = columns_read_for_prices(
        spark, odd_dir, plans.final_report, monkeypatch, capsys
    )
    assert scanned_cols == {"price"}


def test_unused_ranks_do_not_force_salted_join(spark, capsys):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "44000")
    df = session.range(1_000).selectExpr("double(id) AS a", "-a AS b", "a * a AS c")
    actual_df = spearman(df, [("a", "c"), ("b", "c")])
    actual_df.explain()
    assert "_salt" not in capsys.readouterr().out
    assert {row.var_a: row.rho for row in actual_df.collect()} == pytest.approx(
        {"a": 1, "b": -1}
    )


def test_exploration_steps_prune_unused_columns(spark, odd_dir, monkeypatch, capsys):
    scanned_cols = columns_read_for_prices(
        spark, odd_dir, plans.eda_report, monkeypatch, capsys
    )
    assert scanned_cols == {"price"}
