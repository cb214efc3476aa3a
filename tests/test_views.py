"""Tests for filtered dashboard views and incremental record file loads, using synthetic data."""

import json

import pytest
from pyspark.sql.types import StructType

from marketlens.cleaning.sql import PROCESSED_PRICES
from marketlens.indicators import queries as indicators
from marketlens.indicators import sql
from marketlens.plans import queries
from marketlens.plans.dashboard import SORT_KEYS, export_indicators
from marketlens.plans.top_up import load_record_files
from marketlens.plans.view import view_dashboard
from marketlens.schemas import RECORD_SCHEMA
from marketlens.selection import Period, Selection
from marketlens.sources.tables import Table, table_path
from marketlens.vocabulary import MONTH_NAMES, WEATHER
from tests.plain import models as plain
from tests.plain.extractors import message_record
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    group_rows,
    make_input_df,
    read_rows,
    collect_dicts,
    run_sql,
    stop_at_commit,
    collect_sorted_tuples,
    write_tables,
)

MONEY, PERCENT = "${:,.0f}", "{:.1f}%"
BOARD_FORMATS = {
    "attractiveness": {
        "product": "{}",
        "score": "{:.1f}",
        "light": "{}",
        "return_price": MONEY,
    }
    | {
        "best_channel": "{}",
        "mean_cv_pct": PERCENT,
        "r2_test": "{:.3f}",
        "advice": "{}",
    },
    "channel_quality_gap": {"product": "{}", "quality": "{}", "street_price": MONEY}
    | {"super_price": MONEY, "gap": MONEY, "n_total": "{}"},
    "weekly_amplitude": dict.fromkeys(
        ["product", "iso_week", "month", "year_num"], "{}"
    )
    | {"amplitude": MONEY, "advice": "{}"},
    "monthly_stability": dict.fromkeys(["product", "year_num", "month", "n"], "{}")
    | {"cv_pct": PERCENT, "street_price": MONEY, "super_price": MONEY, "gap": MONEY}
    | {"gap_pct": PERCENT, "zone": "{}"},
    "sell_signal": {"product": "{}", "obs_date": "{}", "day_price": MONEY}
    | {"reference_price": MONEY, "status": "{}"},
    "harvest_window": dict.fromkeys(["product", "quality", "obs_date"], "{}")
    | {"temperature": "{:.1f}°C", "humidity": "{:.0f}%"}
    | dict.fromkeys(["temperature_ok", "humidity_ok", "status"], "{}"),
}


def format_value(value, layout):
    if value is None or isinstance(value, bool):
        return {None: "—", True: "Si", False: "No"}[value]
    return layout.format(value + 0.0 if isinstance(value, float) else value).replace(
        "$-0", "$0"
    )


def main_crop_rows(name, data_dir):
    def is_selected(row):
        if name == "channel_quality_gap":
            return row["quality"] == "Primera"
        day = row.get("obs_date")
        return (
            (day.year, day.month) if day else (row["year_num"], row["month_num"])
        ) == (2025, 3)

    if name == "attractiveness":
        return list(
            plain.with_rank_and_advice(
                plain.attractiveness(plain.load_observations(data_dir), 2025, 3)
            )
        )
    rows = filter(is_selected, run_sql(getattr(sql, name.upper()), data_dir))
    rows = [row for row in rows if row["product"] in queries.MAIN_CROPS.products]
    return sorted(rows, key=lambda row: [row[key] for key in SORT_KEYS[name]])


def test_dashboard_tables_are_filtered_sorted_formatted_and_exported(
    spark, any_dir, tmp_path
):
    prices_path = table_path(any_dir, "market_prices")
    view = view_dashboard(
        spark, prices_path, tmp_path, queries.MAIN_CROPS, Period(2025, 3), 2
    )
    lines_by_table = group_rows(
        collect_dicts(view.lines.orderBy("line_no")), "table_name"
    )
    for name, formats in BOARD_FORMATS.items():
        rows = [
            row | {"month": MONTH_NAMES[2].title()}
            for row in main_crop_rows(name, any_dir)
        ]
        cells = [
            [format_value(row[column], formats[column]) for column in formats]
            for row in rows
        ]
        assert [
            (line["line_no"], line["cells"]) for line in lines_by_table[name]
        ] == list(enumerate(cells))
        assert view.previews[name] == cells[:2]
        keys = SORT_KEYS.get(name, ["product"])
        exported = [
            [row[key] for key in keys] for row in read_csv_rows(tmp_path / name)
        ]
        assert exported == [[str(row[key]) for key in keys] for row in rows]


def test_exported_indicators_are_sorted_by_key(spark, odd_dir, tmp_path):
    export_indicators(spark, table_path(odd_dir, "market_prices"), tmp_path)
    ids = [int(row["obs_id"]) for row in read_csv_rows(tmp_path / "harvest_window")]
    signal_keys = [
        (row["product"], row["obs_date"])
        for row in read_csv_rows(tmp_path / "sell_signal")
    ]
    assert ids == sorted(ids) != [] and signal_keys == sorted(signal_keys) != []


@pytest.mark.parametrize(
    "board, number",
    [
        (indicators.amplitude_board, "bar_no"),
        (indicators.stability_board, "point_no"),
        (indicators.sell_signal_board, "point_no"),
        (indicators.harvest_board, "point_id"),
        (indicators.channel_quality_chart, "series_no"),
    ],
)
def test_points_are_numbered_after_filtering(spark, odd_dir, board, number):
    selection = Selection(
        products=["Papa"], year=2025, months=[2, 3], qualities=["Segunda"]
    )
    points = collect_sorted_tuples(board(spark, odd_dir, selection), "product", number)
    assert points == [("Papa", i) for i in range(len(points))] != []


def test_incremental_refresh_matches_full_recompute(spark, tiny_dir, tmp_path):
    existing_rows = read_rows(tiny_dir, "raw_records")
    schema = StructType.fromDDL(RECORD_SCHEMA)
    payloads = {
        row["message_id"]: row["payload"]
        for row in read_rows(tiny_dir, "landed_records")
    }
    new_rows = filter(
        None, (message_record(payload, schema) for payload in payloads.values())
    )
    first_new_id = max(row["record_id"] for row in existing_rows) + 1
    raw_rows = existing_rows + [
        row | {"record_id": i} for i, row in enumerate(new_rows, first_new_id)
    ]
    processed = run_sql(PROCESSED_PRICES, write_tables(tmp_path, raw_records=raw_rows))
    write_tables(
        tmp_path,
        market_prices=[row | {"obs_id": row["record_id"]} for row in processed],
    )
    condition_cols = (*WEATHER, "fx_rate")
    monthly_sql = f"""
        SELECT product, year_num, month_num, n, n_new, n_optimal, price_mean, cv_pct, gap, zone,
               {", ".join(condition_cols)}
        FROM ({sql.MONTHLY_STABILITY}) JOIN (
            SELECT p.product, year(p.obs_date) AS year_num, month(p.obs_date) AS month_num,
                   count(*) FILTER (obs_id >= {first_new_id}) AS n_new,
                   count(*) FILTER (status = 'Óptimo') AS n_optimal,
                   {", ".join(f"avg(p.{name}) AS {name}" for name in condition_cols)}
            FROM market_prices p JOIN ({sql.HARVEST_WINDOW}) USING (obs_id) GROUP BY ALL
        ) USING (product, year_num, month_num)
    """
    expected = run_sql(monthly_sql, tmp_path)
    assert any(0 < month["n_new"] < month["n"] for month in expected)
    assert_same_rows(queries.refresh_from_record_files(spark, tiny_dir), expected)


def test_record_files_are_loaded_exactly_once_across_failures_and_reruns(
    spark, tmp_path
):
    input_dir = tmp_path / "files"
    raw_table = Table(spark, tmp_path / "raw")
    raw_table.append(
        make_input_df(spark, "raw_records", [{"record_id": 7, "price_oil": 1.5}]),
        "earlier",
    )
    input_dir.mkdir()
    record = json.dumps({"extractor": "fx", "price": 5})
    (input_dir / "a.jsonl").write_text(f"{record}\n{record}\n\n{record[:-1]}\n")
    (input_dir / "b.jsonl").write_text("[]\n")
    with stop_at_commit(2):
        load_record_files(spark, input_dir, raw_table.path)
    load_record_files(spark, input_dir, raw_table.path)
    (input_dir / "c.jsonl").write_text(record)
    for _ in range(2):
        load_record_files(spark, input_dir, raw_table.path)
    assert collect_sorted_tuples(raw_table.read(), "price_oil", "price") == [
        (None, 5.0)
    ] * 3 + [(1.5, None)]
    assert (
        raw_table.read().select("record_id").distinct().count(),
        raw_table.version(),
    ) == (4, 3)
    assert collect_sorted_tuples(
        Table(spark, tmp_path / "raw/quarantine").read(), "payload", "reason"
    ) == [
        ("", "empty payload"),
        ("[]", "not one complete JSON object"),
        (record[:-1], "not one complete JSON object"),
    ]
