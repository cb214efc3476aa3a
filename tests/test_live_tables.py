"""Test that live table results are independent of arrival order, batching and restarts."""

import json
import random
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.types import StructType

from marketlens.indicators.sql import SELL_SIGNAL
from marketlens.schemas import RECORD_SCHEMA, TABLE_SCHEMAS
from marketlens.sources import tables
from marketlens.sources.tables import table_path
from marketlens.streaming import market, records, sql
from marketlens.streaming.landing import LandedRecords
from marketlens.streaming.queries import stream_landed_records
from marketlens.streaming.replay import split_by_id_range, replay
from marketlens.streaming.stations import StationDays
from tests.plain.extractors import message_record
from tests.support import (
    assert_same_rows,
    group_rows,
    make_input_df,
    read_rows,
    run_sql,
    stop_at_commit,
    collect_sorted_tuples,
)

STATION_DAYS = f"SELECT * EXCLUDE (district) FROM ({sql.CORRECTED_STATION_DAYS})"
LIVE_TABLES = {
    market.SellSignals: ("market_prices", SELL_SIGNAL),
    market.WeeklyAmplitudes: ("market_prices", sql.WEEKLY_ADVICE),
    market.HarvestStatuses: ("market_prices", sql.LATEST_HARVEST_STATUS),
    market.MonthlyStatistics: ("market_prices", sql.MONTHLY_STATISTICS),
    records.LatestPrices: ("raw_records", sql.LATEST_PRICES),
    records.PriceChanges: ("raw_records", sql.LATEST_PRICE_CHANGE),
    records.PricesWithWeather: ("raw_records", sql.PRICES_WITH_WEATHER),
    StationDays: ("station_hours", STATION_DAYS),
}


@pytest.mark.parametrize("kind", LIVE_TABLES, ids=lambda kind: kind.__name__)
def test_handles_out_of_order_empty_and_duplicate_batches(
    spark, odd_dir, tmp_path, kind
):
    source, statement = LIVE_TABLES[kind]
    rows = read_rows(odd_dir, source)
    live_table = kind(spark, tmp_path)
    random.Random(5).shuffle(rows)
    batches = {"most": rows[:-9], "none": [], "late": rows[-9:]}
    for batch_id in ("most", "none", "most", "late"):
        live_table.apply(make_input_df(spark, source, batches[batch_id]), batch_id)
    assert_same_rows(live_table.read(), run_sql(statement, odd_dir))


@pytest.mark.parametrize(
    "kind, commit", [(market.SellSignals, 2), (records.PricesWithWeather, 3)]
)
@pytest.mark.parametrize("after", [False, True])
def test_stream_resumes_after_failure(spark, odd_dir, tmp_path, kind, commit, after):
    source, statement = LIVE_TABLES[kind]
    stream_df = replay(spark, table_path(odd_dir, source), TABLE_SCHEMAS[source])
    with stop_at_commit(commit, after):
        kind(spark, tmp_path).follow(stream_df).awaitTermination()
    live_table = kind(spark, tmp_path)
    live_table.follow(stream_df).awaitTermination()
    assert live_table.table.has_batch("stream-2")
    assert_same_rows(live_table.read(), run_sql(statement, odd_dir))


def test_late_arriving_weather_and_fx_update_stored_prices(spark, tmp_path):
    live_table = records.PricesWithWeather(spark, tmp_path)
    base_row = {"date_text": "4.3.2025"}
    updates = [
        ({"product": "Uva", "district": "Sur"}, (None, None)),
        ({"uv": 4.0, "district": " Sur"}, (4.0, None)),
        ({"price_usd_clp": 950.0}, (4.0, 950.0)),
    ]
    for i, (record, expected) in enumerate(updates):
        live_table.apply(
            make_input_df(spark, "raw_records", [base_row | record | {"record_id": i}]),
            str(i),
        )
        assert collect_sorted_tuples(live_table.read(), "uv", "fx_rate") == [expected]


def test_streamed_message_summary(spark, data_dir):
    schema = StructType.fromDDL(RECORD_SCHEMA)
    messages = {
        row["message_id"]: row for row in read_rows(data_dir, "landed_records")
    }.values()
    parsed_rows = [
        {"day": row["landed_at"].date(), "extractor": None, "price": None}
        | (message_record(row["payload"], schema) or {})
        for row in messages
    ]
    expected = [
        {
            "landed_date": day,
            "extractor": extractor,
            "n_messages": len(group),
            "n_priced": sum(row["price"] is not None for row in group),
            "price_sum": sum(row["price"] or 0.0 for row in group),
        }
        for (day, extractor), group in group_rows(
            parsed_rows, "day", "extractor"
        ).items()
    ]
    assert_same_rows(stream_landed_records(spark, data_dir), expected)


def test_messages_are_written_exactly_once_across_restarts_and_redeliveries(
    spark, tmp_path
):
    def make_batch(*ids):
        # Synthetic payloads: truncated JSON for even IDs, valid JSON for odd IDs.
        payloads = ['{"extr', json.dumps({"extractor": "fx"})]
        base_row = {"landed_at": datetime(2025, 1, 1)}
        rows = [base_row | {"message_id": i, "payload": payloads[i % 2]} for i in ids]
        return make_input_df(spark, "landed_records", rows)

    landing = LandedRecords(spark, tmp_path)
    with stop_at_commit(2):
        landing.apply(make_batch(1, 1, 2, 3), "first")
    landing.apply(make_batch(1, 1, 2, 3), "first")
    landing.apply(make_batch(1, 2, 3), "again")
    landing.apply(make_batch(1, 2, 4, 5), "later")
    assert collect_sorted_tuples(landing.read(), "message_id") == [(1,), (3,), (5,)]
    assert landing.read().select("record_id").distinct().count() == 3
    assert collect_sorted_tuples(
        landing.quarantine.read(), "message_id", "payload", "reason"
    ) == [
        (message_id, '{"extr', "not one complete JSON object") for message_id in (2, 4)
    ]


def test_multi_file_table_is_streamed_in_place_and_compacted(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDED_PARTS", 3)
    source = str(tmp_path / "records")
    schema = TABLE_SCHEMAS["raw_records"]
    spark.read.parquet(table_path(odd_dir, "raw_records")).repartition(6).write.parquet(
        source
    )
    live_table = records.LatestPrices(spark, tmp_path / "live")
    query = live_table.follow(replay(spark, source, schema))
    query.awaitTermination()
    assert source in query.lastProgress["sources"][0]["description"]
    assert_same_rows(live_table.read(), run_sql(sql.LATEST_PRICES, odd_dir))
    assert (len(live_table.table.folders()), live_table.table.read().count()) == (
        1,
        live_table.read().count(),
    )


@pytest.mark.parametrize(
    "kind, n_written",
    [
        (market.SellSignals, 4),
        (market.WeeklyAmplitudes, 1),
        (market.HarvestStatuses, 1),
        (market.MonthlyStatistics, 1),
        (records.LatestPrices, 1),
        (records.PriceChanges, 1),
        (records.PricesWithWeather, 1),
    ],
)
def test_batch_writes_only_affected_keys(spark, tmp_path, kind, n_written):
    days = [date(2025, month, day) for month in (2, 3) for day in (3, 10, 17, 24)]
    rows = [
        {
            "obs_id": i,
            "record_id": i,
            "product": name,
            "district": district,
            "price": 100.0 + i,
        }
        | {
            "obs_date": day,
            "date_text": str(day),
            "temperature": 20.0,
            "humidity": 50.0,
        }
        for i, (name, day, district) in enumerate(product(["Uva", "Papa"], days, "ABC"))
    ]
    source = LIVE_TABLES[kind][0]
    live_table = kind(spark, tmp_path)
    live_table.apply(make_input_df(spark, source, rows[:-1]), "history")
    live_table.apply(make_input_df(spark, source, rows[-1:]), "one more")
    assert live_table.table.read(["one more"]).count() == n_written


@pytest.mark.parametrize(
    "ids", [[-(2**63), -1, 0, 2**63 - 1], [1, 2, 3], [1, 2, 3, 4], [*range(29), 10**15]]
)
def test_split_by_id_range_yields_three_balanced_batches_for_any_distribution(
    spark, ids
):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    batches = [
        [row.id for row in batch_df.collect()]
        for batch_df, _ in split_by_id_range(df, "id")
    ]
    assert sum(batches, []) == ids
    assert [len(batch) >= len(ids) // 3 for batch in batches] == [True] * 3
