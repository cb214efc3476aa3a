"""Tests for atomic, idempotent table writes and file round trips."""

import shutil

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from marketlens.schemas import RECORD_SCHEMA, InputError, align_to_schema
from marketlens.sources import tables
from marketlens.sources.files import read_lines, read_pages
from marketlens.sources.tables import Table, export_csv, preview, read_table
from tests.support import collect_sorted_tuples

JOB_FAILURE = (PySparkException, Py4JJavaError)


def failing(frame):
    return frame.filter("assert_true(id < 2) IS NULL")


def make_ones_df(spark, *range_args):
    return spark.range(*range_args).selectExpr("id", "1L AS n")


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = Table(spark, tmp_path).replace(spark.range(7, 9))
    with pytest.raises(JOB_FAILURE):
        table.replace(failing(spark.range(5)))
    assert collect_sorted_tuples(table.read(), "id") == [(7,), (8,)]
    assert collect_sorted_tuples(
        table.replace(table.read().filter("id = 8")).read(), "id"
    ) == [(8,)]


def test_append_is_idempotent_per_batch_label(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(JOB_FAILURE):
        table.append(failing(spark.range(5)), "monday")
    assert not table.exists()
    for label in ("monday", "monday", "tuesday"):
        table.append(spark.range(5), label)
    assert read_table(spark, tmp_path).count() == 10


def test_compaction_bounds_manifest_size_and_retains_batch_labels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDED_PARTS", 3)
    table = Table(spark, tmp_path)
    for i in range(11):
        table.append(spark.range(i, i + 1), f"batch {i}", compact=lambda df: df)
    folders_before = table.folders()
    with pytest.raises(JOB_FAILURE):
        table.append(spark.range(11, 12), "batch 11", compact=failing)

    reopened = Table(spark, tmp_path)
    assert (reopened.version(), reopened.folders(), len(folders_before)) == (
        11,
        folders_before,
        3,
    )
    assert collect_sorted_tuples(reopened.read(), "id") == [(i,) for i in range(11)]
    assert [reopened.has_batch(f"batch {i}") for i in range(12)] == [True] * 11 + [
        False
    ]
    assert "batch 0" not in max((tmp_path / "_commits").glob("*.json")).read_text()


def test_uncommitted_batch_label_is_treated_as_new(spark, tmp_path):
    Table(spark, tmp_path / "stopped").append(spark.range(1), "lost")
    shutil.copytree(tmp_path / "stopped/_batches", tmp_path / "table/_batches")
    table = Table(spark, tmp_path / "table")
    assert not table.has_batch("lost")
    assert not table.append(spark.range(1), "other").has_batch("lost")


def test_superseded_folders_are_listed_but_not_deleted(spark, tmp_path):
    table = Table(spark, tmp_path).replace(spark.range(2))
    previous_folder = table.folders()["all"]
    assert table.unused_folders() == []
    assert table.replace(spark.range(3)).unused_folders() == [previous_folder]
    assert spark.read.parquet(previous_folder).count() == 2


def test_concurrent_write_conflict_raises(spark, tmp_path, monkeypatch):
    def simulate_concurrent_write(df):
        Table(spark, tmp_path).append(make_ones_df(spark, 1), "other")
        return df

    monkeypatch.setattr(tables, "FOLDED_PARTS", 2)
    table = Table(spark, tmp_path).append(make_ones_df(spark, 1), "first")
    with pytest.raises(RuntimeError, match="another writer"):
        table.append(make_ones_df(spark, 4), "own", compact=simulate_concurrent_write)


def test_plain_parquet_rejects_in_place_append_but_can_be_imported(spark, tmp_path):
    make_ones_df(spark, 1).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(InputError, match="hide"):
        Table(spark, tmp_path / "plain").append(spark.range(1, 2), "new")
    table = Table(spark, tmp_path / "table").append(
        read_table(spark, tmp_path / "plain"), "old"
    )
    assert collect_sorted_tuples(
        table.append(spark.range(1, 2), "new").read(), "id", "n"
    ) == [(0, 1), (1, None)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(InputError):
        Table(spark, tmp_path).read()
    with pytest.raises(InputError, match="PATH_NOT_FOUND"):
        read_table(spark, tmp_path / "absent")


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    rows = [(None, 0.1), (" Limón ", None), ('a, "b"\\', -1e-9), ("dos\nlíneas", 1e22)]
    df = spark.createDataFrame(rows, "name string, price double")
    assert (
        collect_sorted_tuples(export_csv(df, tmp_path).read(), "name", "price") == rows
    )


def test_empty_export_writes_header_only(spark, tmp_path):
    export_csv(make_ones_df(spark, 5).filter("id < 0"), tmp_path)
    assert [file.read_text() for file in tmp_path.rglob("*.csv")] == ["id,n\n"]


def test_json_records_are_read_with_declared_schema(spark, tmp_path):
    (tmp_path / "records.json").write_text(
        '{"extractor": "fx", "price": 913, "other": 1}\n'
    )
    records_df = read_table(spark, tmp_path, RECORD_SCHEMA, "json")
    assert collect_sorted_tuples(records_df, "extractor", "price", "uv") == [
        ("fx", 913.0, None)
    ]
    assert "price: double" in preview(records_df) and "price=913.0" in preview(
        records_df
    )


def test_align_to_schema_adds_casts_and_drops_columns(spark):
    df = spark.createDataFrame([("-", 1), ("2.5", 1)], "variation string, other int")
    aligned_df = align_to_schema(df, "tax double, variation double")
    assert collect_sorted_tuples(aligned_df, *aligned_df.columns) == [
        (None, None),
        (None, 2.5),
    ]


def test_read_lines_preserves_order_across_partitions(spark, tmp_path, caplog):
    lines = ["", *(f"línea {i}" for i in range(999))]
    (tmp_path / "export.csv").write_text("\r\n".join(lines), encoding="utf-8")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = read_lines(session, [tmp_path / "export.csv", tmp_path / "absent.csv"])
    assert collect_sorted_tuples(lines_df, "line_no", "line_text") == list(
        enumerate(lines, 1)
    )
    assert "absent.csv" in caplog.text


def test_read_pages_derives_metadata_from_partition_directories(spark, tmp_path):
    partition_dir = tmp_path / "kind=uv" / "page_year=2025"
    partition_dir.mkdir(parents=True)
    (partition_dir / "page.html").write_text("<p>\n</p>")
    pages_df = read_pages(spark, [tmp_path])
    assert collect_sorted_tuples(pages_df, "kind", "page_year", "html") == [
        ("uv", 2025, "<p>\n</p>")
    ]
    with pytest.raises(InputError):
        read_pages(spark, [tmp_path / "absent"])
