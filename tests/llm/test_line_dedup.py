"""Test line deduplication against DuckDB SQL and an in-memory reference implementation."""

import random
from collections import defaultdict

import duckdb
import pytest

from marketlens.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from marketlens.llm.queries import deduplicated_lines
from marketlens.llm.sql import DEDUPLICATED_LINES
from tests.llm.support import (
    ascii_lower,
    to_sorted_tuples,
    corpus,
    edge_case_texts,
    with_conflicting_columns,
)

NOTICE = "All rights reserved by nobody."


def reference_dedup(docs):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < 3
            or doc_id == max(doc_ids - {None})
        )

    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(kept_lines), len(lines) - len(kept_lines)


def run_dedup(docs_df):
    deduplicated_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df), "n_dropped")
    return deduplicated_df.select("doc_id", "text", "n_dropped")


def test_matches_duckdb_on_sample_data(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.execute(DEDUPLICATED_LINES).fetchall()
    assert to_sorted_tuples(deduplicated_lines(spark, data_dir)) == to_sorted_tuples(
        expected
    )


def test_matches_reference_on_edge_cases_and_thresholds(spark):
    boundary_text = "\n".join(["é" * 19, "é" * 20, f"\xa0{NOTICE}"])
    docs = [
        *edge_case_texts(),
        (None, NOTICE),
        (20, f"\x0b {NOTICE.upper()}\r\n{boundary_text}\n"),
        (
            21,
            f"{boundary_text}\nIn only two documents, however often\nIn only two documents, however often",
        ),
        (22, f"{NOTICE}\nIn only two documents, however often\n{NOTICE}\n{'É' * 20}"),
        (23, boundary_text),
    ]
    assert to_sorted_tuples(
        run_dedup(with_conflicting_columns(corpus(spark, docs)))
    ) == to_sorted_tuples(reference_dedup(docs))


@pytest.mark.parametrize("batch_rows", [2, 10_000])
def test_deduplicates_across_partitions_and_arrow_batches(spark, batch_rows):
    session = spark.newSession()
    rng = random.Random(4)
    session.conf.set("spark.sql.shuffle.partitions", "23")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    line_pool = [NOTICE] * 60 + [f"A shared line with number {i}" for i in range(120)]
    docs = [(i, "\n".join(rng.choices(line_pool, k=6))) for i in range(90)]
    assert to_sorted_tuples(run_dedup(corpus(session, docs))) == to_sorted_tuples(
        reference_dedup(docs)
    )


def test_bitmaps_store_run_boundaries_without_text(spark):
    docs_df = corpus(
        spark, [(i, f"{NOTICE}\n{NOTICE}\nown {i}\n{NOTICE}") for i in range(3)]
    )
    assert to_sorted_tuples(build_keep_bitmaps(docs_df).drop("text_hash")) == [
        (0, [0, 2, 3, 4]),
        (1, [0, 2, 3, 4]),
    ]


@pytest.mark.parametrize("docs", [[], [(1, "short")]])
def test_corpus_without_long_lines_is_unchanged(spark, docs):
    assert to_sorted_tuples(run_dedup(corpus(spark, docs))) == [
        (*doc, 0) for doc in docs
    ]
