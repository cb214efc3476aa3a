"""Test that each pipeline stage transforms its input and passes other data through unchanged."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm.corpus import read
from tests.llm.support import (
    to_sorted_tuples,
    corpus,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import group_rows, collect_dicts


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline on a synthetic corpus and return the input and each stage's output."""
    passage = generate_text(900, 60).replace("\n", " ")
    long_text = generate_text(901, 3_000).replace("\n", " ")
    docs = [
        (100 + i, generate_text(100 + i, 90), "aa", "big" if i % 4 else "small")
        for i in range(120)
    ]
    docs += [
        (300 + i, f"{generate_text(300 + i, 50)}\n{passage}", "aa", "small")
        for i in range(3)
    ]
    docs += [
        (400, long_text, "aa", "big"),
        (401, f"{long_text} ka", None, "big"),
        (402, long_text, "aa", "big"),
    ]
    docs += [(500, generate_text(0, 50, "да но ми ре ку сто"), None, "small")]
    docs += [
        (doc_id, text, None, "big") for doc_id, text in edge_case_texts() if doc_id != 6
    ]
    output_dir = tmp_path_factory.mktemp("stages")
    stage_dfs = {"input": with_conflicting_columns(corpus(spark, docs))}
    df = stage_dfs["input"]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, df, str(output_dir)).write.parquet(str(output_dir / name))
        df = stage_dfs[name] = spark.read.parquet(str(output_dir / name))
    return stage_dfs


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_all_stages_except_last_preserve_columns(stages):
    for df in list(stages.values())[:-1]:
        assert df.dtypes == stages["input"].dtypes
        assert {value for row in df.collect() for value in row[5:]} == {"extra"}


def test_language_id_drops_unknown_scripts_and_texts_without_letters(stages):
    assert ids(stages["language_id"]) & {1, 2, 3, 500} == set()
    assert ids(stages["language_id"]) >= {*range(100, 220), 300, 400, 401, 7, None}


def test_line_dedup_keeps_duplicate_passage_in_last_document(stages):
    assert stages["line_dedup"].count() == stages["language_id"].count()
    rows = (
        stages["line_dedup"]
        .filter("doc_id BETWEEN 300 AND 302")
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.text.split()) for row in rows] == [50, 50, 110]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_near_dedup_keeps_one_document_per_group(stages):
    assert ids(stages["line_dedup"]) - ids(stages["simhash_near_dedup"]) - {
        2**63 - 1
    } == {401, 402}


def test_source_mixing_downsamples_largest_source_without_duplicates(stages):
    before, after = (
        collect_dicts(stages[name]) for name in ("simhash_near_dedup", "source_mixing")
    )
    assert all(row in before and after.count(row) == 1 for row in after)
    before, after = group_rows(before, "source"), group_rows(after, "source")
    assert len(after["small"]) == len(before["small"]) and len(after["big"]) < len(
        before["big"]
    )


def test_packing_includes_every_remaining_row(stages):
    first_pieces_df = stages["best_fit_packing"].filter("piece = 0").select("doc_id")
    assert to_sorted_tuples(first_pieces_df) == to_sorted_tuples(
        stages["source_mixing"].select("doc_id")
    )


def test_full_pipeline_retains_most_sample_documents(spark, tiny_dir):
    assert (
        0.75
        < len(ids(corpus_pipeline.run(spark, tiny_dir))) / read(spark, tiny_dir).count()
        < 1
    )


def test_checkpointed_run_resumes_at_failed_stage(
    spark, tiny_dir, tmp_path, monkeypatch
):
    stage_calls = []

    def filter_even_ids(spark, docs_df, sf_dir):
        stage_calls.append("even_ids")
        return docs_df.filter("doc_id % 2 = 0")

    def fail_once(spark, docs_df, sf_dir):
        stage_calls.append("fails_once")
        return (
            docs_df
            if len(stage_calls) > 2
            else docs_df.filter(F.raise_error("disk full").isNull())
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", filter_even_ids), ("second", fail_once)]
    )
    with pytest.raises(Exception, match="disk full"):
        corpus_pipeline.run_with_checkpoints(spark, tiny_dir, str(tmp_path))
    resumed_df = corpus_pipeline.run_with_checkpoints(spark, tiny_dir, str(tmp_path))
    assert stage_calls == ["even_ids", "fails_once", "fails_once"]
    assert to_sorted_tuples(resumed_df) == to_sorted_tuples(
        read(spark, tiny_dir).filter("doc_id % 2 = 0")
    )


@pytest.mark.parametrize("docs", [[], [(None, None)]])
def test_corpus_without_text_produces_no_sequences(spark, tmp_path, docs):
    corpus(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
