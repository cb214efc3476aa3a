"""Test that a saved and reloaded classifier makes the same predictions as the original."""

import pytest
from pyspark.sql import functions as F

from marketlens.llm.corpus import read
from marketlens.llm.crf import ChainModel
from marketlens.llm.language import LanguageModel, fit_language_model, identify_language
from marketlens.llm.model_store import load_model, save_model
from marketlens.llm.quality import fit_line_model, evaluate_quality
from marketlens.schemas import InputError
from tests.llm.support import to_sorted_tuples


def test_language_model_round_trips_and_overwrites_previous_model(
    spark, tiny_dir, tmp_path
):
    docs_df = read(spark, tiny_dir)

    def predict(model):
        return to_sorted_tuples(
            docs_df.select("doc_id", identify_language(F.col("text"), model))
        )

    for trained in (fit_language_model(docs_df), fit_language_model(docs_df.limit(0))):
        save_model(spark, trained, tmp_path)
        assert predict(load_model(spark, LanguageModel, tmp_path)) == predict(trained)


def test_line_model_round_trips_and_load_rejects_missing_or_wrong_model(
    spark, tiny_dir, tmp_path
):
    docs_df = read(spark, tiny_dir)
    trained = fit_line_model(docs_df, read(spark, tiny_dir, "labels"))
    with pytest.raises(InputError):
        load_model(spark, ChainModel, tmp_path)
    save_model(spark, trained, tmp_path)
    loaded = load_model(spark, ChainModel, tmp_path)
    assert to_sorted_tuples(evaluate_quality(docs_df, loaded)) == to_sorted_tuples(
        evaluate_quality(docs_df, trained)
    )
    with pytest.raises(InputError):
        load_model(spark, LanguageModel, tmp_path)
