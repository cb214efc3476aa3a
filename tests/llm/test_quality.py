"""Test quality metrics against a reference, and the line model against brute force and labels."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from marketlens.llm.corpus import read
from marketlens.llm.crf import ChainModel
from marketlens.llm.quality import fit_line_model, evaluate_quality, line_features
from marketlens.llm.queries import quality_verdicts
from tests.llm.support import (
    to_sorted_tuples,
    corpus,
    create_df,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_rows

MENU = "Home | News | Prices | Weather | Contact"


@pytest.fixture(scope="module")
def model(spark, data_dir):
    labels_df = read(spark, data_dir, "labels").filter("doc_id % 2 = 0")
    return fit_line_model(read(spark, data_dir), labels_df)


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeated_words,
        base_failed,
    )


def test_sample_metrics_match_reference(spark, tiny_dir):
    docs = read_rows(tiny_dir, "documents")
    actual = quality_verdicts(spark, tiny_dir).collect()
    assert to_sorted_tuples(r[:7] for r in actual) == to_sorted_tuples(
        reference_metrics(d["doc_id"], d["text"]) for d in docs
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_edge_case_metrics_and_verdicts(spark, model):
    docs = [
        *edge_case_texts(),
        (20, "a a a a"),
        (21, "x <y> z\nx <y> z\nx <y> z \n \n "),
        (22, "a b c"),
    ]
    actual = evaluate_quality(
        with_conflicting_columns(corpus(spark, docs)), model
    ).collect()
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(
        reference_metrics(*doc) for doc in docs
    )
    assert to_sorted_tuples(
        zip(row.doc_id for row in actual if row.kept)
    ) == to_sorted_tuples(zip([6, 7, 7, 7, None]))


def test_held_out_predictions_match_labels(spark, data_dir, model):
    labels_df = read(spark, data_dir, "labels").filter("doc_id % 2 = 1")
    predictions_df = evaluate_quality(read(spark, data_dir), model).filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(
        to_sorted_tuples(
            predictions_df.join(labels_df, "doc_id").select("quality", "kept")
        )
    )
    assert (
        confusion_matrix[1, False] + confusion_matrix[0, True]
        <= 0.01 * confusion_matrix.total()
    )
    assert confusion_matrix[0, False] > 5


def test_mixed_pages_are_filtered_by_content_ratio(spark, model):
    def build_page(n_menus):
        menus = (" | ".join(generate_text(i, 8).split()) for i in range(n_menus))
        return "\n".join([*menus, generate_text(99, 120)])

    result_df = evaluate_quality(
        corpus(spark, [(3, build_page(3)), (40, build_page(40))]), model
    )
    assert to_sorted_tuples(
        result_df.select("doc_id", "n_boilerplate_lines", "kept")
    ) == [
        (3, 3, True),
        (40, 40, False),
    ]


def test_short_line_gets_label_of_adjacent_lines(model):
    for neighbour, is_content in ((generate_text(1, 12), True), (MENU, False)):
        lines = [neighbour.encode(), b"More.", neighbour.encode() + b" too"]
        assert model.decode(line_features(lines)) == [is_content] * 3


@pytest.mark.parametrize("seed", range(10))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    paths = np.array(list(product([0, 1], repeat=7)))
    scores = paths @ features @ crf.weights + crf.transition[
        paths[:, :-1], paths[:, 1:]
    ].sum(1)
    probabilities = np.exp(scores) / np.exp(scores).sum()
    assert crf.decode(features) == paths[scores.argmax()].tolist()
    node_marginals, transitions = crf.marginals(features[None])
    assert node_marginals[0] == pytest.approx(probabilities @ paths)
    assert transitions[0, 1] == pytest.approx(
        probabilities @ (np.diff(paths) == 1).sum(1)
    )


@pytest.mark.parametrize("labels", [[], [(7, 0), (7, 0), (None, 1), (6, None)]])
def test_model_predicts_content_when_a_label_class_is_missing(spark, labels):
    docs_df = corpus(spark, edge_case_texts())
    fallback_model = fit_line_model(
        docs_df, create_df(spark, labels, "doc_id long, quality int")
    )
    assert fallback_model.decode(line_features([MENU.encode()] * 2)) == [True, True]


def test_empty_corpus_produces_no_verdicts(spark, model):
    assert evaluate_quality(corpus(spark, []), model).collect() == []
