"""Quality filters: thresholds on length, repetition and the fraction of non-boilerplate content.

A conditional random field labels each line as content or boilerplate from its shape features and
neighboring lines, so a short line inside prose is content while the same line in a menu is not.
The features use no word lists and generalize across languages. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
import operator
import string
from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marketlens.llm.corpus import iter_arrow_values, text_or_empty, iter_word_chunks
from marketlens.llm.crf import ChainModel, fit_chain

SYMBOLS = b"#*$%&|<>"

_N_FEATURES = 11
_RUN_LINES = 8
_CHAIN_LINES = 16
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_METRICS_TYPE = pa.struct(
    {
        **dict.fromkeys([*_COUNT_COLUMNS, "n_boilerplate_lines"], pa.int64()),
        "content_share": pa.float64(),
    }
)


def _build_shape_table() -> bytes:
    """Map uppercase to A, digits to 0, prose punctuation to a dot, symbols to #, other text to a."""
    table = bytearray(b"a" * 256)
    char_classes = {
        "A": string.ascii_uppercase,
        "0": string.digits,
        " ": string.whitespace,
        "#": string.punctuation,
        ".": ".,;:?'\"()-",
    }
    for char_class, chars in char_classes.items():
        for char in chars:
            table[ord(char)] = ord(char_class)
    return bytes(table)


_SHAPE_TABLE = _build_shape_table()


def _lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip()]


def _word_counts(line: bytes) -> tuple[int, int]:
    """Return a line's word count and the number of words that repeat the previous word."""
    n_words, n_repeats, prev_word = 0, 0, None
    for words in filter(None, iter_word_chunks(line)):
        n_words += len(words)
        n_repeats += sum(map(operator.eq, words, [prev_word, *words]))
        prev_word = words[-1]
    return n_words, n_repeats


def line_features(lines: list[bytes]) -> np.ndarray:
    """Return a feature matrix with one row per non-blank line of a document."""
    features = np.empty((len(lines), _N_FEATURES))
    seen = set()
    for i, line in enumerate(lines):
        shape = line.translate(_SHAPE_TABLE, _CONTINUATION_BYTES).strip()
        n_words, n_repeats = _word_counts(line)
        n_chars = max(len(shape) - shape.count(b" "), 1)
        n_uppercase, n_symbols = shape.count(b"A"), shape.count(b"#")
        features[i] = (
            1.0,
            min(math.log(n_words), 4.0) / 4,
            max(n_uppercase - n_words, 0) / n_chars,
            n_symbols / n_chars,
            min(n_symbols / n_words, 1.0),
            shape.count(b" # ") / n_words,
            shape.count(b"0") / n_chars,
            min(shape.count(b".") / n_words, 1.0),
            n_repeats / n_words,
            shape.endswith(b"."),
            line in seen,
        )
        seen.add(line)
    return features


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2_000,
    max_runs: int = 2_000,
) -> ChainModel:
    """Train the line classifier on document-level ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Lines inherit their document's label. From at most ``max_documents`` documents, at most
    ``max_runs`` runs of up to eight lines are sampled by hash and concatenated in hash order, so
    the model sees both same-label spans and label transitions. Null labels are ignored. Without
    examples of both classes, the model classifies every line as content.
    """

    @F.arrow_udf("array<array<double>>")
    def extract_feature_runs(texts: pa.Array) -> pa.Array:
        run_size = _RUN_LINES * _N_FEATURES
        features = (
            line_features(_lines(text)).ravel() for text in iter_arrow_values(texts)
        )
        runs = [
            [vector[i : i + run_size] for i in range(0, len(vector), run_size)]
            for vector in features
        ]
        return pa.array(runs, pa.list_(pa.list_(pa.float64())))

    valid_labels = labels.where("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_documents
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    runs = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        "doc_id",
        "label",
        F.posexplode(extract_feature_runs("text")).alias("run", "features"),
    )
    sample = runs.orderBy(F.xxhash64(*runs.columns)).limit(max_runs).collect()
    if len({run.label for run in sample}) < 2:
        return ChainModel(np.zeros(_N_FEATURES), np.zeros((2, 2)))

    features = np.concatenate([run.features for run in sample]).reshape(-1, _N_FEATURES)
    n_lines = [len(run.features) // _N_FEATURES for run in sample]
    targets = np.repeat([run.label for run in sample], n_lines)
    n_chains = math.ceil(len(targets) / _CHAIN_LINES)
    chain_indices = np.resize(np.arange(len(targets)), (n_chains, _CHAIN_LINES))
    return fit_chain(features[chain_indices], targets[chain_indices])


def _count_non_space_chars(text: bytes) -> int:
    """Count non-whitespace code points."""
    return len(text.translate(None, _CONTINUATION_BYTES + string.whitespace.encode()))


def _encode_words(text: bytes) -> np.ndarray:
    """Dictionary-encode the words of ``text`` as integer ids."""
    word_to_id = defaultdict(count().__next__)
    return np.fromiter(
        map(word_to_id.__getitem__, chain.from_iterable(iter_word_chunks(text))),
        np.int64,
    )


def _count_repeat_words(word_ids: np.ndarray) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    if len(word_ids) < 3:
        return 0
    # Assign dense ids to bigrams first, so trigram ids fit in 64 bits for a text of any length.
    ngram_ids = np.unique(
        word_ids[:-2] * len(word_ids) + word_ids[1:-1], return_inverse=True
    )[1]
    ngram_ids = ngram_ids * len(word_ids) + word_ids[2:]
    order = np.argsort(ngram_ids)
    equals_next = np.diff(ngram_ids[order]) == 0
    is_repeated = np.zeros(len(ngram_ids), bool)
    is_repeated[order[:-1][equals_next]] = is_repeated[order[1:][equals_next]] = True
    return np.count_nonzero(np.convolve(is_repeated, np.ones(3, bool)))


def _compute_metrics(text: bytes, model: ChainModel) -> tuple:
    word_ids = _encode_words(text)
    lines = _lines(text)
    content_mask = model.decode(line_features(lines))
    boilerplate = [
        line for line, is_content in zip(lines, content_mask) if not is_content
    ]
    word_chars = _count_non_space_chars(text)
    return (
        len(word_ids),
        word_chars,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeat_words(word_ids),
        len(boilerplate),
        (
            1 - _count_non_space_chars(b"".join(boilerplate)) / word_chars
            if word_chars
            else 0.0
        ),
    )


def evaluate_quality(
    docs: DataFrame,
    model: ChainModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``base_failed`` and ``kept`` for each input row.

    ``word_chars`` counts code points in words, ``n_symbols`` those in ``SYMBOLS``, ``n_dup_lines``
    non-blank lines that duplicate an earlier one, and ``n_repeat_words`` words in repeated
    trigrams. ``content_share`` is the fraction of ``word_chars`` on content lines. A document
    fails the base checks if it is too short (including null or empty text) or too repetitive.
    Otherwise it is kept if it meets ``min_content_share``. Rows are evaluated independently,
    including those with null or duplicate ids.
    """

    @F.arrow_udf(from_arrow_type(_METRICS_TYPE))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_metrics(text, model) for text in iter_arrow_values(texts)],
            _METRICS_TYPE,
        )

    metrics = docs.select(
        "doc_id", metrics_udf(text_or_empty().cast("binary")).alias("measures")
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return metrics.select("doc_id", "measures.*").select(
        "doc_id",
        *_COUNT_COLUMNS,
        failed.alias("base_failed"),
        (~failed & (F.col("content_share") >= min_content_share)).alias("kept"),
        "n_boilerplate_lines",
        "content_share",
    )
