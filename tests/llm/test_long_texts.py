"""Test that chunked processing preserves results and keeps memory proportional to text size."""

import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import corpus, language, quality, simhash
from marketlens.llm.crf import ChainModel
from tests.llm.support import generate_text
from tests.llm.test_quality import reference_metrics
from tests.llm.test_simhash import reference_simhash

TEXTS = st.text("abA#é\u00a0\x1c  \t\n", max_size=80)
CHUNK_SIZES = st.integers(1, 12)
LINE_MODEL = ChainModel(np.zeros(11), np.zeros((2, 2)))


def call_with_chunk_size(chunk_size, func, *args):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus, "_CHUNK", re.compile(rb"(?s).{1,%d}\S*" % chunk_size))
        patch.setattr(language, "_CHARS_AT_ONCE", chunk_size)
        return func(*args)


def measure_peak_bytes(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@settings(deadline=None, database=None)
@given(TEXTS, CHUNK_SIZES)
def test_shingles_span_chunk_boundaries(text, chunk_size):
    actual = call_with_chunk_size(chunk_size, simhash._simhash, text.encode(), 3)
    assert int(actual) % 2**64 == reference_simhash(text)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3), CHUNK_SIZES)
def test_detects_repetition_across_chunk_boundaries(text, n_copies, chunk_size):
    text *= n_copies
    actual = call_with_chunk_size(
        chunk_size, quality._compute_metrics, text.encode(), LINE_MODEL
    )
    assert actual[:5] == reference_metrics(None, text)[1:6]
    lines = quality._lines(text.encode())
    assert (
        call_with_chunk_size(chunk_size, quality.line_features, lines)
        == quality.line_features(lines)
    ).all()


@settings(deadline=None, database=None)
@given(st.lists(st.text("abé語", min_size=1, max_size=9), min_size=1), CHUNK_SIZES)
def test_each_subword_is_counted_once(words, chunk_size):
    def subword_buckets(text):
        return [
            bucket for chunk in language._iter_subword_chunks(text) for bucket in chunk
        ]

    actual = call_with_chunk_size(chunk_size, subword_buckets, " ".join(words))
    assert len(actual) == 3 * len("".join(words))
    assert sorted(actual) == sorted(
        bucket for word in words for bucket in subword_buckets(word)
    )


@pytest.mark.parametrize("line_end", ["\n", " "])
def test_peak_memory_is_proportional_to_text_size(line_end):
    text = (generate_text(1, 100_000) * 5).replace("\n", line_end)
    untrained_model = language._train_sgd([], ["aa", "bb"], seed=0)
    assert measure_peak_bytes(untrained_model.evidence, text) < 3 * len(text)
    assert measure_peak_bytes(simhash._simhash, text.encode(), 3) < 2 * len(text)
    assert measure_peak_bytes(
        quality._compute_metrics, text.encode(), LINE_MODEL
    ) < 13 * len(text)
