"""Language identification using averaged subword embeddings and a softmax (Joulin et al., 2017).

The model is trained on a bounded sample and has a fixed size, so inference is a single pass over
the full texts with no shuffle. Part of the sample is held out to calibrate the probabilities and
choose the rejection thresholds.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marketlens.llm.corpus import iter_arrow_values, text_or_empty
from marketlens.operators.joins import lookup_join
from marketlens.operators.staging import stage

UNDETERMINED = "und"

_BUCKET_BITS = 17
_DIMENSIONS = 16
_LONGEST_SUBWORD = 4
_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_AT_ONCE = 2**14
_PASSAGE = r"\S.{0,199}\S{0,40}"
_PASSAGES_PER_TEXT = 4
_CALIBRATION_FOLDS = 5
_EPOCHS = 3
_MIN_STEPS = 3_000
_LEARNING_RATE = 1.0
_GUESS = pa.struct({"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()})


def _normalize_text(text: Column) -> Column:
    """Return lowercase words separated by single spaces, or "" if the text has no letters."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))
    return F.when(text.rlike(r"\p{L}"), words).otherwise("")


def _iter_subword_chunks(words: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word's character 2- to 4-grams, with spaces as boundaries.

    Each chunk holds the n-grams starting in a fixed-size window, regardless of text length.
    """
    padded = f" {words} "
    for start in range(0, len(padded) - 1, _CHARS_AT_ONCE):
        chars = padded[start : start + _CHARS_AT_ONCE + _LONGEST_SUBWORD - 1]
        codes = np.frombuffer(chars.encode("utf-32-le"), np.uint32)
        hashes = codes * _MULTIPLIER
        mask = np.ones(len(codes), bool)
        ngram_hashes = []
        mask[_CHARS_AT_ONCE:] = False
        for offset in range(1, _LONGEST_SUBWORD):
            hashes = (hashes[:-1] ^ codes[offset:]) * _MULTIPLIER
            ngram_hashes.append(hashes[mask[:-1]])
            mask = mask[:-1] & (codes[offset:] != ord(" "))
        yield (np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)).astype(np.intp)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``known`` is a mask of the buckets seen in training."""

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    known: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    min_score: float = 0.5
    min_known: float = 0.0

    def evidence(self, words: str) -> tuple[np.ndarray, int, float]:
        """Return a text's logits, subword count and fraction of known subwords."""
        total, n, n_known = np.zeros(_DIMENSIONS), 0, 0
        for buckets in _iter_subword_chunks(words):
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            n += len(buckets)
            n_known += np.count_nonzero(self.known.take(buckets))
        return total / n @ self.output, n, n_known / n

    def probabilities(self, logits: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Apply the calibrated softmax, lowering confidence for noisy averages of few subwords."""
        return _softmax(logits * self.sharpness * length / (length + self.half_length))

    def guess(self, words: str) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether to reject the text."""
        if not words or not self.languages:
            return UNDETERMINED, 0.0, not words
        logits, length, known_ratio = self.evidence(words)
        probs = self.probabilities(logits, length)
        score = float(probs.max())
        rejected = score < self.min_score or known_ratio < self.min_known
        return self.languages[probs.argmax()], score, bool(rejected)


def _sample_passages(labelled: DataFrame, max_passages: int) -> list[Row]:
    """Collect passages from anywhere in hash-sampled texts, with an equal quota per language."""
    sample_key = (F.xxhash64(text_or_empty()) / 2.0**64 + 0.5).alias("draw")
    valid_docs = labelled.where(
        F.col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}")
    )
    texts = valid_docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text"), sample_key
    )
    stats = stage(
        texts.groupBy("lang").agg(
            F.count("*").alias("n"), F.min("draw").alias("lowest")
        )
    )
    quota = max(max_passages // max(stats.rows, 1), 1)
    fraction = F.greatest(quota / _PASSAGES_PER_TEXT / F.col("n"), "lowest")
    sampled = lookup_join(texts, stats, ["lang"]).where(F.col("draw") <= fraction)

    chunks = F.regexp_extract_all(_normalize_text(F.col("text")), F.lit(_PASSAGE), 0)
    fold = F.pmod(F.hash(F.min("draw")), F.lit(_CALIBRATION_FOLDS)).alias("fold")
    passages = (
        sampled.withColumn("words", F.explode(chunks))
        .groupBy("lang", "words")
        .agg(fold)
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("words")))
    selected = passages.withColumn("rank", rank).where(F.col("rank") <= quota)
    return selected.orderBy("rank", "lang").limit(max_passages).collect()


def _train_sgd(
    passages: Sequence[Row], languages: list[str], seed: int
) -> LanguageModel:
    """Train by stochastic gradient descent on cross-entropy loss, one passage per step."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    output = rng.normal(size=(_DIMENSIONS, len(languages))).astype(np.float32)
    known = np.zeros(2**_BUCKET_BITS, bool)
    examples = [[] for _ in languages]
    for passage in passages:
        subwords = np.concatenate(list(_iter_subword_chunks(passage.words)))
        buckets, counts = np.unique(subwords, return_counts=True)
        examples[languages.index(passage.lang)].append(
            (buckets, np.float32(counts / counts.sum()))
        )
        known[buckets] = True

    n_steps = max(_EPOCHS * len(passages), _MIN_STEPS) if passages else 0
    for step in range(n_steps):
        label = step % len(languages)
        buckets, frequencies = examples[label][rng.integers(len(examples[label]))]
        vectors = embeddings[buckets]
        hidden = frequencies @ vectors
        error = _softmax(hidden @ output)
        error[label] -= 1
        error *= _LEARNING_RATE * (1 - step / n_steps)
        embeddings[buckets] = vectors - np.outer(frequencies, output @ error)
        output -= np.outer(hidden, error)
    return LanguageModel(languages, embeddings, output, known)


def _calibrate(
    model: LanguageModel, passages: Sequence[Row], precision: float
) -> LanguageModel:
    """Fit the temperature and rejection thresholds on held-out passages cut to varying lengths."""
    lengths = itertools.cycle([1, 2, 4, 8, 16, None, None, None])
    snippets = [
        " ".join(passage.words.split()[:n]) for passage, n in zip(passages, lengths)
    ]
    logits, sizes, known_ratios = map(np.array, zip(*map(model.evidence, snippets)))
    labels = np.array([model.languages.index(passage.lang) for passage in passages])

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logits, sizes[:, None])
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-4).mean()

    grid = itertools.product(2.0 ** np.arange(-3, 4, 0.25), [0, 4, 16, 64, 256])
    model = min(
        (replace(model, sharpness=s, half_length=h) for s, h in grid), key=log_loss
    )

    scores = model.probabilities(logits, sizes[:, None]).max(axis=1)
    correct = logits.argmax(axis=1) == labels
    thresholds = np.linspace(0.5, 0.9, 9)
    valid = [
        t
        for t in thresholds
        if correct[scores >= t].sum() >= precision * (scores >= t).sum()
    ]
    return replace(
        model,
        min_score=min(valid, default=thresholds[0]),
        min_known=np.median(known_ratios) / 2,
    )


def fit_language_model(
    labelled: DataFrame,
    max_passages: int = 8_000,
    precision: float = 0.95,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of ``labelled``, ignoring rows missing either.

    Collects at most ``max_passages`` distinct passages of up to 240 characters. Passages from a
    fifth of the documents are held out for calibration, unless that would leave their language
    with no training data. The score threshold is the lowest value from 0.5 to 0.9 at which
    accepted predictions reach ``precision``, or 0.5 if none does. A text is also rejected if its
    fraction of known subwords is below half the median.
    """
    passages = _sample_passages(labelled, max_passages)
    training_langs = {passage.lang for passage in passages if passage.fold}
    training, calibration = [], []
    for passage in passages:
        is_held_out = not passage.fold and passage.lang in training_langs
        (calibration if is_held_out else training).append(passage)
    model = _train_sgd(training, sorted({passage.lang for passage in passages}), seed)
    return _calibrate(model, calibration, precision) if calibration else model


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Predict a struct of ``lang``, its probability ``score`` and ``rejected`` from text alone.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. Ties are
    broken by language name. A model with no training data returns ``und`` and rejects only texts
    without letters.
    """

    @F.arrow_udf(from_arrow_type(_GUESS))
    def guess(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.guess(words) for words in iter_arrow_values(texts)], _GUESS
        )

    return guess(_normalize_text(text.cast("string")))
