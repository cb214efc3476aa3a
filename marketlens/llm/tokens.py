"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from marketlens.llm.corpus import iter_arrow_values, text_or_empty

ID_BYTES = 4

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PIECES_PER_BATCH = 500
_WORDS_PER_CALL = 200
_TEXTS_PER_CALL = 200

# Splits a word into a stem of Latin letters and a tail starting with ASCII punctuation or a digit.
_WORD_PARTS_PATTERN = (
    r"(?s)^(?:(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!-@].*|)|(?P<other>.*))$"
)
_PROBE_TEXT = "The grower's\tÉTÉ prices,  año 2025:\n\nStraße.!! e\u0301 (1.250,50) 日本語 McCoy</b> "


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _ids_to_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    for text in iter_arrow_values(texts):
        yield _ids_to_bytes(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )


class _WordEncoder:
    """Encodes each distinct word once. Requires a case- and whitespace-insensitive tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        suffix = tokenizer.model.end_of_word_suffix
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self.ends_word = np.array([token.endswith(suffix) for token in tokens])

    def _stems(self, stems: pa.Array) -> pa.Array:
        """Encode stems in space-joined batches, then split the ids at end-of-word tokens."""
        values = stems.to_numpy(zero_copy_only=False)
        starts = range(0, len(values), _WORDS_PER_CALL)
        texts = pa.array(
            " ".join(values[start : start + _WORDS_PER_CALL]) for start in starts
        )
        ids = b"".join(_encode_whole(self.tokenizer, texts))
        offsets = np.flatnonzero(
            np.append(True, self.ends_word[np.frombuffer(ids, "<u4")])
        )
        buffers = map(pa.py_buffer, [ID_BYTES * offsets.astype(np.int32), ids])
        return pa.Array.from_buffers(pa.binary(), len(values), [None, *buffers])

    def _words(self, words: pa.Array) -> pa.Array:
        stem, tail, other = pc.extract_regex(words, _WORD_PARTS_PATTERN).flatten()
        has_stem = pc.not_equal(stem, "")
        stems = pc.if_else(has_stem, pc.ascii_lower(stem), None).dictionary_encode()
        remainders = pc.if_else(has_stem, tail, other).dictionary_encode()
        remainder_ids = pa.array(
            _encode_whole(self.tokenizer, remainders.dictionary), pa.binary()
        )
        stem_ids = self._stems(stems.dictionary).take(stems.indices).fill_null(b"")
        return pc.binary_join_element_wise(
            stem_ids, remainder_ids.take(remainders.indices), b""
        )

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        ids = self._words(words.dictionary)
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch_offsets = offsets[start : start + _TEXTS_PER_CALL + 1]
            ids_by_word = ids.take(words.indices[batch_offsets[0] : batch_offsets[-1]])
            ids_by_text = pa.ListArray.from_arrays(
                batch_offsets - batch_offsets[0], ids_by_word
            )
            yield from iter_arrow_values(pc.binary_join(ids_by_text, b""))


def _build_encoder(tokenizer_json: str) -> Callable[[pa.Array], Iterator[bytes]]:
    """Return the per-word encoder if it is exact on a probe text, else the full-text encoder."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = partial(_encode_whole, tokenizer)
    probe = pa.array([_PROBE_TEXT])
    if getattr(tokenizer.model, "end_of_word_suffix", None):
        word_encoder = _WordEncoder(tokenizer)
        if list(word_encoder(probe)) == list(text_encoder(probe)):
            return word_encoder
    return text_encoder


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece`` (0-based), ``start``, ``length``, ``ids``.

    ``eos_id`` is appended to every document, so a null or empty text yields one token. Only
    documents longer than ``max_length`` are split, into full chunks and a remainder. ``ids`` holds
    little-endian unsigned 32-bit integers. Every input row is encoded, even if its id is null or
    duplicated. ``tokenizer_path`` is a `tokenizers` JSON file on the machine that submits the job.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    eos_bytes = _ids_to_bytes([eos_id])

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode, rows = _build_encoder(tokenizer_json), []
        for batch in batches:
            for doc_id, ids in zip(
                iter_arrow_values(batch["doc_id"]), encode(batch["text"])
            ):
                ids += eos_bytes
                for chunk_index, start in enumerate(
                    range(0, len(ids) // ID_BYTES, max_length)
                ):
                    chunk = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
                    rows.append(
                        (doc_id, chunk_index, start, len(chunk) // ID_BYTES, chunk)
                    )
                if len(rows) >= _PIECES_PER_BATCH:
                    yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)
                    rows = []
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize_partition, from_arrow_schema(_PIECES_SCHEMA))
