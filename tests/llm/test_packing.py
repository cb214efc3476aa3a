"""Test token pieces against the tokenizer, and sequence packing against exhaustive search."""

import math
import random
import struct
import zlib
from functools import cache
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm.packing import pack_best_fit, bin_count_lower_bound, pack, sequences
from marketlens.llm.queries import TOKENIZER, packed_pieces
from marketlens.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from marketlens.schemas import InputError
from tests.llm.support import (
    to_sorted_tuples,
    corpus,
    create_df,
    edge_case_texts,
    with_conflicting_columns,
)
from tests.support import group_rows, read_rows, collect_dicts


def reference_pieces(docs, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in docs:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, then return their count."""
    by_sequence = group_rows(
        sorted(collect_dicts(packed_df), key=lambda row: row["offset"]), "sequence_id"
    )
    for rows in by_sequence.values():
        *offsets, total_length = accumulate((row["length"] for row in rows), initial=0)
        assert [row["offset"] for row in rows] == offsets and total_length <= capacity
    return len(by_sequence)


@cache
def fewest_bins(lengths, capacity, rooms=()):
    if not lengths:
        return len(rooms)
    candidates = [(*rooms, capacity - lengths[0])]
    candidates += [
        (*rooms[:i], r - lengths[0], *rooms[i + 1 :]) for i, r in enumerate(rooms)
    ]
    return min(
        fewest_bins(lengths[1:], capacity, tuple(sorted(c)))
        for c in candidates
        if min(c) >= 0
    )


def make_lengths_df(spark, lengths):
    return create_df(spark, enumerate(lengths), "doc_id long, length long")


def test_sample_packing_is_lossless_and_near_optimal(spark, data_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    expected = [
        (*p[:-1], zlib.crc32(p[-1])) for p in reference_pieces(docs, TOKENIZER, 4096)
    ]
    packed_df = packed_pieces(spark, data_dir)
    assert to_sorted_tuples(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32")
    ) == to_sorted_tuples(expected)
    assert (
        count_sequences(packed_df, 4096)
        <= math.ceil(sum(p[3] for p in expected) / 4096) + 1
    )


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_on_edge_cases(spark, name):
    rng = random.Random(0)
    fragments = [
        *"aZéÉßÿ×ªİΣς.,'!09 \n\t\r\x0b\x1c\x85\xa0\u2003\u0301日😀",
        "'s",
        "ll",
        "<|endoftext|>",
    ]
    docs = edge_case_texts() + [
        (i, "".join(rng.choices(fragments, k=60))) for i in range(100, 600)
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(corpus(spark, docs)),
        resolve_tokenizer_path(name),
        1,
        512,
    )
    assert to_sorted_tuples(pieces_df) == to_sorted_tuples(
        reference_pieces(docs, name, 512)
    )


def test_only_documents_over_capacity_are_split(spark):
    docs_df = corpus(spark, [(n, "a " * (n - 1)) for n in (7, 8, 9, 16)])
    pieces_df = tokenize_into_pieces(
        docs_df, resolve_tokenizer_path(TOKENIZER), 1, 8
    ).select("doc_id", "start", "length")
    assert to_sorted_tuples(pieces_df) == to_sorted_tuples(
        [(7, 0, 7), (8, 0, 8), (9, 0, 8), (9, 8, 1), (16, 0, 8), (16, 8, 8)]
    )


def test_sequences_contain_every_piece_at_its_offset(spark):
    packed_df = pack(
        tokenize_into_pieces(
            corpus(spark, edge_case_texts()), resolve_tokenizer_path(TOKENIZER), 1, 999
        ),
        999,
    )
    ids_by_sequence = {
        row.sequence_id: row.ids for row in sequences(packed_df).collect()
    }
    assert count_sequences(packed_df, 999) == len(ids_by_sequence)
    assert to_sorted_tuples(
        packed_df.select(packed_df.columns[:5])
    ) == to_sorted_tuples(reference_pieces(edge_case_texts(), TOKENIZER, 999))
    for row in packed_df.collect():
        assert (
            ids_by_sequence[row.sequence_id][
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(1, 30), st.lists(st.integers(0, 99), min_size=1, max_size=8))
def test_lower_bound_never_exceeds_optimum(capacity, raw_lengths):
    lengths = sorted((1 + n % capacity for n in raw_lengths), reverse=True)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    optimum = fewest_bins(tuple(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= optimum
        <= len(set(pack_best_fit(lengths, capacity)))
    )


def test_lower_bound_certifies_packing_when_volume_bound_is_loose(spark):
    assert (
        bin_count_lower_bound([34] * 30, 100),
        bin_count_lower_bound([70] * 9 + [31] * 9, 100),
    ) == (15, 12)
    assert to_sorted_tuples(
        pack(make_lengths_df(spark, [34] * 30), 100).select("certified").distinct()
    ) == [(True,)]


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    rng = random.Random(1)
    pieces_df = make_lengths_df(spark, [rng.randint(150, 700) for _ in range(3_000)])
    baseline_df, exchanged_df = (
        pack(pieces_df, 1_000, 100, max_exchanges=n) for n in (0, 3)
    )
    assert exchanged_df.count() == 3_000
    assert count_sequences(exchanged_df, 1_000) < count_sequences(baseline_df, 1_000)


def test_preserves_extra_columns_and_overwrites_existing_offsets(spark):
    pieces_df = make_lengths_df(spark, [3, 3]).selectExpr(
        "*", "'x' AS item", "'x' AS row", "'x' AS offset"
    )
    assert to_sorted_tuples(pack(pieces_df, 6).select("item", "row", "offset")) == [
        ("x", "x", 0),
        ("x", "x", 3),
    ]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises_input_error(spark, length):
    with pytest.raises(InputError):
        pack(make_lengths_df(spark, [5, length]), 10)


def test_empty_corpus_has_no_sequences(spark):
    assert (
        pack(
            tokenize_into_pieces(
                corpus(spark, []), resolve_tokenizer_path(TOKENIZER), 1, 8
            ),
            8,
        ).collect()
        == []
    )
