"""Corpus-wide n-gram counts, looked up for every token without shuffling a row per token.

Documents are tokenized into blocks of bounded size. Each block pre-aggregates its n-grams and
sends each one once to the shard that owns its hash, so no word becomes a hot key. A shard sums the
counts and returns the totals to each block in request order. Requests and responses are shuffled
as compressed arrays, and no count table is ever broadcast or collected.

With very many shards, a block would have only a few n-grams per shard. Requests are then routed by
coarser hash ranges to relays, which merge the requests of many blocks and forward them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.corpus import iter_arrow_values, text_or_empty
from marketlens.operators.staging import stage
from marketlens.session import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

# Words never contain whitespace, so these sentinels cannot be mistaken for words.
_END = b"\n"
_START = np.uint64(xxhash.xxh3_64_intdigest(b" "))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS_SCHEMA = """
    doc_ids array<long>, trains array<boolean>, lengths array<long>, vocabulary binary, codes binary
"""
_REQUESTS_SCHEMA = "block long, n int, shard int, keys binary, counts binary"
_RESPONSES_SCHEMA = "block long, n int, shard int, totals binary, n_distinct long"


def _compress_int64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane, so that small values compress well."""
    planes = values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_int64(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _tokenise(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize documents into one dictionary-encoded block: word hashes and an index per token."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"]))
    is_word = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(is_word).dictionary_encode()
    doc_indices = pc.list_parent_indices(split).filter(is_word).to_numpy()
    n_words = np.bincount(doc_indices, minlength=len(docs))
    vocabulary = [
        *words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        _END,
    ]
    block = {
        "doc_ids": pa.array([docs["doc_id"].to_pylist()], pa.list_(pa.int64())),
        "trains": [docs["trains"].to_pylist()],
        "lengths": [n_words + 1],
        "vocabulary": [
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), "<u8").tobytes()
        ],
        "codes": [
            _compress_int64(
                np.insert(
                    words.indices.to_numpy(), n_words.cumsum(), len(vocabulary) - 1
                )
            )
        ],
    }
    return pa.record_batch(block)


def _split_into_blocks(batches: Batches, block_bytes: int) -> Batches:
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        target_offsets = np.linspace(
            0, cumulative_bytes[-1], math.ceil(cumulative_bytes[-1] / block_bytes) + 1
        )
        boundaries = np.unique(
            np.searchsorted(cumulative_bytes, target_offsets, "right")
        )
        for start, end in zip(boundaries, boundaries[1:]):
            yield _tokenise(batch.slice(start, end - start))


class Block:
    """A block of tokenized documents. Per-token arrays span all of its documents in order."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.row = row
        self.doc_ids = row["doc_ids"][0].values
        self.trains = row["trains"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths

    def by_token(self, doc_values: np.ndarray) -> np.ndarray:
        """Repeat each document's value once per token."""
        return np.repeat(doc_values, self.lengths)

    def shifted(self, token_values: np.ndarray, fill_value) -> np.ndarray:
        """Lag values by one token, using ``fill_value`` for each document's first token."""
        previous = np.roll(token_values, 1)
        previous[self.starts] = fill_value
        return previous

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (sorted distinct hashes, index of the n-gram ending at each token) for n = 1..order."""
        vocabulary = np.frombuffer(self.row["vocabulary"][0].as_py(), "<u8")
        word_hashes, indices = np.unique(vocabulary, return_inverse=True)
        indices = indices.astype(np.int32)[
            _decompress_int64(self.row["codes"][0].as_py())
        ]
        yield word_hashes, indices
        hashes = word_hashes[indices]
        for _ in range(1, order):
            context = self.shifted(hashes, _START) * _HASH_MULTIPLIER
            hashes = (
                context ^ (context >> np.uint64(32))
            ) * _HASH_MULTIPLIER + word_hashes[indices]
            yield np.unique(hashes, return_inverse=True)


def _shard_requests(
    block_id: int, n: int, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.Table:
    """Partition sorted distinct n-grams and their training counts by shard hash range."""
    shard_ids = (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    shards, starts = np.unique(shard_ids.astype(np.int32), return_index=True)
    deltas = (
        np.diff(part, prepend=np.uint64(0)) for part in np.split(keys, starts[1:])
    )
    requests = {
        "block": np.full(len(shards), block_id, np.int64),
        "n": np.full(len(shards), n, np.int32),
        "shard": shards,
        "keys": list(map(_compress_int64, deltas)),
        "counts": list(map(_compress_int64, np.split(counts, starts[1:]))),
    }
    return pa.table(requests)


def _generate_requests(batches: Batches, order: int, n_shards: int) -> Batches:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block = Block(row)
        train_mask = block.by_token(block.trains)
        for n, (keys, indices) in enumerate(block.ngrams(order), start=1):
            counts = np.bincount(indices[train_mask], minlength=len(keys))
            yield from _shard_requests(
                row["block"][0].as_py(), n, keys, counts, n_shards
            ).to_batches()


class _MergedRequests:
    """The requests received by one shard or relay, with counts summed by n-gram."""

    def __init__(self, requests: pa.Table):
        request_keys = [
            np.cumsum(_decompress_int64(keys)).view(np.uint64)
            for keys in iter_arrow_values(requests["keys"])
        ]
        self.senders = {name: requests[name] for name in ("block", "n", "shard")}
        self.ends = np.cumsum([len(keys) for keys in request_keys])
        self.keys, self.slots = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        counts = np.concatenate(
            [
                _decompress_int64(counts)
                for counts in iter_arrow_values(requests["counts"])
            ]
        )
        self.counts = np.bincount(self.slots, counts).astype(np.int64)

    def answer(self, totals: np.ndarray, n_distinct: int) -> pa.Table:
        """Return each sender's ``totals``. Only the first row has the distinct training n-gram count."""
        sender_totals = list(
            map(_compress_int64, np.split(totals[self.slots], self.ends[:-1]))
        )
        distinct_counts = [n_distinct] + [0] * (len(sender_totals) - 1)
        return pa.table(
            {**self.senders, "totals": sender_totals, "n_distinct": distinct_counts}
        )


def _resolve_requests(
    requests: DataFrame, n_shards: int, fan_out: int, n_relays: int
) -> DataFrame:
    """Resolve requests to ``n_shards`` hash ranges, each split across ``n_relays`` tasks."""

    def aggregate_counts(received: pa.Table) -> pa.Table:
        merged = _MergedRequests(received)
        return merged.answer(merged.counts, np.count_nonzero(merged.counts))

    def forward_requests(received: pa.Table) -> pa.Table:
        merged = _MergedRequests(received)
        relay_id = received["relay"][0].as_py()
        n = received["n"][0].as_py()
        return _shard_requests(
            relay_id, n, merged.keys, merged.counts, n_shards * fan_out
        )

    def route_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        return _MergedRequests(received).answer(
            _assemble_totals(responses), pc.sum(responses["n_distinct"]).as_py()
        )

    if n_relays == 1:
        return requests.groupBy("n", "shard").applyInArrow(
            aggregate_counts, _RESPONSES_SCHEMA
        )
    relay_id = F.pmod(F.xxhash64("block"), F.lit(n_relays))
    requests_by_relay = requests.withColumn("relay", relay_id).groupBy(
        "n", "shard", "relay"
    )
    forwarded = requests_by_relay.applyInArrow(forward_requests, _REQUESTS_SCHEMA)
    child_responses = _resolve_requests(
        forwarded, n_shards * fan_out, fan_out, n_relays // fan_out
    )
    parent_shard = F.expr(f"int(shard DIV {fan_out})")
    responses_by_relay = child_responses.withColumn("wider", parent_shard).groupBy(
        "n", "wider", "block"
    )
    return requests_by_relay.cogroup(responses_by_relay).applyInArrow(
        route_responses, _RESPONSES_SCHEMA
    )


def _assemble_totals(responses: pa.Table) -> np.ndarray:
    """Concatenate one sender's responses into totals aligned with its sorted n-grams."""
    return np.concatenate(
        [
            _decompress_int64(part)
            for part in iter_arrow_values(responses.sort_by("shard")["totals"])
        ]
    )


@dataclass(frozen=True)
class CorpusSize:
    """Training set size. The end-of-document marker counts as a token and a vocabulary word."""

    documents: int
    tokens: int
    words: int


# Per n-gram order: the corpus counts of a block's distinct n-grams, and each token's index into them.
Counts = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class CountedCorpus:
    """Tokenized blocks, with the training count of every n-gram they contain."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    size: CorpusSize

    def map_blocks(
        self,
        function: Callable[[Block, Counts], pa.Table],
        schema: str,
        **columns: Column,
    ) -> DataFrame:
        """Apply ``function`` to every block, with ``columns`` added to the block's row.

        The columns are added after the shuffle, so all calls within a query reuse that shuffle.
        """
        order = self.order

        def apply_with_counts(row: pa.Table, responses: pa.Table) -> pa.Table:
            block, counts = Block(row), []
            for n, (_, indices) in enumerate(block.ngrams(order), start=1):
                counts.append(
                    (
                        _assemble_totals(responses.filter(pc.equal(responses["n"], n))),
                        indices,
                    )
                )
            return function(block, counts)

        blocks = self.blocks.repartition("block").withColumns(columns).groupBy("block")
        return blocks.cogroup(self.answers.groupBy("block")).applyInArrow(
            apply_with_counts, schema
        )


def count_ngrams(
    docs: DataFrame,
    trains: Column,
    order: int = 2,
    block_bytes: int = 8 * 2**20,
    tokens_per_shard: int = 2_000_000,
    max_fan_out: int = 16_384,
) -> CountedCorpus:
    """Count all n-grams up to ``order`` in the rows where ``trains`` is true, without pruning.

    Text is split on ASCII whitespace, with A-Z lowercased and an end-of-document token appended.
    N-grams are identified by 64-bit hashes. ``block_bytes`` and ``tokens_per_shard`` bound task
    memory, except that a document is never split, and ``max_fan_out`` bounds the requests per
    sender. None of these three settings affects the counts.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(trains, F.lit(False)).alias("trains"),
        text_or_empty().alias("text"),
    )
    tokenized = rows.mapInArrow(
        partial(_split_into_blocks, block_bytes=block_bytes), _BLOCKS_SCHEMA
    )
    train_lengths_sql = "filter(lengths, (length, i) -> trains[i])"
    blocks = stage(
        tokenized.withColumn("block", F.monotonically_increasing_id()),
        all_tokens=F.expr("sum(aggregate(lengths, 0L, (a, b) -> a + b))"),
        tokens=F.expr(f"sum(aggregate({train_lengths_sql}, 0L, (a, b) -> a + b))"),
        documents=F.expr(f"sum(size({train_lengths_sql}))"),
    )
    totals = {name: total or 0 for name, total in blocks.totals.items()}

    n_shards = max(
        totals["all_tokens"] // tokens_per_shard + 1,
        get_shuffle_partitions(docs.sparkSession),
    )
    n_hops = max(math.ceil(math.log(n_shards, max_fan_out)), 1)
    fan_out = math.ceil(n_shards ** (1 / n_hops))
    requests = blocks.frame.mapInArrow(
        partial(_generate_requests, order=order, n_shards=fan_out), _REQUESTS_SCHEMA
    )
    responses = stage(
        _resolve_requests(requests, fan_out, fan_out, n_relays=fan_out ** (n_hops - 1)),
        words=F.expr("sum(if(n = 1, n_distinct, 0))"),
    )
    size = CorpusSize(
        totals["documents"], totals["tokens"], responses.totals["words"] or 0
    )
    return CountedCorpus(blocks.frame, responses.frame.drop("n_distinct"), order, size)
