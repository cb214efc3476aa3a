"""Test SimHash grouping against reference fingerprints and a brute-force pairwise search."""

import random
from itertools import combinations

import pytest
import xxhash

from marketlens.llm.components import connected_components
from marketlens.llm.queries import simhash_groups
from marketlens.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    ascii_lower,
    to_sorted_tuples,
    corpus,
    create_df,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_rows


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def reference_groups(docs):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    nodes = {value for _, value in fingerprints}
    components = reference_components(
        nodes, (p for p in combinations(nodes, 2) if hamming_distance(*p) <= 2)
    )
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            i
            for i, value in fingerprints
            if value in components[fingerprint] and i is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_sample_groups_match_reference(spark, tiny_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(tiny_dir, "documents")]
    expected = [
        (i, f"{value:016x}", group) for i, value, group in reference_groups(docs)
    ]
    assert to_sorted_tuples(simhash_groups(spark, tiny_dir)) == to_sorted_tuples(
        expected
    )


def test_edge_cases_and_near_duplicates_match_reference(spark, either_size):
    original = generate_text(9, 700)
    docs = edge_case_texts() + [
        (100 + i, f"{original} {generate_text(i, 4)}") for i in range(40)
    ]
    actual = find_near_duplicate_groups(
        with_conflicting_columns(corpus(spark, docs))
    ).collect()
    assert to_sorted_tuples(
        (i, value % 2**64, group) for i, value, group in actual
    ) == to_sorted_tuples(reference_groups(docs))
    assert len({row.fingerprint for row in actual if row.component_id == 100}) > 3


@pytest.mark.parametrize(
    "max_distance, bucket_limit", [(0, 16), (1, 2), (2, 16), (2, 999), (3, 4)]
)
def test_oversized_buckets_preserve_connected_components(
    spark, max_distance, bucket_limit
):
    rng, fingerprints = random.Random(3), set()
    for centre in (rng.getrandbits(64) for _ in range(3)):
        for _ in range(150):
            fingerprints.add(
                (centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
            )
    fingerprints = [value - 2**63 for value in fingerprints]
    df = create_df(spark, zip(fingerprints), "fingerprint long")
    reference_edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )
    edges = find_near_duplicate_edges(df, max_distance, bucket_limit).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_edges
    )


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain_df = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1_001, 3_000).selectExpr("id AS a", "1000L AS b")
    components_df = connected_components(chain_df.union(star_df)).frame
    assert to_sorted_tuples(components_df.groupBy("root").count().select("count")) == [
        (2_000,),
        (301,),
    ]


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        corpus(spark, [*edge_case_texts(), (9, generate_text(2, 80).upper(), "xx")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert set(deduplicated_df.collect()) <= set(docs_df.collect())
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        zip([None, 4, 5, 6, 7, 7, None, -(2**62)])
    )


def test_empty_corpus_produces_no_groups(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).collect() == []
