"""Test I-Match fingerprints against a Python reference, and similarity against exact Jaccard."""

import math
import re
import struct
from collections import Counter
from functools import reduce
from itertools import groupby
from statistics import fmean

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from marketlens.llm.imatch import (
    N_SUBSETS,
    SUBSET_RATIO,
    build_lexicon,
    estimate_similarity,
    with_fingerprint,
)
from tests.llm.support import (
    to_sorted_tuples,
    corpus,
    create_df,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)


def reference_terms(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        struct.unpack(">q", xxhash.xxh64_digest(word.encode(), 42))[0] for word in words
    }


def chained_hash(terms):
    return reduce(
        lambda seed, t: xxhash.xxh64_intdigest(struct.pack("<q", t), seed), terms, 42
    )


def reference_fingerprints(docs, min_idf, max_idf):
    def subset_index(term):
        return min(int(math.log(0.5 - term / 2**64, SUBSET_RATIO)), N_SUBSETS - 1)

    doc_freqs = Counter(term for _, text in docs for term in reference_terms(text))
    lexicon = {
        t for t, n in doc_freqs.items() if min_idf <= math.log(len(docs) / n) <= max_idf
    }
    for doc_id, text in docs:
        terms = sorted(reference_terms(text) & lexicon or reference_terms(text))
        subset_hashes = (
            f"{i}:{chained_hash(subset) >> 32:x}"
            for i, subset in groupby(terms, subset_index)
        )
        yield doc_id, " ".join([f"{chained_hash(terms):016x}", *subset_hashes])


def compute_similarities(spark, pairs):
    pairs_df = create_df(spark, pairs, "text string, other string")
    lexicon = build_lexicon(
        pairs_df.select(F.concat_ws(" ", "text", "other").alias("text")), 0, 99
    )
    df = with_fingerprint(
        with_fingerprint(pairs_df, lexicon), lexicon, "other", "second"
    )
    return [
        row[0]
        for row in df.select(estimate_similarity(df.fingerprint, df.second)).collect()
    ]


def test_fingerprints_match_reference(spark, either_size):
    docs = edge_case_texts() + [(100 + i, generate_text(i, 90)) for i in range(60)]
    docs_df = with_conflicting_columns(corpus(spark, docs))
    result_df = with_fingerprint(docs_df, build_lexicon(docs_df, 1.0, 3.7))
    assert result_df.columns == docs_df.columns
    assert to_sorted_tuples(
        result_df.select("doc_id", "fingerprint")
    ) == to_sorted_tuples(reference_fingerprints(docs, 1.0, 3.7))


def test_fingerprint_ignores_order_case_and_terms_outside_idf_range(spark):
    filler_docs = [(i, f"the filler{i}") for i in range(2, 12)]
    docs_df = corpus(
        spark,
        [(0, "lemon price market"), (1, "The MARKET price: lemon, zzq"), *filler_docs],
    )
    result_df = with_fingerprint(docs_df, build_lexicon(docs_df, 1.0, 2.0)).where(
        "doc_id < 2"
    )
    assert result_df.select("fingerprint").distinct().count() == 1


@pytest.mark.parametrize("n_terms", [40, 4_000])
def test_similarity_approximates_jaccard_for_short_and_long_texts(spark, n_terms):
    def make_text(trial, start):
        return " ".join(f"t{trial}x{i}" for i in range(start, start + n_terms))

    jaccard_by_shift = {0: 1.0, n_terms // 4: 0.6, n_terms // 2: 1 / 3, n_terms: 0.0}
    similarities = compute_similarities(
        spark,
        [
            (make_text(t, 0), make_text(t, shift))
            for shift in jaccard_by_shift
            for t in range(20)
        ],
    )
    means = [fmean(similarities[i : i + 20]) for i in range(0, len(similarities), 20)]
    assert means == pytest.approx(list(jaccard_by_shift.values()), abs=0.1)
    assert (means[0], means[-1]) == (1.0, 0.0)


def test_texts_without_terms_match_only_each_other(spark):
    assert compute_similarities(spark, [(None, " !"), ("", "word")]) == [1.0, 0.0]


def test_fingerprinting_avoids_python_udfs_and_preserves_partitioning(spark, capsys):
    docs_df = (
        corpus(spark, edge_case_texts())
        .repartition("doc_id")
        .withColumn("_terms_0", F.lit(1))
    )
    fingerprinted_df = with_fingerprint(docs_df, build_lexicon(docs_df))
    fingerprinted_df.groupBy("doc_id", "_terms_0").agg(F.max("fingerprint")).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|Join", plan)
    assert plan.count("hashpartitioning(doc_id") == 1
    # Lookups reference the subquery result directly, so the lexicon is not copied into each row.
    assert "array_contains(Subquery" in plan


def test_empty_corpus_has_no_fingerprints(spark):
    docs_df = corpus(spark, [])
    assert with_fingerprint(docs_df, build_lexicon(docs_df)).collect() == []
