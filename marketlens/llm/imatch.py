"""I-Match fingerprints (Chowdhury et al., 2002; Kolcz et al., 2004) in native Spark expressions.

The lexicon contains the terms within an inverse document frequency (IDF) range, which excludes
both uninformative common terms and noisy rare ones. A text's distinct lexicon terms are sorted and
hashed. Changing any single term changes that hash, so random subsets of the lexicon are hashed as
well. Subset sizes decrease geometrically, so for a text of any length some subsets contain few
enough of its terms to be unaffected by an edit.

The fingerprint format is ``<hash of all terms> <subset>:<hash> <subset>:<hash> ...``.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.corpus import text_or_empty
from marketlens.operators.joins import lookup_join
from marketlens.operators.staging import Staged, with_columns_evaluated_once, stage
from marketlens.session import get_broadcast_threshold

N_SUBSETS = 96
SUBSET_RATIO = 0.9

_TERMS_PER_BUCKET = 4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _unused_column_name(df: DataFrame, name: str) -> str:
    """Return a unique temporary column name. Nesting rows in a struct would hide partitioning."""
    existing = {column.lower() for column in df.columns}
    return next(
        candidate for i in count() if (candidate := f"_{name}_{i}") not in existing
    )


def extract_terms(text: Column) -> Column:
    """Return the distinct 64-bit hashes of a text's lowercased alphanumeric tokens."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 10.0
) -> Staged:
    """Select the terms whose IDF is between ``min_idf`` and ``max_idf``.

    IDF is ln(rows / rows containing the term), counting duplicate rows. The upper bound keeps the
    lexicon from growing with the corpus: it has at most e ** ``max_idf`` times as many terms as
    the average document.
    """
    n_docs = docs.count()
    counts = (
        docs.select(F.explode(extract_terms(text_or_empty())).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = F.log(n_docs / F.col("count"))
    return stage(counts.filter(idf.between(min_idf, max_idf)).select("term"))


def _filter_by_broadcast(
    rows: DataFrame, lexicon: Staged, terms: str, kept: str
) -> DataFrame:
    """Filter ``terms`` into ``kept`` by probing the lexicon, broadcast as an array of buckets."""
    n_buckets = lexicon.rows // _TERMS_PER_BUCKET + 1

    def get_bucket(term: Column) -> Column:
        return F.pmod(term, F.lit(n_buckets)).cast("int")

    all_buckets = rows.sparkSession.range(n_buckets).select(
        get_bucket(F.col("id")).alias("bucket")
    )
    entries = lexicon.frame.withColumn("bucket", get_bucket(F.col("term")))
    grouped = entries.unionByName(all_buckets, allowMissingColumns=True).groupBy(
        "bucket"
    )
    buckets = grouped.agg(F.collect_list("term").alias("terms"))
    table = buckets.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "terms")))["terms"]
    ).scalar()
    # Lambdas cannot contain subqueries. A column referenced once is inlined and never copied.
    matches = F.filter(
        terms, lambda term: F.array_contains(F.get(kept, get_bucket(term)), term)
    )
    return rows.withColumn(kept, table).withColumn(kept, matches)


def _filter_by_join(
    rows: DataFrame, lexicon: Staged, terms: str, kept: str
) -> DataFrame:
    """Filter ``terms`` into ``kept`` with a join, for a lexicon too large to broadcast."""
    join_key = _unused_column_name(rows, "content")
    rows = rows.withColumn(join_key, F.md5(F.col(terms).cast("string")))
    occurrences = (
        rows.select(join_key, terms).distinct().withColumn("term", F.explode(terms))
    )
    matches = lookup_join(occurrences.drop(terms), lexicon, ["term"], "inner").groupBy(
        join_key
    )
    return lookup_join(
        rows, matches.agg(F.collect_list("term").alias(kept)), [join_key]
    ).drop(join_key)


def _subset_index(term: Column) -> Column:
    """Assign a subset using the term's hash as the random value, so sorting groups by subset."""
    uniform = F.greatest(0.5 - term / 2.0**64, F.lit(SUBSET_RATIO ** (N_SUBSETS - 0.5)))
    return F.log(SUBSET_RATIO, uniform).cast("int")


def _fingerprint_terms(terms: Column) -> Column:
    """Compute the fingerprint of a sorted array of terms."""

    def find_subset_ends(subsets: Column) -> Column:
        def get_end_offset(subset: Column, i: Column) -> Column:
            return F.when(~subset.eqNullSafe(F.get(subsets, i + 1)), i + 1)

        return F.filter(
            F.transform(subsets, get_end_offset), lambda offset: offset.isNotNull()
        )

    def hash_subsets(ends: Column) -> Column:
        def format_subset_hash(end: Column, i: Column) -> Column:
            start = F.coalesce(F.get(ends, i - 1), F.lit(0))
            subset_terms = F.slice(terms, start + 1, end - start)
            short_hash = F.shiftrightunsigned(F.xxhash64(subset_terms), 32)
            return F.concat_ws(
                ":", _subset_index(F.get(terms, start)), F.hex(short_hash)
            )

        return F.transform(ends, format_subset_hash)

    parts = _let(
        _let(F.transform(terms, _subset_index), find_subset_ends), hash_subsets
    )
    return F.lower(F.concat_ws(" ", F.lpad(F.hex(F.xxhash64(terms)), 16, "0"), parts))


def with_fingerprint(
    docs: DataFrame,
    lexicon: Staged,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of ``text_col`` to every row of ``docs`` as ``output_col``.

    A fingerprint depends only on the text and the lexicon, so identical texts and duplicate rows
    get the same one. A text with no lexicon terms falls back to all of its terms. Texts with no
    terms at all, including null and empty ones, share a single fingerprint.
    """
    terms, kept, hashes = (
        _unused_column_name(docs, name) for name in ("terms", "kept", "hashes")
    )
    rows = with_columns_evaluated_once(
        docs, **{terms: extract_terms(text_or_empty(text_col))}
    )
    can_broadcast = lexicon.size <= get_broadcast_threshold(docs.sparkSession)
    filtered = (_filter_by_broadcast if can_broadcast else _filter_by_join)(
        rows, lexicon, terms, kept
    )

    def default_to_all_terms(matches: Column) -> Column:
        return F.when(F.array_size(matches) > 0, matches).otherwise(F.col(terms))

    fingerprint = _let(
        F.sort_array(_let(F.col(kept), default_to_all_terms)), _fingerprint_terms
    )
    fingerprinted = with_columns_evaluated_once(filtered, **{hashes: fingerprint})
    return fingerprinted.withColumn(output_col, F.col(hashes)).drop(terms, kept, hashes)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' terms from their fingerprints.

    The number of non-empty subsets grows logarithmically with the number of terms. The differing
    subsets therefore estimate the unshared terms, and the non-empty subsets estimate all terms.
    """
    hashes = [
        F.regexp_extract_all(side, F.lit(r"\d+:\w+"), 0) for side in (left, right)
    ]
    subsets = [F.regexp_extract_all(side, F.lit(r"(\d+):")) for side in (left, right)]

    def estimate_size(n_subsets: Column) -> Column:
        return F.pow(F.lit(SUBSET_RATIO), -n_subsets) - 1

    def estimate_jaccard(n_used: Column) -> Column:
        n_diff = n_used - F.array_size(F.array_intersect(*hashes))
        return F.when(n_used == 0, 1.0).otherwise(
            1 - estimate_size(n_diff) / estimate_size(n_used)
        )

    return _let(F.array_size(F.array_union(*subsets)), estimate_jaccard)
