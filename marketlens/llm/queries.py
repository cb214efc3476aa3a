"""Predefined corpus reports over a data directory, using the production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import in_fold, read, text_or_empty
from marketlens.llm.interpolation import learn_weights, score_documents
from marketlens.llm.language import fit_language_model, identify_language
from marketlens.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from marketlens.llm.mixing import MixTarget, mix_sources, estimate_token_count
from marketlens.llm.ngrams import count_ngrams
from marketlens.llm.packing import pack
from marketlens.llm.quality import fit_line_model, evaluate_quality
from marketlens.llm.simhash import find_near_duplicate_groups
from marketlens.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from marketlens.llm.urls import SiteRule, classify_urls

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)
# Near-uniform source weights, provided at most a quarter of any source is sampled twice.
SOURCE_MIX = MixTarget(entropy=0.999, max_epochs=1.25)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
        SEQUENCE_TOKENS,
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using a line model fit on ``labels``."""
    docs = read(spark, data_dir)
    return evaluate_quality(docs, fit_line_model(docs, read(spark, data_dir, "labels")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the site rules, falling back to the vocabulary."""
    return classify_urls(read(spark, data_dir, "pages"), SITE_RULES)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training to measure accuracy."""
    docs = read(spark, data_dir)
    held_out = in_fold(2, n_folds=4)
    prediction = identify_language(
        F.col("text"), fit_language_model(docs.filter(~held_out))
    )
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score", "guess.rejected"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a hash of its deduplicated text."""
    n_lines = (
        (F.regexp_count(text_or_empty(), F.lit("\n")) + 1).cast("long").alias("n_lines")
    )
    docs = read(spark, data_dir).select("doc_id", "text", n_lines)
    deduplicated = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars=20, min_docs=3), "n_dropped"
    )
    return deduplicated.withColumn("kept_sha256", F.sha2(text_or_empty(), 256)).drop(
        "text"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture, returning one row each time a document is sampled."""
    docs = read(spark, data_dir).select(
        "doc_id", "source", "text", estimate_token_count().alias("n_tokens")
    )
    mixed = mix_sources(docs, SOURCE_MIX, F.col("n_tokens"), visit_into="visit")
    return mixed.select("doc_id", "source", "n_tokens", "visit.*")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding a seventh out of training."""
    corpus = count_ngrams(read(spark, data_dir), trains=~in_fold(2, n_folds=7))
    return score_documents(corpus, learn_weights(corpus)).select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(corpus.size.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )
