"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the full output of the previous stage.
Every stage except the last preserves its input columns and passes extra columns through unchanged.
Empty input produces empty output at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import read
from marketlens.llm.language import fit_language_model, identify_language
from marketlens.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from marketlens.llm.mixing import MixTarget, mix_sources
from marketlens.llm.packing import pack
from marketlens.llm.queries import END_ID, SEQUENCE_TOKENS, TOKENIZER
from marketlens.llm.simhash import drop_near_duplicates
from marketlens.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from marketlens.operators.staging import work_folder
from marketlens.session import build_session
from marketlens.sources.tables import Table

# Upsampling would undo the deduplication, so sources are balanced by downsampling the largest
# ones. The target is the most uniform mixture that still retains 90% of the tokens.
TRAINING_MIX = MixTarget(max_epochs=1.0, budget=0.9)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on rows with a ``lang`` label and drop the documents it rejects.

    Texts that are null or contain no letters are dropped. Classification uses only the text, so a
    null ``lang`` or a null or duplicate id does not cause a row to be dropped.
    """
    return docs.filter(
        ~identify_language(F.col("text"), fit_language_model(docs))["rejected"]
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars``.

    A line found in three or more documents is kept only in the last one. No rows are dropped, even
    if their text becomes empty, and null texts stay null. Rows with the same id, including a null
    id, count as one document.
    """
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id (nulls first) per SimHash group.

    Null and blank texts form a single group. Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source up to its token budget under ``TRAINING_MIX``.

    A null source is treated as a separate source, and a null text counts as one token. Duplicate
    rows are kept or dropped together.
    """
    return mix_sources(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a packed sequence.

    All rows are packed, even those with a null or duplicate id. A null text yields only the end token.
    """
    chunks = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``folder`` and skip completed stages.

    A stage is complete only once its output is fully written. Use a new folder for each corpus.
    """
    docs = read(spark, sf_dir)
    for name, transform in STAGES:
        checkpoint = Table(spark, f"{folder}/{name}")
        if not checkpoint.exists():
            checkpoint.replace(transform(spark, docs, sf_dir))
        docs = checkpoint.read()
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read by the next stage.
    """
    return run_with_checkpoints(spark, sf_dir, work_folder(spark, "corpus"))


def main() -> None:
    """Run the pipeline over a data folder, and write the packed pieces as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument(
        "--stages", help="where to keep the stages, so a stopped run can resume"
    )
    options = parser.parse_args()
    spark = build_session()
    checkpoint_dir = options.stages or work_folder(spark, "corpus")
    run_with_checkpoints(spark, options.data_dir, checkpoint_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
