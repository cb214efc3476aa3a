"""Helpers for building small corpora, and edge-case rows that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id row text_hash fingerprint root repeat lines toggles kept n_dropped block draw tokens"
    " visit whole epoch terms table hashes item length offset guess measures score hits key"
).split()


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    """Lowercase A-Z, leaving all other characters unchanged."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed, n_words, syllables="ka lo mi ne ru sa te vo"):
    """Generate synthetic sentences of up to twelve words, one per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )
    return "\n".join(sentences)


def edge_case_texts():
    """Return (doc_id, text) cases: nulls, blanks, special characters, long text and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "ÉTÉ\u00a0x \x1c\x85 İ 😀 \x00 tail\r\n\nÉTÉ\u00a0x\n"),
        (6, generate_text(1, 60_000)),
        (7, generate_text(2, 80)),
        (7, generate_text(2, 80)),
        (7, generate_text(3, 80)),
        (None, generate_text(4, 80)),
        (None, None),
        (-(2**62), "a b"),
        (2**63 - 1, "A  B"),
    ]


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def corpus(spark, rows, n_partitions=3):
    """Create a documents DataFrame from tuples."""
    return create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(n_partitions)


def with_conflicting_columns(df):
    """Add columns whose names collide with those the operators use."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def to_sorted_tuples(rows):
    """Return rows as sorted tuples, for comparing results that may contain nulls and duplicates."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(map(tuple, rows), key=repr)
