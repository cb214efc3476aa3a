"""Chat template formatting for fine-tuning, using only native Spark expressions.

Consecutive turns with the same role are merged into one block, each with its own text marker::

    <turn>user
    <text>What do lemons cost?
    <text>In March, I mean.
    </turn>

If a role or text contains one of the three markers, it is escaped with a backslash after the "<".
An already escaped marker gets an extra backslash. Nothing else is modified, so turns always
round-trip losslessly.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.corpus import text_or_empty
from marketlens.operators.ordering import with_running_totals

OPEN = "<turn>"
TEXT = "\n<text>"
CLOSE = "\n</turn>\n"

_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"
_BLOCKS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def escape(text: Column) -> Column:
    """Escape all template markers in ``text``."""
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def _merge_turn(blocks: Column, turn: Column) -> Column:
    """Append a turn to the last block if the roles match, otherwise start a new block."""
    role = escape(turn["role"])
    texts = F.array(escape(turn["text"]))
    last_idx = F.size(blocks) - 1

    def make_block(texts: Column) -> Column:
        return F.array(F.struct(role.alias("role"), texts.alias("texts")))

    last = F.get(blocks, last_idx)
    merged = F.concat(
        F.slice(blocks, 1, last_idx), make_block(F.concat(last["texts"], texts))
    )
    return F.when(last["role"] == role, merged).otherwise(
        F.concat(blocks, make_block(texts))
    )


def _render_block(block: Column) -> Column:
    return F.concat(
        F.lit(OPEN), F.concat_ws(TEXT, block["role"], block["texts"]), F.lit(CLOSE)
    )


def _compute_loss_spans(blocks: Column, loss_roles: Collection[str]) -> Column:
    """Compute the offset and length of each ``loss_roles`` text in the rendered output."""

    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def scan_block(acc: Column, block: Column) -> Column:
        def scan_text(state: Column, text: Column) -> Column:
            start = state["at"] + len(TEXT)
            length = F.length(text)
            span = F.array(F.struct(start.alias("start"), length.alias("length")))
            spans = F.when(
                block["role"].isin(*loss_roles), F.concat(state["spans"], span)
            )
            return make_state(start + length, spans.otherwise(state["spans"]))

        def close_block(state: Column) -> Column:
            return make_state(state["at"] + len(CLOSE), state["spans"])

        initial_state = make_state(
            acc["at"] + len(OPEN) + F.length(block["role"]), acc["spans"]
        )
        return F.aggregate(block["texts"], initial_state, scan_text, close_block)

    return F.aggregate(
        blocks, make_state(F.lit(0), F.array().cast(_SPANS_TYPE)), scan_block
    )["spans"]


def format_chats(
    turns: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_segment: int = 1024,
    bytes_per_segment: int = 4 * 2**20,
) -> DataFrame:
    """Build ``formatted`` text and ``loss_spans`` from (``conv_id``, ``turn``, ``role``, ``text``).

    Each conversation produces one row with ``segment`` 0. One that exceeds ``turns_per_segment``
    or ``bytes_per_segment`` is split into further segments, so no task has to collect an oversized
    conversation. Segment numbers may have gaps, and a turn is never split. The spans (0-based
    ``start`` and ``length``, in code points) cover only the texts of ``loss_roles``.

    Turns are ordered by number, nulls last, with ties broken by role and text. Duplicate rows are
    kept. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").cast("long").alias("number"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sizes = {
        "turns": F.lit(1),
        "bytes": F.octet_length("turn.role") + F.octet_length("turn.text"),
    }
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn")).withColumns(
        sizes
    )
    segment_expr = (
        f"turns_before DIV {turns_per_segment} + bytes_before DIV {bytes_per_segment}"
    )
    with_totals = with_running_totals(rows, ["conv_id"], ["turn"], list(sizes))
    segments = with_totals.groupBy("conv_id", F.expr(f"int({segment_expr}) AS segment"))
    sorted_turns = segments.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    blocks = F.aggregate("turns", F.array().cast(_BLOCKS_TYPE), _merge_turn)
    return sorted_turns.withColumn("blocks", blocks).select(
        "conv_id",
        "segment",
        F.array_join(F.transform("blocks", _render_block), "").alias("formatted"),
        _compute_loss_spans(F.col("blocks"), loss_roles).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of the original (``role``, ``text``) turns."""

    def parse_block(parts: Column) -> Column:
        role = unescape(parts[0]).alias("role")
        texts = F.slice(parts, 2, F.size(parts))
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    blocks = F.regexp_extract_all(formatted, F.lit(f"(?s){OPEN}(.*?){CLOSE}"))
    return F.flatten(
        F.transform(
            F.transform(blocks, lambda block: F.split(block, TEXT)), parse_block
        )
    )


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text of each loss span, in order."""
    return F.transform(
        spans, lambda s: unescape(formatted.substr(s["start"] + 1, s["length"]))
    )
