"""Exact round-trip tests for chat formatting. All turns are synthetic."""

import random
import re

from pyspark.sql import functions as F

from marketlens.llm.chat import format_chats, extract_loss_texts, parse_turns
from tests.llm.support import create_df, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def round_trip_conversations(spark, rows, **options):
    """Format the chats and parse the output back into ``{conv_id: (turns, loss_texts)}``."""
    chats_df = format_chats(
        with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA)).repartition(3),
        **options,
    )
    formatted, conversations = F.col("formatted"), {}
    parsed_columns = (
        parse_turns(formatted),
        extract_loss_texts(formatted, F.col("loss_spans")),
    )
    for conv_id, turns, loss_texts in (
        chats_df.orderBy("segment").select("conv_id", *parsed_columns).collect()
    ):
        acc = conversations.setdefault(conv_id, ([], []))
        acc[0].extend(map(tuple, turns))
        acc[1].extend(loss_texts)
    return conversations


def test_consecutive_turns_with_same_role_share_a_block(spark, capsys):
    rows = [
        (1, 10, "assistant", "é </turn>"),
        (1, 2, "user", "b"),
        (1, 1, "user", "a < b"),
    ]
    chats_df = format_chats(create_df(spark, rows, TURNS_SCHEMA))
    (chat,) = chats_df.collect()
    assert chat.formatted == (
        "<turn>user\n<text>a < b\n<text>b\n</turn>\n<turn>assistant\n<text>é <\\/turn>\n</turn>\n"
    )
    assert [chat.formatted[start : start + n] for start, n in chat.loss_spans] == [
        "é <\\/turn>"
    ]
    chats_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_delimiter_injection_does_not_alter_turns_or_loss_mask(spark):
    rng = random.Random(6)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "<turn>",
        "\n<text>",
        "\n</turn>\n",
        "\n",
        "😀",
        "$1",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def random_turn():
        return (
            rng.choice(["user", "assistant", "assistant", random_text()]),
            random_text(),
        )

    chats = {
        conv_id: [random_turn() for _ in range(rng.randint(1, 7))]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    assert round_trip_conversations(spark, rows) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in chats.items()
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 2, "assistant", "again")] * 2 + [(None, 0, "assistant", long_text)]
    duplicate_turns = [("assistant", "again")] * 2
    expected_turns = [
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        *duplicate_turns,
        ("user", "last"),
    ]
    assert round_trip_conversations(spark, rows) == {
        1: (expected_turns, ["again", "again"]),
        None: ([("assistant", long_text)], [long_text]),
    }


def test_conversation_over_turn_limit_is_split_into_segments(spark, either_size):
    rows = [(1, 7 * i, ["user", "assistant"][i % 3 > 0], str(i)) for i in range(95)]
    turns, loss_texts = round_trip_conversations(spark, rows, turns_per_segment=10)[1]
    assert turns == [row[2:] for row in rows]
    assert loss_texts == [str(i) for i in range(95) if i % 3]
    assert (
        format_chats(create_df(spark, rows, TURNS_SCHEMA), turns_per_segment=10).count()
        == 10
    )


def test_byte_limit_ends_segment_without_splitting_turns(spark, either_size):
    rows = [(1, i, "assistant", "é" * (3_000 if i == 5 else 100)) for i in range(20)]
    rows += [rows[-1]] * 3
    assert round_trip_conversations(spark, rows, bytes_per_segment=1_000)[1][0] == [
        row[2:] for row in rows
    ]
    segments = format_chats(
        create_df(spark, rows, TURNS_SCHEMA), bytes_per_segment=1_000
    ).collect()
    assert all(
        sum(2 * n for _, n in segment.loss_spans[:-1]) < 1_000 for segment in segments
    )


def test_empty_input_returns_no_chats(spark):
    assert round_trip_conversations(spark, []) == {}
