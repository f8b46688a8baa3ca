"""Test conversation snapshot deduplication against an all-pairs reference. The chat turns are synthetic."""

import random
import re

from tests.llm.support import (
    generate_text,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import plan, sorted_rows
from toolscape.limits import SMALL_TABLE_BYTES_KEY
from toolscape.llm.chat import ChatTemplate, format_chats
from toolscape.sources.tables import create_small_table

MINIMAL_TEMPLATE = ChatTemplate("<", ">", ";")


def turns(spark, rows):
    return create_small_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).coalesce(3)


def test_keeps_only_maximal_conversations(either):
    rng = random.Random(0)
    messages = [(role, text) for role in ("user", "assistant") for text in ("a", "b")]
    chats = [tuple(rng.choices(messages, k=rng.randint(1, 4))) for _ in range(200)]
    rows = [
        (conv_id, conv_id + 3 * i, *msg)
        for conv_id, chat in enumerate(chats)
        for i, msg in enumerate(chat)
    ]
    rng.shuffle(rows)
    maximal = {
        chat
        for chat in chats
        if not any(other != chat == other[: len(chat)] for other in chats)
    }
    expected = [
        (chats.index(chat), chats.count(chat), "".join("<%s>%s;" % msg for msg in chat))
        for chat in maximal
    ]
    assert sorted_rows(
        format_chats(turns(either, rows), MINIMAL_TEMPLATE).select(
            "conv_id", "n_copies", "text"
        )
    ) == sorted(expected)


def test_deduplicates_sample_snapshots_and_marks_assistant_spans(spark):
    sample = [tuple(row.values()) for row in read_sample_rows("conversations")]
    snapshots = [
        (-10 * conv_id - end, turn, *rest)
        for conv_id, turn, *rest in sample
        for end in range(turn + 1, 10)
    ]
    rendered = format_chats(turns(spark, snapshots))
    assert not uses_python_udf(rendered)
    rows = rendered.collect()
    assert sum(row.n_turns for row in rows) == len(sample)
    responses = [
        row.text[span.start : span.end] for row in rows for span in row.assistant_spans
    ]
    assert sorted(responses) == sorted(
        text for _, _, role, text in sample if role == "assistant"
    )
    assert all(
        row.text.startswith("<|im_start|>") and row.text.endswith("<|im_end|>\n")
        for row in rows
    )


def test_handles_edge_case_rows_and_long_conversations(spark):
    long_text = generate_text(0, 30_000)
    rows = [
        (1, None, "assistant", "😀 last"),
        (1, 5, None, None),
        (1, 5, None, None),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 0, "user", "x"),
        (2, 0, "user", "y"),
        (3, 7, "user", "y"),
        (3, 7, "user", "x"),
    ]
    rows += [(4, turn, "user", str(turn)) for turn in range(5)] + [
        (5, 0, "user", long_text)
    ]
    rows += [(6, 0, "user", long_text + "!"), (7, 0, "unknown", "")]
    actual = sorted_rows(
        format_chats(
            with_conflicting_columns(turns(spark, rows), "prefix", "part", "high"),
            MINIMAL_TEMPLATE,
            2,
        )
    )
    assert actual.pop(1)[:5] in [
        (2, 0, 2, 2, "<user>x;<user>y;"),
        (2, 0, 2, 2, "<user>y;<user>x;"),
    ]
    assert actual == [
        (1, 0, 2, 1, "<unknown>;<assistant>😀 last;", [{"start": 21, "end": 27}]),
        (4, 0, 2, 1, "<user>0;<user>1;", []),
        (4, 1, 2, 1, "<user>2;<user>3;", []),
        (4, 2, 1, 1, "<user>4;", []),
        (5, 0, 1, 1, f"<user>{long_text};", []),
        (6, 0, 1, 1, f"<user>{long_text}!;", []),
    ]


def test_deduplicates_short_snapshots_of_multipart_conversation(either):
    rows = [
        (length, turn, "user", str(turn))
        for length in (1, 2, 3, 5)
        for turn in range(length)
    ]
    rows += [(8, 0, "user", "again")] * 3 + [(9, 0, "user", "again")]
    assert sorted_rows(
        format_chats(turns(either, rows), MINIMAL_TEMPLATE, 2).select(
            "conv_id", "part", "n_copies", "text"
        )
    ) == [
        (5, 0, 1, "<user>0;<user>1;"),
        (5, 1, 1, "<user>2;<user>3;"),
        (5, 2, 1, "<user>4;"),
        (8, 0, 2, "<user>again;"),
    ]


def test_shuffles_text_once_when_retained_conversations_exceed_broadcast_threshold(
    spark,
):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES_KEY, 0)
    rendered = format_chats(
        turns(session, [(conv_id, 0, "user", str(conv_id)) for conv_id in range(9)])
    )
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan(rendered))
    assert sorted(re.sub(r"#\w+", "", columns) for columns in shuffled) == [
        "conv_id, buf",
        "conv_id, part, n_copies",
    ]
    assert rendered.count() == 9


def test_empty_input_returns_no_rows(spark):
    assert format_chats(turns(spark, [])).collect() == []
