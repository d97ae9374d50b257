"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketmill.llm import chat
from marketmill.llm.chat import (
    Turn,
    format_turns,
    locate_turn,
    parse_tagged,
    render_tagged,
    unescape,
)

SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<\\/turn>",
    "<",
    "\\",
    "turn>",
    "\n",
    "a",
    "b",
    "😀",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def forgetful(turns):
    """Render a conversation, stripping parenthesized reasoning from all but the last turn."""
    history = [Turn(role, re.sub(r"\(.*?\) ", "", text)) for role, text in turns[:-1]]
    return "BEGIN\n" + "".join(
        f"{role}: {text.strip()}\n" for role, text in [*history, turns[-1]]
    )


def numbered(turns):
    """Render a conversation, prefixing each turn with its index and the first turn's role."""
    return "".join(
        f"{i} {turns[0][0]}/{role}: {text}\n" for i, (role, text) in enumerate(turns)
    )


@given(st.lists(st.builds(Turn, TEXTS, TEXTS), min_size=1, max_size=4))
def test_tag_injection_cannot_add_turns_or_shift_spans(turns):
    assert parse_tagged(render_tagged(turns)) == turns
    piece, start, end, rewrites_history = locate_turn(
        render_tagged, turns[:-1], turns[-1]
    )
    assert piece == render_tagged(turns[-1:]) and not rewrites_history
    assert unescape(piece[start:end]) == turns[-1].text


def test_detects_template_that_rewrites_history(table):
    turns = [
        ("user", " why? "),
        ("assistant", "(hmm) because"),
        ("user", "ok"),
        ("assistant", "a"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    actual = format_turns(table(SCHEMA, rows), forgetful).orderBy("place").collect()
    assert [row.rewrites_history for row in actual] == [False, False, True, False]
    assert [row.piece[row.text_start : row.text_end] for row in actual] == [
        text.strip() for _, text in turns
    ]
    assert actual[2].piece + actual[3].piece == forgetful(turns)


@pytest.mark.parametrize("template", [numbered, forgetful])
def test_template_receives_full_history_of_long_conversation(
    table, template, monkeypatch
):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 50)
    turns = [
        Turn("system", "be brief"),
        *(Turn("user", f"(hmm) step {i}") for i in range(150)),
    ]
    rows = [
        (conv_id, i, *turn) for conv_id in (None, 1) for i, turn in enumerate(turns)
    ]
    outputs = {None: "", 1: ""}
    for row in format_turns(table(SCHEMA, rows), template).orderBy("place").collect():
        outputs[row.conv_id] = (
            "" if row.rewrites_history else outputs[row.conv_id]
        ) + row.piece
    assert set(outputs.values()) == {template(turns)}


def test_rewriting_bounded_history_raises(table):
    rows = [(1, i, "user", "(hmm) well") for i in range(10)]
    with pytest.raises(Exception, match="needs history=None"):
        format_turns(table(SCHEMA, rows), forgetful, history=4).collect()


def test_handles_edge_case_rows_and_multi_block_conversation(table, prose, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 50)
    conversations = {
        None: [(0, "user", "no id")],
        1: [
            (3 * turn, ("user", "assistant")[turn % 2], prose(5)) for turn in range(700)
        ],
        2: [(0, None, None), (1, "assistant", ""), (2, "assistant", prose(50_000))],
        3: [(0, "assistant", "x" * 40 + suffix) for suffix in "abb"]
        + [(None, "user", "".join(TEXT_FRAGMENTS))],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = table(SCHEMA, rows[::-1]).withColumns(
        {"place": F.lit(0), "block": F.lit(0)}
    )
    actual = {
        row[0]: row[1:]
        for row in chat.audit_tagged(format_turns(turns_df, history=8)).collect()
    }

    assert actual.keys() == conversations.keys()
    for conv_id, conv_turns in conversations.items():
        conv_turns = [Turn(role or "", text or "") for _, role, text in conv_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        rendered_length = len(render_tagged(conv_turns))
        assert actual[conv_id] == (
            len(conv_turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            rendered_length,
            False,
        )
    assert chat.audit_tagged(format_turns(table(SCHEMA, []))).collect() == []
