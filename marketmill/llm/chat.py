"""Format conversations with any chat template and compute their loss mask spans.

The template is an opaque function from a list of turns to a string. Each turn is located by diffing
the conversation rendered with and without it. Two more renders with placeholder texts show which
part of the new output is the turn's own text. Spans never rely on searching for control tags, so a
text that imitates one cannot shift a span.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import groupby, islice
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmill.llm.frames import assign_sorted_blocks, text_or_empty

PIECES_SCHEMA = (
    "conv_id long, turn long, place long, in_loss boolean, "
    "piece string, text_start long, text_end long, rewrites_history boolean"
)
AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, rewrites_history boolean"
)

# With a bounded history, a task renders this many turns at a time, however long a conversation is.
BLOCK_TURNS = 1024

# Matches the built-in template's control tags, including any backslashes after the opening bracket.
CONTROL_TAG_PATTERN = re.compile(r"<(\\*(?:turn|text|/turn)>)")
ESCAPED_CONTROL_TAG_PATTERN = re.compile(r"<\\(\\*(?:turn|text|/turn)>)")
TAGGED_TURN_PATTERN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str


class RenderedTurn(NamedTuple):
    """The output a turn adds (``piece``) and the offsets of the turn's text within it."""

    piece: str
    text_start: int
    text_end: int
    rewrites_history: bool


Template = Callable[[Sequence[Turn]], str]


def escape(text: str) -> str:
    """Escape each control tag with an extra backslash, leaving all other text unchanged."""
    return CONTROL_TAG_PATTERN.sub(r"<\\\1", text) if "<" in text else text


def unescape(text: str) -> str:
    """Remove the backslashes added by ``escape``."""
    return ESCAPED_CONTROL_TAG_PATTERN.sub(r"<\1", text)


def render_tagged(turns: Sequence[Turn]) -> str:
    """Render each turn as a ``<turn>ROLE<text>TEXT</turn>`` line (the built-in template)."""
    return "".join(
        f"<turn>{escape(role)}<text>{escape(text)}</turn>\n" for role, text in turns
    )


def parse_tagged(formatted: str) -> list[Turn]:
    """Parse the output of ``render_tagged`` back into turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in TAGGED_TURN_PATTERN.findall(formatted)
    ]


def locate_turn(
    template: Template, previous_turns: Sequence[Turn], turn: Turn
) -> RenderedTurn:
    """Locate ``turn`` by diffing the template's output with and without it.

    If the previous output is not a prefix of the new one, the template rewrites history. The piece
    is then the entire new output: a standalone training sample that replaces the previous output.
    """
    previous_output = template(previous_turns) if previous_turns else ""
    outputs = [
        template([*previous_turns, Turn(turn.role, text)])
        for text in (turn.text, "a", "b")
    ]
    rewrites_history = not outputs[0].startswith(previous_output)
    pieces = (
        outputs
        if rewrites_history
        else [output[len(previous_output) :] for output in outputs]
    )
    start = len(commonprefix(pieces))
    suffix_length = len(commonprefix([piece[start:][::-1] for piece in pieces]))
    return RenderedTurn(
        pieces[0], start, len(pieces[0]) - suffix_length, rewrites_history
    )


def format_turns(
    turns: DataFrame,
    template: Template = render_tagged,
    loss_roles: Collection[str] = ("assistant",),
    history: int | None = None,
) -> DataFrame:
    """Render each row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as one output row.

    A conversation's output is its ``piece`` values concatenated in ``place`` order, restarting at
    any turn that ``rewrites_history``. For rows with ``in_loss`` set, the loss span is
    ``piece[text_start:text_end]``, with offsets in code points.

    By default the template receives all previous turns, so a conversation is rendered in one task,
    in time quadratic in its turn count. Setting ``history`` declares that the template never
    rewrites its output and that a piece depends on at most that many previous turns, so a
    conversation can be split across tasks. The built-in template is known to render each turn
    independently.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Rows are ordered by ``turn`` (nulls last), then role, then text. Duplicate rows are kept and
    other columns are ignored.
    """
    schema = to_arrow_schema(StructType.fromDDL(PIECES_SCHEMA))

    def render_block(block: pa.Table) -> pa.Table:
        output_rows = []
        for _, rows in groupby(
            block.sort_by("place").to_pylist(), lambda row: row["conv_id"]
        ):
            previous_turns = []
            for row in rows:
                turn = Turn(row["role"], row["text"])
                if not row["borrowed"]:
                    rendered = locate_turn(
                        template,
                        previous_turns[-history:] if history else previous_turns,
                        turn,
                    )
                    if (
                        rendered.rewrites_history
                        and history
                        and len(previous_turns) >= history
                    ):
                        raise ValueError(
                            "a template that rewrites its output needs history=None"
                        )
                    output_rows.append(
                        row | rendered._asdict() | {"in_loss": turn.role in loss_roles}
                    )
                previous_turns.append(turn)
        return pa.Table.from_pylist(output_rows, schema)

    if history is None and template is render_tagged:
        history = 1
    if history is not None and history < 1:
        raise ValueError("history must be at least 1")
    normalized_df = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    sort_keys = [
        F.col("conv_id"),
        F.asc_nulls_last("turn"),
        F.col("role"),
        F.substring("text", 1, 32),
    ]
    overlap = history or 0
    blocks_df = assign_sorted_blocks(
        normalized_df, sort_keys, max(BLOCK_TURNS, overlap), overlap, [F.col("text")]
    )
    return blocks_df.groupBy("block" if history else "conv_id").applyInArrow(
        render_block, PIECES_SCHEMA
    )


def audit_tagged(pieces_df: DataFrame) -> DataFrame:
    """Parse the built-in template's output and compute checksums per conversation.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline, and
    ``loss_sha256`` hashes the unescaped loss spans. Hashing is order-dependent, so each
    conversation streams through a single task, one piece at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(AUDIT_SCHEMA))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audit_rows = (
            _digest_conversation(*group)
            for group in groupby(rows, lambda row: row["conv_id"])
        )
        while chunk := list(islice(audit_rows, BLOCK_TURNS)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    sorted_df = pieces_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "place"
    )
    return sorted_df.mapInArrow(audit_partition, AUDIT_SCHEMA)


def _digest_conversation(conv_id: int | None, rows: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for row in rows:
        formatted_chars += len(row["piece"])
        rewrites_history |= row["rewrites_history"]
        for role, text in parse_tagged(row["piece"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        if row["in_loss"]:
            text = unescape(row["piece"][row["text_start"] : row["text_end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )
