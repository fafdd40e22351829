"""Conversations as training texts of bounded length, with a loss mask.

A conversation becomes one or more windows of whole turns. Running sums of the
turns' tokens decide where a window ends; each window begins with the system
turn, if there is one, and with as many of the preceding turns as the history
budget allows. Only assistant texts are training targets, and only in the first
window that holds them: repeated turns are masked.

Each turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. The same signs inside a text are escaped by a backslash behind
``<``, and reading a window back gives the exact turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.llm.arrow import text_slices
from arenalytics.llm.token_counts import tokens_per_text

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|n|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
WINDOW_TOKENS = 2048
HISTORY_TOKENS = 256
TURN_TOKENS = 8  # for the signs and the role around a text
WINDOW_SCHEMA = "conv_id bigint, window int, text string, repeated int, loss_start array<int>, loss_end array<int>"
DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)


def escape(text: str) -> str:
    """Keep ``<|`` out of a text; every run of backslashes between the two signs grows by one."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _window(conv_id, number: int, repeated: list, fresh: list) -> dict:
    """One formatted window of (role, text, tokens) turns."""
    parts, length, starts, ends = [], 0, [], []
    for i, (role, text, _) in enumerate(repeated + fresh):
        head, body = f"{START}{escape(role).replace(chr(10), BREAK)}\n", escape(text)
        if role == "assistant" and i >= len(repeated):
            starts.append(length + len(head))
            ends.append(length + len(head) + len(body))
        parts += [head, body, END, "\n"]
        length += len(head) + len(body) + len(END) + 1
    return {
        "conv_id": conv_id, "window": number, "text": "".join(parts), "repeated": len(repeated),
        "loss_start": starts, "loss_end": ends,
    }


def windows_of(turns: Iterator[tuple], budget: int, history: int) -> Iterator[dict]:
    """Windows of turns ``(conv_id, role, text, tokens)`` that arrive conversation by conversation.

    Holds one window at a time, however long a conversation is. A turn that
    exceeds the budget by itself gets a window of its own and is not cut.
    """
    current, number, system, repeated, fresh, used = object(), 0, [], [], [], 0
    for conv_id, role, text, tokens in turns:
        turn = (role, text, tokens)
        if conv_id != current:
            if fresh:
                yield _window(current, number, repeated, fresh)
            current, number, repeated, fresh, used = conv_id, 0, [], [], 0
            system = [turn] if role == "system" else []
        elif used + tokens > budget:
            yield _window(current, number, repeated, fresh)
            # The latest turns within the history budget that leave room for the new turn.
            seen = (repeated + fresh)[len(system) :]
            room = min(history, budget - tokens - sum(t[2] for t in system))
            sums = np.cumsum([t[2] for t in reversed(seen)])
            back = int(np.searchsorted(sums, max(room, 0), side="right"))
            repeated = system + seen[len(seen) - back :]
            number, fresh, used = number + 1, [], sum(t[2] for t in repeated)
        fresh.append(turn)
        used += tokens
    if fresh:
        yield _window(current, number, repeated, fresh)


def chat_windows(
    conversations: DataFrame, model: bytes, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS
) -> DataFrame:
    """Formatted windows of all conversations, in order within each.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; a NULL role
    or text counts as empty, repeated rows are turns of their own, turns with equal numbers
    are ordered by role and text, and turns without a number come first. ``repeated`` counts the leading turns that an
    earlier window holds too; ``loss_start`` and ``loss_end`` bound the target
    characters. A conversation is read as a sorted stream, so its length is not
    limited by memory. Tokens are counted before that, wherever the rows lie, so
    the one task of a very long conversation only puts its windows together.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            tokens = tokens_per_text(model, rows.column("text")) + TURN_TOKENS
            yield pa.RecordBatch.from_arrays(
                [
                    *(rows.column(name) for name in ("conv_id", "turn", "role")),
                    rows.column("text").cast(pa.string()), pa.array(tokens, pa.int64()),
                ],
                names=["conv_id", "turn", "role", "text", "tokens"],
            )

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            for rows in text_slices(batches):
                yield from zip(
                    *(rows.column(name).to_pylist() for name in ("conv_id", "role", "text", "tokens")), strict=True
                )

        schema = pa.schema([
            ("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("repeated", pa.int32()),
            ("loss_start", pa.list_(pa.int32())), ("loss_end", pa.list_(pa.int32())),
        ])
        held, size = [], 0
        for window in windows_of(turns(), budget, history):
            held.append(window)
            size += len(window["text"])
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    turns = conversations.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).mapInArrow(counted, "conv_id bigint, turn bigint, role string, text string, tokens bigint")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text", "tokens").mapInArrow(formatted, WINDOW_SCHEMA)


def read_window(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted window."""
    return [(unescape(role.replace(BREAK, "\n")), unescape(body)) for role, body in TURN.findall(text)]


def window_digests(windows: DataFrame) -> DataFrame:
    """Turns and training targets of each conversation, read back from its windows.

    Expects the windows of a conversation together and in order, as
    ``chat_windows`` gives them. Turns are counted and hashed once, without the
    repeated ones.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in DIGEST_SCHEMA.split(", ")]
        current, state, done = None, None, []

        def close() -> None:
            if state:
                done.append((
                    current, state["turns"], state["all"].hexdigest(), state["chars"], state["loss"].hexdigest(),
                    state["formatted"], state["windows"],
                ))

        for rows in batches:
            for w in rows.to_pylist():
                if state is None or w["conv_id"] != current:
                    close()
                    current = w["conv_id"]
                    state = {
                        "turns": 0, "all": hashlib.sha256(), "chars": 0, "loss": hashlib.sha256(), "formatted": 0, "windows": 0,
                    }
                text = w["text"]
                for role, body in read_window(text)[w["repeated"] :]:
                    state["turns"] += 1
                    state["all"].update(f"{role}\n{body}\n".encode())
                for start, end in zip(w["loss_start"], w["loss_end"], strict=True):
                    target = unescape(text[start:end])
                    state["chars"] += len(target)
                    state["loss"].update(target.encode())
                state["formatted"] += len(text)
                state["windows"] += 1
            if len(done) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names)
                done = []
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names)

    return windows.mapInArrow(digested, DIGEST_SCHEMA)
