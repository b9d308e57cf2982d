"""Chat logs to training text: events are folded into final messages, then rendered.

A log has one row per event, in the order of ``seq`` within a conversation. A message grows by
``delta`` events; an ``edit`` puts a new text in place of what it had, and ``regenerate`` starts
it anew. All events of a message meet in one task, in order, so conversations of any length
spread over tasks and only one message is held at a time.

The template marks each turn as ``<|role|>``, line break, text, ``<|end|>``, line break. Inside
texts a backslash breaks up every control string, so texts can't pose as turns and are read
back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = ["conv_id", "turn", "message", "seq", "kind", "role", "text"]
CONTROL = re.compile(r"\\|<(?=\||/?s>)|\[(?=/?INST\])")
TURN = re.compile(r"<\|((?:[^|\\]|\\.)*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return CONTROL.sub(lambda found: "\\\\" if found[0] == "\\" else found[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn, and where the text to learn from starts and ends in it (0, 0 if there is none)."""
    head = "<|" + escape(role).replace("|", "\\|") + "|>\n"
    body = escape(text)
    learned = (len(head), len(head) + len(body)) if role == "assistant" else (0, 0)
    return f"{head}{body}<|end|>\n", *learned


def fold(kind: str | None, text: str, so_far: list[str]) -> list[str]:
    """The parts of a message after one more event."""
    if kind == "regenerate" or kind == "edit":
        return [text]
    so_far.append(text)
    return so_far


def render_log(log: DataFrame) -> DataFrame:
    """One row per final message: ``conv_id``, ``turn``, ``message``, ``formatted``, and the span
    ``loss_start`` to ``loss_end`` in it that a model should learn to write.

    ``formatted`` in the order of turn, then message, is the conversation's text. Missing texts
    and roles are empty, an unknown kind counts as a delta, and turns without a number come first.
    Columns beyond those of a log are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, role, parts = None, "", []
        out: list[tuple] = []

        def finished() -> tuple:
            return (*current, *render(role, "".join(parts)))

        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            for conv, turn, message, _, kind, who, text in rows:
                if (conv, turn, message) != current:
                    if current:
                        out.append(finished())
                    current, role, parts = (conv, turn, message), "", []
                role = who or role
                parts = fold(kind, text or "", parts)
            yield _batch(out)
            out = []
        if current:
            yield _batch([finished()])

    keys = ["conv_id", "turn", "message"]
    return (
        log.select(*[F.col(c).cast("long").alias(c) for c in keys], *LOG_COLUMNS[3:])
        .repartition(*keys)
        .sortWithinPartitions(*keys, "seq")
        .mapInArrow(
            run,
            "conv_id long, turn long, message long, formatted string,"
            " loss_start long, loss_end long",
        )
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "turn", "message", "formatted", "loss_start", "loss_end"]
    kinds = [pa.int64()] * 3 + [pa.string()] + [pa.int64()] * 2
    columns = zip(*rows) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], names=names
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """Digests per conversation of what its rendered text says.

    ``n_turns``, ``turns_sha256`` of each role and text with a line break after either, and the
    code points and digest of the text under the loss spans, without escapes. The turns of a
    conversation stream through their digests, so memory doesn't grow with their number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        names = [
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
        ]
        whole, digest = pa.int64(), pa.string()
        kinds = [whole, whole, digest, whole, digest, whole]

        def finished() -> pa.RecordBatch:
            turns, said, chars, learned, size = state
            row = [current, turns, said.hexdigest(), chars, learned.hexdigest(), size]
            return pa.RecordBatch.from_arrays(
                [pa.array([x], kind) for x, kind in zip(row, kinds)], names=names
            )

        for batch in batches:
            for conv, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != current:
                    if state:
                        yield finished()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in TURN.findall(formatted):
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                learned = unescape(formatted[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(formatted)
        if state:
            yield finished()

    return (
        rendered.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "message")
        .select("conv_id", "formatted", "loss_start", "loss_end")
        .mapInArrow(
            run,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long,"
            " loss_sha256 string, formatted_chars long",
        )
    )
