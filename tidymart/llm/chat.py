"""Chat formatting: a finite-state machine over roles and a declarative template.

Turns of a conversation pass through the machine in order. Each turn leaves as three
segments (its opening mark, its text and its closing mark), and a flag on each segment says
whether a model is trained on it. Conversations stream through sorted partitions, so a long
one is never held in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ChatTemplate:
    """What a turn looks like, which roles are learned, and which role may follow which.

    ``follows`` maps a state (the previous role, or "start") to the roles allowed next.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "start": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})


def escape(text: str) -> str:
    """Keep ``<|`` out of a text: a backslash goes in after ``<``, also where some stand."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The inverse of :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_name(role: str) -> str:
    """A role on one line, without control strings."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))


SEGMENTS = ("conv_id long, turn_number long, part string, text string, loss boolean, "
            "in_order boolean")


def _format(template: ChatTemplate):
    schema = pa.schema([("conv_id", pa.int64()), ("turn_number", pa.int64()), ("part", pa.string()),
                        ("text", pa.string()), ("loss", pa.bool_()), ("in_order", pa.bool_())])

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, number = object(), "start", 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                rows = []
                part = batch.slice(start, 1024)
                for conv_id, role, text in zip(*(part.column(c).to_pylist()
                                                 for c in ("conv_id", "role", "text"))):
                    if conv_id != conversation:
                        conversation, state, number = conv_id, "start", 0
                    role, text = role or "", text or ""
                    allowed = role in template.follows.get(state, ())
                    opening = template.opening + _role_name(role) + template.after_role
                    rows += [(conv_id, number, "opening", opening, False, allowed),
                             (conv_id, number, "text", escape(text), role in template.learned, allowed),
                             (conv_id, number, "closing", template.closing, False, allowed)]
                    state, number = role, number + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return emit


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments of every conversation, in order within each partition.

    Returns conv_id, turn_number (from 0), part (opening, text or closing), text, loss and
    in_order (the machine allows this turn here). Joined in order, a conversation's segments
    are its training text. Turns that break the order are marked, not dropped. NULL roles and
    texts count as empty; turns that share a number are ordered by role and text, so repeated
    rows stay as repeated turns; rows without a conv_id form one conversation. Other columns
    are ignored.
    """
    return (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_format(template), SEGMENTS))


def _digest(template: ChatTemplate):
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
             "formatted_chars", "in_order"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current = [], None

        def close() -> None:
            if current:
                done.append((current["id"], current["turns"], current["all"].hexdigest(),
                             current["loss"], current["learned"].hexdigest(), current["chars"],
                             current["in_order"]))

        def flush() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
            done.clear()
            return rows

        for batch in batches:
            for conv_id, number, part, text, loss, in_order in zip(
                    *(column.to_pylist() for column in batch.columns)):
                if part == "opening" and number == 0:
                    close()
                    current = {"id": conv_id, "turns": 0, "all": hashlib.sha256(), "loss": 0,
                               "learned": hashlib.sha256(), "chars": 0, "in_order": True}
                current["chars"] += len(text)
                current["in_order"] &= in_order
                if part == "opening":
                    name = text[len(template.opening):len(text) - len(template.after_role)]
                    current["turns"] += 1
                    current["all"].update(f"{_role(name)}\n".encode())
                elif part == "text":
                    plain = unescape(text)
                    current["all"].update(f"{plain}\n".encode())
                    if loss:
                        current["loss"] += len(plain)
                        current["learned"].update(plain.encode())
            if done:
                yield flush()
        close()
        if done:
            yield flush()

    return digest


def conversation_digests(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted segments back: one row of counts and digests for each conversation.

    Takes the result of :func:`format_conversations` as it is, since its order matters.
    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn),
    loss_chars and loss_sha256 (of the learned texts), formatted_chars and in_order.
    """
    return segments.mapInArrow(
        _digest(template), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                           "loss_sha256 string, formatted_chars long, in_order boolean")


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations and return what reads back from the formatted text."""
    return conversation_digests(format_conversations(conversations))
