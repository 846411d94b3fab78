r"""Chat transcripts for training, rebuilt from the event log of a chat service.

The log says what happened to each message: text was streamed to it, it was edited,
its answer was generated anew, or it was deleted. Events are dealt to tasks by ranges of
conversations and places in them, sorted, and folded into final messages in one pass; a
task holds one message and one output row at a time, however long the conversation.

The template marks each turn and puts a backslash before control strings that a text
contains, so that a transcript can be read back exactly:

    ### assistant
    The text, where \### and \</turn> are escaped.
    </turn>
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# What an event does to its message's text; any other kind adds to it, as 'delta' does.
DELTA, EDIT, REGENERATE, DELETE = "delta", "edit", "regenerate", "delete"

TRAINED_ROLE = "assistant"
TURN, END = "### ", "\n</turn>\n"
_CONTROL = re.compile(r"### |</turn>")
_ESCAPED = re.compile(r"\\(### |</turn>)")
_ROLE_ESCAPES = {"\\\\": "\\", "\\n": "\n"}

# A longer conversation continues in further rows.
ROW_CHARS = 8_000_000
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_PLACE = ["conv_id", "turn", "message"]


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(transcript: str) -> Iterator[tuple[str, str]]:
    """The role and text of each turn of a transcript."""
    at = 0
    while at < len(transcript):
        head = transcript.index("\n", at)
        end = transcript.index(END, head + 1)
        role = re.sub(r"\\[\\n]", lambda m: _ROLE_ESCAPES[m[0]], transcript[at + len(TURN) : head])
        yield role, unescape(transcript[head + 1 : end])
        at = end + len(END)


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, str, str]]:
    """Fold sorted events into (place, role, text) of each message that was not deleted."""
    place, role, text, deleted = None, "", [], False
    for batch in batches:
        for *at, kind, said_by, said in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if at != place:
                if place is not None and not deleted:
                    yield tuple(place), role, "".join(text)
                place, role, text, deleted = at, "", [], False
            role = said_by or role
            deleted = deleted or kind == DELETE
            if kind in (EDIT, REGENERATE):
                text = []
            text.append(said or "")
    if place is not None and not deleted:
        yield tuple(place), role, "".join(text)


def _transcripts(messages: Iterator[tuple[tuple, str, str]], row_chars: int) -> Iterator[tuple]:
    """Rows of (conversation, turn, message, transcript, loss spans, whole)."""
    start, pieces, spans, length = None, [], [], 0
    # The first and last conversations of a task may have more turns in another task.
    inside = False
    for place, role, text in messages:
        other = start is not None and place[0] != start[0]
        if other or length >= row_chars:
            yield *start, "".join(pieces), spans, inside and other
            inside, start, pieces, spans, length = other, None, [], [], 0
        start = start or place
        head = TURN + role.replace("\\", "\\\\").replace("\n", "\\n") + "\n"
        body = escape(text)
        if role == TRAINED_ROLE:
            spans.append({"start": length + len(head), "end": length + len(head) + len(body)})
        pieces += head, body, END
        length += len(head) + len(body) + len(END)
    if start is not None:
        yield *start, "".join(pieces), spans, False


def format_chats(events: DataFrame, row_chars: int = ROW_CHARS) -> DataFrame:
    """Transcripts of all conversations of an event log.

    ``events``: conv_id, turn, message (longs), seq, kind, role, text. Messages are ordered
    by turn, then message (nulls first); a message's events by seq. An edit or regeneration
    discards the text so far, a deletion the message. A null text is empty, a null role
    keeps the one before; a message without any has an empty role. Other columns are ignored.

    Returns conv_id, the turn and message that the row starts with, text, loss (spans of the
    text, in code points, that the model learns to write: the assistant's texts) and whole.
    Most conversations are one row. One that is longer than ``row_chars``, or that two tasks
    share, has several, to be joined in order of turn and message; ``whole`` is false for
    rows that may have others beside them.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for row in _transcripts(_messages(batches), row_chars):
            rows.append(row)
            chars += len(row[3])
            if chars >= row_chars:
                yield _batch(rows)
                rows, chars = [], 0
        yield _batch(rows)

    columns = [events[c].cast("long").alias(c) for c in _PLACE]
    return (
        events.select(*columns, "seq", "kind", "role", "text")
        .repartitionByRange(*_PLACE)
        .sortWithinPartitions(*_PLACE, "seq")
        .drop("seq")
        .mapInArrow(fold, "conv_id long, turn long, message long, text string, loss array<struct<start:long,end:long>>, whole boolean")
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), _SPANS, pa.bool_()]
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)], [*_PLACE, "text", "loss", "whole"]
    )


class _Fingerprint:
    """Running digests of one conversation, read from its transcript."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, transcript: str, spans: list[dict]) -> _Fingerprint:
        for role, text in read_turns(transcript):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        for span in spans:
            text = unescape(transcript[span["start"] : span["end"]])
            self.loss.update(text.encode())
            self.loss_chars += len(text)
        self.chars += len(transcript)
        return self

    def row(self, conv_id: int | None) -> dict:
        return {
            "conv_id": conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars,
        }


_FINGERPRINTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])
_FINGERPRINT_COLUMNS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def fingerprint_chats(chats: DataFrame) -> DataFrame:
    """What each conversation says, read back from its transcript, to compare with a source.

    One row per conversation: n_turns, digests of all turns (role, line feed, text, line
    feed) and of all text under the loss mask, and lengths in code points. Whole
    conversations are read where they lie; only the rows of others move.
    """
    rest = pa.schema([*_FINGERPRINTS, ("turn", pa.int64()), ("message", pa.int64()), ("text", pa.string()), ("loss", _SPANS)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _Fingerprint().add(r["text"], r["loss"]).row(r["conv_id"]) if r.pop("whole") else r
                for r in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, rest)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, open_one = None, None
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if open_one and (r["conv_id"] != conv_id or r["text"] is None):
                    rows.append(open_one.row(conv_id))
                    open_one = None
                if r["text"] is None:
                    rows.append(r)
                else:
                    conv_id, open_one = r["conv_id"], (open_one or _Fingerprint()).add(r["text"], r["loss"])
            yield pa.RecordBatch.from_pylist(rows, _FINGERPRINTS)
        if open_one:
            yield pa.RecordBatch.from_pylist([open_one.row(conv_id)], _FINGERPRINTS)

    pieces = "turn long, message long, text string, loss array<struct<start:long,end:long>>"
    return (
        chats.mapInArrow(read, f"conv_id long, {_FINGERPRINT_COLUMNS}, {pieces}")
        .repartition("conv_id")
        .sortWithinPartitions(*_PLACE)
        .mapInArrow(join, f"conv_id long, {_FINGERPRINT_COLUMNS}")
    )
