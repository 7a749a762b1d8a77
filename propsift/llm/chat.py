r"""Training examples from conversations, one per assistant turn.

Every assistant turn becomes an example of its own: a whole text that begins with all turns
before it as context, of which only its own words are trainable.  A conversation of n turns
thus gives up to n texts of up to n turns.  They are written one after the other, so a task
holds the turns of one conversation and about a million characters of finished examples.

A turn is written as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a
line feed.  Where a text holds such a control string itself, a backslash is put after its
``<``; strings that already have backslashes there get one more, so reading back takes
exactly one away.

Defined results for odd rows: a null text or role is empty; turns that share their number
are ordered by role and text, null numbers first; repeated rows are turns of their own;
turns after the last reply form an example without anything trainable; an empty table
gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN = "<|im_start|>{}\n{}<|im_end|>\n"
TURNS = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
CONTROL = re.compile(r"<(\\*)\|(im_start|im_end)\|>")
ESCAPED = re.compile(r"<\\(\\*)\|(im_start|im_end)\|>")


def escape(text: str) -> str:
    return CONTROL.sub(r"<\\\1|\2|>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|\2|>", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Expansion:
    """Turns of one conversation, taken in order, as examples."""

    def __init__(self) -> None:
        self.example, self.text, self.since = 0, "", []

    def take(self, role: str, text: str) -> Iterator[tuple]:
        self.since.append(TURN.format(escape_role(role), escape(text)))
        if role == "assistant":
            yield self.row(len(escape(text)), len("<|im_end|>\n"))

    def rest(self) -> Iterator[tuple]:
        """Turns after the last reply."""
        if self.since:
            yield self.row(0, 0)

    def row(self, trainable: int, behind: int) -> tuple:
        """All turns so far, the last ``trainable`` characters but ``behind`` under the loss."""
        self.example, self.text, self.since = self.example + 1, "".join([self.text, *self.since]), []
        stop = len(self.text) - behind
        return self.example, self.text, stop - trainable, stop


EXAMPLE = "example long, text string, loss_start long, loss_end long"
_FIELDS = [("example", pa.int64()), ("text", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())]


def reply_examples(turns: DataFrame, batch_chars: int = 1 << 20) -> DataFrame:
    """Examples of conversations given as rows (conv_id, turn, role, text).

    Returns conv_id, example (from 1), text, loss_start and loss_end.  The text holds all
    turns up to the reply; its characters from loss_start to before loss_end are trainable.
    Rows of a conversation stay together and in order.  A task hands them on whenever they
    have ``batch_chars`` characters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars, kind = [], 0, None
        for conv, row, kind in examples(batches):
            rows.append((conv, *row))
            chars += len(row[1])
            if chars >= batch_chars:
                yield table(rows, kind)
                rows, chars = [], 0
        if rows:
            yield table(rows, kind)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, open_, kind = None, None, None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if open_ is None or conv != current:
                    yield from ((current, r, kind) for r in (open_.rest() if open_ else ()))
                    current, open_ = conv, Expansion()
                yield from ((conv, r, kind) for r in open_.take(role, text))
        yield from ((current, r, kind) for r in (open_.rest() if open_ else ()))

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        fields = [("conv_id", kind), *_FIELDS]
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])

    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = plain.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {EXAMPLE}")


def with_context(examples: DataFrame) -> DataFrame:
    """Every example with its whole text, which is how ``reply_examples`` gives them."""
    return examples


def example_digests(examples: DataFrame) -> DataFrame:
    """Read conversations back from ``reply_examples`` and sum each up in one row.

    Returns conv_id, n_turns, turns_sha256 over role and text of all turns, loss_chars and
    loss_sha256 over the trainable texts, and formatted_chars, the characters of all
    examples with their contexts.  A conversation's last example holds all its turns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kind = None, None
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for row in zip(*batch.columns):
                conv, number, text, start, stop = (value.as_py() for value in row)
                if number == 1:
                    done += [current.row()] if current else []
                    current = Digest(conv)
                current.read(text, start, stop)
            yield table(done, kind)
        if current:
            yield table([current.row()], kind)

    def table(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = zip(*done) if done else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)

    kind = examples.schema["conv_id"].dataType.simpleString()
    return examples.mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


class Digest:
    """What has been read back of one conversation."""

    def __init__(self, conv: object) -> None:
        self.conv, self.last, self.loss_chars, self.formatted = conv, "", 0, 0
        self.loss = hashlib.sha256()

    def read(self, text: str, start: int, stop: int) -> None:
        reply = unescape(text[start:stop])
        self.loss_chars += len(reply)
        self.loss.update(reply.encode())
        self.formatted += len(text)
        self.last = text

    def row(self) -> tuple:
        turns, every = 0, hashlib.sha256()
        for turn in TURNS.finditer(self.last):
            turns += 1
            every.update(f"{unescape_role(turn[1])}\n{unescape(turn[2])}\n".encode())
        return self.conv, turns, every.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted
