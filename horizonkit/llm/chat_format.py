"""Chat conversations as training text, with a grammar that reads it back.

A conversation is written turn by turn::

    ### User: text of the turn</turn>
    ### Assistant: text of the turn</turn>

A text may hold such control strings itself.  Every turn is first written as it
is, then the text is parsed again and compared with its source; turns that do
not come back the same are written anew with their control strings escaped,
until the parse gives back every turn.  A control string is escaped by an odd
number of backslashes before it: n of its own become 2n + 1.  Before the end
mark of a turn, n become 2n, which is even, so the mark stays one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "</turn>"
#: Roles with a plain heading; any other role stands in it percent-encoded.
ROLES = {"system": "System", "user": "User", "assistant": "Assistant", "tool": "Tool"}
_PLAIN = {heading: role for role, heading in ROLES.items()}
_CONTROL = re.compile(r"(\\*)(### (?:System|User|Assistant|Tool|role=[A-Za-z0-9_.~%-]*): |</turn>)")
_HEADING = re.compile(r"### (?:role=([A-Za-z0-9_.~%-]*)|(System|User|Assistant|Tool)): ")
_LAST_SLASHES = re.compile(r"\\*\Z")
#: A conversation is cut between turns into texts of about this many characters.
PART_CHARS = 1_000_000
#: Turn numbers of one block; the blocks of a very long conversation are written by different tasks.
BLOCK_TURNS = 10_000

Turn = tuple[str, str]


def heading(role: str) -> str:
    return f"### {ROLES[role]}: " if role in ROLES else f"### role={quote(role, safe='')}: "


def escaped(text: str) -> str:
    """``text`` with its control strings, and backslashes at its end, escaped."""
    text = _CONTROL.sub(lambda m: 2 * m[1] + "\\" + m[2], text)
    return text + _LAST_SLASHES.search(text)[0]


def parse(rendered: str) -> list[tuple[str, str, int, int]]:
    """``role, text, start, end`` of each turn; start and end span its rendered text."""
    turns, at = [], 0
    while at < len(rendered):
        head = _HEADING.match(rendered, at)
        if not head:
            raise ValueError(f"no turn begins at character {at}")
        pieces, start = [], head.end()
        at = start
        for control in _CONTROL.finditer(rendered, start):
            slashes = len(control[1])
            pieces += [rendered[at : control.start()], "\\" * (slashes // 2)]
            if slashes % 2:
                pieces.append(control[2])
            elif control[2] == END:
                role = _PLAIN[head[2]] if head[2] else unquote(head[1])
                turns.append((role, "".join(pieces), start, control.end() - len(END)))
                at = control.end() + 1  # the line break after the mark
                break
            else:
                raise ValueError(f"a heading inside the turn at character {start}")
            at = control.end()
        else:
            raise ValueError(f"the turn at character {start} has no end")
    return turns


def render(turns: list[Turn]) -> str:
    """The shortest text of this grammar that gives back ``turns``."""
    written = [text for _, text in turns]

    def joined(some: slice) -> str:
        return "".join(f"{heading(role)}{text}{END}\n" for (role, _), text in zip(turns[some], written[some]))

    def comes_back(some: slice) -> bool:
        try:
            return [t[:2] for t in parse(joined(some))] == turns[some]
        except ValueError:
            return False

    while not comes_back(slice(None)):
        conflicts = [i for i in range(len(turns)) if not comes_back(slice(i, i + 1))]
        if not conflicts:
            raise ValueError("turns come back one by one, but not together")
        for i in conflicts:
            written[i] = escaped(turns[i][1])
    return joined(slice(None))


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, part, held, size, started = (None, None), 0, [], 0, False

    def row() -> pa.RecordBatch:
        text = render(held)
        spans = [[start, end] for role, _, start, end in parse(text) if role == "assistant"]
        return pa.RecordBatch.from_pydict({
            "conv_id": pa.array(block[:1], pa.int64()), "block": pa.array(block[1:], pa.int64()), "part": pa.array([part], pa.int32()),
            "text": pa.array([text]), "loss_spans": pa.array([spans], pa.list_(pa.list_(pa.int64()))),
        })

    for batch in batches:
        out = []
        for *now, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "block", "role", "text"))):
            now = tuple(now)
            if started and (now != block or size > PART_CHARS):
                out.append(row())
                part = part + 1 if now == block else 0
                held, size = [], 0
            block, started = now, True
            held.append((role or "", text or ""))
            size += len(text or "")
        if out:
            yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]
    if held:
        yield row()


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, block, part, text, loss_spans`` of every conversation, rendered and checked.

    ``turns`` needs ``conv_id, turn, role, text``.  Turns are ordered by turn
    number (null first), ties by role and text.  Null roles and texts are empty.
    ``loss_spans`` are the [start, end) characters of assistant texts.  A
    conversation of more than ``BLOCK_TURNS`` turns has several blocks, and a
    block of more than ``PART_CHARS`` characters several parts, cut between
    turns, so no conversation has to fit in memory or in one task; in the order
    of block (null first) and part they hold its turns.  Repeated rows are
    repeated turns.  Rows with a null conv_id are one conversation.
    """
    turns = turns.select("conv_id", F.floor(F.col("turn") / BLOCK_TURNS).alias("block"), "turn", "role", "text")
    turns = turns.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    return turns.mapInArrow(_rendered, "conv_id bigint, block bigint, part int, text string, loss_spans array<array<bigint>>")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, row, all_text, loss = None, None, None, None

    def closed() -> dict:
        return row | {"turns_sha256": all_text.hexdigest(), "loss_sha256": loss.hexdigest()}

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    for batch in batches:
        out = []
        for conv_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss_spans"))):
            if row is None or conv_id != last:
                if row is not None:
                    out.append(closed())
                last, row = conv_id, {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                all_text, loss = hashlib.sha256(), hashlib.sha256()
            marked = {tuple(s) for s in spans}
            for role, own, start, end in parse(text):
                row["n_turns"] += 1
                all_text.update(f"{role}\n{own}\n".encode("utf-8", "surrogatepass"))
                if (start, end) in marked:
                    row["loss_chars"] += len(own)
                    loss.update(own.encode("utf-8", "surrogatepass"))
            row["formatted_chars"] += len(text)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)
    if row is not None:
        yield pa.RecordBatch.from_pylist([closed()], schema=schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the parser reads back from formatted conversations, as counts and digests.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line break, text, line
    break of each turn), ``loss_chars, loss_sha256`` (of the texts under the loss
    spans, unescaped) and ``formatted_chars``.
    """
    parts = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "block", "part")
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return parts.mapInArrow(_digests, schema)
