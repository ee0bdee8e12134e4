"""Passages that occur earlier in the corpus, found by sorting suffixes.

A window is a string of ``length`` bytes; it is repeated if the same bytes also
start earlier, in a smaller doc_id or further ahead in the same text.  Every byte
under a repeated window is removed.

1.  *Anchors.*  Each window is led by its anchor, the short byte string in it with
    the smallest hash.  Equal windows have equal anchors in the same place, so only
    suffixes around equal anchors need comparing.  Consecutive windows with one
    anchor form a stretch; equal stretches are collapsed to their first
    occurrence, which settles all others.
2.  *Deep-shallow sorting.*  Where different stretches share an anchor, the
    suffixes that start at the anchor, and the reversed texts before it, are
    sorted: by multikey quicksort to a shallow depth, then by a blind trie for each
    group that still has a long common prefix.  The order of the windows that start
    before the anchor follows from these two, and in each run of equal windows the
    earliest is the first occurrence.
3.  *Removal.*  Stretches that are known to be repeated are cut from a text at once;
    windows that sorting shows to be repeated are cut from what is left.

An anchor with more different stretches than one task should hold (a common line
in ever new surroundings) has its windows counted one by one instead, spread by
the hash of the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horizonkit.llm.hashed_words import mix
from horizonkit.llm.tables import kept, text_bytes

LENGTH = 100
#: Bytes of an anchor.
ANCHOR = 24
#: Bytes sorted by multikey quicksort before blind tries take over.
SHALLOW = 48
#: Different stretches around one anchor that are sorted in one task.
GROUP = 100_000
#: Stretches held while repeated ones are collapsed before the shuffle.
HELD = 1_000_000

#: Kinds of first occurrences: the only stretch of its anchor, one of some, one of very many.
ALONE, SHARED, COMMON = 0, 1, 2

_SPAN = 1 << 17  # bytes worked on at a time; positions take the low bits of a packed hash
_LOW = np.uint64(_SPAN - 1)
_PLACES = np.arange(_SPAN, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses
_POWERS = np.multiply.accumulate(np.full(_SPAN, _BASE, dtype=np.uint64))
_INVERSES = np.multiply.accumulate(np.full(_SPAN, pow(_BASE, -1, 2**64), dtype=np.uint64))
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))


class Stretches(NamedTuple):
    """Consecutive windows with one anchor, in the joined texts of a batch."""

    text: np.ndarray  # which text
    first: np.ndarray  # where the first window starts, from the start of the text
    last: np.ndarray  # where the last window starts
    anchor_at: np.ndarray
    anchor: np.ndarray  # hash of the anchor
    whole: np.ndarray  # hash of all bytes under the windows


def _least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of each ``reach`` consecutive values."""
    least, covered = values, 1
    while covered < reach:
        step = min(covered, reach - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


def _parts(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """``first text, last text, start, end`` of byte ranges to work on: whole texts, or part of a long one.

    Where a text is cut depends on that text alone, so its stretches are the same in any company.
    """
    first, bounds = 0, offsets.tolist()
    for i in range(len(bounds) - 1):
        if bounds[i + 1] - bounds[first] > _SPAN:
            if i > first:
                yield first, i, bounds[first], bounds[i]
            first = i
            if bounds[i + 1] - bounds[i] > _SPAN:
                for at in range(bounds[i], bounds[i + 1] - length + 1, _SPAN - length + 1):
                    yield i, i + 1, at, min(at + _SPAN, bounds[i + 1])
                first = i + 1
    if first < len(bounds) - 1:
        yield first, len(bounds) - 1, bounds[first], bounds[-1]


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[Stretches]:
    """The stretches of all texts, some hundred kilobytes at a time."""
    for first_text, last_text, at, end in _parts(offsets, length):
        part = data[at:end]
        if len(part) < length:
            continue
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(_LETTERS[part] * _POWERS[: len(part)])))
        grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * _INVERSES[: len(part) - ANCHOR + 1])
        packed = (grams & ~_LOW) | _PLACES[: len(grams)]
        anchors = (_least_in_reach(packed, length - ANCHOR + 1) & _LOW).astype(np.int64)
        bounds = np.clip(offsets[first_text : last_text + 1] - at, 0, len(part))
        text, sizes = np.arange(first_text, last_text), np.diff(bounds)
        inside = np.arange(len(anchors)) + length <= np.repeat(bounds[1:], sizes)[: len(anchors)]
        inside = np.flatnonzero(inside)
        if not len(inside):
            continue
        new = (np.diff(anchors[inside]) != 0) | (np.diff(inside) != 1)
        starts = np.concatenate(([0], np.flatnonzero(new) + 1))
        first, last = inside[starts], inside[np.concatenate((starts[1:], [len(inside)])) - 1]
        whole = mix((sums[last + length] - sums[first]) * _INVERSES[first] + (last - first).astype(np.uint64))
        text, anchor_at = np.repeat(text, sizes)[first], anchors[first]
        begin = offsets[text] - at
        yield Stretches(text, first - begin, last - begin, anchor_at - begin, grams[anchor_at], whole)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)


def _anchored(length: int):
    """One row for each stretch, those that a task has already seen left out."""

    def collapsed(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        anchor, whole, doc, place = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((place, doc, whole, anchor))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(anchor[order]) != 0) | (np.diff(whole[order]) != 0)
        rows = np.sort(order[new])
        return pa.RecordBatch.from_arrays([_long(c[rows]) for c in (anchor, whole, doc, place)], names=["anchor", "whole", "doc", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            doc, place = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "place"))
            for s in stretches(*text_bytes(batch.column("text")), length):
                found.append((s.anchor, s.whole, doc[s.text], place[s.text] + s.first))
                held += len(s.text)
                if held >= HELD:
                    yield collapsed(found)
                    found, held = [], 0
        if found:
            yield collapsed(found)

    return run


_SEGMENT = pa.struct([("anchor", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("anchor_at", pa.int32()), ("bytes", pa.binary())])
_SPANS = pa.list_(pa.list_(pa.int32()))


def _listed(column: pa.Array, text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What each text's list says of the given position: one more than its kind, or 0."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    known = np.repeat(np.arange(len(column)), sizes) << 32 | values >> 2
    order = np.argsort(known)
    asked = text << 32 | first
    at = np.minimum(np.searchsorted(known, asked, sorter=order), max(len(known) - 1, 0))
    if not len(known):
        return np.zeros(len(asked), dtype=np.int64)
    return np.where(known[order[at]] == asked, (values[order[at]] & 3) + 1, 0)


def _grouped(rows: np.ndarray, values: list, n: int) -> list[list]:
    """Values as one list for each of n rows; ``rows`` ascends."""
    cuts = np.searchsorted(rows, np.arange(n + 1)).tolist()
    return [values[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def _without(text: bytes, spans: list[list[int]]) -> bytes:
    edges = [0, *(x for span in spans for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _settled(length: int):
    """Cuts what is certainly repeated, and lists the stretches that are still to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            n, found = batch.num_rows, list(stretches(data, offsets, length))
            text, first, last, anchor_at, anchor = (np.concatenate([np.zeros(0, dtype=np.int64), *(s[i] for s in found)]) if i < 4 else np.concatenate([np.zeros(0, dtype=np.uint64), *(s[i] for s in found)]) for i in range(5))
            kind = _listed(batch.column("firsts"), text, first)
            shared, common = kind == SHARED + 1, kind == COMMON + 1

            gone = np.flatnonzero(kind == 0)
            begin, end, of = first[gone], last[gone] + length, text[gone]
            new = np.ones(len(gone), dtype=bool)
            new[1:] = (np.diff(of) != 0) | (begin[1:] > end[:-1])
            closes = np.append(new[1:], True)[: len(gone)]
            spans = _grouped(of[new], np.stack((begin[new], end[closes]), axis=1).tolist(), n)
            whole = [data[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            left = [_without(t, cut) if cut else t for t, cut in zip(whole, spans)]

            segments = []
            for chosen in (shared, common):
                rows = np.flatnonzero(chosen)
                columns = zip(*(c[rows].tolist() for c in (text, anchor.view(np.int64), first, last, anchor_at)))
                values = [{"anchor": a, "first": f, "last": z, "anchor_at": at, "bytes": whole[t][f : z + length]} for t, a, f, z, at in columns]
                segments.append(pa.array(_grouped(text[rows], values, n), pa.list_(_SEGMENT)))
            rows = np.flatnonzero(shared | common)
            asked = _grouped(text[rows], np.stack((first[rows], last[rows] + 1), axis=1).tolist(), n)
            columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(spans, _SPANS), pa.array(left, pa.binary())]
            columns += [batch.column("doc"), batch.column("place"), pa.array(asked, _SPANS), *segments]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "removed", "kept", "doc", "place", "asked", "shared", "common"])

    return run


class BlindTrie:
    """Strings of one length, sorted by a tree that holds only where they branch.

    A string first follows the branching bytes it has, to any leaf below; one
    comparison with that leaf then tells where it leaves the tree.
    """

    def __init__(self, strings: list[bytes], width: int) -> None:
        self.strings, self.width = strings, width
        self.numbers = [int.from_bytes(s, "big") for s in strings]
        self.root: list | None = None  # [depth, {byte: node}], or [width, rows] for a leaf
        for row in range(len(strings)):
            self._add(row)

    def _add(self, row: int) -> None:
        if self.root is None:
            self.root = [self.width, [row]]
            return
        string, node = self.strings[row], self.root
        while node[0] < self.width:
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        other = node[1][0]
        common = self.width - (((self.numbers[row] ^ self.numbers[other]).bit_length() + 7) >> 3)
        above, node = None, self.root
        while node[0] < common:
            above, node = node, node[1][string[node[0]]]
        if common == self.width:
            node[1].append(row)
        elif node[0] == common:
            node[1][string[common]] = [self.width, [row]]
        else:
            split = [common, {self.strings[other][common]: node, string[common]: [self.width, [row]]}]
            if above is None:
                self.root = split
            else:
                above[1][string[above[0]]] = split

    def sorted(self) -> Iterator[tuple[int, int]]:
        """``row, common``: the rows in order, with the bytes each shares with the one before."""
        stack = [(self.root, 0)] if self.root else []
        while stack:
            (depth, below), common = stack.pop()
            if depth == self.width:
                for row in below:
                    yield row, common
                    common = self.width
            else:
                inner = sorted(below.items(), reverse=True)
                stack += [(node, depth) for _, node in inner[:-1]] + [(inner[-1][1], common)]


def deep_shallow_order(strings: np.ndarray, group: np.ndarray, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Order of equally long byte strings within their groups, and common prefixes.

    ``strings`` is a matrix of bytes whose width is a multiple of 8, ``group`` an
    ascending group number for each.  Returns the order of the rows, and for each
    place in it the number of bytes shared with the row before (-1 where a group
    begins).
    """
    n, width = strings.shape
    words = np.ascontiguousarray(strings).view(">u8").astype(np.uint64)
    order, common = np.arange(n), np.full(n, width)
    common[np.flatnonzero(np.diff(group, prepend=-1))] = -1
    for depth in range(0, min(shallow, width), 8):
        tied = common == width
        tied[:-1] |= tied[1:]
        places = np.flatnonzero(tied)  # rows that still have an equal neighbour
        if not len(places):
            return order, common
        part = np.cumsum(common[places] < width)
        rows = order[places]
        rows = rows[np.lexsort((words[rows, depth // 8], part))]
        order[places] = rows
        now = words[rows, depth // 8]
        differ = np.concatenate((np.zeros(1, dtype=np.uint64), now[1:] ^ now[:-1]))
        new = np.flatnonzero((differ != 0) & (common[places] == width))
        apart = differ[new].astype(">u8").view(np.uint8).reshape(-1, 8) != 0
        common[places[new]] = depth + apart.argmax(axis=1)
    begins = np.flatnonzero(common < width)
    ends = np.append(begins[1:], n)
    tied = ends - begins > 1
    for a, b in zip(begins[tied].tolist(), ends[tied].tolist()):
        rows = order[a:b]
        row, shared = zip(*BlindTrie([strings[r].tobytes() for r in rows], width).sorted())
        order[a:b] = rows[list(row)]
        common[a + 1 : b] = shared[1:]
    return order, common


def _padded(parts: list[bytes], width: int) -> np.ndarray:
    width = -(-width // 8) * 8
    return np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), dtype=np.uint8).reshape(len(parts), width)


def first_windows(group: np.ndarray, first: np.ndarray, last: np.ndarray, anchor_at: np.ndarray, texts: list[bytes], length: int) -> np.ndarray:
    """Which windows of the given stretches occur first there, by row and distance to the anchor.

    Rows of a group share an anchor and are in order of occurrence.
    """
    ahead, reach = anchor_at - first, length - ANCHOR
    orders = []
    for parts, width in (([t[a:][:length] for t, a in zip(texts, ahead.tolist())], length), ([t[:a][::-1] for t, a in zip(texts, ahead.tolist())], reach)):
        orders.append(deep_shallow_order(_padded(parts, width), group))
    fresh = np.zeros((len(texts), reach + 1), dtype=bool)
    for before in range(reach + 1):  # bytes of the window ahead of the anchor
        rows = np.flatnonzero((ahead >= before) & (anchor_at - last <= before))
        if not len(rows):
            continue
        same = np.zeros(len(texts), dtype=np.int64)
        for (order, common), depth in zip(orders, (length - before, before)):
            number = np.empty(len(texts), dtype=np.int64)
            number[order] = np.cumsum(common < depth)
            same = same * (len(texts) + 1) + number
        fresh[rows[np.unique(same[rows], return_index=True)[1]], before] = True
    return fresh


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows of a partition sorted by ``column``, cut so that no value spans two tables."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (rest and rest[-1].column(column)[-1].as_py() != keys[-1]):
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def _sorted_around_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, "anchor"):
            if not rows.num_rows:
                continue
            anchor, first, last, anchor_at = (rows.column(c).to_numpy() for c in ("anchor", "first", "last", "anchor_at"))
            group = np.cumsum(np.diff(anchor, prepend=anchor[0]) != 0)
            fresh = first_windows(group, first, last, anchor_at, rows.column("bytes").to_pylist(), length)
            edges = np.diff(np.pad(fresh, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, low = np.nonzero(edges == 1)
            high = np.nonzero(edges == -1)[1]  # the window furthest ahead of the anchor is high - 1
            doc, place = (rows.column(c).to_numpy()[row] for c in ("doc", "place"))
            found = [doc, place, (anchor_at[row] - high + 1).astype(np.int32), (anchor_at[row] - low + 1).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["doc", "place", "start", "end"])

    return run


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Spans joined where they overlap or touch, in order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _finished(length: int):
    """Cuts the compared windows too, but for those that are first occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, left = batch.column("removed").to_pylist(), batch.column("kept").to_pylist()
            asked, fresh = batch.column("asked").to_pylist(), batch.column("fresh").to_pylist()
            for i, size in enumerate(batch.column("n_bytes").to_pylist()):
                firsts, more = merged([[x["start"], x["end"]] for x in fresh[i] or ()]), []
                at = 0
                for start, end in merged(asked[i]):  # what lies between first occurrences is repeated
                    while at < len(firsts) and firsts[at][0] < end:
                        if firsts[at][0] > start:
                            more.append([start, firsts[at][0] - 1 + length])
                        start = firsts[at][1]
                        at += 1
                    if start < end:
                        more.append([start, end - 1 + length])
                if not more:
                    continue
                before, removed[i] = removed[i], merged([*removed[i], *more])
                # the text is already without the earlier spans: place what is left of it, then cut again
                text, at = bytearray(size), 0
                edges = [0, *(x for span in before for x in span), size]
                for a, b in zip(edges[::2], edges[1::2]):
                    text[a:b] = left[i][at : at + b - a]
                    at += b - a
                left[i] = _without(bytes(text), removed[i])
            columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, _SPANS), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "removed", "kept"])

    return run


def _windows_of_common(length: int):
    """The windows of stretches around very common anchors, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, place, start, texts = [], [], [], []
            for d, p, first, last, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "place", "first", "last", "bytes"))):
                n = last - first + 1
                doc, place, start = doc + [d] * n, place + [p] * n, start + list(range(first, last + 1))
                texts += [text[i : i + length] for i in range(n)]
            columns = [pa.array(doc, pa.int64()), pa.array(place, pa.int64()), pa.array(start, pa.int32()), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "place", "start", "window"])

    return run


def without_repeated_passages(docs: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """Every document without the bytes that passages of ``length`` bytes repeat.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``n_bytes`` of the text in UTF-8, ``removed`` (the
    maximal removed runs as [start, end) byte positions, in order) and ``kept`` (the
    bytes left, which may begin or end within a character).

    Windows never cross documents.  A null text is empty; texts shorter than
    ``length`` lose nothing.  A null doc_id counts as the largest possible one.
    Documents that share a doc_id are in order of a hash of their texts; rows that
    repeat both doc_id and text are one document and get equal results.
    An anchor with more than ``group`` different stretches is worked on window by
    window.
    """
    if length < ANCHOR + 8:
        raise ValueError(f"length must be at least {ANCHOR + 8}")
    text = F.coalesce(docs["text"], F.lit(""))
    # a document is known by ``doc`` and the upper half of ``place``, whose lower half is a position
    place = F.shiftleft(F.xxhash64(text), 32)
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("doc"), place.alias("place"), text.alias("text"))

    found = docs.select("doc", "place", "text").mapInArrow(_anchored(length), "anchor bigint, whole bigint, doc bigint, place bigint")
    firsts = found.repartition("anchor").groupBy("anchor", "whole").agg(F.min(F.struct("doc", "place")).alias("at"))
    n = F.count("*").over(Window.partitionBy("anchor"))
    start = F.col("at.place").bitwiseAND(F.lit(2**32 - 1)).cast("int")
    firsts = firsts.select(F.col("at.doc").alias("doc"), F.col("at.place").bitwiseAND(F.lit(-(2**32))).alias("place"), start.alias("start"), n.alias("n"))
    kind = F.when(F.col("n") == 1, ALONE).when(F.col("n") <= group, SHARED).otherwise(COMMON)
    lists = firsts.groupBy("doc", "place").agg(F.collect_list(F.col("start").cast("bigint") * 4 + kind).alias("firsts"))
    segments = "array<struct<anchor: bigint, first: int, last: int, anchor_at: int, bytes: binary>>"
    result = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, removed array<array<int>>, kept binary"
    schema = f"{result}, doc bigint, place bigint, asked array<array<int>>, shared {segments}, common {segments}"
    settled = kept(docs.join(lists.hint("merge"), ["doc", "place"], "left").mapInArrow(_settled(length), schema), "passages")

    shared = settled.select("doc", "place", F.explode("shared").alias("s")).select("doc", "place", "s.*")
    shared = shared.repartition("anchor").sortWithinPartitions("anchor", "doc", "place", "first")
    fresh = shared.mapInArrow(_sorted_around_anchors(length), "doc bigint, place bigint, start int, end int")
    windows = settled.select("doc", "place", F.explode("common").alias("s")).select("doc", "place", "s.*")
    windows = windows.mapInArrow(_windows_of_common(length), "doc bigint, place bigint, start int, window binary")
    windows = windows.groupBy("window").agg(F.min(F.struct("doc", "place", "start")).alias("at")).select("at.*")
    fresh = fresh.unionByName(windows.withColumn("end", F.col("start") + 1))
    fresh = fresh.groupBy("doc", "place").agg(F.collect_list(F.struct("start", "end")).alias("fresh"))

    columns = ["doc_id", "n_bytes", "removed", "kept"]
    still_open = settled.where(F.size("asked") > 0).select(*columns, "doc", "place", "asked").join(fresh.hint("merge"), ["doc", "place"], "left")
    return settled.where(F.size("asked") == 0).select(columns).unionByName(still_open.select(*columns, "asked", "fresh").mapInArrow(_finished(length), result))
