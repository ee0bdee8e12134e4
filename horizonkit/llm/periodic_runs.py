"""Runs in texts: stretches of words that repeat with a fixed period.

A run of period q is a pair of places, its start and q words further on, that read
the same words for the rest of the run, and no longer: a *maximal pair*.  The words
to the left of the two places differ, or else the run would start earlier.  So runs
are found among the repeated parts of a text, without extending anything:

1.  The suffixes of a text are sorted by prefix doubling, which also gives the
    number of words that neighbours in that order share.
2.  The tree of intervals with common prefixes is walked bottom up.  An interval
    holds the places where its words occur, each in the class of the word to its left.
3.  Where intervals join, places from different parts share exactly the words of the
    joined interval.  A place is held against its neighbours from the other part: if
    they are of different classes and near enough, they are a run.  Further places
    need no look, since in so long a repeat they lie a multiple of the period away.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizonkit.llm.tables import text_bytes

#: Periods that a run holds at least, and words that it has at least.
PERIODS, WORDS = 4, 6

_SPACE = re.compile(rb"[ \t-\r]")
_BLOCK = 1 << 22
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """The words between white space, a few megabytes of text at a time."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + _BLOCK)
        end = space.start() if space else len(text)
        yield text[at:end].split()
        at = end


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a sequence of small whole numbers in order, and how many each shares with the one before."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.diff(words[order], prepend=-1) != 0
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, places = [rank], np.arange(n)
    while True:
        tied = ~new
        tied[:-1] |= tied[1:]
        tied[:-1] &= ~(new[:-1] & new[1:])
        places = places[tied]
        if not len(places):
            break
        rows, ahead = order[places], 1 << (len(ranks) - 1)
        after = np.where(rows + ahead < n, rank[np.minimum(rows + ahead, n - 1)], -1)
        by = rank[rows] * (n + 1) + after + 1
        sort = np.argsort(by, kind="stable")
        rows, by = rows[sort], by[sort]
        order[places] = rows
        new = np.diff(by, prepend=-1) != 0
        rank = rank.copy()
        rank[rows] = np.maximum.accumulate(np.where(new, places, 0))
        ranks.append(rank)
    common = np.zeros(n, dtype=np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(left, right) < n
        same = inside & (ranks[level][np.minimum(left, n - 1)] == ranks[level][np.minimum(right, n - 1)])
        step = same.astype(np.int64) << level
        left, right = left + step, right + step
    common[1:] = left - order[:-1]
    return order, common


def runs(words: np.ndarray, periods: int = PERIODS, least: int = WORDS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of each run, in order; ``words`` holds a small number for each word."""
    # two places of a run share at least this many words
    shared = min(max(least - q, (periods - 1) * q) for q in range(1, least + 1))
    width = min(shared, len(_FACTORS))
    if len(words) < max(least, periods):
        return []
    wide = words.astype(np.uint64)
    grams = sum(wide[i : len(words) - width + 1 + i] * _FACTORS[i] for i in range(width))
    if len(np.unique(grams)) == len(grams):
        return []
    found: list[tuple[int, int, int]] = []
    before = [-1, *words.tolist()]  # the class of a place: the word to its left

    def joined(a: list[int], b: list[int], common: int) -> list[int]:
        many, few = (a, b) if len(a) >= len(b) else (b, a)
        reach = common // (periods - 1)
        for i, place in enumerate(few):
            at = bisect_left(many, place)
            if at < len(many) and many[at] - place <= reach and not (i + 1 < len(few) and few[i + 1] < many[at]):
                pair(place, many[at], common)
            if at and place - many[at - 1] <= reach and not (i and few[i - 1] > many[at - 1]):
                pair(many[at - 1], place, common)
        if few[0] > many[-1]:
            many += few
        elif len(few) == 1:
            insort(many, few[0])
        else:
            many += few
            many.sort()
        return many

    def pair(start: int, again: int, common: int) -> None:
        if before[start] != before[again] or not start:
            if common + again - start >= least:
                found.append((start, common + again - start, again - start))

    order, commons = suffix_order(words)
    near = commons >= shared
    near[:-1] |= near[1:]
    open_ones: list[tuple[int, list[int]]] = []
    last: list[int] = []
    for place, common in [*zip(order[near].tolist(), commons[near].tolist()), (-1, 0)]:
        while open_ones and open_ones[-1][0] > common:
            depth, places = open_ones.pop()
            last = joined(places, last, depth)
        if common >= shared:
            if open_ones and open_ones[-1][0] == common:
                last = joined(open_ones.pop()[1], last, common)
            open_ones.append((common, last))
        else:
            while open_ones:
                depth, places = open_ones.pop()
                last = joined(places, last, depth)
        last = [place]
    return sorted(found)


def _with_runs(periods: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            found, collapsed, sizes = [], [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                text = data[a:b].tobytes()
                numbers: dict[bytes, int] = {}
                blocks = [np.array([numbers.setdefault(w, len(numbers)) for w in some], dtype=np.int64) for some in split_words(text)]
                words = np.concatenate(blocks) if blocks else np.zeros(0, dtype=np.int64)
                del numbers
                mine = runs(words, periods, least)
                keep = np.ones(len(words), dtype=bool)
                for start, length, period in mine:
                    keep[start + period : start + length] = False
                left, at = [], 0
                for some in split_words(text):
                    left += some if not mine else [w for w, k in zip(some, keep[at : at + len(some)].tolist()) if k]
                    at += len(some)
                found.append([{"start": s, "length": n, "period": q} for s, n, q in mine])
                collapsed.append(b" ".join(left))
                sizes.append(len(words))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, kind), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])

    return run


def periodic_runs(docs: DataFrame, periods: int = PERIODS, least: int = WORDS) -> DataFrame:
    """The runs of every text, and the text with one period of each left.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words lie
    between ASCII white space.  A run is a stretch of at least ``least`` words and
    ``periods`` times its smallest period in which words one period apart are
    identical, and which no neighbouring word extends.  Returns one row per input
    row: ``doc_id``, ``n_words``, ``runs`` (structs of ``start``, ``length`` and
    ``period`` in words, in that order) and ``collapsed`` (the words that no run holds
    after its first period, joined by single spaces).  Null and empty texts have no
    words.  Each row is worked on alone, repeated rows included.
    """
    if periods < 4 or least < periods:
        raise ValueError("a run needs at least 4 periods and as many words")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_with_runs(periods, least), f"doc_id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
