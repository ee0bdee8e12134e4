"""Benchmark passages in documents, found with a generalised suffix automaton.

The words of all benchmark items go into one automaton, whose states stand for
the word sequences that occur in some item.  Reading a document word by word,
the automaton always knows the longest sequence ending there that an item also
has.  Where it is at least ``window`` words long (or a whole shorter item), these
words are hit.  Only runs of words that all occur in the benchmark are read;
words are looked up for whole batches at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizonkit.llm.hashed_words import Words, encoded, words
from horizonkit.llm.tables import ddl, kept, slices, with_columns

WINDOW = 10
#: Benchmark text that one automaton holds; a larger benchmark is matched in several passes.
AUTOMATON_CHARS = 4_000_000


class SuffixAutomaton:
    """All word sequences of the added items, and which items hold each window."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.sizes: set[int] = set()
        self.held_by: dict[tuple[int, int], set[int]] = {}

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that ``word`` leads to, holding no sequence longer than one more word."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, item: list[int]) -> None:
        last = 0
        for word in item:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state != -1 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state != -1:
                self.link[new] = self._split(state, word)
            last = new

    def matches(self, sequence) -> Iterator[tuple[int, int, int]]:
        """``end, state, length`` of the longest known sequence after each word."""
        state = length = 0
        for end, word in enumerate(sequence, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield end, state, length

    def windows(self, sequence) -> Iterator[tuple[int, int, tuple[int, int]]]:
        """``start, end, window`` wherever a sequence of a window's size is known."""
        for end, state, length in self.matches(sequence):
            for size in self.sizes:
                if length >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    yield end - size, end, (at, size)

    def close(self, items: list[list[int]]) -> None:
        """Notes the items of each window, once all are added."""
        for i, item in enumerate(items):
            if item:
                self.sizes = {min(self.window, len(item))}
                for _, _, found in self.windows(item):
                    self.held_by.setdefault(found, set()).add(i)
        self.sizes = {size for _, size in self.held_by}


class Benchmark:
    """The automaton of some items with the vocabulary that maps words to it."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        self.ids = [i for i, _ in items]
        found = [g.hashes[a:b] for g in words(encoded([t for _, t in items])) for a, b in zip(g.bounds[:-1], g.bounds[1:])]
        self.vocabulary = np.unique(np.concatenate(found)) if found else np.empty(0, dtype=np.uint64)
        sequences = [np.searchsorted(self.vocabulary, x).tolist() for x in found]
        self.automaton = SuffixAutomaton(window)
        for item in sequences:
            self.automaton.add(item)
        self.automaton.close(sequences)
        self.shortest = min(self.automaton.sizes, default=0)

    def hits(self, group: Words) -> dict[int, tuple[list[list[int]], set[int]]]:
        """By text of the group: its hit spans of words, and the items behind them."""
        if not self.shortest or not len(group.hashes):
            return {}
        at = np.minimum(np.searchsorted(self.vocabulary, group.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == group.hashes
        text = np.repeat(np.arange(len(group.bounds) - 1), np.diff(group.bounds))
        breaks = np.flatnonzero((np.diff(known.astype(np.int8)) != 0) | (np.diff(text) != 0)) + 1
        starts, ends = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(known)]))
        runs = np.flatnonzero(known[starts] & (ends - starts >= self.shortest))
        out: dict[int, tuple[list[list[int]], set[int]]] = {}
        for a, b in zip(starts[runs].tolist(), ends[runs].tolist()):
            for start, end, window in self.automaton.windows(at[a:b].tolist()):
                held = self.automaton.held_by.get(window)
                if held:
                    spans, items = out.setdefault(int(text[a]), ([], set()))
                    first = int(group.bounds[text[a]])
                    spans.append([a + start - first, a + end - first])
                    items |= held
        return out


def merged(spans) -> list[list[int]]:
    """Spans joined where they overlap or touch, in order."""
    out: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _matched(items, window: int):
    held: list[Benchmark] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not held:
            held.append(Benchmark(items.value, window))
        ids = held[0].ids
        for batch in slices(batches):
            n_words = np.zeros(batch.num_rows, dtype=np.int64)
            spans, who = batch.column("hit_spans").to_pylist(), batch.column("item_ids").to_pylist()
            for group in words(encoded(batch.column("text").to_pylist())):
                n_words[group.first : group.last] = np.diff(group.bounds)
                for text, (found, items_hit) in held[0].hits(group).items():
                    i = group.first + text
                    spans[i] = merged([*spans[i], *found])
                    who[i] = sorted({*who[i], *(ids[x] for x in items_hit if ids[x] is not None)})
            new = {"n_words": pa.array(n_words), "hit_spans": pa.array(spans, pa.list_(pa.list_(pa.int32()))), "item_ids": pa.array(who, pa.list_(pa.string()))}
            yield with_columns(batch, **new)

    return run


def _in_turn(steps):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps:
            batches = step(batches)
        return batches

    return run


def _with_hits(rows: DataFrame, benchmark: DataFrame, window: int, then=None, schema: str = "") -> DataFrame:
    """``rows``, which have a column text, with ``n_words, hit_spans, item_ids`` at the end.

    A further step ``then``, whose result has ``schema``, runs in the same Python worker.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // AUTOMATON_CHARS) or 1
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    rows = rows.withColumns({"n_words": F.lit(0).cast("bigint"), "hit_spans": F.array().cast("array<array<int>>"), "item_ids": F.array().cast("array<string>")})
    for i in range(passes):
        part = rows.sparkSession.sparkContext.broadcast([tuple(r) for r in items.where(share == i).collect()])
        if i == passes - 1:
            return rows.mapInArrow(_in_turn([_matched(part, window), then] if then else [_matched(part, window)]), schema or ddl(rows))
        # written in between, so that a worker holds one automaton and the driver one part at a time
        rows = kept(rows.mapInArrow(_matched(part, window), ddl(rows)), "hits")
        part.destroy()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row's words that lie in passages shared with benchmark items.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and
    ``text``.  Returns ``doc_id, n_words, hit_spans, item_ids``: the hit words as
    [start, end) word positions, merged and in order, and the ids, as sorted
    strings, of the items that hold a hit window.  An item with fewer words than
    ``window`` is one window; one without words, or null, has none.  Items
    without an id mark words but are not listed.  Null texts have no words.
    Repeated rows are judged one by one.
    """
    return _with_hits(docs.select("doc_id", "text"), benchmark, window).drop("text")


def _cut(most: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, n_words = batch.column("text").to_pylist(), batch.column("n_words").to_pylist()
            keep, changed = np.ones(len(texts), dtype=bool), np.zeros(len(texts), dtype=bool)
            for i, spans in enumerate(batch.column("hit_spans").to_pylist()):
                if not spans:
                    continue
                keep[i] = sum(b - a for a, b in spans) <= most * n_words[i]
                raw = encoded([texts[i]])[0]
                group = next(words([raw]))
                left, at = [], 0
                for a, b in spans:
                    left.append(raw[at : group.starts[a]])
                    at = group.ends[b - 1]
                texts[i], changed[i] = b"".join([*left, raw[at:]]).decode("utf-8", "surrogatepass"), True
            new = with_columns(batch, drop=("n_words", "hit_spans", "item_ids"), text=pa.array(texts, pa.string()), changed=pa.array(changed))
            yield new.filter(pa.array(keep))

    return run


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most: float = 0.5) -> DataFrame:
    """``docs`` without the spans shared with benchmark items.

    A hit span is cut out of the text from its first to its last word.  A
    document is dropped if more than ``most`` of its words are hit.  ``n_chars``,
    if there, is counted anew where a text changed; all other columns and texts
    stay as they are.
    """
    names = {c: "text" if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)}
    rows = docs.select(*[docs[c].alias(n) for c, n in names.items()])
    other = [n for n in names.values() if n != "text"]
    schema = ", ".join([*([ddl(rows, *other)] if other else []), "text string", "changed boolean"])
    cut = _with_hits(rows, benchmark, window, _cut(most), schema)
    columns = {c: F.col(n) for c, n in names.items()}
    if "n_chars" in names:
        columns["n_chars"] = F.when(F.col("changed"), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return cut.select(*[x.alias(c) for c, x in columns.items()])
