"""Word pairs and triples that occur together more often than their parts suggest.

Phrases are counted by sorting: every word of a text begins a suffix, cut after
three words.  Sorted word by word, equal beginnings lie side by side, and the size of
each such part is the count of its phrase.

1.  A first pass counts the words, and finds the pairs that make up a large share of
    all text.
2.  Each task sorts its own suffixes, joins equal ones, and sends them on by their two
    leading words (by all three after a very common pair), so that all suffixes with
    one beginning meet.
3.  There a multikey quicksort works on: parts are split by the next word, and a part
    with too few suffixes is given up, since nothing in it can be frequent.
4.  The frequent phrases, a small table, are scored and ranked with joins and windows.

Words travel as 64-bit hashes of word and language; the texts of frequent words are
looked up at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horizonkit.llm.hashed_words import mix
from horizonkit.llm.tables import kept, text_bytes

LEAST = 10
#: Suffixes sorted at a time in one task.
HELD = 2_000_000
#: A pair with at least this share of all words is dealt out by the third word too.
COMMON = 1e-5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_IN_WORD = ~_BREAK
_IN_WORD[list(b" \t")] = False
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses
_BLOCK = 1 << 17
_INVERSES = np.multiply.accumulate(np.full(_BLOCK, pow(_BASE, -1, 2**64), dtype=np.uint64))


def _hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, from sums over blocks of bytes."""
    out = np.empty(len(starts), dtype=np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(raw) + _BLOCK, _BLOCK))
    powers = np.multiply.accumulate(np.full(_BLOCK, _BASE, dtype=np.uint64))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if a == b:
            continue
        at, end = int(starts[a]), int(ends[b - 1])
        if end - at > len(powers):
            powers = np.multiply.accumulate(np.full(end - at, _BASE, dtype=np.uint64))
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(_LETTERS[raw[at:end]] * powers[: end - at])))
        out[a:b] = (sums[ends[a:b] - at] - sums[starts[a:b] - at]) * _INVERSES[starts[a:b] - at]
    return mix(out)


def suffixes(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of texts: lower-cased bytes, start and end of each word, text of each word, suffixes.

    The suffixes are a matrix of three rows: each word, the next one and the one after
    that within the same piece, or 0.
    """
    data, offsets = text_bytes(batch.column("text"))
    keys = batch.column("lang_key").to_numpy().view(np.uint64)
    first = 0
    for i in range(len(offsets) - 1):
        if offsets[i + 1] - offsets[first] < 1 << 20 and i < len(offsets) - 2:
            continue
        raw, bounds = _LOWER[data[offsets[first] : offsets[i + 1]]], offsets[first : i + 2] - offsets[first]
        inside = np.concatenate(([False], _IN_WORD[raw], [False]))
        cuts = np.unique(bounds)
        cuts = cuts[inside[cuts] & inside[cuts + 1]]  # two texts that touch within a word
        starts = np.union1d(np.flatnonzero(inside[1:] & ~inside[:-1]), cuts)
        ends = np.union1d(np.flatnonzero(inside[:-1] & ~inside[1:]), cuts)
        text = np.searchsorted(bounds, starts, side="right") - 1
        piece = np.searchsorted(np.flatnonzero(_BREAK[raw]), starts) + text
        words = np.zeros((3, len(starts)), dtype=np.uint64)
        words[0] = np.maximum(mix(_hashes(raw, starts, ends) ^ keys[first + text]), np.uint64(1))
        words[1, :-1] = np.where(piece[1:] == piece[:-1], words[0, 1:], np.uint64(0))
        words[2, :-1] = np.where(words[1, :-1] > 0, words[1, 1:], np.uint64(0))
        yield raw, starts, ends, first + text, words
        first = i + 1


def _pair(words: np.ndarray) -> np.ndarray:
    return mix(words[0] + np.uint64(_BASE)) ^ words[1]


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts, and, without a text, pairs that are common here."""
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for raw, starts, ends, text, words in suffixes(batch):
            if not len(starts):
                continue
            code, at, n = np.unique(words[0], return_index=True, return_counts=True)
            joined = raw.tobytes()
            names = [joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            pair, n_pair = np.unique(_pair(words)[words[1] > 0], return_counts=True)
            common = n_pair >= max(COMMON / 2 * len(starts), 2)
            columns = [
                pa.array(np.concatenate((code, pair[common])).view(np.int64)),
                pa.array([langs[i] for i in text[at].tolist()] + [None] * int(common.sum()), pa.string()),
                pa.array(names + [None] * int(common.sum()), pa.binary()).cast(pa.string()),
                pa.array(np.concatenate((n, n_pair[common]))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["code", "lang", "word", "n"])


def split_parts(words: np.ndarray, n: np.ndarray, least: int, always: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey quicksort of suffixes that stand for ``n`` equal ones each.

    Yields, for beginnings of one, two and three words, ``length, row, count``: a
    suffix of each part and the size of the part.  Parts smaller than ``least`` are
    given up, unless they begin with two words whose :func:`_pair` is in ``always``.
    """
    order, part = np.arange(words.shape[1]), np.zeros(words.shape[1], dtype=np.int64)
    for depth, word in enumerate(words):
        real = word[order] > 0
        order, part = order[real], part[real]
        if not len(order):
            return
        sort = np.lexsort((word[order], part))
        order, part = order[sort], part[sort]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(part) != 0) | (word[order[1:]] != word[order[:-1]])
        starts = np.flatnonzero(new)
        count = np.add.reduceat(n[order], starts)
        large = count >= least
        if always is not None and len(always):
            large |= (depth == 0) | (np.isin(_pair(words[:, order[starts]]), always) & (depth == 1))
        elif depth == 0 and always is not None:
            large[:] = True  # suffixes with one first word are spread by their second
        yield depth + 1, order[starts[large]], count[large]
        part = np.cumsum(new) - 1
        stay = large[part]
        order, part = order[stay], part[stay]


def _joined(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes in order, and how many of each there are."""
    order = np.lexsort(words[::-1])
    new = np.ones(len(order), dtype=bool)
    new[1:] = (words[:, order[1:]] != words[:, order[:-1]]).any(axis=0)
    starts = np.flatnonzero(new)
    return words[:, order[starts]], np.diff(starts, append=len(order))


def _dealt(buckets: int, common):
    """Distinct suffixes of a task in packed rows, one for each bucket of leading words."""

    def packed(words: np.ndarray) -> pa.RecordBatch:
        words, n = _joined(words)
        route = _pair(words)
        spread = np.isin(route, common.value)
        route[spread] ^= mix(words[2][spread])
        bucket = (mix(route) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        ids, starts = np.unique(bucket[order], return_index=True)
        cuts = [*starts.tolist(), len(order)]
        columns = [[c[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for c in (*words, n.astype(np.uint32))]
        return pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(c, pa.binary()) for c in columns)], names=["bucket", "first", "second", "third", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for *_, words in suffixes(batch):
                for at in range(0, words.shape[1], HELD):
                    held.append(words[:, at : at + HELD])
                    if sum(w.shape[1] for w in held) >= HELD:
                        yield packed(np.concatenate(held, axis=1))
                        held = []
        if held:
            yield packed(np.concatenate(held, axis=1))

    return run


def _counted(least: int, common):
    """Counts of the pairs and triples of each bucket."""

    def phrases(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        words = np.array([np.frombuffer(b"".join(r[c] for r in rows), dtype=np.uint64) for c in ("first", "second", "third")])
        n = np.frombuffer(b"".join(r["n"] for r in rows), dtype=np.uint32).astype(np.int64)
        for length, row, count in split_parts(words, n, least, common.value):
            if length > 1:
                third = pa.array(words[2, row].view(np.int64), mask=np.full(len(row), length == 2))
                yield pa.RecordBatch.from_arrays([*(pa.array(words[k, row].view(np.int64)) for k in (0, 1)), third, pa.array(count)], names=["a", "b", "c", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if rows and rows[0]["bucket"] != row["bucket"]:
                    yield from phrases(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield from phrases(rows)

    return run


def _score(n: Column, left: Column, right: Column) -> Column:
    """Millionths of n * n / (left * right), rounded down, without leaving whole numbers."""
    n, left, right = (x.cast("decimal(15,0)") for x in (n, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * n * n, left * right)


def collocations(docs: DataFrame, least: int = LEAST, top: int = 2000, covered: int = 50) -> DataFrame:
    """The best-scored phrases of two and three words in each language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  A-Z are
    lower-cased, texts end at ``. , ; : ! ?`` and line breaks, and words lie between
    spaces and tabs.  A phrase counts wherever its words follow each other.  Candidates
    occur at least ``least`` times.  Cut in two, a phrase scores its count squared over
    the product of its parts' counts, in millionths; its worst cut counts, the earliest
    of equal ones.  A pair is left out if a triple that holds it is a candidate and
    occurs at least ``covered`` percent as often.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the first ``top`` of each language
    by score, count and phrase, with the counts of the phrase, of its two parts and of
    all words.  A null lang is ``und``, a null text is empty; repeated rows each count.
    """
    spark = docs.sparkSession
    lang = F.coalesce(docs["lang"], F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), "text")
    found = kept(docs.mapInArrow(_vocabulary, "code bigint, lang string, word string, n bigint"), "words")
    totals = found.where("word is not null").groupBy("lang").agg(F.sum("n").alias("n_lang"))
    n_words = totals.agg(F.sum("n_lang")).first()[0] or 0
    # at most 1 / COMMON pairs can have that share
    pairs = found.where("word is null").groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= max(COMMON * n_words, 2)).select("code")
    common = spark.sparkContext.broadcast(np.array([r.code for r in pairs.collect()], dtype=np.int64).view(np.uint64))

    packed = docs.mapInArrow(_dealt(n_words // HELD + 1, common), "bucket bigint, first binary, second binary, third binary, n binary")
    counted = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_counted(least, common), "a bigint, b bigint, c bigint, n bigint")
    counted = kept(counted.groupBy("a", "b", "c").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")
    words = kept(found.where("word is not null").groupBy("code").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n")).where(F.col("n") >= least), "words")

    def word(name: str) -> DataFrame:
        return words.select(F.col("code").alias(name), F.col("word").alias(f"word_{name}"), F.col("n").alias(f"n_{name}"))

    two, three = counted.where("c is null").drop("c"), counted.where("c is not null")
    longer = three.select("a", "b", "n").unionByName(three.select(F.col("b").alias("a"), F.col("c").alias("b"), "n")).groupBy("a", "b").agg(F.max("n").alias("longer"))
    free = two.join(longer, ["a", "b"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("n"), F.lit(True)))
    free = free.join(word("a"), "a").join(word("b"), "b")
    free = free.select(F.col("a").alias("code"), F.concat_ws(" ", "word_a", "word_b").alias("phrase"), "n", F.col("n_a").alias("l"), F.col("n_b").alias("r"))
    free = free.withColumn("score", _score(F.col("n"), F.col("l"), F.col("r")))

    three = three.join(two.withColumnRenamed("n", "n_ab"), ["a", "b"]).join(two.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc")), ["b", "c"])
    three = three.join(word("a"), "a").join(word("b"), "b").join(word("c"), "c")
    cuts = [F.struct(_score(F.col("n"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r")) for k, (left, right) in enumerate([("n_a", "n_bc"), ("n_ab", "n_c")])]
    three = three.select(F.col("a").alias("code"), F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), "n", F.least(*cuts).alias("cut"))
    scored = free.unionByName(three.select("code", "phrase", "n", "cut.l", "cut.r", "cut.score"))

    scored = scored.join(words.select("code", "lang"), "code")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    scored = scored.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
    return scored.join(totals, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("n_lang").alias("n"), "score")
