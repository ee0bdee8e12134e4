"""Repeated passages, runs and phrases on made-up rows, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from horizonkit.llm import collocations as collocations_module
from horizonkit.llm import periodic_runs as periodic_runs_module
from horizonkit.llm import repeated_passages
from horizonkit.llm.collocations import collocations
from horizonkit.llm.periodic_runs import periodic_runs, runs
from horizonkit.llm.repeated_passages import ANCHOR, deep_shallow_order, without_repeated_passages

LONG = 40  # bytes of a passage in these tests


def removed_by_hand(docs: list[tuple[int, str]], length: int) -> dict[int, tuple[list[list[int]], bytes]]:
    """Spans and rest of each text, by looking every window up among the earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        raw = text.encode()
        gone = np.zeros(len(raw) + 2, dtype=bool)
        for at in range(len(raw) - length + 1):
            window = raw[at : at + length]
            if window in seen:
                gone[at + 1 : at + length + 1] = True
            seen.add(window)
        edges = np.flatnonzero(np.diff(gone.astype(int))).tolist()
        out[doc_id] = [list(p) for p in zip(edges[::2], edges[1::2])], bytes(b for b, g in zip(raw, gone[1:]) if not g)
    return out


def made_up_texts(seed: int, n: int) -> list[tuple[int, str]]:
    """Texts that share lines, copies, near copies, periodic parts and single letters."""
    rng = random.Random(seed)
    words = ["alpha", "béta", "gam ma", "x", "\0", "delta-epsilon", "日本"]
    lines = [" ".join(rng.choices(words, k=rng.randint(3, 25))) for _ in range(8)]
    texts = ["", "short", "a" * 300, "ab" * 120, "a" * 45]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.3 and texts:
            old = rng.choice(texts)
            at = rng.randint(0, len(old))
            texts.append(old[:at] + rng.choice(["", "!", "new"]) + old[at + rng.randint(0, 3) :])
        else:
            texts.append(" ".join(rng.choices(lines, k=rng.randint(0, 4))) + " ".join(rng.choices(words, k=rng.randint(0, 20))))
    ids = rng.sample(range(10 * n), n)
    return list(zip(ids, texts))


@pytest.mark.parametrize("shallow", [8, 48])
def test_strings_are_sorted_with_their_common_prefixes(shallow):
    rng = np.random.default_rng(3)
    strings = rng.integers(0, 2, (400, 64), dtype=np.uint8)
    strings[:, :20] = strings[0, :20]
    strings[200:300] = strings[:100]
    group = np.sort(rng.integers(0, 9, 400))
    order, common = deep_shallow_order(strings, group, shallow)
    want = sorted(range(400), key=lambda i: (group[i], strings[i].tobytes()))
    assert [strings[i].tobytes() for i in order] == [strings[i].tobytes() for i in want]
    for at in range(400):
        if at == 0 or group[order[at]] != group[order[at - 1]]:
            assert common[at] == -1
        else:
            differ = np.flatnonzero(strings[order[at]] != strings[order[at - 1]])
            assert common[at] == (differ[0] if len(differ) else 64)


@pytest.mark.parametrize("seed,group", [(1, 100_000), (2, 2), (3, 1), (4, 100_000)])
def test_repeated_passages_equal_brute_force(spark, seed, group):
    docs = made_up_texts(seed, 120)
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id bigint, text string, anchor string").repartition(5)
    got = {r.doc_id: ([list(s) for s in r.removed], bytes(r.kept)) for r in without_repeated_passages(frame, LONG, group).collect()}
    assert got == removed_by_hand(docs, LONG)


def test_long_texts_are_cut_where_the_text_alone_decides(spark):
    rng = random.Random(5)
    long = "".join(rng.choices("abcdefgh ", k=300_000))
    docs = [(1, "first " + long[:1000]), (2, long), (3, "x" + long[100_000:290_000] + "y"), (4, long[:150_000] + long[:150_000])]
    got = {r.doc_id: ([list(s) for s in r.removed], bytes(r.kept)) for r in without_repeated_passages(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert got == removed_by_hand(docs, repeated_passages.LENGTH)


def test_odd_rows_of_repeated_passages(spark):
    text = "one passage that is long enough to be found again, word for word"
    rows = [(None, text), (7, text), (7, text), (3, None), (None, None), (9, text + "!")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.doc_id or -1, r.n_bytes, len(r.kept)) for r in without_repeated_passages(docs, LONG).collect())
    n = len(text)
    assert got == [(-1, 0, 0), (-1, n, 0), (3, 0, 0), (7, n, n), (7, n, n), (9, n + 1, 1)]
    assert without_repeated_passages(docs.limit(0), LONG).count() == 0
    with pytest.raises(ValueError):
        without_repeated_passages(docs, ANCHOR)


def runs_by_hand(words: list, periods: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period, tried period by period; the smallest period wins."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // periods + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least, periods * q):
                found.setdefault((start, end - start), q)
            start = end - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    for _ in range(250):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 7))]
            words += part * rng.randint(1, 9) + part[: rng.randint(0, 3)]
        assert runs(np.array(words, dtype=np.int64)) == runs_by_hand(words), words


def test_periodic_runs_of_texts(spark):
    blank = "no\x1cbreak\u00a0here"
    rows = [(1, "a b a b\ta b\na b c"), (1, "a b a b\ta b\na b c"), (2, None), (3, " \n"), (4, "so so so so so so"), (None, f"{blank} " * 7), (5, "x y " * 100_000 + "z")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, runs int")
    got = sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    assert got == [
        (0, 7, [(0, 7, 1)], blank), (1, 9, [(0, 8, 2)], "a b c"), (1, 9, [(0, 8, 2)], "a b c"), (2, 0, [], ""), (3, 0, [], ""),
        (4, 6, [(0, 6, 1)], "so"), (5, 200_001, [(0, 200_000, 2)], "x y z"),
    ]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(periodic_runs_module, "_BLOCK", 3)
    text = b" one  two\nthree four "
    assert [w for part in periodic_runs_module.split_words(text) for w in part] == text.split()


def phrases_by_hand(docs: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    """Ranked phrases, from counts of every phrase of up to three words."""
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        seen = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            seen.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, seen in counts.items():
        n = sum(c for p, c in seen.items() if len(p) == 1)
        candidates = {p: c for p, c in seen.items() if len(p) > 1 and c >= least}
        ranked = []
        for p, a in candidates.items():
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * c >= 50 * a for q, c in candidates.items()):
                continue
            score, k = min((1_000_000 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("common,held", [(1e-5, 2_000_000), (0.5, 40), (0.01, 300)])
def test_collocations_equal_brute_force(spark, monkeypatch, common, held):
    monkeypatch.setattr(collocations_module, "COMMON", common)
    monkeypatch.setattr(collocations_module, "HELD", held)
    rng = random.Random(held)
    words = ["The", "the", "cat", "SAT", "on", "mat", "Été", "été", "x\u00a0y", "\x1c", "日本", "e" * 300]
    docs = [(None, None), ("en", ""), ("fr", " , "), ("en", "ends with the"), ("en", "the cat starts")]
    for _ in range(300):
        text = "".join(rng.choices(words, range(12, 0, -1))[0] + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "-"]) for _ in range(rng.randint(1, 40)))
        docs.append((rng.choice(["en", "en", "fr", None]), text))
    frame = spark.createDataFrame([(i, *d) for i, d in enumerate(docs)], "code bigint, lang string, text string").repartition(3)
    for least, top in ((10, 2000), (3, 25)):
        assert sorted(tuple(r) for r in collocations(frame, least, top).collect()) == phrases_by_hand(docs, least, top)
    assert collocations(frame.limit(0)).count() == 0
