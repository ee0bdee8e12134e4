"""Near duplicates, benchmark passages and vector search against brute force, on made-up rows."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np

from horizonkit.llm import decontamination
from horizonkit.llm import near_duplicates as near
from horizonkit.llm.decontamination import benchmark_hits, without_benchmark_passages
from horizonkit.llm.near_duplicates import near_duplicates, without_near_duplicates
from horizonkit.llm.nearest_vectors import nearest_vectors

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, class_id string"


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _made_up_docs():
    rng = random.Random(3)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(300)]
    texts = [None, "", "  !? ", "One", "one!", "two words"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 40, 400]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts.append("long " * 30_000 + "end")
    rows = [(i, t, None, "s", len(t or ""), "clash") for i, t in enumerate(texts)]
    return [*rows, rows[8], rows[8], (None, texts[9], "en", None, None, None)]


def test_near_duplicates_match_brute_force(spark):
    rows = _made_up_docs()
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    sets = []
    for row in rows:
        w = _words(row[1])
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, label = [0] * len(rows), list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            label = [label[i] if x == label[j] else x for x in label]
    first = {k: min((rows[i][0] for i in range(len(rows)) if label[i] == k and rows[i][0] is not None), default=None) for k in set(label)}
    want = sorted((str(r[0]), str(first[k]), n) for r, k, n in zip(rows, label, links))
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in found) == want
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))


def test_links_of_long_texts_count_once(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_NGRAMS", 300)  # so that two texts of 400 words are dealt to several blocks
    rows = []
    for i in range(12):
        text = " ".join(f"w{i}x{j}" for j in range(400))
        rows += [(2 * i, text), (2 * i + 1, f"{text} end")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == [(i, i - i % 2, 1) for i in range(24)]


def test_near_duplicates_of_an_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_duplicates(docs).count() == 0 and without_near_duplicates(docs).count() == 0


def test_benchmark_hits_match_brute_force(spark):
    rng = random.Random(5)
    items = [(1, " ".join(f"q{rng.randrange(9)}" for _ in range(30))), (2, "Short item"), (3, None), (None, "no id here"), (2, "again short item two")]
    texts = [None, "", "a SHORT, item!", "has no id here", items[0][1], f"x {items[0][1]} y", " ".join(items[0][1].split()[:9])]
    texts += [" ".join(f"q{rng.randrange(9)}" for _ in range(2000)) for _ in range(5)]
    windows = {}
    for item, text in items:
        w = _words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    docs = spark.createDataFrame([(i, t, "x", "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, n_words string, item_ids string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    for row in benchmark_hits(docs, bench).collect():
        w, hit, held = _words(texts[row.doc_id]), set(), set()
        for window, who in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    held |= who - {None}
        assert row.n_words == len(w) and row.item_ids == sorted(map(str, held))
        assert {i for a, b in row.hit_spans for i in range(a, b)} == hit
    cut = {r.doc_id: r.text for r in without_benchmark_passages(docs, bench, most=0.97).collect()}
    assert cut[5] == "x  y" and cut[0] is None and 4 not in cut and cut[6] == texts[6]
    assert without_benchmark_passages(docs, bench).columns == docs.columns
    assert benchmark_hits(docs.limit(0), bench.limit(0)).count() == 0


def test_a_large_benchmark_is_matched_part_by_part(spark, monkeypatch):
    items = [(i, " ".join(f"i{i}w{j}" for j in range(12))) for i in range(6)]
    docs = spark.createDataFrame([(i, f"x {a} y {b}") for i, (_, a) in enumerate(items) for _, b in items[:1]], "doc_id bigint, text string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    want = sorted(map(str, benchmark_hits(docs, bench).collect()))
    written, keep = [], decontamination.kept
    monkeypatch.setattr(decontamination, "kept", lambda *a: written.append(a) or keep(*a))
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", 150)
    assert sorted(map(str, benchmark_hits(docs, bench).collect())) == want
    assert len(written) == -(-sum(len(t) for _, t in items) // 150) - 1 > 0


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 16)) * 0.7).astype(np.float32)
    vectors[100:400] = vectors[100]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, []), (5040, [0.0] * 16), (5060, [float("nan")] * 16), (5080, [None] * 16), (None, [1.0] * 16), rows[0], (5100, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = {}
    for r in nearest_vectors(frame, "vec_id % 20 = 0").collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 3000, 20))
    exact, hits = vectors.astype(float), 0
    for query, near in found.items():
        assert sorted(near) == list(range(1, 21))
        scores = exact @ exact[query]
        ids = [near[k][0] for k in range(1, 21)]
        assert np.allclose([near[k][1] for k in range(1, 21)], scores[ids])
        scores[query] = -np.inf
        hits += len({*np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20].tolist()} & {*ids})
    assert hits >= 0.9 * 20 * len(found)
    shorter = spark.createDataFrame([(5120, [2.0]), (5121, [-1.0])], frame.schema)
    few = nearest_vectors(frame.where("vec_id > 5000").union(shorter), "vec_id % 20 = 0").orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in few] == [(5100, 1, 5120, 2.0), (5100, 2, 5121, -1.0), (5120, 1, 5100, 2.0), (5120, 2, 5121, -2.0)]
    few = nearest_vectors(frame.where("vec_id < 3").union(shorter), "vec_id = 0").collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert nearest_vectors(frame.limit(0), "vec_id = 0").count() == 0
