"""Token files, page texts, chats, languages, toxicity, mixing and URL rules on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from horizonkit.llm import hashed_words, language_id, source_mix, toxicity
from horizonkit.llm.chat_format import conversation_digests, formatted_conversations, parse, render
from horizonkit.llm.main_text import main_text, main_texts
from horizonkit.llm.token_files import encoded_texts, pack, read_tokens, unpack, write_tokens
from horizonkit.llm.url_rules import judged_urls

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**32 - 1)), max_size=300))
@settings(max_examples=200, deadline=None)
def test_packed_ids_come_back(ids):
    ids = np.array(ids, dtype=np.uint32)
    assert unpack(*pack(ids), len(ids)).tolist() == ids.tolist()


@given(st.lists(st.lists(st.sampled_from([*"ab \n\t 　é'!1\x1c", "<|endoftext|>"]), max_size=30).map("".join), min_size=1, max_size=20))
@example(["say <|endoftext|> now", "<|endoftext|>", "in<|endoftext|>side a<|endoftext|> <|endoftext|>b  <|endoftext|> "])
@settings(max_examples=150, deadline=None)
def test_ids_of_pieces_are_the_ids_of_the_text(texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    got = [np.frombuffer(x, dtype="<u4").tolist() for x in encoded_texts(texts, TOKENIZER)]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    rows = [(5, "b a"), (3, None), (9, ""), (3, "three"), (3, "three"), (1, "many words " * 40_000), (None, "no id")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, start string").repartition(4)
    write_tokens(docs, str(tmp_path / "tokens"), TOKENIZER, 2)
    got = sorted(read_tokens(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 3, 3, 3, 5, 9]
    at = 0
    for row in got:
        assert row.start == at and row.n_tokens * 4 == len(row.ids)
        at += row.n_tokens
    want = sorted([*plain.encode(t or "", add_special_tokens=False).ids, 2] for _, t in rows)
    assert sorted(np.frombuffer(r.ids, dtype="<u4").tolist() for r in got) == want
    write_tokens(docs.limit(0), str(tmp_path / "none"), TOKENIZER, 2)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "x: y", "User"]), st.lists(st.sampled_from(["\\", "</turn>", "### User: ", "### role=a: ", "\n", "a", "é"]), max_size=8).map("".join)), min_size=1, max_size=5))
@settings(max_examples=300, deadline=None)
def test_any_conversation_comes_back(turns):
    assert [t[:2] for t in parse(render(turns))] == turns


def test_conversations_are_read_back_in_order(spark):
    # made-up turns, out of order, with null role and text and a repeated row
    rows = [(1, 1, "assistant", "</turn>"), (1, 0, "user", None), (2, 0, None, "x"), (2, 0, None, "x"), (None, None, "assistant", "\\")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id bigint, turn int, role string, text string, part string")
    got = {r.conv_id: r for r in conversation_digests(formatted_conversations(turns)).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in got.items()} == {1: (2, 7), 2: (2, 0), None: (1, 1)}
    assert formatted_conversations(turns.limit(0)).count() == 0


def test_a_very_long_conversation_is_written_by_several_tasks(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(25_000)] + [(1, None, "system", "made up for the test")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").repartition(3)
    formatted = formatted_conversations(turns)
    assert [r.block for r in formatted.orderBy("block", "part").collect()] == [None, 0, 1, 2]
    told = [rows[-1], *rows[:-1]]
    (got,) = conversation_digests(formatted).collect()
    assert got.n_turns == len(rows)
    assert got.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, _, role, text in told).encode()).hexdigest()


PAGE = """<!doctype html><html><head><title>T</title><script>if (a<b) x("</p>")</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><div class="cookie-notice">We use cookies, and more, and more, and more.</div>
<nav><a href="/">Home</a></nav><div id=main><div class="story"><h2>Head &amp; line</h2><p>First, <b>bold</b> part<br>and&nbsp;more
   text.<p>Second &lt;one&gt;.<div class='ad'>Buy, buy, buy now</div><ul><li>point</ul></div></div>
<div id="comments"><p>I, as a reader, say, many, things, here, and, there.</p></div><form>Mail <input></form><footer>&copy; X</footer>"""


def test_main_text_leaves_the_frame_out(spark):
    assert main_text(PAGE) == "Head & line First, bold part and more text. Second <one>. point"
    assert main_text(None) == main_text("") == main_text("<html><body><nav>x</nav>") == ""
    assert main_text("<div>" * 5000 + "deep") == "deep" and main_text("plain") == "plain"
    assert main_text("<p>cut off <b") == "cut off"
    pages = spark.createDataFrame([(1, None, PAGE, "clash"), (None, "u", None, None)], "page_id bigint, url string, html string, text string")
    assert sorted(r.n_chars for r in main_texts(pages).collect()) == [0, 63]


def test_short_parts_of_an_article_stay():
    long, short = "<p>" + "Long, long, text. " * 28 + "</p>", "<p>Short part.</p>"
    menu = '<ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul>'
    parts = f"<p>Opening.</p><section>{long * 10}</section><section>{short}</section><div><div>Deep end.</div></div>"
    want = " ".join(["Opening.", *["Long, long, text."] * 280, "Short part. Deep end."])
    for tag in ("article", "main", "div"):
        assert main_text(f"<body>{menu}<{tag}>{parts}</{tag}>{menu}") == want
    assert main_text(f"<body><div>Before.</div><article>{parts}</article><article>{short}</article>") == f"Before. {want} Short part."


def test_what_stands_around_the_article_does_not_hide_it():
    frame = '<div class="sidebar"><p>Aside.</p></div><div id="comments" class="comments-area"><article><p>I say so.</p></article></div>'
    story = "<p>A story, told at some length.</p><p>It ends.</p>"
    want = "A story, told at some length. It ends."
    for names in ("content has-sidebar", "no-comments", "ad-free", "search-result", "sidebar", "layout--with-menu"):
        assert main_text(f'<div class="{names}"><article>{story}</article>{frame}</div>') == want, names
    for names in ("content has-sidebar", "no-comments", "ad-free", "search-result"):
        assert main_text(f'<div class="{names}">{story}<div class="sidebar"><p>Aside.</p></div></div>') == want, names
    assert main_text(f"<body><form action='/'><div>{story}</div><input></form><footer>X</footer>") == want
    assert main_text(f"<body><form><main>{story}<form>Mail</form></main></form>") == want


def test_points_decide_what_stands_beside_the_article():
    story = "".join(f"<p>Part {i} of the story, with a comma, and some more words.</p>" for i in range(8))
    want = " ".join(f"Part {i} of the story, with a comma, and some more words." for i in range(8))
    boxes = '<div class="col-2"><p>Opening hours 9 to 5.</p></div><div id="right-box"><p>Win a trip today.</p></div>'
    for page in (f'<div class="story">{story}</div>{boxes}', f"<main>{boxes}<article>{story}</article></main>", f"{boxes}{story}"):
        assert main_text(f"<body>{page}</body>") == want
    assert main_text(f'<body><div class="one">{story}</div><div class="two">{story}</div>') == f"{want} {want}"
    assert main_text(f'<body><div class="part">{story}</div><div class="part"><p>The end.</p></div>{boxes}') == f"{want} The end."


def test_quotes_in_broken_tags_hide_no_text():
    assert main_text('<p>Hello <a href="x>link</a> world</p>') == "Hello link world"
    assert main_text('<p>Hello <a href="x>link</a> world</p><p class="y">more</p>') == "Hello link world more"
    assert main_text("<p title=don't>The dogs' house</p><p title=\"a > b\"class='c'>in</p>") == "The dogs' house in"


def _speech(rng, letters, n=60):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


def test_languages_are_told_apart(spark):
    rng = random.Random(1)  # made-up languages: letters with different frequencies
    letters = {"en": "aaeethhn", "de": "aeiiuchn", "fr": "eeuoqulé", "es": "aaoollrñ"}
    rows = [(i, _speech(rng, letters[lang]), lang) for i in range(400) for lang in [rng.choice(sorted(letters))]]
    odd = [(900, None, "en"), (901, "12 34 \u00bd \u00b2 !", "en"), (902, _speech(rng, letters["de"]), None), (None, "aaeeth", "en")]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    model = language_id.trained(docs, F.col("doc_id") % 4 != 2)
    got = {r.doc_id: r for r in language_id.predicted(docs, model).collect()}
    held_out = [r for r in rows if r[0] % 4 == 2]
    assert sum(got[i].lang_pred == lang for i, _, lang in held_out) >= 0.97 * len(held_out)
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[902].lang_pred == "de"
    assert all(0 <= r.score <= 1 for r in got.values())
    none = language_id.trained(docs.limit(0), F.lit(True))
    assert {r.lang_pred for r in language_id.predicted(docs, none).collect()} == {"und"}


def test_toxic_texts_are_found(spark):
    rng, toxic = random.Random(4), ["zorgel", "zorgelig", "blemm", "quazzo"]  # made-up insults
    rows = []
    for i in range(600):
        bad = i % 5 == 0
        text = _speech(rng, "aeionrst", 40).split() + (rng.sample(toxic, 2) if bad else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(bad)))
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(700, None, ""), (701, "", "")], "doc_id bigint, text string, toxicity string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    model = toxicity.trained(docs, labels, F.col("doc_id") % 3 != 0)
    got = {r.doc_id: r.toxicity for r in toxicity.scored(docs, model).collect()}
    assert all((got[i] >= 0.5) == bool(y) for i, _, y in rows if i % 3 == 0)
    assert got[700] == got[701] < 0.5
    clean = toxicity.without_toxic(docs, model)
    assert clean.columns == docs.columns and {r.toxicity for r in clean.collect()} == {"clash", ""}
    assert {r.doc_id for r in clean.collect()} == {i for i, score in got.items() if score < 0.5}
    untaught = toxicity.trained(docs, labels.limit(0), F.lit(True))
    assert untaught.scores(["you idiot moron", "fine"])[0] > 0.5 > untaught.scores(["fine"])[0]


def test_words_of_a_long_text_do_not_depend_on_its_parts(monkeypatch):
    rng = random.Random(9)
    long = " ".join("é" * rng.randrange(40) + str(rng.randrange(10 ** rng.randrange(1, 30))) for _ in range(3000))
    texts = hashed_words.encoded([None, long, "x" * 5000, " ", "One two"])

    def found():
        return [part.tolist() for g in hashed_words.words(texts, (3, 5)) for part in (g.hashes, g.starts, g.ends, g.bounds, *g.prefixes.values())]

    whole = found()
    monkeypatch.setattr(hashed_words, "_PART_BYTES", 700)
    assert found() == whole


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randint(1, 30)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(9000, None, "a"), (9001, "", "b"), rows[0], rows[0], (9002, None, "empty")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, source string, size string")
    got = source_mix.mixed(docs).collect()
    taken, target, size = {}, {}, {}
    for r in got:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source], size[r.source] = r.target, r.source_size
        assert 0 <= r.taken <= 3 * r["size"]
    # weights 5, 2, 1, 5 and 2 by code point, the null source last; no target is over three times its source
    weight = dict(zip(["a", "b", "c", "empty", None], [5, 2, 1, 5, 2]))
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    free = [s for s in weight if target[s] < 3 * size[s] - 1e-6]
    assert len({round(target[s] / weight[s], 6) for s in free}) == 1
    assert all(abs(taken[s] - target[s]) <= 60 for s in taken)
    again = source_mix.mixed(docs.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert source_mix.mixed(docs.limit(0)).count() == 0


def test_urls_meet_the_longest_rule(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/e", "block"), ("org", "/fr/", "allow"), (None, "/", "block"), ("com", None, "block")]
    urls = [None, "", "no scheme", "http://", "https://Example.NET/en/x?q=/de/", "http://a.example.net/en/1", "http://b.a.example.net/ex", "http://anet/en/", "http://x.net?/en/", "http://net/#a", "ftp://q.org/fr/", "http://xexample.net/en/", "http://com/", "http://example.net.org/fr/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*urls, urls[4]])], "page_id bigint, url string, rule string").repartition(3)
    got = {r.page_id: r for r in judged_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls) + 1
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if h and p and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, *best[2:]), url
    assert judged_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0
    no_rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in judged_urls(pages, no_rules, "block").collect()} == {"block"}
