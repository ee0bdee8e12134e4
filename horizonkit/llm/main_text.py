"""The main text of web pages, by scoring the element tree.

Every paragraph passes points for its length and its commas to the elements
around it, fewer the farther out they are and fewer if it is mostly links.  The
element with the most points is the best container; if it is part of an article
or main element, that whole element is.  Of what stands beside it, plain
paragraphs and parts of the same kind continue the article.  A box of its own,
one with a class, id or style, has to earn its place: it stays if its paragraphs
are worth a fifth of the container's.  Parts that never belong to an article
(menus, forms, adverts, reader comments and so on) are taken out first, by tag,
role and class name, but not an element around the article itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from horizonkit.llm.tables import slices, with_columns

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # a quoted value hides ">" only if its closing quote ends it; after a forgotten quote the tag ends at the next ">"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"(?=[\s/>]|[\w-]+=|\Z)|=\s*'[^']*'(?=[\s/>]|[\w-]+=|\Z)|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_BOX = re.compile(r"""\b(class|id|style)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Blocks that hold a paragraph rather than other blocks.
PARAGRAPHS = set("p pre blockquote li dd dt h1 h2 h3 h4 h5 h6 figcaption".split())
#: An element of the key's tag ends at the start of one of these.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}, "a": {"a"}, "head": {"body"}}
OUTSIDE = set("head nav header footer aside form button select menu dialog object audio video canvas".split())
#: Words in class, id or role that mark parts outside the article.
OUTSIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer contentinfo sidebar aside complementary comment comments disqus reply replies respond notice cookie cookies consent gdpr alert "
    "popup modal overlay newsletter subscribe subscription signup login search form share sharing social related recommended widget toolbar pagination pager".split()
)
KEPT_TAGS = {"html", "body", "main", "article"}
#: Elements that say themselves that they hold an article.
MARKED = {"main", "article"}
#: Elements that hold the whole page.
PAGE = {"#root", "html", "body"}
#: What a box beside the article must be worth, as a share of the article.
BOX_SHARE = 0.2
#: Words in a class name after which it tells of other parts, as in has-sidebar or no-comments.
STATES = {"has", "no", "not", "with", "without"}


def _outside(tag: str, attributes: str) -> int:
    """2 if an element is named as a part outside the article, 1 if there is only a hint of it, else 0."""
    if tag in OUTSIDE:
        return 1 if tag == "form" else 2
    if tag in KEPT_TAGS or not attributes.strip():
        return 0
    found = 1 if _HIDDEN.search(attributes) else 0
    for name in " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower().split():
        parts = [part for part in re.split(r"[^a-z]+", name) if part]
        state = next((i for i, part in enumerate(parts) if part in STATES), len(parts))
        parts = [] if parts[-1:] == ["free"] else parts[:state]
        if parts and parts[-1] in OUTSIDE_NAMES:
            return 2
        if OUTSIDE_NAMES & set(parts):
            found = 1
    return found


def _box(attributes: str) -> str:
    """What tells an element apart as a box of its own: its class, else its id or style; empty if it has none."""
    named = {name.lower(): value.strip("\"' ") for name, value in _BOX.findall(attributes)} if attributes.strip() else {}
    return named.get("class") or named.get("id") or named.get("style") or ""


def _left_out(tags: list[str], parents: list[int], outside: list[int], texts: list[tuple[int, str]]) -> list[bool]:
    """Which elements are outside the article, or in one that is; what holds the article is not."""
    n = len(tags)
    if not any(outside):
        return [False] * n
    linked, under = [False] * n, [0] * n  # under: elements outside the article around each element
    for i in range(1, n):
        linked[i] = linked[parents[i]] or tags[i] == "a"
        under[i] = under[parents[i]] + (outside[i] > 0)
    own = [0] * n
    for i, text in texts:
        if not linked[i]:
            own[i] += len(text.strip())
    held = own[:]
    for i in range(n - 1, 0, -1):
        held[parents[i]] += held[i]
    marked = [i for i in range(n) if tags[i] in MARKED and held[i]]
    if marked:
        chief = min(marked, key=lambda i: (under[i], -held[i]))
        if under[chief] and held[chief] > sum(own[i] for i in range(n) if not under[i]):
            while chief > 0:
                outside[chief] = 0
                chief = parents[chief]
    # a hint does not count against an element with most of the text that may belong to the article
    held = own[:]
    for i in range(n - 1, 0, -1):
        if outside[i] < 2:
            held[parents[i]] += held[i]
    gone = [False] * n
    for i in range(1, n):
        gone[i] = gone[parents[i]] or outside[i] == 2 or (outside[i] == 1 and 2 * held[i] <= held[0])
    return gone


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if there is none."""
    tags, parents, outside, boxes = ["#root"], [-1], [0], [""]
    texts: list[tuple[int, str]] = []  # element and text, in page order; a line break stands for <br>
    at, here = 0, 0

    def text_until(end: int) -> None:
        if end > at:
            texts.append((here, unescape(html[at:end])))

    html = html or ""
    for token in _TOKEN.finditer(html):
        text_until(token.start())
        at = token.end()
        tag = (token[3] or "").lower()
        if token[2]:
            up = here
            while up > 0 and tags[up] != tag:
                up = parents[up]
            if up > 0:
                here = parents[up]
        elif tag == "br" or tag == "hr":
            texts.append((here, "\n"))
        elif tag and tag not in VOID:
            up = here
            while up > 0 and tags[up] not in ENDED_BY and tags[up] not in BLOCKS:
                up = parents[up]
            while up > 0 and tag in ENDED_BY.get(tags[up], ()):
                here = up = parents[up]
            tags.append(tag)
            parents.append(here)
            outside.append(_outside(tag, token[4] or ""))
            boxes.append(_box(token[4] or ""))
            if not token[0].endswith("/>") or tag in BLOCKS:
                here = len(tags) - 1
    text_until(len(html))
    gone = _left_out(tags, parents, outside, texts)
    return _best(tags, parents, boxes, gone, [(i, text) for i, text in texts if not gone[i]])


def _best(tags: list[str], parents: list[int], boxes: list[str], gone: list[bool], texts: list[tuple[int, str]]) -> str:
    """The text of the best container and of what belongs to it beside it."""
    n = len(tags)
    block, linked = list(range(n)), [False] * n  # the block around each element, and whether it is in a link
    for i in range(1, n):
        linked[i] = linked[parents[i]] or tags[i] == "a"
        if tags[i] not in BLOCKS:
            block[i] = block[parents[i]]
    length, links, commas = [0] * n, [0] * n, [0] * n
    for i, text in texts:
        chars = len(text.strip())
        length[block[i]] += chars
        links[block[i]] += chars * linked[i]
        commas[block[i]] += text.count(",")
    worth = [0.0] * n
    points = [0.0] * n
    for i in range(n):
        if length[i] and not gone[i]:
            worth[i] = (1 + commas[i] + length[i] / 100) * (1 - links[i] / length[i])
            up, share = i if tags[i] not in PARAGRAPHS else parents[i], 1.0
            while up >= 0 and share > 0.1:
                points[up] += worth[i] * share
                up, share = parents[up], share / 2
    best = max(range(n), key=points.__getitem__)
    if not points[best]:
        return ""
    held, held_links = length[:], links[:]
    for i in range(n - 1, 0, -1):  # from here on with all that is inside
        held[parents[i]] += held[i]
        held_links[parents[i]] += held_links[i]
        worth[parents[i]] += worth[i]

    above = [best]
    while above[-1] > 0:
        above.append(parents[above[-1]])
    marked = [i for i in above if tags[i] in MARKED]
    core = next((i for i in reversed(marked) if tags[i] == "article"), marked[-1] if marked else best)
    scope = parents[marked[-1]] if marked else 0
    around = set(above[above.index(core) + (tags[core] not in PAGE) :])

    def belongs(i: int) -> bool:
        """Whether a block beside the container is part of the article rather than a box of its own."""
        if not boxes[i] or tags[i] in PARAGRAPHS or worth[i] >= BOX_SHARE * worth[core]:
            return True
        return tags[i] == tags[core] and (tags[i] == "section" or boxes[i] == boxes[core])

    # whole: all text in the element stays; near: its parts are judged one by one
    whole, near = [False] * n, [False] * n
    for i in range(n):
        near[i] = i == scope or (i > 0 and near[parents[i]])
        whole[i] = (i == core and i not in around) or (i > 0 and whole[parents[i]])
        if not whole[i] and i not in around and tags[i] in BLOCKS and (near[i] or tags[i] in MARKED):
            if belongs(i):
                whole[i] = tags[i] == "h1" or 2 * held_links[i] <= held[i]
            else:
                near[i] = False
    out, last = [], None
    for i, text in texts:
        if whole[i] or (near[i] and 2 * links[block[i]] <= length[block[i]]):
            if block[i] != last:
                out.append(" ")
                last = block[i]
            out.append(text)
    return " ".join("".join(out).split())


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        yield with_columns(batch, drop=("html",), text=pa.array(texts, pa.string()), n_chars=pa.array(map(len, texts), pa.int64()))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space becomes single spaces and the
    blocks follow each other in page order.  Pages that are null, empty or
    without an article have an empty text.  Broken and cut-off markup is read as
    far as it goes.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extracted, "page_id bigint, url string, text string, n_chars bigint")
